"""Commands for auditing, analysis and scoring. They do not modify their input data."""

from datetime import date

from pyspark.sql import SparkSession

from eventmart import schemas
from eventmart.cli.output import show_or_write
from eventmart.models import accounts, churn, popularity
from eventmart.models.linear import LinearModel
from eventmart.quality.files import audit_raw_files, schema_drift_report
from eventmart.registry import discover_queries
from eventmart.sources.datasets import read_table
from eventmart.sources.landing import read_batch_files
from eventmart.sources.parquet import scan_parquet
from eventmart.sources.scratch import intermediate_tables


def audit_landing(spark: SparkSession, landing: str, output: str | None = None) -> None:
    """Audit every file in the landing directory and report the observed keys and types to detect schema drift."""
    files = read_batch_files(spark, landing, pattern="*")
    show_or_write(audit_raw_files(files), output and f"{output}/files")
    show_or_write(schema_drift_report(files), output and f"{output}/keys")


def score_accounts(
    spark: SparkSession, star: str, model: str, output: str, labels: str | None = None
) -> None:
    """Score accounts for automation using the saved model. With --labels, train and save a new model first."""
    with intermediate_tables(spark) as store:
        features = store(
            accounts.build_account_features(read_table(spark, star, "fact_events"))
        )
        if labels:
            labelled = accounts.with_labels(
                features, scan_parquet(spark, labels, schemas.ACCOUNT_LABELS)
            )
            trained_model = accounts.train_automation_model(labelled)
            trained_model.save(spark, model)
            print(
                f"area under the ROC curve on held-out accounts: {accounts.evaluate_holdout_auc(labelled, trained_model):.3f}"
            )
        accounts.score_automation(
            features, LinearModel.load(spark, model)
        ).write.parquet(output)


def score_churn(
    spark: SparkSession,
    star: str,
    model: str,
    output: str,
    day: date,
    train: bool = False,
) -> None:
    """Score churn risk as of the given day, using the saved model or a newly trained one."""
    fact = read_table(spark, star, "fact_events")
    if train:
        churn.train_churn_model(fact, day).save(spark, model)
    churn.score_churn(fact, day, LinearModel.load(spark, model)).write.parquet(output)


def score_posts(
    spark: SparkSession,
    star: str,
    model: str,
    output: str,
    start: date,
    end: date,
    train: bool = False,
) -> None:
    """Predict future reactions to posts in a date range, using the saved model or a newly trained one."""
    fact = read_table(spark, star, "fact_events")
    if train:
        popularity.train_popularity_model(fact, start).save(spark, model)
    popularity.predict_popularity(
        fact, start, end, LinearModel.load(spark, model)
    ).write.parquet(output)


def query(
    spark: SparkSession, name: str, dataset: str, output: str | None = None
) -> None:
    """Run a named query on a dataset or warehouse root, and preview the result or write it to a new directory."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"unknown name {name!r}; the queries command lists them")
    show_or_write(queries[name](spark, dataset), output)
