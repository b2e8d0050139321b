"""Helpers for the document schema. Operators require only an integer ``doc_id`` and a ``text`` column.

Both are nullable, and ids need not be unique. Extra columns never collide with an operator's internal columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.operators.ranking import top_k_per_group


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def version() -> Column:
    """Return a composite key of id and text hash, which distinguishes rows even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_document_versions(documents: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one full row of ``documents`` for each ``version`` in ``versions``.

    For rows with the same id and text, the remaining columns break ties so that the result is deterministic.
    """
    # Match the other side's key type exactly, including nullability, so the join does not shuffle the texts again.
    join_key = version().cast(versions.schema["version"].dataType)
    rows = documents.select(join_key.alias("version"), F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").withField("text", F.col("row.text").isNull()))
    deduplicated = top_k_per_group(
        rows.withColumn("rest", tiebreaker), ["version"], [F.col("rest")], 1
    )
    return deduplicated.join(versions.select("version"), "version", "left_semi").select(
        "row.*"
    )
