"""Synthetic event generation for demos and load tests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.events import DEVICES, EVENT_TYPES
from eventmart.functions.times import timestamp_ntz_literal


def synthetic_events(
    spark: SparkSession,
    num_events: int = 1000,
    num_users: int = 50,
    max_age_days: int = 30,
    *,
    seed: int,
    anchor: datetime,
) -> DataFrame:
    """Generate raw events for a pool of ``num_users``, dated 0 to ``max_age_days`` whole days before ``anchor``.

    User, type, device and region (any ISO country code) are sampled independently for each event. Values are
    derived by hashing the seed and row id, so the output is deterministic regardless of retries or partitioning.
    """
    countries = tuple(spark._jvm.java.util.Locale.getISOCountries())
    row_id = F.col("id")

    def random_index(field: str, num_choices: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{seed}:{field}"), row_id), F.lit(num_choices))

    def random_choice(field: str, values: tuple[str, ...]) -> Column:
        return F.lit(list(values))[random_index(field, len(values)).cast("int")]

    def hash_to_hex(field: str, number: Column) -> Column:
        return F.md5(F.concat(F.lit(f"{seed}:{field}:"), number.cast("string")))

    event_time = timestamp_ntz_literal(anchor) - F.make_dt_interval(
        random_index("age", max_age_days + 1).cast("int")
    )
    return spark.range(num_events).select(
        F.regexp_replace(
            hash_to_hex("event", row_id), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
        ).alias("event_id"),
        F.left(hash_to_hex("user", random_index("user", num_users)), F.lit(8)).alias(
            "user_id"
        ),
        random_choice("type", EVENT_TYPES).alias("event_type"),
        F.left(hash_to_hex("content", row_id), F.lit(8)).alias("content_id"),
        F.replace(event_time.cast("string"), F.lit(" "), F.lit("T")).alias("timestamp"),
        F.struct(
            random_choice("device", DEVICES).alias("device"),
            random_choice("region", countries).alias("region"),
        ).alias("metadata"),
    )
