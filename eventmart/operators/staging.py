"""From raw events to staged events: an event needs an id, and its time must be real or absent."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.functions.events import all_non_empty, all_not_null
from eventmart.functions.times import try_parse_time

logger = logging.getLogger(__name__)

# The outcomes of validation.
STAGED = "staged"
NULL_ID = "null_id"
INVALID_TIMESTAMP = "bad_time"

# Top-level fields that a caller adds to the event schema travel in this struct, so that they may have any name.
ADDED_FIELDS = "added_fields"


def union_batches(*batches: DataFrame) -> DataFrame:
    """All rows of all batches, matched by field name. A field that a batch lacks is null there."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def warn_on_null_ids(count: int) -> None:
    """Log a warning if any events came without an id."""
    if count:
        logger.warning("%d events have a null event_id and cannot be staged", count)


def drop_null_ids(raw: DataFrame) -> DataFrame:
    """Keep the rows that have an id. Empty and repeated ids stay."""
    return raw.filter(all_not_null("event_id"))


def parse_timestamp(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Retype ``timestamp``. Null or empty text gives null; other bad text fails the run if ``strict``."""
    time = try_parse_time("timestamp")
    if strict:
        failure = F.raise_error(
            F.concat(F.lit("not a valid event time: "), "timestamp")
        )
        time = F.coalesce(time, F.when(all_non_empty("timestamp"), failure))
    return raw.withColumn("timestamp", time)


def stage_events(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Drop events without an id and type the times of the others, without a shuffle.

    An event with an id and a bad time fails the run if ``strict``, and is left out otherwise.
    """
    if not strict:
        return select_staged_rows(validate_events(raw))
    # A later filter on the time may be evaluated first, and must not trip over a row that is dropped anyway.
    guarded = raw.withColumn(
        "timestamp", F.when(all_not_null("event_id"), F.col("timestamp"))
    )
    return parse_timestamp(drop_null_ids(guarded)).select(*schemas.STAGED.names)


def validate_events(raw: DataFrame) -> DataFrame:
    """Add each row's ``outcome`` and, for a staged row with a time, its ``event_time``."""
    outcome = (
        F.when(~all_not_null("event_id"), NULL_ID)
        .when(
            all_non_empty("timestamp") & ~all_not_null("event_time"), INVALID_TIMESTAMP
        )
        .otherwise(STAGED)
    )
    return raw.withColumn("event_time", _parse_time_if_has_id()).withColumn(
        "outcome", outcome
    )


def select_staged_rows(validated: DataFrame) -> DataFrame:
    """The rows that passed :func:`validate_events`, in the staging schema and with any ``ADDED_FIELDS``."""
    passed = validated.filter(F.col("outcome") == STAGED)
    added = [f"{ADDED_FIELDS}.*"] if ADDED_FIELDS in validated.columns else []
    return passed.select(
        *schemas.EVENT_FIELDS,
        F.col("event_time").alias("timestamp"),
        "metadata",
        *added,
    )


def filter_timestamped_events(raw: DataFrame) -> DataFrame:
    """The rows with an id and a real time, which is added as ``event_time``."""
    return raw.withColumn("event_time", _parse_time_if_has_id()).filter(
        all_not_null("event_time")
    )


def flatten_metadata(events: DataFrame) -> DataFrame:
    """Put ``device`` and ``region`` in place of the nested ``metadata``."""
    return events.select(
        *("metadata.*" if name == "metadata" else name for name in events.columns)
    )


def _parse_time_if_has_id() -> Column:
    return F.when(all_not_null("event_id"), try_parse_time("timestamp"))
