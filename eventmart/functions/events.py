"""Event constants and predicates. All string comparisons are exact matches."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.functions.columns import ColumnOrName, as_column

# The event types and devices that producers are expected to send.
EVENT_TYPES = ("post", "like", "share", "comment", "follow")
DEVICES = ("iOS", "Android", "Web")

REACTIONS = tuple(event_type for event_type in EVENT_TYPES if event_type != "post")
HOME_REGION = "US"


def is_type(event_type: str) -> Column:
    """Check whether the row has exactly the given ``event_type``."""
    return F.col("event_type") == event_type


def is_reaction() -> Column:
    """Check whether the row is a like, share, comment or follow."""
    return F.col("event_type").isin(*REACTIONS)


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def all_non_empty(*columns: str) -> Column:
    """Check that all the given string columns are non-null and non-empty."""
    return reduce(
        and_, (F.col(column) != "" for column in columns), all_not_null(*columns)
    )


def event_region() -> Column:
    """Return the event's ``metadata.region``, aliased as ``region``."""
    return F.col("metadata.region").alias("region")


def event_platform() -> Column:
    """Return the event's ``metadata.device``, aliased as ``platform`` for reports."""
    return F.col("metadata.device").alias("platform")


def segment_for_region(region: ColumnOrName, home_region: str = HOME_REGION) -> Column:
    """Return ``Domestic`` for an exact match on the home region, otherwise ``International`` (including for null)."""
    return F.when(as_column(region) == home_region, "Domestic").otherwise(
        "International"
    )
