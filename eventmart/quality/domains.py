"""Detect and standardize event types, devices and regions that fall outside their allowed values.

A value is corrected only if it matches an allowed value after trimming spaces and ignoring ASCII case.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.events import DEVICES, EVENT_TYPES

# Maps each audited field to its column path in a staged event.
_FIELDS = {
    "event_type": "event_type",
    "device": "metadata.device",
    "region": "metadata.region",
}


def value_domain_audit(staged: DataFrame) -> DataFrame:
    """Return each out-of-domain value with its ``events`` and ``users`` counts and a standardized ``suggestion``.

    Rows are aggregated first so that each suggestion is computed once per distinct value.
    """
    field, value = F.col("field"), F.col("value")
    field_values = [
        F.struct(
            F.lit(name).alias("field"),
            F.when(~_is_in_domain(name, F.col(path)), F.col(path)).alias("value"),
        )
        for name, path in _FIELDS.items()
    ]
    suggestion = F.coalesce(
        *(F.when(field == name, _standardize_value(name, value)) for name in _FIELDS)
    )
    return (
        staged.select("user_id", F.inline(F.array(*field_values)))
        .filter(value.isNotNull())
        .groupBy(field, value)
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
        .withColumn("suggestion", suggestion)
    )


def standardize_values(staged: DataFrame) -> DataFrame:
    """Apply the audit's suggestions so that variants such as ``LIKE`` and `` US`` do not form separate report groups.

    Values without a suggestion and null metadata are left unchanged.
    """
    cleaned = {
        name: F.coalesce(_standardize_value(name, F.col(path)), path)
        for name, path in _FIELDS.items()
    }
    metadata = (
        F.col("metadata")
        .withField("device", cleaned["device"])
        .withField("region", cleaned["region"])
    )
    return staged.withColumns(
        {"event_type": cleaned["event_type"], "metadata": metadata}
    )


def _is_in_domain(field: str, value: Column) -> Column:
    return (
        value.rlike(r"\A[A-Z]{2}\z")
        if field == "region"
        else value.isin(*_get_allowed_values(field))
    )


def _standardize_value(field: str, value: Column) -> Column:
    # Unlike upper(), this never turns a non-ASCII letter into an ASCII one.
    uppercased = F.translate(
        F.trim(value), string.ascii_lowercase, string.ascii_uppercase
    )
    if field == "region":
        canonical = F.when(_is_in_domain(field, uppercased), uppercased)
    else:
        canonical = F.coalesce(
            *(
                F.when(uppercased == allowed.upper(), allowed)
                for allowed in _get_allowed_values(field)
            )
        )
    return F.when(_is_in_domain(field, value), value).otherwise(canonical)


def _get_allowed_values(field: str) -> Sequence[str]:
    return EVENT_TYPES if field == "event_type" else DEVICES
