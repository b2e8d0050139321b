"""Schema definitions for every layer, from landing files to the star schema."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENT_FIELDS = ("event_id", "user_id", "event_type", "content_id")
_EVENT_FIELD_TYPES = dict.fromkeys(EVENT_FIELDS, _STRING)

METADATA = _build_schema(device=_STRING, region=_STRING)

BATCH_FILES = _build_schema(file_name=_STRING, body=_STRING)
RAW = _build_schema(**_EVENT_FIELD_TYPES, timestamp=_STRING, metadata=METADATA)
DELIVERED = _build_schema(
    **_EVENT_FIELD_TYPES, timestamp=_STRING, metadata=METADATA, batch_time=_TIMESTAMP
)
STAGED = _build_schema(**_EVENT_FIELD_TYPES, timestamp=_TIMESTAMP, metadata=METADATA)

FACT_EVENTS = _build_schema(
    **_EVENT_FIELD_TYPES, event_time=_TIMESTAMP, date_key=_STRING
)
DIM_USERS = _build_schema(user_id=_STRING, region=_STRING, user_segment=_STRING)
DIM_USER_PLATFORMS = _build_schema(user_id=_STRING, region=_STRING, platform=_STRING)

ACCOUNT_LABELS = _build_schema(user_id=_STRING, automated=IntegerType())

DIMENSIONS = {"dim_users": DIM_USERS, "dim_user_platforms": DIM_USER_PLATFORMS}
STAR = {"fact_events": FACT_EVENTS, **DIMENSIONS}


def derive_staging_schema(raw_schema: StructType) -> StructType:
    """Derive the staging schema from ``raw_schema``, which may extend RAW with top-level or metadata fields."""
    if not _is_schema_superset(raw_schema, RAW):
        raise ValueError(f"the schema must have the fields of {RAW.simpleString()}")
    return StructType(
        [
            STAGED["timestamp"] if field.name == "timestamp" else field
            for field in raw_schema
        ]
    )


def _is_schema_superset(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        return all(
            f.name in actual.names
            and _is_schema_superset(actual[f.name].dataType, f.dataType)
            for f in expected
        )
    return actual == expected
