"""Batch file parsing. A file is valid only if its body is exactly one JSON array of objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from eventmart import schemas
from eventmart.operators.staging import ADDED_FIELDS, STAGED, validate_events

# File-level outcomes, in addition to the event-level ones.
MALFORMED_FILE = "malformed_file"
EMPTY_FILE = "empty_file"

STRING_MAP_TYPE = MapType(StringType(), StringType())

_CORRUPT_RECORD_COLUMN = "trouble"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def is_batch_file() -> Column:
    """Return whether ``file_name`` identifies a completed upload."""
    return F.col("file_name").endswith(".json")


def with_parsed_objects(
    files: DataFrame, element_type: StructType | MapType
) -> DataFrame:
    """Add ``objects``: the JSON array parsed from ``body``, or null if the file is malformed.

    ``element_type`` is a struct with an ``event_id``, or a map. Spark's parser ignores content after the first
    value and accepts a single object as an array. To detect both cases, the body is parsed in a list between two
    sentinels containing its hash. Both sentinels stay in position only if the body is exactly one array.
    """
    body_hash = F.xxhash64("body").cast("string")
    sentinel = F.concat(F.lit('[{"event_id":"'), body_hash, F.lit('"}]'))
    wrapped_json = F.concat(
        F.lit('{"items":['), F.concat_ws(",", sentinel, "body", sentinel), F.lit("]}")
    )
    schema = (
        StructType()
        .add("items", ArrayType(ArrayType(element_type)))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    items = F.col("_parsed.items")
    leading, objects, trailing = (F.get(items, index) for index in range(3))
    sentinels_match = (F.get(leading, 0)["event_id"] == body_hash) & (
        F.get(trailing, 0)["event_id"] == body_hash
    )
    is_single_array = (F.size(items) == 3) & sentinels_match & F.is_valid_utf8("body")
    # The parser tolerates type mismatches, but also some syntax errors. To distinguish the two, only files
    # flagged as corrupt are parsed again, without field types.
    untyped = F.from_json(
        F.concat(F.lit("["), wrapped_json, F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    is_valid_json = (
        F.col("_parsed")[_CORRUPT_RECORD_COLUMN].isNull() | untyped.isNotNull()
    )
    is_well_formed = (
        is_single_array
        & F.forall(objects, lambda item: item.isNotNull())
        & is_valid_json
    )
    return (
        files.withColumn(
            "_parsed", F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("objects", F.when(is_well_formed, objects))
        .drop("_parsed")
    )


def extract_event_objects(
    files: DataFrame, element_type: StructType | MapType, strict: bool = False
) -> DataFrame:
    """Return ``file_name`` and ``event`` per object in the batch files. Skip malformed files, or fail if ``strict``."""
    parse_error = F.raise_error(
        F.concat(F.lit("not one JSON array of objects: "), "file_name")
    )
    objects = F.coalesce("objects", parse_error) if strict else F.col("objects")
    # Use explode_outer: explode would push an inferred filter below the parse, so every file would be parsed again.
    parsed = with_parsed_objects(files.filter(is_batch_file()), element_type)
    return parsed.select("file_name", F.explode_outer(objects).alias("event")).filter(
        "event IS NOT NULL"
    )


def decode_batches(files: DataFrame, schema: StructType = schemas.RAW) -> DataFrame:
    """Parse and validate the events in every file, in a single pass without a shuffle.

    Returns the columns of ``validate_events`` plus ``file_name``. A file without events produces one row with
    the reason in ``outcome``; the row for a malformed file also retains its ``body``.
    """
    objects = F.col("objects")
    file_outcome = F.when(objects.isNull(), MALFORMED_FILE).when(
        F.size(objects) == 0, EMPTY_FILE
    )
    fields = {name: F.col("event")[name].alias(name) for name in schema.names}
    base_fields = [fields.pop(name) for name in schemas.RAW.names]
    added_fields = [F.struct(*fields.values()).alias(ADDED_FIELDS)] if fields else []
    events = (
        with_parsed_objects(files, schema)
        .withColumns(
            {
                "file_outcome": file_outcome,
                "body": F.when(objects.isNull(), F.col("body")),
            }
        )
        .select(
            "file_name", "file_outcome", "body", F.explode_outer(objects).alias("event")
        )
        .select("file_name", "file_outcome", "body", *base_fields, *added_fields)
    )
    return (
        validate_events(events)
        .withColumn("outcome", F.coalesce("file_outcome", "outcome"))
        .drop("file_outcome")
    )


def select_quarantined_rows(decoded: DataFrame) -> DataFrame:
    """Return the files and events rejected by :func:`decode_batches`, unchanged, with their ``reason``."""
    rejected = decoded.filter(~F.col("outcome").isin(STAGED, EMPTY_FILE))
    return rejected.select(
        "file_name", F.col("outcome").alias("reason"), *schemas.RAW.names, "body"
    )
