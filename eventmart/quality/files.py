"""Data quality audits for landing files, represented as rows of ``file_name`` and ``body``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart import schemas
from eventmart.operators.batches import (
    STRING_MAP_TYPE,
    extract_event_objects,
    is_batch_file,
    with_parsed_objects,
)
from eventmart.operators.joins import salted_join
from eventmart.sources.scratch import materialize

DECLARED_PATHS = (
    *schemas.RAW.names,
    *(f"metadata.{name}" for name in schemas.METADATA.names),
)

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"

# Maps the first character of a value's text to its JSON type; anything else is a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def audit_raw_files(files: DataFrame) -> DataFrame:
    """Return each file's status, size and event counts, and the earliest file it duplicates, if any.

    The status is ``ignored`` for an incomplete upload, otherwise ``malformed``, ``empty`` or ``ok``. File bodies are
    read once and compared by SHA-256 digest to avoid shuffling them.
    """
    objects = F.col("objects")
    status = F.col("status")
    null_id_events = F.filter(objects, lambda event: event["event_id"].isNull())
    file_stats = with_parsed_objects(
        files, StructType([schemas.RAW["event_id"]])
    ).select(
        "file_name",
        F.when(~is_batch_file(), "ignored")
        .when(objects.isNull(), "malformed")
        .when(F.size(objects) == 0, "empty")
        .otherwise("ok")
        .alias("status"),
        F.octet_length("body").cast("long").alias("bytes"),
        F.when(is_batch_file(), F.array_size(objects)).cast("long").alias("events"),
        F.when(is_batch_file(), F.array_size(null_id_events))
        .cast("long")
        .alias("null_ids"),
        F.sha2("body", 256).alias("digest"),
    )
    file_stats = materialize(file_stats, "files")
    originals = (
        file_stats.filter(status == "ok")
        .groupBy("digest")
        .agg(F.min("file_name").alias("original"))
    )
    copy_of = F.when(
        (status == "ok") & (F.col("original") != F.col("file_name")), F.col("original")
    )
    audited = salted_join(file_stats, originals, ["digest"], "left")
    return audited.select(
        "file_name", "status", "bytes", "events", "null_ids", copy_of.alias("copy_of")
    )


def schema_drift_report(files: DataFrame) -> DataFrame:
    """Report every top-level and ``metadata`` key that producers send, by JSON type.

    Each row has the event and file counts, the first matching file, and whether the key is declared in the schema.
    """
    # "1" and 1 are identical when parsed as strings, so prefix every JSON string, including keys, with a marker.
    marked_files = files.withColumn(
        "body", F.regexp_replace("body", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    )
    metadata = F.col("event")[f"{_STRING_MARKER}metadata"]
    metadata_fields = F.from_json(
        F.when(metadata.startswith("{"), metadata).otherwise("{}"), STRING_MAP_TYPE
    )
    field_types = F.array_union(
        _infer_field_types(F.col("event"), ""),
        _infer_field_types(metadata_fields, "metadata."),
    )
    return (
        extract_event_objects(marked_files, STRING_MAP_TYPE)
        .select("file_name", F.inline(field_types))
        .groupBy("path", "json_type", "file_name")
        .count()
        .groupBy("path", "json_type")
        .agg(
            F.sum("count").alias("events"),
            F.count("*").alias("files"),
            F.min("file_name").alias("first_file"),
        )
        .withColumn("declared", F.col("path").isin(*DECLARED_PATHS))
    )


def _infer_field_types(fields: Column, path_prefix: str) -> Column:
    def infer_entry_type(entry: Column) -> Column:
        json_type = F.when(entry["value"].isNull(), "null")
        for first_char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
            json_type = json_type.when(entry["value"].startswith(first_char), type_name)
        path = F.concat(
            F.lit(path_prefix), F.substr(entry["key"], F.lit(len(_STRING_MARKER) + 1))
        )
        return F.struct(
            path.alias("path"), json_type.otherwise("number").alias("json_type")
        )

    return F.transform(F.map_entries(fields), infer_entry_type)
