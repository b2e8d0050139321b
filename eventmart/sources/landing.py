"""Readers and writers for the JSON landing folder.

Two batch formats are supported. Producers upload ``<name>.json`` files that each contain one JSON array of
events. Spark jobs write ``<name>/`` folders of size-limited JSON Lines files, so that large batches can be
written and read in parallel.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart import schemas
from eventmart.functions.times import format_compact_timestamp
from eventmart.operators.batches import extract_event_objects
from eventmart.sources.locations import Location, TempFolder, input_file_table

EVENTS_PER_FILE = 100_000

# By default, a file stream silently skips files modified more than a week before the newest file.
FILES_OF_ANY_AGE = {"maxFileAge": "36500d"}

_BATCH_PREFIX = "events_"
_FINISHED_UPLOADS = "*.json"
_JSON_FILES = {"pathGlobFilter": _FINISHED_UPLOADS, "recursiveFileLookup": "true"}
_BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def scan_raw_json(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.RAW,
    strict: bool = True,
) -> DataFrame:
    """Read a landing folder as one row per event, regardless of batch format or JSON whitespace.

    Malformed files fail the job if ``strict`` and are skipped otherwise. ``schema`` must include ``event_id``.
    """
    return extract_event_objects(read_batch_files(spark, path), schema, strict).select(
        "event.*"
    )


def scan_landed_batches(spark: SparkSession, landing: str) -> DataFrame:
    """Read events like :func:`scan_raw_json`, adding each event's source ``batch_name``."""
    return _parse_batch_events(read_batch_files(spark, landing))


def write_raw_batch(raw_df: DataFrame, path: str, batch_time: datetime) -> str:
    """Write ``raw_df`` as one batch named after ``batch_time`` and return its name. Fails if the batch exists."""
    landing = Location(raw_df.sparkSession, path)
    name = f"{_BATCH_PREFIX}{batch_time:%Y%m%d%H%M%S}"
    if (landing / name).exists() or (landing / f"{name}.json").exists():
        raise FileExistsError(f"batch {name} has already landed in {path}")
    with TempFolder(landing / "_incoming") as temp_dir:
        _json_writer(raw_df.select(*schemas.RAW.names)).json(str(temp_dir / name))
        (temp_dir / name).move_to(landing / name)
    return name


def land_batches(delivered_df: DataFrame, path: str) -> list[str]:
    """Write one batch per ``batch_time`` and return the names of the new batches.

    Each batch is published by an atomic rename, and existing batches with the same events are skipped, so
    retries are idempotent. If an existing batch has different events, the call fails without writing anything.
    """
    landing = Location(delivered_df.sparkSession, path)
    name = F.concat(F.lit(_BATCH_PREFIX), format_compact_timestamp("batch_time"))
    batches_df = delivered_df.select(name.alias("batch"), *schemas.RAW.names)
    if landing.exists():
        batches_df = _filter_new_batches(batches_df, path)
    with TempFolder(landing / "_incoming") as temp_dir:
        output_dir = temp_dir / "batches"
        _json_writer(batches_df.hint("rebalance", "batch")).partitionBy("batch").json(
            str(output_dir)
        )
        batch_names = [
            name.removeprefix("batch=")
            for name in output_dir.child_names()
            if name.startswith("batch=")
        ]
        for name in batch_names:
            (output_dir / f"batch={name}").move_to(landing / name)
    return batch_names


def list_batch_files(spark: SparkSession, landing: str) -> DataFrame:
    """List the relative ``file_name`` of every ``.json`` file in the landing folder without opening any."""
    return _select_file_names(
        input_file_table(_read_binary_files(spark, landing)), landing
    )


def read_batch_files(
    spark: SparkSession, landing: str, pattern: str = _FINISHED_UPLOADS
) -> DataFrame:
    """Return the ``file_name`` and ``body`` of every landed file that matches ``pattern``.

    JSON Lines content is converted to a JSON array, so all well-formed bodies have the same format.
    """
    files = _read_binary_files(spark, landing, pattern)
    scanned_df = _decode_scanned_files(files, landing)
    return scanned_df.unionByName(
        find_zero_byte_files(input_file_table(files), scanned_df, landing)
    )


def read_named_files(file_names_df: DataFrame, landing: str) -> DataFrame:
    """Read only the files listed in ``file_name``, on the executors. Output matches :func:`read_batch_files`."""
    spark = file_names_df.sparkSession
    repartitioned_df = file_names_df.select("file_name").repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    )
    return _decode_file_bodies(
        repartitioned_df.mapInArrow(
            _make_file_reader(str(Location(spark, landing))),
            "file_name string, content binary",
        )
    )


def find_zero_byte_files(
    listed_df: DataFrame, scanned_df: DataFrame, landing: str
) -> DataFrame:
    """Return the zero-byte files, which Spark lists but never scans.

    These have a ``uri`` in ``listed_df`` but no matching ``file_name`` in ``scanned_df``.
    """
    empty_files_df = _select_file_names(listed_df, landing).join(
        scanned_df.select("file_name").distinct(), "file_name", "left_anti"
    )
    return _decode_file_bodies(empty_files_df.withColumn("content", F.lit(b"")))


def stream_batch_files(
    spark: SparkSession, landing: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream newly landed files in the format of :func:`read_batch_files`, excluding zero-byte files."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE)
        .options(**_JSON_FILES, **FILES_OF_ANY_AGE)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _decode_scanned_files(reader.load(landing), landing)


def restore_batch_files(archive: DataFrame, landing: str) -> None:
    """Restore an archive table of ``file_name`` and ``body`` to a landing folder, byte for byte.

    Files are written on the executors. Unsafe characters in names are percent-encoded to prevent
    path traversal and hidden files that Spark would ignore.
    """
    root = Location(archive.sparkSession, landing).make_folder()
    files = archive.select("file_name", "body")
    files.mapInArrow(_make_file_writer(str(root)), "files long").write.format(
        "noop"
    ).mode("append").save()


def _make_file_writer(
    folder_uri: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` file writer. It is self-contained, so executors do not need this package installed."""
    uri = _to_arrow_uri(folder_uri)

    def write_files(batches):
        fs, folder = FileSystem.from_uri(uri)
        for batch in batches:
            for name, body in zip(batch["file_name"].to_pylist(), batch["body"]):
                safe_name = re.sub(
                    r"^[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe="")
                )
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                fs.move(temp_path, f"{folder}/{safe_name or '%00'}")
            yield pa.record_batch({"files": [batch.num_rows]})

    return write_files


def _make_file_reader(
    folder_uri: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` file reader. It is self-contained, so executors do not need this package installed."""
    uri = _to_arrow_uri(folder_uri)

    def read_files(batches):
        fs, folder = FileSystem.from_uri(uri)
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                with fs.open_input_file(f"{folder}/{name}") as file:
                    yield pa.record_batch(
                        {"file_name": [name], "content": [file.read()]}
                    )

    return read_files


def _to_arrow_uri(hadoop_uri: str) -> str:
    return quote(hadoop_uri.replace("s3a://", "s3://"), safe=":/@")


def _json_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.option("maxRecordsPerFile", EVENTS_PER_FILE)


def _batch_name() -> Column:
    return F.regexp_replace("file_name", r"/.*|\.json\z", "")


def _parse_batch_events(files: DataFrame) -> DataFrame:
    return extract_event_objects(files, schemas.RAW, strict=True).select(
        _batch_name().alias("batch_name"), "event.*"
    )


def _filter_new_batches(batches_df: DataFrame, landing: str) -> DataFrame:
    """Return the events of batches that have not landed yet. Fails if an existing batch has different events."""

    def summarize_batches(events_df: DataFrame, alias: str) -> DataFrame:
        checksum = F.sum(
            F.xxhash64(F.to_json(F.struct(*schemas.RAW.names))).cast("decimal(38)")
        )
        return events_df.groupBy("batch").agg(
            F.struct(F.count("*"), checksum).alias(alias)
        )

    files = list_batch_files(batches_df.sparkSession, landing).withColumn(
        "batch", _batch_name()
    )
    incoming_summary_df = summarize_batches(batches_df, "offered").join(
        files, "batch", "left_semi"
    )
    existing_df = _parse_batch_events(
        read_named_files(files.join(incoming_summary_df, "batch", "left_semi"), landing)
    )
    comparison_df = incoming_summary_df.join(
        summarize_batches(
            existing_df.withColumnRenamed("batch_name", "batch"), "landed"
        ),
        "batch",
        "left",
    )
    if mismatch := comparison_df.filter(
        ~F.col("offered").eqNullSafe(F.col("landed"))
    ).first():
        raise FileExistsError(
            f"batch {mismatch.batch} has already landed in {landing}, with other events"
        )
    return batches_df.join(files.select("batch").distinct(), "batch", "left_anti")


def _read_binary_files(
    spark: SparkSession, landing: str, pattern: str = _FINISHED_UPLOADS
) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(**_JSON_FILES)
        .load(landing, pathGlobFilter=pattern)
    )


def _relative_file_name(uri: Column, root: Location) -> Column:
    encoded_path = F.regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(root.bare_path.rstrip("/")) + 2))


def _select_file_names(listed_df: DataFrame, landing: str) -> DataFrame:
    return listed_df.select(
        _relative_file_name(
            F.col("uri"), Location(listed_df.sparkSession, landing)
        ).alias("file_name")
    )


def _decode_scanned_files(files: DataFrame, landing: str) -> DataFrame:
    name = _relative_file_name(
        F.col("_metadata.file_path"), Location(files.sparkSession, landing)
    )
    return _decode_file_bodies(files.withColumn("file_name", name))


def _decode_file_bodies(files: DataFrame) -> DataFrame:
    text = F.col("content").cast("string")
    lines_as_array = F.concat(
        F.lit("["), F.regexp_replace(text, r"\}\s*\n\s*\{", "},{"), F.lit("]")
    )
    is_json_lines = F.col("file_name").contains("/") & ~text.rlike(r"\A\s*\[")
    return files.select(
        "file_name", F.when(is_json_lines, lines_as_array).otherwise(text).alias("body")
    )
