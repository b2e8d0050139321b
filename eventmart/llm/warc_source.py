"""Spark data source for reading and writing WARC files.

The reader packs whole files into partitions of roughly equal size. Predicates on the record type and other header
columns are pushed down: they are evaluated against the headers, and non-matching records are not decoded further.
I/O goes through Arrow filesystems, so a path may be local or on HDFS, S3, GCS or Azure.
"""

import io
import operator
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import responses as reason_phrases
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from eventmart.llm.tasks import BATCH_BYTES, Batches, ship_package, slice_by_weight
from eventmart.llm.warc_records import (
    CorruptArchiveError,
    Record,
    encode_record,
    parse_http_payload,
    scan_records,
)
from eventmart.sources.locations import Location

TARGET_FILE_BYTES = 128 << 20

# Headers exposed as top-level columns, keyed by column name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}

RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)

_COMPARISONS: dict[type, Callable[[object, object], bool]] = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_SUPPORTED_FILTERS = (
    *_COMPARISONS,
    source.In,
    source.EqualNullSafe,
    source.IsNull,
    source.IsNotNull,
)


def read_warc(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    partition_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Read a file, or all ``*.warc`` and ``*.warc.gz`` files under a folder, as rows of ``RECORD_SCHEMA``.

    ``headers`` holds the headers with no dedicated column, keyed by lowercase name. Missing headers are null.
    ``payload`` is the body for HTTP messages and the whole block otherwise. If ``payloads`` is false, blocks are
    skipped and ``payload`` is null. A folder with no archives yields no rows; a missing path or a corrupt file
    fails the job.

    Enables filter pushdown for Python data sources on the session. Spark keeps one set of pushed predicates per
    loaded source, so call this separately for each branch of a plan that filters the archives differently.
    """
    _register(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    options = {
        "payloads": payloads,
        "partitionBytes": partition_bytes,
        "tasks": spark.sparkContext.defaultParallelism,
    }
    records = (
        spark.read.format("warc").options(**options).load(str(Location(spark, path)))
    )
    # Always push at least one predicate, so that no plan inherits stale filters from an earlier action.
    return records.where(F.col("content_length") >= 0)


def write_warc(
    records: DataFrame, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Append ``records`` to a folder as gzipped WARC files, rolling over to a new file at about ``file_bytes``.

    Input columns follow ``RECORD_SCHEMA``; ``record_type``, ``record_id`` and ``date`` are required. A payload with
    an ``http_status`` is wrapped in an HTTP response. Files are renamed to their final names only after every task
    has succeeded, so task retries do not produce duplicates.
    """
    _register(records.sparkSession)
    folder = Location(records.sparkSession, path).make_folder()
    output_df = records.select(
        *(name for name in RECORD_SCHEMA.names if name in records.columns)
    )
    output_df.write.format("warc").option("fileBytes", file_bytes).mode("append").save(
        str(folder)
    )


class WarcSource(source.DataSource):
    """Python data source for the ``warc`` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> source.DataSourceReader:
        return WarcReader(
            self.options["path"],
            self.options.get("payloads", "true").lower() == "true",
            int(self.options.get("partitionBytes", TARGET_FILE_BYTES)),
            int(self.options.get("tasks", 1)),
        )

    def writer(
        self, schema: StructType, overwrite: bool
    ) -> source.DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives can only be added to")
        return _WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", TARGET_FILE_BYTES))
        )


@dataclass
class WarcReader(source.DataSourceReader):
    """Reads records matching the pushed filters, using at least ``tasks`` partitions if there are enough files."""

    path: str
    payloads: bool = True
    partition_bytes: int = TARGET_FILE_BYTES
    tasks: int = 1
    pushed: tuple[source.Filter, ...] = ()

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self.pushed = tuple(filter(_is_header_filter, filters))
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[source.InputPartition]:
        archives = _list_archives(self.path)
        sizes = np.array([archive.size for archive in archives], np.int64)
        target_bytes = max(1, min(self.partition_bytes, int(sizes.sum()) // self.tasks))
        file_groups = [
            [archive.path for archive in archives[part]]
            for part in slice_by_weight(sizes, target_bytes)
        ]
        return [source.InputPartition(group) for group in file_groups or [[]]]

    def read(self, partition: source.InputPartition) -> Batches:
        rows, estimated_bytes = [], 0
        for row in chain.from_iterable(map(self._read_file, partition.value)):
            rows.append(row)
            estimated_bytes += 1024 + len(row.get("payload", b""))
            if estimated_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, estimated_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    def _read_file(self, file_path: str) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self.path)
        with io.BufferedReader(filesystem.open_input_file(file_path), 1 << 18) as file:
            try:
                for record in scan_records(file):
                    row = _extract_header_fields(record)
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self.pushed
                    ):
                        yield {
                            **row,
                            **(_read_payload_fields(record) if self.payloads else {}),
                            "file": file_path,
                        }
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{file_path}: {error}") from error


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


@dataclass
class _WarcWriter(source.DataSourceArrowWriter):
    path: str
    file_bytes: int

    def write(self, batches: Batches) -> _WarcCommitMessage:
        filesystem, folder = _resolve_filesystem(self.path)
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        members = (_encode_row(row) for chunk in chunks for row in chunk.to_pylist())
        temp_paths = []
        for first_member in members:
            temp_paths.append(f"{folder}/part-{uuid.uuid4().hex}.warc.gz.open")
            with filesystem.open_output_stream(
                temp_paths[-1], compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(temp_paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, _ = _resolve_filesystem(self.path)
        self._for_each_draft(
            messages,
            lambda temp_path: filesystem.move(
                temp_path, temp_path.removesuffix(".open")
            ),
        )

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, _ = _resolve_filesystem(self.path)
        self._for_each_draft(messages, filesystem.delete_file)

    @staticmethod
    def _for_each_draft(
        messages: list[_WarcCommitMessage | None], action: Callable[[str], None]
    ) -> None:
        with ThreadPoolExecutor(32) as pool:
            list(
                pool.map(
                    action,
                    (
                        temp_path
                        for message in messages
                        if message
                        for temp_path in message.names
                    ),
                )
            )


def _register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(WarcSource)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and the path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    archives = (
        file
        for file in entries
        if file.is_file and file.path.endswith((".warc", ".warc.gz"))
    )
    return sorted(archives, key=lambda file: file.path)


def _extract_header_fields(record: Record) -> dict:
    headers = dict(record.headers)
    row = {
        column: headers.pop(header.lower(), None)
        for column, header in HEADER_COLUMNS.items()
    }
    return {
        **row,
        "content_length": int(headers.pop("content-length")),
        "headers": headers,
        "offset": record.offset,
    }


def _read_payload_fields(record: Record) -> dict:
    block = record.read_block()
    is_http = (
        record.headers.get("content-type", "").lower().startswith("application/http")
    )
    status, payload = parse_http_payload(block) if is_http else (None, block)
    return {"http_status": status, "payload": payload}


def _encode_row(row: dict) -> bytes:
    headers = {
        header: row[column]
        for column, header in HEADER_COLUMNS.items()
        if row.get(column) is not None
    }
    if not {"WARC-Type", "WARC-Record-ID", "WARC-Date"} <= headers.keys():
        raise ValueError("a record needs a record_type, a record_id and a date")
    headers.update(
        (name, value) for name, value in row.get("headers") or () if value is not None
    )
    block = row.get("payload") or b""
    if (status := row.get("http_status")) is not None:
        headers["Content-Type"] = "application/http; msgtype=response"
        block = (
            f"HTTP/1.1 {status} {reason_phrases.get(status, '')}\r\n\r\n".encode()
            + block
        )
    return encode_record(headers, block)


def _is_header_filter(predicate: source.Filter) -> bool:
    if isinstance(predicate, source.Not):
        return _is_header_filter(predicate.child)
    return isinstance(predicate, _SUPPORTED_FILTERS) and predicate.attribute[0] in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_filter(predicate: source.Filter, row: dict) -> bool | None:
    """Evaluate a predicate against a row using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, source.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (source.IsNull, source.IsNotNull)):
        return (value is None) == isinstance(predicate, source.IsNull)
    if isinstance(predicate, source.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, source.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)
