"""Recover complete events from truncated batch files, which a normal ingest rejects entirely."""

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.operators.batches import with_parsed_objects
from eventmart.session import optimize_small_file_reads
from eventmart.sources.changes import rebuild
from eventmart.sources.landing import read_batch_files
from eventmart.sources.locations import require_disjoint_paths
from eventmart.sources.tables import StoredTable


def salvage_damaged_batches(
    spark: SparkSession, landing_path: str, output_path: str
) -> DataFrame:
    """Overwrite the table at ``output_path`` with the raw events before the first parse error in each malformed file.

    Events include their source ``file_name`` and ``position`` and are not validated. Source files are not modified.
    """
    require_disjoint_paths(spark, landing_path, output_path)
    with optimize_small_file_reads(spark):
        files = with_parsed_objects(read_batch_files(spark, landing_path), schemas.RAW)
        # Null out valid bodies: a filter would be pushed down below the parse and parse every file twice.
        malformed = files.select(
            "file_name",
            F.when(files.objects.isNull(), files.body.cast("binary")).alias("body"),
        )
        events = (
            malformed.mapInArrow(
                _make_json_object_extractor(),
                "file_name string, position int, text string",
            )
            .select(
                "file_name", "position", F.from_json("text", schemas.RAW).alias("event")
            )
            .select("file_name", "position", "event.*")
        )
        table = StoredTable(spark, output_path, events.schema)
        rebuild((table, events))
    return table.read()


def _make_json_object_extractor() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a ``mapInArrow`` function that extracts the valid leading objects from each file's JSON array.

    Uses Python's JSON decoder because Spark's parser does not report where a value ends. The returned function
    does not require this package on the executors.
    """

    def iter_leading_objects(body: bytes) -> Iterator[str]:
        try:
            text = body.decode()
        except UnicodeDecodeError as error:
            text = body[: error.start].decode()
        # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
        decoder = json.JSONDecoder(parse_constant=int)
        separator = re.compile(r"(?:\A\[|[ \t\r\n]*,)[ \t\r\n]*(?=\{)")
        end = 0
        while text.startswith("[") and (separator_match := separator.match(text, end)):
            try:
                _, end = decoder.raw_decode(text, separator_match.end())
            except (ValueError, RecursionError):
                return
            yield text[separator_match.end() : end]

    def extract_objects(batches):
        for batch in batches:
            for file in batch.drop_null().to_pylist():
                if texts := list(iter_leading_objects(file["body"])):
                    names = [file["file_name"]] * len(texts)
                    positions = pa.array(range(1, len(texts) + 1), pa.int32())
                    yield pa.record_batch(
                        {"file_name": names, "position": positions, "text": texts}
                    )

    return extract_objects
