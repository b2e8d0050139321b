"""Tests for reading and writing WARC files. The pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.sql import datasource as source
from pyspark.sql import functions as F

from eventmart.llm import queries
from eventmart.llm.page_archives import archive_pages, restore_pages
from eventmart.llm.warc_records import CorruptArchiveError, encode_record, scan_records
from eventmart.llm.warc_source import WarcReader, read_warc, write_warc
from eventmart.operators.joins import ROWS_PER_SLICE_SETTING
from tests.llm.corpus import physical_plan, read_test_table, with_conflicting_columns
from tests.support import collect_multiset, create_df, collect_rows, settings

PAGES_SCHEMA = "page_id long, url string, html string"
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
BLOCKS = [
    b"",
    FAKE_RECORD_HEADER.encode(),
    random.Random(0).randbytes(300_000),
    b"last",
]
MEMBERS = [
    encode_record({"WARC-Type": "resource", "N": str(n)}, block)
    for n, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "sized members": b"".join(MEMBERS),
    "plain members": b"".join(
        gzip.compress(gzip.decompress(member)) for member in MEMBERS
    ),
    "one member": gzip.compress(gzip.decompress(b"".join(MEMBERS))),
    "uncompressed": gzip.decompress(b"".join(MEMBERS)),
}


def read_all(reader):
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", ["0123", "13", "2", ""])
def test_reads_selected_blocks_from_any_layout(layout, wanted):
    records = scan_records(io.BytesIO(LAYOUTS[layout]))
    actual = [
        record.read_block() if record.headers["n"] in wanted else None
        for record in records
    ]
    assert actual == [
        block if str(n) in wanted else None for n, block in enumerate(BLOCKS)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("length", [30, 100_000])
def test_truncated_file_raises_even_when_blocks_are_skipped(layout, length):
    with pytest.raises(CorruptArchiveError):
        list(scan_records(io.BytesIO(LAYOUTS[layout][:length])))


def test_parses_folded_and_repeated_headers():
    raw_record = b"WARC/1.0\r\nwarc-type:metadata\r\nA: one\r\n\ttwo\r\nB: x\r\nb: y\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    assert [record.headers for record in scan_records(io.BytesIO(raw_record))] == [
        {"warc-type": "metadata", "a": "one two", "b": "x, y", "content-length": "0"}
    ]


@pytest.mark.parametrize(
    ("predicate", "expected"),
    [
        (source.StringStartsWith(("target_uri",), "https"), ["https://b"]),
        (source.Not(source.EqualTo(("target_uri",), "http://a")), ["https://b"]),
        (
            source.Not(source.EqualNullSafe(("target_uri",), "http://a")),
            ["https://b", None],
        ),
        (source.In(("target_uri",), ("http://a", None)), ["http://a"]),
        (source.Not(source.In(("target_uri",), ("http://a", None))), []),
        (source.IsNull(("target_uri",)), [None]),
        (source.GreaterThan(("content_length",), 0), []),
    ],
)
def test_pushed_predicates_follow_sql_semantics(tmp_path, predicate, expected):
    record_headers = [
        {"WARC-Target-URI": "http://a"},
        {"WARC-Target-URI": "https://b"},
        {},
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(encode_record(headers, b"") for headers in record_headers)
    )
    reader = WarcReader(str(tmp_path))
    payload_filter = source.EqualTo(("http_status",), 200)
    assert reader.pushFilters([predicate, payload_filter]) == [payload_filter]
    assert [row["target_uri"] for row in read_all(reader)] == expected


def test_predicate_pushdown_skips_decoding_corrupt_payload(spark, tmp_path):
    corrupt_record = bytearray(encode_record({"WARC-Type": "resource"}, BLOCKS[2]))
    corrupt_record[1000:-8] = bytes(len(corrupt_record) - 1008)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "metadata"}, b"fine")
    )
    filtered_df = read_warc(spark, str(tmp_path)).filter("record_type = 'metadata'")
    assert collect_rows(filtered_df.select("payload", "offset")) == [
        (b"fine", len(corrupt_record))
    ]
    assert "Filter " not in physical_plan(filtered_df)
    with pytest.raises(CorruptArchiveError, match="a.warc.gz"):
        read_all(WarcReader(str(tmp_path)))
    headers_df = read_warc(spark, str(tmp_path), payloads=False)
    assert [
        headers_df.filter("record_type = 'metadata'").count(),
        headers_df.count(),
    ] == [1, 2]


def test_output_files_are_size_limited_and_grouped_into_partitions(spark, tmp_path):
    fields = {
        "record_type": F.lit("resource"),
        "record_id": F.uuid(),
        "date": F.lit("2026-01-05T00:00:00Z"),
    }
    write_warc(
        spark.range(0, 200, numPartitions=2).withColumns(fields),
        f"{tmp_path}/a b",
        file_bytes=2000,
    )
    files = list((tmp_path / "a b").iterdir())
    assert len(files) > 10 and all(
        file.name.endswith(".warc.gz") and file.stat().st_size < 2300 for file in files
    )
    reader = WarcReader(str(tmp_path), partition_bytes=8000)
    assert (
        3 < len(reader.partitions()) < len(files)
        and len({row["record_id"] for row in read_all(reader)}) == 200
    )


def test_query_resolves_every_page_to_its_response_record(spark, tmp_path):
    rows = [tuple(row.values()) for row in read_test_table("pages")]
    rows += [(1000 + n, f"http://copy/{n}", rows[0][2]) for n in range(120)]
    rows += [
        (2000, None, None),
        (2001, "http://a\r\nb: c", ""),
        (2002, "é", FAKE_RECORD_HEADER),
    ]
    rows += [(2003, "", "é" * 10**6), (None, "no id", ""), rows[1], rows[300]]
    with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            row[0] or 0 for row in rows if (row[2] or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[
            page_id,
            len(payload),
            digest,
            *(
                ("response", None)
                if page_id == canonical_id
                else ("revisit", canonical_id)
            ),
        ] += 1
    with settings(spark, {ROWS_PER_SLICE_SETTING: 20}):
        assert (
            collect_multiset(queries.archived_pages(spark, str(tmp_path)).drop("url"))
            == expected
        )


def test_pages_round_trip_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [
        (1, "http://a", "<p>long enough</p>"),
        (2, None, "<p>long enough</p>"),
        (3, "c", "é"),
        (4, "d", "é"),
    ]
    archive_pages(
        create_df(spark, rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    restored_df = restore_pages(spark, str(tmp_path)).selectExpr(
        "page_id", "url", "string(payload)", "refers_to"
    )
    assert sorted(collect_rows(restored_df)) == [
        (*row, 2 if row[0] == 1 else None) for row in rows
    ]
    assert (
        b"".join(
            gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
        ).count(b"long enough")
        == 1
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        WarcReader(f"{tmp_path}/missing").partitions()
