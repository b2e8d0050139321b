"""Read and write web pages as deduplicated WARC archives, where duplicate payloads become revisit records."""

import string
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.warc_source import read_warc, write_warc
from eventmart.operators.joins import find_hot_keys, salted_join
from eventmart.sources.scratch import intermediate_tables

PAGE_HEADER = "Page-ID"

# The WARC profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, deduplicating the payloads.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the largest id becomes the response and the others become revisits. Null ids
    sort lowest, and the record id breaks ties. Duplicate rows produce duplicate records. A null url or id omits its
    header. Empty input produces a directory with no archives. Records are dated ``captured_at`` (default: now).
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    rows = rows.withColumn(
        "record_id", _record_id(F.lit(date).alias("date"), "page_id", "url", "sha1")
    )
    with intermediate_tables(pages.sparkSession) as store:
        # A second hash distinguishes payloads with crafted SHA-1 collisions.
        rows = rows.withColumn("checksum", F.xxhash64("payload"))
        dedup_keys = ["sha1", "checksum"]
        groups = rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy(
            *dedup_keys
        )
        groups = groups.agg(
            F.max(F.struct("page_id", "record_id", "url")).alias("first"),
            F.count("*").alias("copies"),
        )
        duplicates = store(groups.filter(F.col("copies") > 1))
        joined = salted_join(
            rows,
            duplicates,
            dedup_keys,
            "left",
            find_hot_keys(duplicates, dedup_keys, weight="copies"),
        )
        write_warc(_to_warc_records(joined, date), path)


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per response or revisit: ``page_id``, ``url``, the full ``payload``, ``record_type``, ``refers_to``.

    A revisit gets the payload of the response it references, and that response's page id in ``refers_to``. Both are
    null if the response is not under ``path``.
    """
    return _resolve_revisits(spark, path, F.col("payload"))


def list_pages(spark: SparkSession, path: str) -> DataFrame:
    """List pages like :func:`restore_pages`, with ``payload_bytes`` and ``payload_digest`` instead of the payload.

    Both are computed from the stored payloads rather than read from headers, and no payload is shuffled.
    """
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    pages = _resolve_revisits(
        spark, path, payload_bytes, F.sha1("payload").alias("payload_digest")
    )
    return pages.withColumn("payload_digest", _base32(F.col("payload_digest")))


def _to_warc_records(pages: DataFrame, date: str) -> DataFrame:
    is_revisit = F.coalesce(
        F.col("first.record_id") != F.col("record_id"), F.lit(False)
    )
    headers = {
        PAGE_HEADER: F.col("page_id").cast("string"),
        "WARC-Identified-Payload-Type": F.lit("text/html; charset=utf-8"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
    }
    return pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), _base32(F.col("sha1"))).alias("payload_digest"),
        F.when(is_revisit, F.col("first.record_id")).alias("refers_to"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.lit(200).alias("http_status"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _resolve_revisits(
    spark: SparkSession, path: str, *payload_columns: Column
) -> DataFrame:
    """Return all responses and revisits, filling in each revisit's ``payload_columns`` from its response.

    Each scan skips records of the other type, and the revisit scan reads headers only.
    """
    page_id = F.col("headers")[PAGE_HEADER.lower()].try_cast("long").alias("page_id")
    page_columns = [page_id, F.col("target_uri").alias("url"), "record_type"]
    responses = read_warc(spark, path).filter(F.col("record_type") == "response")
    responses = responses.select(
        *page_columns, "record_id", F.struct(*payload_columns).alias("content")
    )
    revisits = read_warc(spark, path, payloads=False).filter(
        F.col("record_type") == "revisit"
    )
    revisits = revisits.select(*page_columns, F.col("refers_to").alias("record_id"))
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), "content"
    ).distinct()
    resolved = salted_join(revisits, originals, ["record_id"], "left")
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select("page_id", "content.*", "record_type", "refers_to", "url")


def _record_id(*columns: Column | str) -> Column:
    """Build a deterministic, name-based UUID, so that a retried task produces the same record ids."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 Base32 (A-Z, 2-7). Every ten hex digits map to eight characters."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    digits = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(F.concat(*groups), digits, string.ascii_uppercase + "234567")
