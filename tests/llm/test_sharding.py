"""Tests for extendible hash sharding against a sequential bucket-splitting reference."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventmart.llm import sharding
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    physical_plan,
    generate_text,
)
from tests.support import collect_multiset, get_parquet_mtimes, collect_rows, settings

ROWS = [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(400)]


def split_shards_sequentially(rows, max_bytes, prefix=""):
    if sum(size for _, size in rows) <= max_bytes or len(rows) == 1:
        return {prefix: sum(size for _, size in rows)}
    children = ([row for row in rows if row[0][len(prefix)] == bit] for bit in "01")
    return split_shards_sequentially(
        next(children), max_bytes, prefix + "0"
    ) | split_shards_sequentially(next(children), max_bytes, prefix + "1")


def test_splits_only_oversized_buckets_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", 5)
    docs = documents(spark, ROWS)
    hashed_rows = collect_rows(
        docs.select(F.xxhash64("doc_id"), F.octet_length("text"))
    )
    expected = split_shards_sequentially(
        [(f"{doc_hash % 2**64:064b}", size) for doc_hash, size in hashed_rows], 900
    )
    assert (
        dict(
            collect_rows(
                sharding.build_directory(docs, 900).select("prefix", "n_bytes")
            )
        )
        == expected
    )
    assert (
        len(set(map(len, expected))) > 2
        and sum(2 ** -len(prefix) for prefix in expected) == 1
    )


def test_corpus_growth_moves_documents_only_to_descendant_buckets(spark, monkeypatch):
    def assign_buckets(rows):
        docs = documents(spark, rows)
        assigned_df = sharding.assign_shards(docs, sharding.build_directory(docs, 4000))
        assert "Python" not in physical_plan(
            assigned_df
        ) and "Arrow" not in physical_plan(assigned_df)
        return dict(collect_rows(assigned_df.select("doc_id", F.bin("bucket"))))

    before = assign_buckets(ROWS[:260])
    monkeypatch.setattr(sharding, "BROADCAST_BUCKETS", 0)
    after = assign_buckets(ROWS)
    assert len(after) == len(ROWS) and all(
        after[doc_id].startswith(bucket) for doc_id, bucket in before.items()
    )


def test_shuffles_text_once_when_directory_is_too_large_to_broadcast(
    spark, monkeypatch
):
    docs = documents(spark, ROWS)
    directory = sharding.build_directory(docs, 900)
    prefixes = collect_rows(directory.select("prefix", "bucket"))
    hashed_rows = collect_rows(docs.select("doc_id", F.xxhash64("doc_id")))
    hash_bits = [
        (doc_id, f"{doc_hash % 2**64:064b}") for doc_id, doc_hash in hashed_rows
    ]
    expected = [
        (doc_id, bucket)
        for doc_id, bits in hash_bits
        for prefix, bucket in prefixes
        if bits.startswith(prefix)
    ]
    monkeypatch.setattr(sharding, "BROADCAST_BUCKETS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assigned_df = sharding.assign_shards(docs, directory)
        _, join_node, join_subplan = physical_plan(assigned_df).partition(
            "SortMergeJoin"
        )
        assert join_node and "Generate" not in join_subplan
        assert collect_multiset(assigned_df.select("doc_id", "bucket")) == Counter(
            expected
        ) and len(expected) == len(ROWS)


def test_shards_respect_size_limit_with_edge_case_rows(spark, tmp_path):
    edge_cases = [
        (None, None),
        (None, "no id"),
        (500, None),
        (501, ""),
        (502, "x" * 50_000),
        (3, "a second text"),
    ]
    rows = ROWS + edge_cases + [(7, "the same row again and again, " * 10)] * 200
    shards, _ = sharding.write_shards(
        documents(spark, rows), str(tmp_path), max_bytes=5000
    )
    assert collect_multiset(shards.select("doc_id", "text")) == Counter(rows)
    sizes_by_shard = defaultdict(list)
    for shard_id, text in collect_rows(shards.select("shard_id", "text")):
        sizes_by_shard[shard_id].append(len((text or "").encode()))
    assert [
        doc_sizes for doc_sizes in sizes_by_shard.values() if sum(doc_sizes) > 5000
    ] == [[50_000]]
    assert len(get_parquet_mtimes(tmp_path / "shards")) == len(sizes_by_shard)
    sample_row = shards.first()
    assert all(
        sample_row[name] == name
        for name in CONFLICTING_COLUMNS
        if name not in ("bucket", "shard_id")
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert [
        df.count() for df in sharding.write_shards(documents(spark, []), str(tmp_path))
    ] == [0, 0]
    with pytest.raises(ValueError):
        sharding.build_directory(documents(spark, []), 0)
