"""Tests for the digest index: deduplication results, file layout, query plans and crash recovery."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from eventmart.llm import exact_dedup, queries, sql
from eventmart.llm.documents import select_document_versions
from eventmart.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    split_by_id_descending,
    text_digests,
)
from tests.llm.corpus import documents, physical_plan, query_in_duckdb
from tests.support import (
    collect_multiset,
    get_parquet_mtimes,
    collect_rows,
    settings,
    get_dataset_path,
)

EDGE_CASE_ROWS = [
    *[(1, "Same"), (9, "sAME"), (9, "sAME"), (None, "same")],
    *[(2, "École"), (3, "école"), (4, "ÉCOLE"), (5, None), (6, ""), (7, " ")],
    *[(None, "no id"), (-(2**63), "Long " * 100_000), (2**63 - 1, "long " * 100_000)],
]


def test_query_matches_reference_sql(spark):
    dataset = get_dataset_path("sf0.01")
    expected = query_in_duckdb(
        sql.EXACT_COPIES, documents=pq.read_table(f"{dataset}/documents.parquet")
    )
    assert collect_multiset(queries.exact_copies(spark, dataset)) == Counter(
        expected
    ) and not all(row[3] for row in expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_batches_in_descending_id_order_match_reference_sql(spark, tmp_path, rows):
    docs_df = documents(spark, rows)
    result_df = find_exact_duplicates(
        split_by_id_descending(docs_df, 2), DigestIndex(spark, f"{tmp_path}/it's here")
    )
    assert collect_multiset(result_df.drop("version")) == Counter(
        query_in_duckdb(sql.EXACT_COPIES, documents=docs_df.toArrow())
    )


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df.select("doc_id")) == {
        (doc_id,): 1 for doc_id in (9, 3, 4, 6, 7, None, 2**63 - 1)
    }


def test_select_document_versions_shuffles_text_once(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            physical_plan(
                select_document_versions(docs_df, text_digests(docs_df))
            ).count("Exchange")
            == 2
        )


def test_incremental_load_is_append_only_and_recovers_from_crash(
    spark, tmp_path, crashing
):
    DigestIndex(spark, str(tmp_path), buckets=3).add(
        text_digests(documents(spark, [(n, f"t{n}") for n in range(40)]))
    )
    initial_mtimes = get_parquet_mtimes(tmp_path)
    index = DigestIndex(spark, str(tmp_path))
    batch_df = documents(spark, [(50, "T1"), (51, "new"), (52, "new")])
    with crashing(exact_dedup, "materialize", call=3):
        find_exact_duplicates([batch_df], index)
    assert dict(
        collect_rows(
            find_exact_duplicates([batch_df], index).select("doc_id", "keep_id")
        )
    ) == {50: 1, 51: 52, 52: 52}

    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    digests_by_file = {
        name: pq.read_table(tmp_path / name)["digest"].to_pylist()
        for name in get_parquet_mtimes(tmp_path)
    }
    assert sum(map(len, digests_by_file.values())) == 41 and all(
        digests == sorted(digests) for digests in digests_by_file.values()
    )
    assert {re.search(r"_(\d{5})\.", name)[1] for name in digests_by_file} == {
        "00000",
        "00001",
        "00002",
    }
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, str(tmp_path), buckets=4)


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    digests_df = text_digests(documents(spark, EDGE_CASE_ROWS))
    with index.attached() as table:
        plan = physical_plan(index.unseen(digests_df.repartition(3, "digest"), table))
    assert (
        re.search(r"SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    assert not spark.catalog.tableExists(table)
