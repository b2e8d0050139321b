"""Tests comparing nearest-neighbour search over learned partitions with brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.llm import queries
from eventmart.llm.neighbours import PartitionIndex, nearest_neighbours
from eventmart.llm.routing import IMBALANCE, partition_graph, build_knn_graph
from tests.llm.corpus import read_test_table, with_conflicting_columns
from tests.support import create_df, collect_rows, get_dataset_path


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<float>")
    )


def generate_clustered_vectors(count, num_clusters):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((num_clusters, 16))[
        np.arange(count) % num_clusters
    ] + rng.normal(0, 0.3, (count, 16))
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def brute_force_neighbours(vectors, query_id, k):
    scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
    return [
        (n, scores[n])
        for n in np.argsort(-scores, kind="stable").tolist()
        if n != query_id
    ][:k]


def collect_neighbours(df):
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(
        collect_rows(df.select("query_id", "rank", "vec_id", "score"))
    ):
        neighbours[query_id].append((vec_id, score))
        assert rank == len(neighbours[query_id])
    return neighbours


def compute_recall(neighbours, vectors, k):
    return np.mean(
        [
            len(set(top_k) & set(brute_force_neighbours(vectors, query_id, k))) / k
            for query_id, top_k in neighbours.items()
        ]
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(generate_clustered_vectors(1200, 24), 10)
    partition_ids = partition_graph(graph, 6, np.random.default_rng(0))
    assert (
        np.bincount(partition_ids).max() <= math.ceil(IMBALANCE * 200)
        and (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1
    )


def test_query_meets_recall_target_with_exact_scores(spark):
    rows = sorted(read_test_table("embeddings", "sf0.1"), key=lambda row: row["vec_id"])
    neighbours = collect_neighbours(
        queries.nearest_vectors(spark, get_dataset_path("sf0.1"))
    )
    assert list(neighbours) == list(range(0, len(rows), 20))
    assert all(
        top_k == sorted(top_k, key=lambda pair: (-pair[1], pair[0]))
        and len(top_k) == 20
        for top_k in neighbours.values()
    )
    assert (
        compute_recall(neighbours, np.array([row["embedding"] for row in rows]), 20)
        >= 0.9
    )


def test_clustered_vectors_need_few_probes_including_unsampled_queries(spark):
    vectors = generate_clustered_vectors(3000, 50)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        PartitionIndex.build(embeddings_df, partitions=16, sample_rows=1500),
        embeddings_df,
        k=10,
    )
    assert (
        result_df.first().probes <= 3
        and compute_recall(collect_neighbours(result_df), vectors, 10) >= 0.9
    )


def test_probing_all_partitions_matches_brute_force_with_small_blocks_and_duplicates(
    spark,
):
    vectors = (
        generate_clustered_vectors(600, 5)
        * np.linspace(0.5, 2, 600, dtype=np.float32)[:, None]
    )
    vectors[::3] = vectors[-1]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = PartitionIndex.build(embeddings_df, partitions=4)
    result_df = index.search(
        embeddings_df.filter(F.col("vec_id") < 60), k=5, probes=4, block_rows=40
    )
    assert collect_neighbours(result_df) == {
        query_id: brute_force_neighbours(vectors, query_id, 5) for query_id in range(60)
    }


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 0.0]),
        (2, [9.0, 9.0]),
        (3, [3.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, start=10)]
    )
    result_df = nearest_neighbours(
        PartitionIndex.build(embeddings_df),
        embeddings_df.filter("vec_id NOT IN (1, 2, 3)"),
    )
    assert collect_neighbours(result_df) == {0: [(2, 3.0), (3, 3.0), (1, -2.0)]}


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert (
        collect_rows(
            nearest_neighbours(PartitionIndex.build(embeddings_df), embeddings_df)
        )
        == []
    )
