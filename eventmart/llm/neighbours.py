"""Approximate nearest neighbours by inner product, over learned partitions.

A router is fitted on a bounded sample, and every vector is stored under its most probable partition. A query goes
to its most probable partitions and is scored exactly against all that they hold. How many partitions that takes is
measured: a bounded sample of the queries is also compared with every vector.

Partitions and their queries meet in blocks of bounded size, so one that holds a third of all rows is many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.routing import Router
from eventmart.llm.tasks import Batches, offsets_of, ship_package
from eventmart.operators.ranking import top_per_group
from eventmart.sources.scratch import materialize

BLOCK_ROWS = 4096

_SAMPLE_ROWS_PER_PARTITION = 32
_QUERIES_AT_ONCE = 256
_FOUND = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "partition": pa.int32(),
    }
)
_FOUND_COLUMNS = "query_id long, vec_id long, score double, partition int"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can take part, one per id.

    Rows without an id go, and so do vectors that are null, empty or zero or have a null or non-finite component.
    Of the rest, the smallest vector stands for a repeated id.
    """
    vector = F.col("embedding")
    finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    rows = embeddings.filter(
        F.col("vec_id").isNotNull()
        & finite
        & F.exists(vector, lambda value: value != 0)
    )
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("embedding")
    )


@dataclass(frozen=True)
class PartitionIndex:
    """Stored ``vectors`` with their ``partition``, the router that placed them, and each partition's size."""

    vectors: DataFrame
    router: Router
    sizes: np.ndarray

    @classmethod
    def build(
        cls, embeddings: DataFrame, partitions: int = 64, sample_rows: int = 12_000
    ) -> PartitionIndex:
        """Index all :func:`usable_vectors` of the commonest length, with a router fitted on ``sample_rows`` at most.

        A small sample gets fewer partitions. Other columns are ignored, and an index of no vectors finds nothing.
        """
        ship_package(embeddings.sparkSession)
        usable = materialize(usable_vectors(embeddings), "vectors")
        lengths = usable.groupBy(F.size("embedding").alias("length")).count()
        length, rows = lengths.orderBy(F.desc("count"), "length").first() or (1, 0)
        usable = usable.filter(F.size("embedding") == length)
        sample = (
            _matrix(_distinct_sample(usable, rows, sample_rows))
            if rows
            else np.ones((1, length))
        )
        router = Router.fit(
            sample, max(1, min(partitions, len(sample) // _SAMPLE_ROWS_PER_PARTITION))
        )

        def place(vectors: pa.Array) -> pa.Array:
            return pa.array(
                router.probabilities(_matrix(pa.table({"embedding": vectors}))).argmax(
                    axis=1
                ),
                pa.int32(),
            )

        vectors = materialize(
            usable.withColumn("partition", F.arrow_udf(place, "int")("embedding")),
            "vector-index",
        )
        return cls(vectors, router, _partition_sizes(vectors, router))

    def measure_recall(
        self, queries: DataFrame, k: int, audit_queries: int = 256
    ) -> np.ndarray:
        """The share of the true ``k`` nearest that 1, 2, ... probes find, by brute force for ``audit_queries``."""
        queries = self._comparable(queries)
        audit = _distinct_sample(queries, queries.count(), audit_queries).sort_by(
            "vec_id"
        )
        if not len(audit):
            return np.ones(self.router.partitions)

        def scan(batches: Batches) -> Batches:
            for batch in batches:
                yield from _nearest_in_block(audit, pa.table(batch), k).to_batches()

        truth = _best(self.vectors.mapInArrow(scan, _FOUND_COLUMNS), k).toArrow()
        turns = np.argsort(self.router.rank(_matrix(audit)), axis=1)
        needed = turns[
            np.searchsorted(audit["vec_id"], truth["query_id"]),
            truth["partition"].to_numpy(),
        ]
        missed = len(needed) - np.cumsum(
            np.bincount(needed, minlength=self.router.partitions)
        )
        return 1 - missed / max(1, len(needed))

    def search(
        self, queries: DataFrame, k: int, probes: int, block_rows: int = BLOCK_ROWS
    ) -> DataFrame:
        """The ``k`` nearest in each query's ``probes`` partitions, or in as many more as it takes to hold ``k``."""
        router, sizes = self.router, self.sizes

        def route(vectors: pa.Array) -> pa.Array:
            ranked = router.rank(_matrix(pa.table({"embedding": vectors})))
            held_before = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
            chosen = ((np.arange(len(sizes)) < probes) | (held_before <= k)) & (
                sizes[ranked] > 0
            )
            return pa.ListArray.from_arrays(
                offsets_of(chosen.sum(axis=1)), ranked[chosen].astype(np.int32)
            )

        routes = self._comparable(queries).withColumn(
            "routes", F.arrow_udf(route, "array<int>")("embedding")
        )
        visits = materialize(routes, "routes").select(
            "vec_id", "embedding", F.explode("routes").alias("partition")
        )
        query_blocks = _blocks(_partition_sizes(visits, router), block_rows)
        vector_blocks = _blocks(sizes, block_rows)
        tile = ["partition", "query_block", "vector_block"]
        asking = visits.withColumn("query_block", _one(query_blocks)).withColumn(
            "vector_block", _each(vector_blocks)
        )
        held = self.vectors.withColumn("vector_block", _one(vector_blocks))
        tiles = asking.groupBy(*tile).cogroup(
            held.withColumn("query_block", _each(query_blocks)).groupBy(*tile)
        )
        found = tiles.applyInArrow(
            lambda some, vectors: _nearest_in_block(some, vectors, k), _FOUND_COLUMNS
        )
        return _best(found, k).select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )

    def _comparable(self, queries: DataFrame) -> DataFrame:
        return usable_vectors(queries).filter(
            F.size("embedding") == len(self.router.centre)
        )


def nearest_neighbours(
    index: PartitionIndex, queries: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``, with the fewest ``probes`` whose ``audit_recall`` is enough.

    The score is the inner product in double precision, and ties go to the smaller id. A query never finds its own id,
    and finds all other vectors if there are fewer than ``k``. Queries that are not :func:`usable_vectors` of the
    index's length get no rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    reached = index.measure_recall(queries, k)
    probes = int(np.argmax(reached >= recall)) + 1
    measured = {
        "probes": F.lit(probes),
        "audit_recall": F.lit(float(reached[probes - 1])),
    }
    return index.search(queries, k, probes).withColumns(measured)


def _matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _distinct_sample(vectors: DataFrame, rows: int, limit: int) -> pa.Table:
    """At most ``limit`` of the ``rows`` vectors, without copies, so that a much repeated one does not dominate."""
    drawn = F.shiftrightunsigned(F.xxhash64("vec_id"), 11) / float(1 << 53)
    sample = (
        vectors.filter(drawn * rows < 2 * limit + 64)
        .orderBy(drawn, "vec_id")
        .limit(limit)
        .toArrow()
    )
    return sample.filter(_copy_numbers(_matrix(sample)) == 0) if len(sample) else sample


def _copy_numbers(matrix: np.ndarray) -> np.ndarray:
    """For each row, how many equal rows precede it."""
    rows = matrix.view(f"V{matrix.itemsize * matrix.shape[1]}").ravel()
    order = np.argsort(rows, kind="stable")
    numbers = np.empty(len(rows), np.int64)
    numbers[order] = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
    return numbers


def _partition_sizes(rows: DataFrame, router: Router) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.partitions)]
    )


def _blocks(sizes: np.ndarray, block_rows: int) -> Column:
    return F.lit([max(1, math.ceil(size / block_rows)) for size in sizes.tolist()])[
        F.col("partition")
    ]


def _one(blocks: Column) -> Column:
    return F.pmod(F.hash("vec_id"), blocks)


def _each(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), blocks - 1))


def _best(found: DataFrame, k: int) -> DataFrame:
    return top_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)


def _nearest_in_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest of these vectors.

    A matrix product rounds differently from place to place, so it only finds the contenders. Their scores are summed
    again in the order of the components, which makes equal vectors tie exactly.
    """
    if not len(queries) or not len(vectors):
        return _FOUND.empty_table()
    vectors = vectors.sort_by("vec_id")
    # Of equal vectors only the first k can be among the nearest, or the next one if a query is among those.
    vectors = vectors.filter(_copy_numbers(_matrix(vectors)) <= k)
    held = _matrix(vectors)
    ids = vectors["vec_id"].to_numpy()
    partitions = vectors["partition"].to_numpy()
    found, kept = [], min(k, len(ids))
    for first in range(0, len(queries), _QUERIES_AT_ONCE):
        some = queries.slice(first, _QUERIES_AT_ONCE)
        asking, query_ids = _matrix(some), some["vec_id"].to_numpy()
        others = query_ids[:, None] != ids
        rough = np.where(others, asking @ held.T, -np.inf)
        rounding = 1e-12 * np.abs(asking).sum(axis=1) * np.abs(held).max()
        bar = np.partition(rough, -kept, axis=1)[:, -kept] - rounding
        rows, columns = np.nonzero(others & (rough >= bar[:, None]))
        scores = sum(
            ours[rows] * theirs[columns] for ours, theirs in zip(asking.T, held.T)
        )
        order = np.lexsort((columns, -scores, rows))
        order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        rows, columns = rows[order], columns[order]
        found.append(
            pa.table(
                [query_ids[rows], ids[columns], scores[order], partitions[columns]],
                schema=_FOUND,
            )
        )
    return pa.concat_tables(found)
