"""Connected components of a graph with 64-bit node ids, computed by iterative contraction.

Links are hash-partitioned into blocks of bounded size, and a task finds each block's components. Each node is then
merged into the lowest-hash node it is connected to in any block, with the hash reseeded on every step. This shrinks
a chain by a constant factor and collapses a star in one step, so the number of steps is logarithmic.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.tasks import ship_package
from eventmart.operators.joins import salted_join
from eventmart.sources.scratch import Store

LINKS_PER_BLOCK = 500_000


def connected_components(
    links: DataFrame,
    store: Store,
    links_per_block: int = LINKS_PER_BLOCK,
    step: int = 0,
) -> DataFrame:
    """Map each ``node`` in the materialised ``source``/``target`` pairs to a representative of its ``component``."""
    ship_package(links.sparkSession)
    num_blocks = max(1, math.ceil(links.count() / links_per_block))
    hashed_links = links.select(
        "source",
        "target",
        F.xxhash64(F.lit(step), "source").alias("source_turn"),
        F.xxhash64(F.lit(step), "target").alias("target_turn"),
        F.pmod(F.xxhash64("source", "target"), F.lit(num_blocks)).alias("block"),
    )
    block_roots = hashed_links.groupBy("block").applyInArrow(
        _contract_block, "node long, component long, turn long"
    )
    components = store(
        block_roots.groupBy("node").agg(
            F.min_by("component", "turn").alias("component")
        )
    )
    if num_blocks == 1:
        return components
    for endpoint in ("source", "target"):
        labelled_links = salted_join(
            links, components.withColumnRenamed("node", endpoint), [endpoint]
        )
        links = store(
            labelled_links.drop(endpoint).withColumnRenamed("component", endpoint)
        )
    cross_component_links = links.filter(F.col("source") != F.col("target")).select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    parent_components = connected_components(
        store(cross_component_links.distinct()), store, links_per_block, step + 1
    )
    resolved = salted_join(
        components, parent_components.toDF("component", "joined"), ["component"], "left"
    )
    return store(
        resolved.select("node", F.coalesce("joined", "component").alias("component"))
    )


def _contract_block(links: pa.Table) -> pa.Table:
    """Run union-find on a block: hook each root to its lowest-hash neighbour and compress paths until converged."""
    endpoints = np.concatenate([links["source"], links["target"]])
    hashes = np.concatenate([links["source_turn"], links["target_turn"]])
    hashes, first_idx, inverse_idx = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    pairs = inverse_idx.reshape(2, -1)
    roots = np.arange(len(hashes))
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.table({"node": nodes, "component": nodes[roots], "turn": hashes[roots]})
