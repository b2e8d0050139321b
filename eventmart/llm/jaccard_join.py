"""Near-duplicate detection using an exact prefix-tree join on the Jaccard similarity of word shingles.

1. Shingles are ordered globally, rarest first. Sets with too many shingles that occur nowhere else are pruned.
2. The remaining sets are partitioned into cells, each indexed by a trie. Similar sets tend to share a cell, and
   large cells are split.
3. Each set probes its own cell and, for each of its prefix keys, the leader among the cells containing that key.
   This is enough to connect a large cluster of near duplicates, at a cost linear in its size.
4. If the sets sharing a prefix key still span several components, those outside the largest component probe every
   cell with that key that could contain a match.

Similar sets always share a prefix key, so each similar pair is either compared or already connected. A task
returns only the links that merge two groups, never all pairs in a cluster.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.components import connected_components
from eventmart.llm.documents import select_document_versions
from eventmart.llm.prefix_tree import PrefixTree
from eventmart.llm.shingles import JaccardThreshold, build_ordered_sets
from eventmart.llm.steps import stored_steps
from eventmart.llm.tasks import flatten_bytes
from eventmart.operators.joins import HotKeys, find_hot_keys, salted_join
from eventmart.sources.scratch import Store, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Approximate number of keys in a trie, and in the probe sets that one task runs against it.
KEYS_PER_CELL = 1 << 17

# Each set counts as at least this many keys, which also bounds the number of sets per cell.
_MIN_WEIGHT = 1 << 10


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    keys_per_cell: int = KEYS_PER_CELL,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` flag and ``version``.

    Documents are linked when the Jaccard similarity of their shingle sets is at least ``similarity``. Each connected
    component is identified by its smallest id, and that document is kept. A null, empty or blank text has no
    shingles and matches nothing. Matching uses only the text, so identical rows each get the same result, and a row
    with a null id takes the component id of its matches, or null if they have no id either. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and similarity above 0 and at most 1"
        )
    threshold = JaccardThreshold(
        *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
    )
    with stored_steps(documents.sparkSession) as store:
        members, sets = build_ordered_sets(documents, shingle_words, threshold, store)
        components = _CellJoin(sets, threshold, keys_per_cell, store).components()
        return materialize(
            _label_components(members, components, store), "near-duplicates"
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Return one full row for each group found by :func:`near_duplicate_groups`."""
    return select_document_versions(
        documents,
        near_duplicate_groups(documents, shingle_words, similarity).filter("kept"),
    )


class _CellJoin:
    """Plans which sets probe which cells using only set metadata, without the full keys, then runs the probes."""

    def __init__(
        self,
        sets: DataFrame,
        threshold: JaccardThreshold,
        keys_per_cell: int,
        store: Store,
    ):
        self.sets = sets
        self.threshold = threshold
        self.store = store
        self.parts = F.least(
            F.ceil(F.sum("weight") / keys_per_cell), F.count("*")
        ).alias("parts")
        self.homes = store(self._homes())

    def components(self) -> DataFrame:
        """Return the ``component`` of each ``set_id`` that is similar to at least one other set."""
        postings, hot_keys = self._postings_across_cells()
        leader_probes = postings.filter(F.col("cell") != F.col("leader")).withColumn(
            "cell", F.col("leader")
        )
        links = self._probe(self._visits(leader_probes), also_at_home=True)
        components = connected_components(links, self.store).toDF("set_id", "component")
        remaining_probes = self._visits(self._unsettled(postings, components, hot_keys))
        if remaining_probes.isEmpty():
            return components
        links = self._probe(remaining_probes, also_at_home=False).union(components)
        return connected_components(links, self.store).toDF("set_id", "component")

    def _homes(self) -> DataFrame:
        """Assign each set to a ``cell``. Larger families get higher cell ids, and the highest id is the leader."""
        num_shared = (F.octet_length("keys") / 8).cast("long")
        sets = self.sets.withColumns(
            {"shared": num_shared, "weight": F.greatest(num_shared, F.lit(_MIN_WEIGHT))}
        )
        family_stats = self.store(
            sets.groupBy("family").agg(self.parts, F.count("*").alias("relatives"))
        )
        hot_keys = find_hot_keys(family_stats, ["family"], weight="relatives")
        cell_hash = F.shiftrightunsigned(
            F.xxhash64("family", F.pmod("set_id", "parts")), 7
        )
        cell = F.shiftleft(F.floor(F.log2("relatives")), 57).bitwiseOR(cell_hash)
        return (
            salted_join(sets.drop("keys"), family_stats, ["family"], hot=hot_keys)
            .withColumn("cell", cell)
            .drop("parts")
        )

    def _postings_across_cells(self) -> tuple[DataFrame, HotKeys]:
        """Return one posting per set and multi-cell prefix ``key``, with the key's ``leader``, plus the hot keys.

        ``room`` is the maximum size of a similar set, assuming this key is the first one the two sets share.
        """
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        scaled_max_overlap = (F.col("shared") - F.col("place")) * (
            numerator + denominator
        )
        max_match_size = F.call_function(
            "div", scaled_max_overlap, F.lit(numerator)
        ) - F.col("size")
        exploded = self.homes.select("*", F.posexplode("prefix").alias("place", "key"))
        postings = exploded.select(
            "key", "set_id", "cell", "size", "weight", max_match_size.alias("room")
        )
        key_stats = postings.groupBy("key").agg(
            F.max("cell").alias("leader"),
            F.min("cell").alias("last"),
            F.count("*").alias("holders"),
        )
        multi_cell_keys = self.store(key_stats.filter(F.col("leader") != F.col("last")))
        hot_keys = find_hot_keys(multi_cell_keys, ["key"], weight="holders")
        return (
            self.store(
                salted_join(
                    postings,
                    multi_cell_keys.select("key", "leader"),
                    ["key"],
                    hot=hot_keys,
                )
            ),
            hot_keys,
        )

    def _unsettled(
        self, postings: DataFrame, components: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        """Pair sets with the other cells that may contain a similar set from a different component."""
        labelled = postings.join(components, "set_id", "left").withColumn(
            "component", F.coalesce("component", "set_id")
        )
        labelled = self.store(labelled)
        counts = labelled.groupBy("key", "component").count()
        largest = counts.groupBy("key").agg(
            F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("n")
        )
        unresolved_keys = self.store(
            largest.filter(F.col("n") > 1).select(
                "key", F.col("top.component").alias("largest")
            )
        )
        unresolved_postings = salted_join(
            labelled, unresolved_keys, ["key"], hot=hot_keys
        )
        in_largest = F.col("component") == F.col("largest")
        cell_stats = unresolved_postings.groupBy(
            "key", F.col("cell").alias("there")
        ).agg(
            F.min("size").alias("least_size"),
            F.max("room").alias("most_room"),
            F.max(in_largest).alias("has_largest"),
            F.when(F.min("component") == F.max("component"), F.min("component")).alias(
                "only_component"
            ),
        )
        candidates = salted_join(
            unresolved_postings.filter(~in_largest),
            self.store(cell_stats),
            ["key"],
            hot=hot_keys,
        )
        # When both sets are outside the largest component, only the one with the lower cell id probes the other.
        is_probe_side = (F.col("there") > F.col("cell")) | (
            F.col("has_largest") & (F.col("there") != F.col("cell"))
        )
        passes_size_filter = (F.col("least_size") <= F.col("room")) & (
            F.col("size") <= F.col("most_room")
        )
        has_other_component = ~F.col("only_component").eqNullSafe(F.col("component"))
        return candidates.filter(
            is_probe_side & passes_size_filter & has_other_component
        ).withColumn("cell", F.col("there"))

    def _visits(self, candidates: DataFrame) -> DataFrame:
        return self.store(candidates.select("set_id", "cell", "weight").distinct())

    def _probe(self, probes: DataFrame, also_at_home: bool) -> DataFrame:
        """Run the probes and return the links found. A cell's probes are partitioned, each with a copy of its trie."""
        cell_stats = self.store(
            probes.groupBy("cell").agg(self.parts, F.count("*").alias("visitors"))
        )
        hot_keys = find_hot_keys(cell_stats, ["cell"], weight="visitors")
        probe_side = salted_join(probes, cell_stats, ["cell"], hot=hot_keys).select(
            "set_id",
            "cell",
            F.pmod(F.xxhash64("set_id"), "parts").alias("part"),
            F.lit(False).alias("stored"),
            F.lit(True).alias("probes"),
        )
        probes_own_cell = F.lit(also_at_home) & (F.col("relatives") > 1)
        partition_id = F.explode(
            F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
        )
        build_side = self.homes.join(cell_stats, "cell", "left").filter(
            probes_own_cell | F.col("parts").isNotNull()
        )
        build_side = build_side.withColumn("part", partition_id).select(
            "set_id",
            "cell",
            "part",
            F.lit(True),
            probes_own_cell & (F.col("part") == 0),
        )
        assigned_sets = self.store(probe_side.union(build_side)).join(
            self.sets.select("set_id", "size", "keys"), "set_id"
        )
        threshold = self.threshold
        grouped = assigned_sets.groupBy("cell", "part")
        return self.store(
            grouped.applyInArrow(
                lambda rows: _find_spanning_links(rows, threshold),
                "source long, target long",
            )
        )


def _find_spanning_links(rows: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Match the probe-side sets against a trie of the build-side sets, keeping only links that merge two groups."""
    rows = rows.sort_by("set_id")
    data, offsets = flatten_bytes(rows["keys"])
    sets = np.split(data.view(np.int64), offsets[1:-1] // 8)
    set_ids = rows["set_id"].to_numpy()
    sizes = rows["size"].to_numpy()
    build_idx = np.flatnonzero(rows["stored"].to_numpy())
    probe_idx = np.flatnonzero(rows["probes"].to_numpy())
    tree = PrefixTree([sets[index] for index in build_idx], sizes[build_idx])
    groups = np.arange(len(sets))
    sources = []
    targets = []
    for member, matches in tree.similar(
        [sets[index] for index in probe_idx], sizes[probe_idx], threshold
    ):
        source = build_idx[member]
        neighbours = probe_idx[matches]
        while len(neighbours := neighbours[groups[neighbours] != groups[source]]):
            groups[groups == groups[neighbours[0]]] = groups[source]
            sources.append(source)
            targets.append(neighbours[0])
    return pa.table({"source": set_ids[sources], "target": set_ids[targets]})


def _label_components(
    members: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    doc_id = F.col("version.doc_id")
    assignments = salted_join(
        members.filter(F.col("size") > 0), components, ["set_id"], "left"
    )
    assignments = store(
        assignments.select(
            "version", "size", F.coalesce("component", "set_id").alias("component")
        )
    )
    canonical_version = F.min(F.struct(doc_id.isNull().alias("unnamed"), "version"))[
        "version"
    ]
    groups = assignments.groupBy("component").agg(
        canonical_version.alias("first"), F.count("*").alias("n_rows")
    )
    duplicate_groups = store(groups.filter(F.col("n_rows") > 1))
    labelled = salted_join(
        assignments,
        duplicate_groups,
        ["component"],
        "left",
        find_hot_keys(duplicate_groups, ["component"], weight="n_rows"),
    )
    all_members = labelled.unionByName(
        members.filter(F.col("size") == 0), allowMissingColumns=True
    )
    canonical_version = F.coalesce("first", "version")
    return all_members.select(
        doc_id,
        F.col("size").alias("n_shingles"),
        canonical_version["doc_id"].alias("component_id"),
        (canonical_version == F.col("version")).alias("kept"),
        "version",
    )
