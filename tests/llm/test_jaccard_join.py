"""Tests comparing the prefix-tree Jaccard join with a brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from eventmart.llm import jaccard_join, queries
from eventmart.llm.components import connected_components
from eventmart.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from eventmart.llm.prefix_tree import PrefixTree
from eventmart.llm.shingles import JaccardThreshold, build_shingle_sets
from eventmart.operators.joins import ROWS_PER_SLICE_SETTING
from eventmart.sources.scratch import materialize
from tests.llm.corpus import documents, generate_text, read_test_table
from tests.support import (
    collect_multiset,
    create_df,
    collect_rows,
    settings,
    get_dataset_path,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXT_STRATEGY = st.lists(
    st.sampled_from([*"aAbÉé \t\n\x0b\x1c\xa0\0", "c" * 7, "d" * 62]), max_size=30
).map("".join)
SMALL_SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=25,
)


def compute_shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows, width, similarity):
    sets, component_ids = [compute_shingles(text, width) for _, text in rows], [
        doc_id for doc_id, _ in rows
    ]
    numerator, denominator = Fraction(str(similarity)).as_integer_ratio()
    for i, j in combinations(
        sorted(range(len(rows)), key=lambda index: len(sets[index])), 2
    ):
        if sets[i] and len(sets[i]) * denominator >= len(sets[j]) * numerator:
            overlap = len(sets[i] & sets[j])
            if (
                overlap * denominator
                >= (len(sets[i]) + len(sets[j]) - overlap) * numerator
            ):
                min_id, max_id = sorted((component_ids[i], component_ids[j]))
                component_ids = [
                    min_id if component_id == max_id else component_id
                    for component_id in component_ids
                ]
    return Counter(
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(rows, sets, component_ids)
    )


def apply_random_edits(text, num_edits, rng, choices):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{rng.randrange(choices)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def collect_components(df):
    return collect_multiset(df.select("doc_id", "n_shingles", "component_id"))


@examples(deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=2, max_size=6), st.integers(1, 4))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes.tolist()) for hashes in build_shingle_sets(pa.array(texts), width)
    ]
    unhashed = [compute_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@examples(deadline=None)
@given(SMALL_SETS_STRATEGY, SMALL_SETS_STRATEGY, st.integers(1, 10))
def test_prefix_tree_matches_brute_force(indexed_sets, probes, threshold_tenths):
    def to_arrays(sets):
        return [np.array(sorted(keys)) for keys, _ in sets], np.array(
            [len(keys) + num_unshared for keys, num_unshared in sets]
        )

    results = PrefixTree(*to_arrays(indexed_sets)).similar(
        *to_arrays(probes), JaccardThreshold(threshold_tenths, 10)
    )
    assert sorted(
        (member, probe) for member, matches in results for probe in matches
    ) == [
        (member, probe)
        for member, (left, left_unshared) in enumerate(indexed_sets)
        for probe, (right, right_unshared) in enumerate(probes)
        if 10 * len(left & right)
        >= threshold_tenths * (len(left | right) + left_unshared + right_unshared)
    ]


def test_prunes_subtrees_that_cannot_meet_threshold():
    sets = [
        np.array([*range(cluster * 10, cluster * 10 + 10), 100 + n])
        for cluster in range(5)
        for n in range(50)
    ]
    tree = PrefixTree(sets, np.full(len(sets), 11))
    matches = [
        member
        for member, _ in tree.similar(sets[:1], np.array([11]), JaccardThreshold(4, 5))
    ]
    assert sorted(matches) == list(range(50)) and tree.nodes_visited == 1 + 5 + 50


def test_query_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_test_table("documents")]
    assert collect_components(
        queries.similar_documents(spark, get_dataset_path("sf0.01"))
    ) == brute_force_components(rows, 4, 0.85)


@pytest.mark.parametrize(
    ("width", "similarity", "cell_keys"), [(2, 0.8, 4096), (1, 0.85, 1)]
)
def test_clusters_near_threshold_match_brute_force_with_small_cells(
    spark, width, similarity, cell_keys
):
    rng = random.Random(width)
    originals = [
        f"{generate_text('header', 6)} {generate_text(cluster, 12 + 5 * cluster)}"
        for cluster in range(4)
    ]
    rows = [
        (
            n,
            apply_random_edits(
                rng.choice(originals), rng.randint(2, 16 // width), rng, 3
            ),
        )
        for n in range(400)
    ]
    expected = brute_force_components(rows, width, similarity)
    assert 50 < len({component_id for _, _, component_id in expected}) < 350
    with settings(spark, {ROWS_PER_SLICE_SETTING: 60}):
        assert (
            collect_components(
                near_duplicate_groups(
                    documents(spark, rows), width, similarity, cell_keys
                )
            )
            == expected
        )


def test_probe_and_edge_counts_are_linear_in_cluster_size(spark, monkeypatch):
    rng = random.Random(0)
    counts = Counter()
    original_probe = jaccard_join._CellJoin._probe

    def counting_probe(join, visits, also_at_home):
        edges_df = original_probe(join, visits, also_at_home)
        counts.update(visits=visits.count(), links=edges_df.count())
        return edges_df

    monkeypatch.setattr(jaccard_join._CellJoin, "_probe", counting_probe)
    rows = [
        (n, apply_random_edits(generate_text("viral", 200), 2, rng, choices=10**6))
        for n in range(3000)
    ]
    assert collect_multiset(
        near_duplicate_groups(documents(spark, rows)).select("component_id")
    ) == {(0,): 3000}
    assert counts["visits"] < 4 * 3000 and counts["links"] < 8 * 3000


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text("long", 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (5, "two  WORDS"),
        (None, "two words"),
    ]
    rows += [
        (None, "alone"),
        (4, "another text"),
        (6, long_text),
        (7, long_text + " and more"),
        (8, "two words three"),
    ]
    docs_df = documents(spark, rows)
    result_df = near_duplicate_groups(docs_df).select("doc_id", "component_id", "kept")
    kept = [(1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (None, None), (6, 6), (8, 8)]
    dropped = [(5, 4), (5, 4), (None, 4), (7, 6)]
    assert collect_multiset(result_df) == Counter(
        [(*pair, True) for pair in kept] + [(*pair, False) for pair in dropped]
    )
    deduplicated_df = drop_near_duplicates(docs_df.union(docs_df))
    assert deduplicated_df.columns == docs_df.columns and collect_multiset(
        deduplicated_df.select("doc_id", "doc_id")
    ) == Counter(kept)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(near_duplicate_groups(documents(spark, []))) == []
    with pytest.raises(ValueError):
        near_duplicate_groups(documents(spark, []), similarity=0)


def test_finds_connected_components_when_edges_exceed_block_size(spark):
    chain = random.Random(0).sample(range(600), 600)
    star_edges = [(1000, leaf) for leaf in range(1001, 1200)]
    edges_df = create_df(
        spark, [*pairwise(chain), *star_edges], "source long, target long"
    )
    components = dict(
        collect_rows(connected_components(edges_df, materialize, links_per_block=150))
    )
    assert Counter((node < 1000, components[node]) for node in components) == {
        (True, components[0]): 600,
        (False, components[1000]): 200,
    }
    assert components[0] < 1000 <= components[1000]
