"""Tests for content-defined chunking and substring deduplication."""

import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from eventmart.llm.chunking import (
    GEAR,
    GEAR_WINDOW,
    chunk_digests,
    find_chunk_boundaries,
    gear_hashes,
)
from eventmart.llm.substring_dedup import (
    CHUNK_WORDS,
    MIN_WORDS,
    drop_repeated_passages,
    remove_repeated_passages,
)
from eventmart.operators.joins import ROWS_PER_SLICE_SETTING
from tests.llm.corpus import documents, generate_text
from tests.support import collect_multiset, collect_rows, settings

PASSAGE = generate_text("shared", 80)
UNSPACED_TEXT = "".join(
    chr(random.Random(seed).randrange(0x4E00, 0x9000)) for seed in range(600)
)


def as_bytes(text):
    return np.frombuffer(text.encode(), np.uint8)


def digests(text):
    return set(chunk_digests(as_bytes(text), CHUNK_WORDS, MIN_WORDS)[2].tolist())


@given(st.binary(max_size=80))
def test_gear_hashes_match_rolling_hash_reference(data):
    expected, rolling_hash = [], 0
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(st.text("ab é中😀\n", max_size=300) | st.text("é中😀", max_size=300))
def test_chunks_cover_text_on_character_boundaries_within_word_limit(text):
    boundaries, word_offsets = find_chunk_boundaries(as_bytes(text), CHUNK_WORDS)
    assert (
        "".join(
            text.encode()[start:end].decode()
            for start, end in zip(boundaries, boundaries[1:])
        )
        == text
    )
    assert np.diff(word_offsets).max() <= CHUNK_WORDS


def test_insertion_changes_only_nearby_boundaries():
    head = generate_text("head", 500) + " "
    tail = generate_text("tail", 500)
    before, after = (
        find_chunk_boundaries(as_bytes(head + inserted + tail), CHUNK_WORDS)[0]
        for inserted in ("", "more words ")
    )
    shifted = np.where(before > len(head.encode()), before + len("more words "), before)
    assert len(before) > 150 and len(np.setxor1d(shifted, after)) <= 6


def test_detects_fifty_word_passages_in_any_context():
    for seed in range(1500):
        text_a, text_b = (
            f"{generate_text((seed, side), 20)} {generate_text(seed, 50)} {generate_text((side, seed), 20)}"
            for side in "ab"
        )
        assert digests(text_a) & digests(text_b)


def test_at_most_one_chunk_is_unmatched_at_each_end_of_passage():
    for seed in range(500):
        head = generate_text((seed, "head"), 20) + " "
        passage = generate_text(seed, 70)
        data, known_digests = as_bytes(f"{head}{passage} {head}"), digests(
            f"{PASSAGE} {passage} {PASSAGE}"
        )
        matched_spans = [
            span
            for *span, digest in zip(*chunk_digests(data, CHUNK_WORDS, MIN_WORDS))
            if digest in known_digests
        ]
        prefix = data[len(head.encode()) + GEAR_WINDOW : matched_spans[0][0]]
        suffix = data[matched_spans[-1][1] : len((head + passage).encode())]
        assert (
            max(len(unmatched.tobytes().split()) for unmatched in (prefix, suffix))
            <= CHUNK_WORDS
        )


def test_dedup_matches_exact_chunk_comparison_under_skew(spark):
    passages = [
        PASSAGE,
        PASSAGE,
        generate_text("rare", 55),
        UNSPACED_TEXT,
        "a line that is too short to count",
        "",
    ]
    rows = [
        (
            n,
            f"{generate_text(n, 30 + n % 7)} {passages[n % 6]} {generate_text(-n - 1, n % 40)}",
        )
        for n in range(90)
    ]
    seen, expected = set(), {}
    for doc_id, text in rows:
        data, keep_mask = text.encode(), np.ones(len(text.encode()), bool)
        spans = list(zip(*chunk_digests(as_bytes(text), CHUNK_WORDS, MIN_WORDS)[:2]))
        for start, end in spans:
            keep_mask[start:end] &= data[start:end] not in seen
        seen |= {data[start:end] for start, end in spans}
        expected[doc_id] = (
            as_bytes(text)[keep_mask].tobytes().decode(),
            (~keep_mask).sum(),
        )
    with settings(spark, {ROWS_PER_SLICE_SETTING: 5}):
        actual = remove_repeated_passages(documents(spark, rows[::-1])).collect()
    assert {row.doc_id: (row.text, row.removed_bytes) for row in actual} == expected
    assert {row.doc_id for row in actual if row.removed_bytes} == {
        n for n in range(90) if n % 6 < 4
    } - {0, 2, 3}
    assert [
        row.doc_id for row in actual if " ".join(PASSAGE.split()[15:20]) in row.text
    ] == [0]


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 60_000)
    self_repeating_text = f"{generate_text('own', 70)} " * 2
    unchanged = [(1, PASSAGE), (1, PASSAGE), (None, PASSAGE), (2, None), (3, "")]
    unchanged += [(4, long_text), (5, self_repeating_text), (7, "few")]
    docs = documents(spark, [*unchanged, (6, long_text), (7, PASSAGE), (7, PASSAGE)])
    cleaned_df = remove_repeated_passages(docs)
    assert collect_multiset(cleaned_df.select("doc_id", "text")) == Counter(
        [*unchanged, (6, ""), (7, ""), (7, "")]
    )
    filtered_df = drop_repeated_passages(docs)
    assert filtered_df.columns == docs.columns and collect_multiset(
        filtered_df.select("doc_id", "text")
    ) == Counter(unchanged)


def test_empty_input_produces_no_rows(spark):
    assert collect_rows(remove_repeated_passages(documents(spark, []))) == []
