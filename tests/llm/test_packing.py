"""Tests for harmonic bin packing: size classes, padding, and exactly-once token placement."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventmart.llm import queries
from eventmart.llm.packing import MIXED_CLASS, Piece, pack_harmonic_bins, pack_documents
from eventmart.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpus import documents, physical_plan, generate_text, read_test_table
from tests.support import collect_rows, get_dataset_path


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


@examples(deadline=None)
@given(
    st.lists(st.integers(1, 150), max_size=80), st.integers(1, 64), st.integers(0, 64)
)
def test_class_k_bin_holds_k_pieces_of_same_class(lengths, capacity, max_padding):
    docs = [Piece(n, 0, length, np.arange(length)) for n, length in enumerate(lengths)]
    bins = list(pack_harmonic_bins(docs, capacity, max_padding))
    packed_tokens = Counter()
    for size_class, pieces in bins:
        assert sum(len(piece.ids) for piece in pieces) <= capacity
        assert all(piece.ids[0] == piece.start for piece in pieces)
        packed_tokens.update(
            (piece.doc_id, token) for piece in pieces for token in piece.ids
        )
        if size_class != MIXED_CLASS:
            assert [capacity // len(piece.ids) for piece in pieces] == [
                size_class
            ] * size_class
            assert all(
                capacity // size_class - len(piece.ids) <= max_padding
                for piece in pieces
            )
    assert packed_tokens == Counter(
        (doc.doc_id, token) for doc in docs for token in doc.ids
    )
    assert sum(size_class == MIXED_CLASS for size_class, _ in bins) <= 2 * capacity**0.5


def test_query_packs_each_token_once_with_minimal_padding(spark, tokenize):
    pieces_df = queries.packed_pieces(spark, get_dataset_path("sf0.01"))
    pieces = pieces_df.collect()
    tokens_by_doc = {
        row["doc_id"]: tokenize(row["text"]) for row in read_test_table("documents")
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length].tobytes()
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.98 * 1024 * len(sequence_lengths)
    assert "Exchange" not in physical_plan(pieces_df)


def test_handles_edge_case_rows(spark, tokenize):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a <|endoftext|>  b\xa0 \n"),
        (4, "twice"),
        (4, "twice"),
    ]
    rows += [(5, generate_text("long", 30_000))]
    sequences = pack_documents(documents(spark, rows), path, capacity=50).collect()
    packed_tokens = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.token_ids, "<u4")
        assert (
            len(token_ids)
            == sequence.n_tokens
            == sum(piece.length for piece in sequence.pieces)
            <= 50
        )
        packed_tokens.update(
            (p.doc_id, p.start + n, token_ids[p.offset + n])
            for p in sequence.pieces
            for n in range(p.length)
        )
    assert packed_tokens == Counter(
        (doc_id, *token) for doc_id, text in rows for token in enumerate(tokenize(text))
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert collect_rows(pack_documents(documents(spark, []), path)) == []
