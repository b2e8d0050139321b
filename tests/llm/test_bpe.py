"""Tests comparing the streaming BPE encoder and decoder with the tokenizers library."""

import hashlib
import json
import random
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventmart.llm import queries
from eventmart.llm.bpe import (
    StreamingDecoder,
    StreamingEncoder,
    Vocabulary,
    compute_required_lookahead,
)
from eventmart.llm.segments import SegmentEncoder
from eventmart.llm.tokenization import (
    decode_documents,
    encode_documents,
    resolve_tokenizer_path,
)
from tests.llm.corpus import documents, generate_text, read_test_table
from tests.support import collect_multiset, create_df, collect_rows, get_dataset_path

EDGE_CASE_FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endof",
        "text|>",
        "'",
        "'s",
        "'re",
        "'ll",
        "!!!!!!",
    ],
    *[" ", "      ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "᠎", "\0"],
    *["e", "́", "̣", "=", "̸", "ΟΣ", "İ", "ᄀ", "ᅡ", "ᆨ", "à", "…", "中", "😀"],
    *["thethethe", "1234567", "l", "r", ".", ",", "a.", "s,"],
]
FRAGMENTS_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=40
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    definition = Path(resolve_tokenizer_path(request.param)).read_text()
    return Vocabulary(definition), Tokenizer.from_str(definition)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_tokenizer_definition(merges):
    vocab = {
        token: n
        for n, token in enumerate(["a", "b", "c", "d", "e", *map("".join, merges)])
    }
    pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
    model = {"type": "BPE", "vocab": vocab, "merges": merges}
    return {
        "added_tokens": [],
        "normalizer": None,
        "pre_tokenizer": pre_tokenizer,
        "decoder": None,
        "model": model,
    }


@examples(deadline=None, max_examples=400)
@given(FRAGMENTS_STRATEGY, st.integers(1, 9))
def test_chunked_encoding_matches_full_text_encoding(both, fragments, chunk_size):
    encoder = StreamingEncoder(both[0])
    text = "".join(fragments)
    ids = [
        token
        for start in range(0, len(text), chunk_size)
        for token in encoder.feed(text[start : start + chunk_size])
    ]
    assert (
        ids + encoder.finish()
        == encoder.finish(text)
        == encode_token_ids(both[1], text)
    )


@examples(deadline=None, max_examples=300)
@given(st.lists(FRAGMENTS_STRATEGY.map("".join), min_size=1, max_size=4))
def test_segment_caching_preserves_token_ids(both, texts):
    ids, offsets = SegmentEncoder(
        lambda segments: map(StreamingEncoder(both[0]).finish, segments)
    ).encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encode_token_ids(both[1], t) for t in texts
    ]


@examples(deadline=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 255)
        | st.integers(0, 51_000)
        | st.sampled_from([49_407, 50_256]),
        max_size=30,
    )
)
def test_incremental_decoding_matches_full_sequence_decoding(both, ids):
    decoder = StreamingDecoder(both[0])
    text = "".join(decoder.feed([token]) for token in ids) + decoder.finish()
    assert text == both[1].decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("alphabet", ["a", "etaoin", "!-=.", " ", "中文"])
def test_encodes_very_long_word_in_constant_memory(both, alphabet):
    encoder = StreamingEncoder(both[0])
    text = "".join(random.Random(0).choices(alphabet, k=20_000))
    ids = []
    for start in range(0, len(text), 100):
        ids += encoder.feed(text[start : start + 100])
        assert encoder.held_back <= both[0].window + 30 < 2000
    assert ids + encoder.finish() == encode_token_ids(both[1], text)


def test_lookahead_accounts_for_chained_merges():
    assert (
        compute_required_lookahead([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")])
        == 4
    )
    assert (
        compute_required_lookahead([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")])
        == 1
    )
    with pytest.raises(ValueError, match="after using it"):
        compute_required_lookahead([("ab", "a"), ("a", "b")])


@pytest.mark.parametrize("seed", range(20))
def test_tokens_outside_lookahead_are_stable_for_any_suffix(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 4:
        if "".join(merge := rng.choices(tokens, k=2)) not in tokens:
            merges.append(merge)
            tokens.append("".join(merge))
    vocabulary = Vocabulary(json.dumps(make_tokenizer_definition(merges)))
    for word in product("abc", repeat=6):
        stable = vocabulary.merge(list(word))
        while stable and len("".join(stable)) + compute_required_lookahead(
            merges
        ) > len(word):
            stable.pop()
        assert all(
            vocabulary.merge([*word, *suffix])[: len(stable)] == stable
            for suffix in product("abc", repeat=2)
        )


def test_rejects_non_streamable_tokenizer():
    with pytest.raises(ValueError, match="streamed"):
        Vocabulary(
            json.dumps(
                make_tokenizer_definition([])
                | {"normalizer": {"type": "Prepend", "prepend": "a"}}
            )
        )


def test_query_matches_tokenizers_library(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = Counter()
    for row in read_test_table("documents"):
        ids = encode_token_ids(tokenizer, row["text"])
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected[
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        ] += 1
    assert (
        collect_multiset(queries.token_round_trip(spark, get_dataset_path("sf0.01")))
        == expected
    )


def test_edge_case_rows_round_trip_exactly(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "".join(EDGE_CASE_FRAGMENTS)),
        (4, "twice"),
        (4, "twice"),
    ]
    rows += [(5, generate_text("long", 1000) * 700)]
    decoded_df = decode_documents(encode_documents(documents(spark, rows), path), path)
    assert collect_multiset(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert collect_rows(encode_documents(documents(spark, []), path)) == []
    token_ids_df = create_df(
        spark,
        [(1, None), (2, [None, 64, -1, 10**9])],
        "doc_id long, token_ids array<int>",
    )
    assert collect_rows(decode_documents(token_ids_df, path)) == [(1, ""), (2, "a")]
