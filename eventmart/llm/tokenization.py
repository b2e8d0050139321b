"""Tokenize documents and decode token ids back to text, in a single pass with no shuffle."""

import hashlib
import os
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path
from typing import Generic

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.bpe import StreamingDecoder, StreamingEncoder, Vocabulary
from eventmart.llm.documents import select_id_and_text
from eventmart.llm.segments import SegmentEncoder
from eventmart.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Built,
    get_or_build_cached,
    map_texts,
    ship_package,
    slice_by_weight,
)

_IDS_PER_CHUNK = 1 << 16


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class SharedTokenizer(Generic[Built]):
    """A broadcast tokenizer definition. Only the driver needs the file; each worker builds the tokenizer once."""

    def __init__(self, spark: SparkSession, path: str, build: Callable[[str], Built]):
        definition = Path(path).read_bytes()
        self.key = hashlib.sha256(definition).hexdigest(), build
        self._definition = spark.sparkContext.broadcast(definition)
        self._build = build

    def get(self) -> Built:
        """Return the cached tokenizer, building it from the broadcast definition on a cache miss."""
        return get_or_build_cached(
            self.key, lambda: self._build(self._definition.value.decode())
        )


def encode_documents(
    documents: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per document, plus the round-tripped ``decoded`` text if ``decode`` is set.

    No special tokens are added, but any that appear literally in the text map to their ids. There is no truncation
    or padding. Null or empty text yields no tokens. Null and duplicate document ids are preserved, and empty input
    yields an empty result.
    """
    shared = SharedTokenizer(documents.sparkSession, tokenizer_path, _build_encoder)
    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if decode else ""
    )
    return map_texts(
        select_id_and_text(documents),
        partial(_encode, shared, decode),
        schema,
        keeps=shared.key,
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and out-of-vocabulary token ids are skipped.
    """
    ship_package(encoded.sparkSession)
    shared = SharedTokenizer(encoded.sparkSession, tokenizer_path, _build_encoder)
    ids = F.array_compact(F.coalesce(F.col("token_ids").cast("array<long>"), F.array()))
    tokens_df = encoded.select(
        F.col("doc_id").cast("long").alias("doc_id"), ids.alias("token_ids")
    )
    return tokens_df.mapInArrow(
        lambda batches: _decode_batches(shared, batches), "doc_id long, text string"
    )


def _build_encoder(definition: str) -> tuple[Vocabulary, SegmentEncoder]:
    vocabulary = Vocabulary(definition)
    return vocabulary, SegmentEncoder(
        lambda segments: map(StreamingEncoder(vocabulary).finish, segments)
    )


def _encode(shared: SharedTokenizer, decode: bool, batches: Batches) -> Batches:
    for batch in batches:
        vocabulary, encoder = shared.get()
        ids, offsets = encoder.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "token_ids": pa.ListArray.from_arrays(offsets, ids),
        }
        if decode:
            columns["decoded"] = _decode_token_lists(
                vocabulary, np.split(ids, offsets[1:-1])
            )
        yield pa.record_batch(columns)


def _decode_batches(shared: SharedTokenizer, batches: Batches) -> Batches:
    for batch in batches:
        vocabulary, _ = shared.get()
        for row_slice in slice_by_weight(
            batch["token_ids"].value_lengths().to_numpy(), BATCH_BYTES // 4
        ):
            token_lists = (
                ids.values.to_numpy() for ids in batch["token_ids"][row_slice]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "text": _decode_token_lists(vocabulary, token_lists),
                }
            )


def _decode_token_lists(
    vocabulary: Vocabulary, token_lists: Iterable[np.ndarray]
) -> pa.Array:
    decoder, texts = StreamingDecoder(vocabulary), []
    for ids in token_lists:
        chunks = [
            decoder.feed(ids[start : start + _IDS_PER_CHUNK])
            for start in range(0, len(ids), _IDS_PER_CHUNK)
        ]
        texts.append("".join(chunks) + decoder.finish())
    return pa.array(texts, pa.string())
