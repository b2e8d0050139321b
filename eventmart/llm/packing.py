"""Harmonic bin packing of tokenized documents into training sequences (after Lee and Lee, 1985).

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` is in size class ``k``, and a sequence of that
class holds exactly ``k`` pieces. This needs no search, sort or shuffle: each task fills one open sequence per class
from its own documents.

Packing whole documents would waste about a fifth of the capacity. A document that would waste too much of its slot
is therefore split, so that its first piece fills the next smaller slot exactly. When a task ends, the sequences that
are still open, at most one per class, are repacked into mixed sequences.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventmart.llm.documents import select_id_and_text
from eventmart.llm.segments import SegmentEncoder, splits_at_white_space
from eventmart.llm.tasks import BATCH_BYTES, Batches, map_texts
from eventmart.llm.tokenization import SharedTokenizer

# Size class of the sequences repacked from the bins still open at the end of a task.
MIXED_CLASS = 0

_TOKEN_ID_BYTES = 4
_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = (
    "sequence_id long, size_class int, n_tokens long, token_ids binary, "
    "pieces array<struct<doc_id:long,start:long,length:long,doc_tokens:long,offset:long>>"
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split after ``length`` tokens. The head is copied so that an open bin does not keep its batch in memory."""
        doc_id, start, doc_tokens, ids = self
        head = ids[:length].copy()
        return Piece(doc_id, start, doc_tokens, head), Piece(
            doc_id, start + len(head), doc_tokens, ids[length:]
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_waste: float = 1 / 64,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and pack every token into exactly one sequence of at most ``capacity``.

    A sequence has a unique ``sequence_id``, its ``size_class``, ``n_tokens``, its unpadded ``token_ids`` as
    little-endian 32-bit integers, and its ``pieces``. ``max_waste`` is the fraction of a sequence that a document may
    leave unused before it is split again; with 1, only documents longer than a sequence are split.

    A null or empty text is encoded as just ``end_id``. Null ids pass through, duplicate rows are packed separately,
    and empty input gives empty output. The layout depends on the input's partitioning and row order, so materialize
    the result before reusing it.
    """
    if capacity < 1 or max_waste < 0:
        raise ValueError("capacity must be positive, and max_waste not negative")
    shared = SharedTokenizer(documents.sparkSession, tokenizer_path, _build_encoder)
    pack = partial(_pack_partition, shared, capacity, end_id, int(max_waste * capacity))
    return map_texts(
        select_id_and_text(documents), pack, _SEQUENCE_SCHEMA, keeps=shared.key
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its location in the document and in the sequence, and its ``token_ids``."""
    pieces = sequences.select(
        "sequence_id", "size_class", "token_ids", F.inline("pieces")
    )
    start_byte = (F.col("offset") * _TOKEN_ID_BYTES + 1).cast("int")
    n_bytes = (F.col("length") * _TOKEN_ID_BYTES).cast("int")
    token_ids = F.substring("token_ids", start_byte, n_bytes).alias("token_ids")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        token_ids,
    )


def pack_harmonic_bins(
    documents: Iterable[Piece], capacity: int, spare: int
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield the size class and pieces of each sequence. No piece wastes more than ``spare`` tokens of its slot."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for remainder in documents:
        while length := len(remainder.ids):
            size_class = capacity // length
            if not size_class or capacity // size_class - length > spare:
                length = capacity // (size_class + 1)
                size_class = capacity // length
            piece, remainder = remainder.cut(length)
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield size_class, open_bins.pop(size_class)
    remaining_pieces = (
        piece for _, pieces in sorted(open_bins.items()) for piece in pieces
    )
    for pieces in _pack_mixed_pieces(remaining_pieces, capacity):
        yield MIXED_CLASS, pieces


def _pack_mixed_pieces(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    current_bin, free_space = [], capacity
    for remainder in pieces:
        while len(remainder.ids):
            piece, remainder = remainder.cut(free_space)
            current_bin.append(piece)
            free_space -= len(piece.ids)
            if not free_space:
                yield current_bin
                current_bin, free_space = [], capacity
    if current_bin:
        yield current_bin


def _build_encoder(definition: str) -> SegmentEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return SegmentEncoder(
        lambda texts: (
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ),
        by_word=splits_at_white_space(json.loads(definition)),
    )


def _tokenize_batches(
    shared: SharedTokenizer, end_id: int, batches: Batches
) -> Iterator[Piece]:
    for batch in batches:
        ids, offsets = shared.get().encode(batch["text"])
        ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
        starts = offsets[1:-1] + np.arange(1, len(batch))
        for doc_id, doc_token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, starts)
        ):
            yield Piece(doc_id, 0, len(doc_token_ids), doc_token_ids)


def _pack_partition(
    shared: SharedTokenizer, capacity: int, end_id: int, spare: int, batches: Batches
) -> Batches:
    bins = pack_harmonic_bins(
        _tokenize_batches(shared, end_id, batches), capacity, spare
    )
    next_id = TaskContext.get().partitionId() << 32
    while bin_batch := list(
        islice(bins, max(1, BATCH_BYTES // (_TOKEN_ID_BYTES * max(capacity, 1024))))
    ):
        token_buffers = [
            b"".join(piece.ids.data for piece in pieces) for _, pieces in bin_batch
        ]
        yield pa.record_batch(
            {
                "sequence_id": np.arange(next_id, next_id + len(bin_batch)),
                "size_class": pa.array(
                    [size_class for size_class, _ in bin_batch], pa.int32()
                ),
                "n_tokens": [
                    len(buffer) // _TOKEN_ID_BYTES for buffer in token_buffers
                ],
                "token_ids": pa.array(token_buffers, pa.binary()),
                "pieces": pa.array(
                    [_build_piece_metadata(pieces) for _, pieces in bin_batch],
                    pa.list_(_PIECE_TYPE),
                ),
            }
        )
        next_id += len(bin_batch)


def _build_piece_metadata(pieces: list[Piece]) -> list[tuple]:
    offsets = accumulate((len(piece.ids) for piece in pieces), initial=0)
    return [
        (doc_id, start, len(ids), doc_tokens, offset)
        for (doc_id, start, doc_tokens, ids), offset in zip(pieces, offsets)
    ]
