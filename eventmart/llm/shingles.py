"""Word shingle sets and a global shingle ordering by ascending frequency.

Text is ASCII-lowercased and split into words on ASCII whitespace. Each shingle is identified by a 57-bit hash and
each set by a 64-bit hash, its ``set_id``, so duplicate texts count once. A shingle's sort key has the log of its
frequency (the number of sets containing it) in the high bits and its hash in the low bits.

There are about as many shingles as words, so they are shuffled as packed arrays: one row per batch and bucket.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.documents import version, text_or_empty
from eventmart.llm.tasks import (
    Batches,
    to_binary_array,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    find_run_starts,
)
from eventmart.operators.joins import get_shuffle_partitions
from eventmart.sources.scratch import Store

HASH_BITS = 57
HASH_MASK = (1 << HASH_BITS) - 1

# Target bucket size, which determines the bucket count. Each bucket must fit in a single task's memory.
SHINGLES_PER_BUCKET = 1_500_000

# A shingle is hot if it occurs in at least this many sets in one batch. The hottest are salted to avoid bucket skew.
# No other shingle can account for more than about 1/100,000 of all occurrences.
HOT_SHINGLE_BATCH_THRESHOLD = 5
MAX_HOT_SHINGLES = 1 << 17

# Shingles are counted in this many sequential hash splits, so only one split is shuffled at a time.
NUM_HASH_SPLITS = 2

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_SHINGLE_STATS_SCHEMA = (
    "documents array<struct<version:struct<doc_id:long,text_hash:long>,set_id:long,size:long>>, "
    "frequent array<struct<shingle:long,holders:long>>"
)
_POSTINGS_SCHEMA = "bucket int, set_ids binary, shingles binary"
_ORDERED_SETS_SCHEMA = (
    "set_id long, size long, family long, prefix array<long>, keys binary"
)


@dataclass(frozen=True)
class JaccardThreshold:
    """Jaccard similarity threshold, stored as a fraction so that boundary comparisons are exact."""

    numerator: int
    denominator: int

    def reached(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the threshold, given their overlap and the sum of their sizes."""
        return overlap * self.denominator >= (total_size - overlap) * self.numerator

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of this size needs with another set to meet the threshold."""
        return -(-size * self.numerator // self.denominator)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    boundaries = np.flatnonzero(
        np.diff(
            (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r")), prepend=True
        )
    )
    word_hashes = _hash_words(data, boundaries[::2], boundaries[1::2] - boundaries[::2])
    word_counts = np.diff(np.searchsorted(boundaries[::2], offsets))

    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), width), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        _mix_into_hashes(shingles, padded[i : i + len(shingles)])
    shingles = (shingles >> 64 - HASH_BITS).view(np.int64)
    lengths = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + length])
        for start, length in zip(starts.tolist(), lengths.tolist())
    )
    return [hashes[find_run_starts(hashes)] for hashes in sorted_shingles]


def build_ordered_sets(
    documents: DataFrame, width: int, threshold: JaccardThreshold, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``version``, ``set_id`` and ``size``, and the sets with enough shared shingles to match.

    Each candidate set has ``keys``, its shingle keys in global order, excluding shingles unique to that set;
    ``prefix``, the leading keys, which must overlap the prefix of any similar set; and ``family``, its minimum
    hash, which similar sets are likely to share.
    """
    spark = documents.sparkSession
    texts = documents.select(version().alias("version"), text_or_empty().alias("text"))
    shingle_stats = store(
        map_texts(texts, partial(_compute_shingle_stats, width), _SHINGLE_STATS_SCHEMA)
    )
    document_sets = shingle_stats.select(F.inline("documents"))
    total_shingles = document_sets.agg(F.sum("size")).first()[0] or 0
    buckets = max(
        get_shuffle_partitions(spark),
        math.ceil(total_shingles / NUM_HASH_SPLITS / SHINGLES_PER_BUCKET),
    )

    hot = spark.sparkContext.broadcast(
        _select_hot_shingles(shingle_stats.select(F.inline("frequent")))
    )

    def find_shared_postings(share: int) -> DataFrame:
        postings = map_texts(
            texts.select("text"),
            partial(_emit_postings, width, share, buckets, hot),
            _POSTINGS_SCHEMA,
        )
        by_bucket = postings.repartitionById(buckets, "bucket").groupBy("bucket")
        return store(
            by_bucket.applyInArrow(
                lambda rows: _filter_shared_shingles(rows, buckets, hot),
                _POSTINGS_SCHEMA,
            )
        )

    shared_postings = reduce(
        DataFrame.union, map(find_shared_postings, range(NUM_HASH_SPLITS))
    )
    hot.unpersist()

    sizes = document_sets.select(
        F.pmod("set_id", F.lit(buckets)).cast("int").alias("bucket"), "set_id", "size"
    ).distinct()
    cogrouped = shared_postings.groupBy("bucket").cogroup(sizes.groupBy("bucket"))
    return document_sets, store(
        cogrouped.applyInArrow(
            lambda rows, set_sizes: _assemble_ordered_sets(rows, set_sizes, threshold),
            _ORDERED_SETS_SCHEMA,
        )
    )


def _mix_into_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` into ``hashes`` in place, using two xorshift-multiply rounds to avalanche the bits."""
    hashes += values
    for _ in range(2):
        hashes ^= hashes >> 31
        hashes *= _GOLDEN_RATIO
    return hashes


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all words in vectorized 8-byte blocks. The rare words over 64 bytes are hashed individually."""
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = lengths.astype(np.uint64) * _GOLDEN_RATIO
    pending = np.arange(len(starts))
    for offset in range(0, 64, 8):
        remaining = lengths[pending] - offset
        word_bytes = blocks[starts[pending] + offset] << (
            8 * np.maximum(8 - remaining, 0)
        ).view(np.uint64)
        hashes[pending] = _mix_into_hashes(hashes[pending], word_bytes)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(shingles.tobytes()) for shingles in sets], np.uint64
    ).view(np.int64)


def _distinct_postings(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate a batch's sets and return their postings as parallel arrays of set ids and shingles."""
    set_ids, first_indices = np.unique(_set_ids(sets), return_index=True)
    distinct_sets = [sets[i] for i in first_indices]
    return np.repeat(set_ids, list(map(len, distinct_sets))), np.concatenate(
        distinct_sets
    )


def _compute_shingle_stats(width: int, batches: Batches) -> Batches:
    for batch in batches:
        sets = build_shingle_sets(batch["text"], width)
        shingles, frequencies = np.unique(
            _distinct_postings(sets)[1], return_counts=True
        )
        is_hot = frequencies >= HOT_SHINGLE_BATCH_THRESHOLD
        documents = {
            "version": batch["version"],
            "set_id": _set_ids(sets),
            "size": list(map(len, sets)),
        }
        frequent_shingles = {
            "shingle": shingles[is_hot],
            "holders": frequencies[is_hot],
        }
        yield pa.record_batch(
            {
                "documents": _to_single_list_array(documents),
                "frequent": _to_single_list_array(frequent_shingles),
            }
        )


def _to_single_list_array(columns: dict) -> pa.Array:
    structs = pa.record_batch(columns).to_struct_array()
    return pa.ListArray.from_arrays([0, len(structs)], structs)


def _select_hot_shingles(frequent_shingles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``MAX_HOT_SHINGLES`` of the most frequent shingles, sorted by hash, and their observed counts."""
    totals = frequent_shingles.groupBy("shingle").agg(F.sum("holders").alias("holders"))
    top = (
        totals.orderBy(F.desc("holders"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return top["shingle"].to_numpy(), top["holders"].to_numpy()


def _emit_postings(
    width: int, share: int, buckets: int, hot: Broadcast, batches: Batches
) -> Batches:
    hot_shingles = pa.array(hot.value[0])
    for batch in batches:
        set_ids, shingles = _distinct_postings(build_shingle_sets(batch["text"], width))
        split_indices = np.flatnonzero(shingles * NUM_HASH_SPLITS >> HASH_BITS == share)
        set_ids = set_ids[split_indices]
        shingles = shingles[split_indices]
        is_hot = pc.is_in(shingles, hot_shingles).to_numpy(zero_copy_only=False)
        yield _pack_postings_by_bucket(
            np.where(is_hot, set_ids, shingles) % buckets, set_ids, shingles
        )


def _pack_postings_by_bucket(
    buckets: np.ndarray, set_ids: np.ndarray, shingles: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, preserving their order so that repeated set ids compress well."""
    sort_keys = np.sort(buckets << 32 | np.arange(len(buckets)))
    order = sort_keys & 0xFFFFFFFF
    buckets = sort_keys >> 32
    starts = find_run_starts(buckets)
    offsets = np.append(starts, len(order))
    packed = {
        "set_ids": to_binary_array(set_ids[order], offsets),
        "shingles": to_binary_array(shingles[order], offsets),
    }
    return pa.record_batch({"bucket": buckets[starts].astype(np.int32), **packed})


def _unpack_postings(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(rows["set_ids"])[0].view(np.int64), flatten_bytes(
        rows["shingles"]
    )[0].view(np.int64)


def _filter_shared_shingles(rows: pa.Table, buckets: int, hot: Broadcast) -> pa.Table:
    """Count a bucket's shingles and return the sort keys of those in multiple sets, rebucketed by set id."""
    set_ids, shingles = _unpack_postings(rows)
    hot_shingles, hot_frequencies = hot.value
    sorted_shingles = np.sort(shingles)
    candidates = np.concatenate(
        [sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]], hot_shingles]
    )
    postings = pa.table({"set_id": set_ids, "shingle": shingles}).filter(
        pc.is_in(shingles, pa.array(candidates))
    )
    distinct = (
        postings.group_by(["set_id", "shingle"], use_threads=False)
        .aggregate([])
        .sort_by("set_id")
    )
    set_ids = distinct["set_id"].to_numpy()
    shingles = distinct["shingle"].to_numpy()

    hashes, inverse, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    _, local_indices, hot_indices = np.intersect1d(
        hashes, hot_shingles, assume_unique=True, return_indices=True
    )
    frequencies[local_indices] = hot_frequencies[hot_indices]
    keys = np.log2(frequencies).astype(np.int64) << HASH_BITS | hashes
    is_shared = frequencies[inverse] > 1
    return pa.table(
        _pack_postings_by_bucket(
            set_ids[is_shared] % buckets, set_ids[is_shared], keys[inverse[is_shared]]
        )
    )


def _assemble_ordered_sets(
    rows: pa.Table, set_sizes: pa.Table, threshold: JaccardThreshold
) -> pa.Table:
    posting_set_ids, keys = _unpack_postings(rows)
    order = np.argsort(posting_set_ids)
    posting_set_ids, keys = posting_set_ids[order], keys[order]
    starts = find_run_starts(posting_set_ids)
    set_ids = posting_set_ids[starts]
    counts = np.diff(starts, append=len(posting_set_ids))
    sizes = set_sizes["size"].take(pc.index_in(set_ids, set_sizes["set_id"])).to_numpy()
    prefix_lengths = counts - threshold.least_overlap(sizes) + 1
    is_candidate = prefix_lengths > 0
    sets = [
        np.sort(keys[start : start + count])
        for start, count in zip(starts[is_candidate], counts[is_candidate])
    ]
    return pa.table(
        {
            "set_id": set_ids[is_candidate],
            "size": sizes[is_candidate],
            "family": pa.array(
                [(set_keys & HASH_MASK).min() for set_keys in sets], pa.int64()
            ),
            "prefix": pa.array(
                [
                    set_keys[:length]
                    for set_keys, length in zip(sets, prefix_lengths[is_candidate])
                ],
                pa.list_(pa.int64()),
            ),
            "keys": pa.array([set_keys.tobytes() for set_keys in sets], pa.binary()),
        }
    )
