"""Cached tokenization that encodes each distinct word in a batch only once.

If a tokenizer splits at whitespace, a text's token ids are the concatenated ids of its segments. A segment is a
word with its leading whitespace, or the punctuation that follows it. A small number of segments make up most of
any corpus, so their token ids are cached.
"""

import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

from eventmart.llm.tasks import to_binary_array, flatten_bytes

# Pre-tokenizer regex used by tokenizers that drop whitespace and add end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_DROP_WHITE_SPACE = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITE_SPACE = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_END_IN_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

SEGMENT_CACHE_SIZE = 600_000
_MAX_CACHED_SEGMENT_LENGTH = 48
_ENCODE_BATCH_SIZE = 4096


def splits_at_white_space(spec: dict) -> bool:
    """Return whether a parsed tokenizer config is known to split wherever whitespace follows non-whitespace."""
    pre_tokenizers = _steps(spec["pre_tokenizer"], "pretokenizers")
    if (
        not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
    ):
        return False
    safe_normalizers = ({"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_WHITE_SPACE)
    added_tokens = spec["added_tokens"]
    contents = [token["content"] for token in added_tokens]
    return (
        pre_tokenizers[:-1]
        == ([] if pre_tokenizers[-1].get("use_regex", True) else [_DROP_WHITE_SPACE])
        and all(
            step in safe_normalizers
            for step in _steps(spec["normalizer"], "normalizers")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and not any(re.search(r"[\s,.]", content) for content in contents)
        and not any(
            content in other
            for content in contents
            for other in contents
            if content != other
        )
    )


class SegmentEncoder:
    """Caches token ids per segment, calling ``encode`` on a miss. If ``by_word`` is false, each text is one segment."""

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        by_word: bool = True,
    ):
        self._encode, self._by_word = encode, by_word
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        if self._by_word:
            boundaries[1:-1] = _segment_end_mask(data)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = pa.array(self._packed_ids(distinct_segments), pa.large_binary())
        ids, byte_offsets = flatten_bytes(packed_ids.take(segments.indices))
        return (
            ids.view(np.int32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _packed_ids(self, segments: list[bytes]) -> list[bytes]:
        if len(self._remembered) > SEGMENT_CACHE_SIZE:
            # Frequent segments tend to be cached early, so keep the older half and evict the rest.
            self._remembered = dict(
                islice(self._remembered.items(), SEGMENT_CACHE_SIZE // 2)
            )
        packed_ids = list(map(self._remembered.get, segments))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), _ENCODE_BATCH_SIZE):
            indices = cache_misses[start : start + _ENCODE_BATCH_SIZE]
            for index, ids in zip(
                indices,
                self._encode([segments[i].decode(errors="replace") for i in indices]),
            ):
                packed_ids[index] = array("i", ids).tobytes()
                if len(segments[index]) <= _MAX_CACHED_SEGMENT_LENGTH:
                    self._remembered[segments[index]] = packed_ids[index]
        return packed_ids


def _segment_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over all bytes except the last, marking those that end a segment.

    A segment ends where a space or line feed follows a character known not to be whitespace, or where a comma or
    period follows a lowercase ASCII letter.
    """
    byte, next_byte = data[:-1], data[1:]
    is_non_space = byte > ord(" ")
    non_ascii_indices = np.flatnonzero(byte >= 0x80)
    is_non_space[non_ascii_indices] = ~_MAY_END_IN_SPACE[data[non_ascii_indices - 1]]
    before_space = is_non_space & ((next_byte == ord(" ")) | (next_byte == ord("\n")))
    return before_space | (byte >= ord("a")) & (byte <= ord("z")) & (
        (next_byte == ord(",")) | (next_byte == ord("."))
    )


def _steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []
