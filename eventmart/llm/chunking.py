"""Content-defined chunking of text with a gear rolling hash.

A chunk starts at each word whose gear hash is the minimum of a sliding window of ``max_words`` words. This depends
only on nearby bytes, so an insertion only moves nearby boundaries. Unlike testing the hash against a mask, it also
bounds the chunk size without forced boundaries, which would shift with the preceding text.
"""

import numpy as np
import xxhash

from eventmart.llm.tasks import find_run_starts

# Rolling window size: a byte's contribution is shifted out of the hash after this many further bytes.
GEAR_WINDOW = 16

# Lookup table with a fixed pseudorandom number for each byte value.
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) & 0xFFFF for value in range(256)], np.uint16
)

# After this many bytes without whitespace (e.g. Chinese or encoded data), the hash also defines word boundaries.
MAX_WORD_BYTES = 32


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, doubling the window on each vectorised pass."""
    hashes, window_size = GEAR.take(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk boundaries as byte offsets, from 0 to the text length, and the word count before each.

    Chunks have up to ``max_words`` words, on average about half as many, and never split a character.
    """
    hashes = gear_hashes(data)
    starts = _find_word_starts(data, hashes)
    window_minima = hashes[starts - 1].astype(np.int64) << 32 | np.arange(len(starts))
    window_size = 1
    while window_size < max_words:
        step = min(window_size, max_words - window_size)
        window_minima = np.minimum(window_minima[step:], window_minima[:-step])
        window_size += step
    is_minimum = np.zeros(len(starts), bool)
    is_minimum[window_minima & 0xFFFFFFFF] = True
    min_idx = np.flatnonzero(is_minimum)
    return np.concatenate([[0], starts[min_idx], [len(data)]]), np.concatenate(
        [[0], min_idx + 1, [len(starts) + 1]]
    )


def chunk_digests(
    data: np.ndarray, max_words: int, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and 64-bit digest of each chunk, extended with adjacent chunks to reach ``min_words``.

    Short phrases repeat by chance in any large corpus, but a span this long repeats only in a duplicated passage.
    Each chunk is extended once forward and once backward, so that both the first and the last chunk of a passage
    are matched. Most of these spans coincide and are deduplicated. Starts and ends are both in ascending order.
    """
    boundaries, word_offsets = find_chunk_boundaries(data, max_words)
    count = len(boundaries)
    indices = np.arange(len(boundaries))
    end_idx = np.searchsorted(word_offsets, word_offsets + min_words)
    start_idx = np.searchsorted(word_offsets, word_offsets - min_words, "right") - 1
    span_keys = np.sort(
        np.concatenate(
            [
                (indices * count + end_idx)[end_idx < count],
                (start_idx * count + indices)[start_idx >= 0],
            ]
        )
    )
    span_keys = span_keys[find_run_starts(span_keys)]
    starts = boundaries[span_keys // count]
    ends = boundaries[span_keys % count]
    text = data.tobytes()
    digests = [
        xxhash.xxh3_64_intdigest(text[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return starts, ends, np.array(digests, np.uint64).view(np.int64)


def _find_word_starts(data: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of every word except the first."""
    is_whitespace = data <= ord(" ")
    near_whitespace = is_whitespace.copy()
    window_size = 1
    near_whitespace[:1] = True
    while window_size < MAX_WORD_BYTES:
        near_whitespace[window_size:] |= near_whitespace[:-window_size].copy()
        window_size *= 2
    is_boundary = is_whitespace[:-1]
    if not near_whitespace.all():
        is_char_start = data[1:] & 0xC0 != 0x80
        is_boundary = is_boundary | ~near_whitespace[:-1] & is_char_start & (
            hashes[:-1] < 1 << 14
        )
    return np.flatnonzero(is_boundary & ~is_whitespace[1:]) + 1
