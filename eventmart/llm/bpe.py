"""Streaming byte-pair encoding (BPE) and decoding.

Appending text can only change tokens within a bounded distance of a word's end, and the merge list alone determines
that bound (see Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder buffers that many bytes
and emits all earlier tokens, so its memory use does not grow with text or word length. The decoder buffers only an
incomplete UTF-8 sequence.

Vocabularies are byte-level BPE files from the ``tokenizers`` library. The file's own normalizer and pre-tokenizer are
applied to the stream so that the Unicode tables match; merging and decoding are implemented here.
"""

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from eventmart.llm.segments import splits_at_white_space
from eventmart.llm.tasks import flatten_bytes

# The pre-tokenizer needs fewer than this many characters of lookahead to determine a word boundary.
_SPLIT_LOOKAHEAD = 4
_CHARS_PER_CHUNK = 1024
_WORD_CACHE_SIZE = 200_000
_NO_MERGE_RANK = 1 << 30


def compute_required_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return how many symbols must follow a token before further input can no longer change it.

    Consider the end of the prefix on which the tokenizations of two continuations agree. A merge shifts this
    boundary left by the length of its left token, but only if its right token immediately follows the boundary.
    ``max_shift`` tracks the largest possible shift for each token in that position. This requires a properly
    ordered merge list: no merge may produce a token that an earlier merge uses.
    """
    max_shift: dict[str, int] = defaultdict(int)
    for left, right in merges:
        if left + right in max_shift:
            raise ValueError(
                f"the merge list makes {left + right!r} twice, or after using it"
            )
        max_shift[left] = max_shift[left + right] = max(
            max_shift[left], max_shift[right] + len(left)
        )
    return max(max_shift.values(), default=0)


class Vocabulary:
    """BPE lookup tables built from a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        decoder_type = (spec["decoder"] or {}).get("type")
        has_unsupported_options = any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if (
            model["type"] != "BPE"
            or has_unsupported_options
            or decoder_type not in (None, "ByteLevel")
            or not splits_at_white_space(spec)
        ):
            raise ValueError(
                "only plain byte-level BPE whose words end at white space can be streamed"
            )
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {merge: rank for rank, merge in enumerate(merges)}
        self.word_end = model.get("end_of_word_suffix") or ""
        # Add one because the last symbol may still receive the end-of-word suffix, making it a different symbol.
        self.lookahead = compute_required_lookahead(merges) + 1
        self.window = 2 * self.lookahead + max(map(len, self.ids))
        self.ending_ids = lru_cache(_WORD_CACHE_SIZE)(self._ending_ids)

        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.longest_added = max(map(len, self.added), default=1)
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        preprocessor_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_spec))
        self.normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self.split_words = preprocessor.pre_tokenizer.pre_tokenize_str

        # Without a decoder, tokens decode to their raw vocabulary strings, separated by spaces.
        self.separator = b"" if decoder_type else b" "
        to_bytes = _token_to_bytes if decoder_type else str.encode
        token_to_id = {**self.ids, **self.added}
        id_to_bytes = {
            token_id: self.separator + to_bytes(token)
            for token, token_id in token_to_id.items()
        }
        self.spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )

    def merge(self, symbols: list[str]) -> list[str]:
        """Merge the lowest-ranked pair in place, leftmost first on ties, until no merge applies."""
        get_rank = self.ranks.get
        ranks = [get_rank(pair, _NO_MERGE_RANK) for pair in pairwise(symbols)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE_RANK:
            index = ranks.index(min_rank)
            symbols[index] += symbols.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(
                    (symbols[index - 1], symbols[index]), _NO_MERGE_RANK
                )
            if index < len(ranks):
                ranks[index] = get_rank(
                    (symbols[index], symbols[index + 1]), _NO_MERGE_RANK
                )
        return symbols

    def _ending_ids(self, symbols: str) -> tuple[int, ...]:
        """Encode the final symbols of a word (usually the entire word) as token IDs."""
        return tuple(
            map(
                self.ids.__getitem__,
                self.merge([*symbols[:-1], symbols[-1] + self.word_end]),
            )
        )


class StreamingEncoder:
    """Incremental encoder whose token IDs do not depend on how the text is chunked. :meth:`finish` resets it.

    Only a run of combining marks is buffered in full, because normalization may reorder it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._raw = self._normalized = self._word = ""

    @property
    def held_back(self) -> int:
        """The number of buffered characters and symbols awaiting more input."""
        return len(self._raw) + len(self._normalized) + len(self._word)

    def feed(self, text: str) -> list[int]:
        """Consume ``text`` and return the token IDs that further input can no longer change."""
        ids: list[int] = []
        for start in range(0, len(text), _CHARS_PER_CHUNK):
            self._take_raw(text[start : start + _CHARS_PER_CHUNK], False, ids)
        return ids

    def finish(self, text: str = "") -> list[int]:
        """Consume ``text`` as the final chunk, flush the buffers and return the remaining token IDs."""
        ids = self.feed(text[:-_CHARS_PER_CHUNK])
        self._take_raw(text[-_CHARS_PER_CHUNK:], True, ids)
        return ids

    def _take_raw(self, text: str, is_final: bool, ids: list[int]) -> None:
        """Extract added tokens and normalize, buffering any tail that an added token or combining mark could affect."""
        vocabulary = self.vocabulary
        *complete_parts, tail = vocabulary.split_added(self._raw + text)
        for prefix, token in zip(complete_parts[::2], complete_parts[1::2]):
            self._take_normalized(vocabulary.normalize(prefix), True, ids)
            ids.append(vocabulary.added[token])
        boundary = len(tail)
        if not is_final:
            boundary = next(
                (
                    i
                    for i in range(boundary - vocabulary.longest_added, 0, -1)
                    if _is_normalization_boundary(tail[i])
                ),
                0,
            )
        self._raw = tail[boundary:]
        self._take_normalized(vocabulary.normalize(tail[:boundary]), is_final, ids)

    def _take_normalized(self, text: str, is_final: bool, ids: list[int]) -> None:
        """Pre-tokenize and encode normalized text, buffering the tail where word boundaries may still change."""
        text, self._normalized = self._normalized + text, ""
        for symbols, (start, end) in self.vocabulary.split_words(text):
            if is_final or end + _SPLIT_LOOKAHEAD <= len(text):
                self._take_symbols(symbols, True, ids)
                continue
            tail_start = max(start, end - _SPLIT_LOOKAHEAD)
            self._take_symbols(
                symbols[: len(text[start:tail_start].encode())], False, ids
            )
            self._normalized = text[tail_start:]
            return

    def _take_symbols(self, symbols: str, is_word_end: bool, ids: list[int]) -> None:
        """Apply merges one window at a time, emitting the tokens that are followed by the full lookahead."""
        vocabulary = self.vocabulary
        word = self._word + symbols
        while len(word) > vocabulary.window:
            offset = 0
            for token in vocabulary.merge(list(word[: vocabulary.window])):
                if offset + len(token) + vocabulary.lookahead > vocabulary.window:
                    break
                ids.append(vocabulary.ids[token])
                offset += len(token)
            word = word[offset:]
        if is_word_end:
            ids.extend(vocabulary.ending_ids(word))
        self._word = "" if is_word_end else word


class StreamingDecoder:
    """Incremental decoder whose text does not depend on how the token IDs are chunked. :meth:`finish` resets it.

    Its state is an incomplete UTF-8 sequence and whether any token has been decoded yet. Invalid UTF-8 is
    replaced with U+FFFD, and out-of-vocabulary IDs are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._unfinished, self._begun = b"", False

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode ``ids``, buffering any incomplete trailing UTF-8 sequence."""
        ids = np.asarray(ids, np.int64)
        token_bytes = self.vocabulary.spellings
        data = flatten_bytes(
            token_bytes.take(ids[(ids >= 0) & (ids < len(token_bytes))])
        )[0].tobytes()
        if data and not self._begun:
            data, self._begun = data.removeprefix(self.vocabulary.separator), True
        data = self._unfinished + data
        boundary = len(data) - _count_incomplete_utf8_bytes(data)
        self._unfinished = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def finish(self) -> str:
        """Reset the decoder, flushing any incomplete UTF-8 sequence as U+FFFD."""
        tail, self._unfinished, self._begun = self._unfinished, b"", False
        return tail.decode(errors="replace")


def _count_incomplete_utf8_bytes(data: bytes) -> int:
    """Count the trailing bytes that form an incomplete UTF-8 sequence."""
    for num_bytes, byte in enumerate(reversed(data[-3:]), start=1):
        if byte & 0xC0 != 0x80:
            expected_length = 1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
            return num_bytes if num_bytes < expected_length else 0
    return 0


def _is_normalization_boundary(character: str) -> bool:
    """Check that a character cannot combine with the previous one, unlike marks and Hangul vowel or final jamo."""
    return (
        unicodedata.category(character)[0] != "M"
        and not 0x1160 <= ord(character) <= 0x11FF
    )


def _build_byte_alphabet() -> dict[str, int]:
    """Map visible Latin-1 characters to their own byte, and code points from U+0100 to the remaining bytes in order."""
    non_printable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + non_printable.index(byte) if byte in non_printable else byte): byte
        for byte in range(256)
    }


_CHAR_TO_BYTE = _build_byte_alphabet()


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
