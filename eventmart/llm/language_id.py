"""Language identification with a byte-level bidirectional recurrent network.

Each text is processed in full as consecutive windows. The network predicts language probabilities for every byte,
and these are mean-pooled into document probabilities. Training uses a bounded sample of labelled rows, and
inference is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.documents import text_or_empty
from eventmart.llm.gru import PADDING, ByteGru
from eventmart.llm.learning import Weights, optimize_with_adam
from eventmart.llm.tasks import (
    flatten_bytes,
    lengths_to_offsets,
    limit_arrow_batch_size,
    ship_package,
    task_memory,
)

UNDETERMINED = "und"
WINDOW_BYTES = 96

# More distinct labels than this indicates bad input, such as a column that does not contain languages.
MAX_LANGUAGES = 1000

_BYTE_FEATURES = 8
_WINDOWS_PER_UPDATE = 64
_WINDOWS_PER_BATCH = 512
_PROBABILITIES_PER_BATCH = 1 << 21
_EXCERPT_CHARS = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. A model with no languages always predicts ``und``."""

    languages: tuple[str, ...]
    network: ByteGru

    def judge(self, texts: pa.Array) -> pa.Array:
        """Predict the language of each text, returning ``lang_pred``, ``score`` and ``byte_share``."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        shares = np.zeros(len(texts))
        has_letters = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letters.any():
            probabilities, vote_shares = self._pool(
                *flatten_bytes(texts.filter(has_letters))
            )
            best_idx = probabilities.argmax(axis=1)
            labels[has_letters] = np.array(self.languages, object)[best_idx]
            scores[has_letters] = np.minimum(probabilities.max(axis=1), 1)
            shares[has_letters] = vote_shares[np.arange(len(best_idx)), best_idx]
        predictions = {
            "lang_pred": pa.array(labels, pa.string()),
            "score": scores,
            "byte_share": shares,
        }
        return pa.record_batch(predictions).to_struct_array()

    def _pool(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, per text and language, the mean probability and the share of bytes classified as that language."""
        lengths = np.diff(offsets)
        window_counts = -(-lengths // WINDOW_BYTES)
        text_idx = np.repeat(np.arange(len(lengths)), window_counts)
        starts = (
            offsets[text_idx]
            + (np.arange(len(text_idx)) - lengths_to_offsets(window_counts)[text_idx])
            * WINDOW_BYTES
        )
        totals = np.zeros((2, len(lengths), len(self.languages)))
        batch_size = min(
            _WINDOWS_PER_BATCH,
            _PROBABILITIES_PER_BATCH // (WINDOW_BYTES * len(self.languages)),
        )
        for batch_start in range(0, len(text_idx), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            byte_probs = self.network.label_positions(
                _extract_byte_windows(data, starts[batch], offsets[text_idx[batch] + 1])
            )
            is_top_label = (byte_probs == byte_probs.max(axis=1, keepdims=True)) & (
                byte_probs > 0
            )
            np.add.at(
                totals[0], text_idx[batch], byte_probs.sum(axis=0).T.astype(float)
            )
            np.add.at(
                totals[1],
                text_idx[batch],
                is_top_label.sum(axis=0, dtype=np.uint16).T.astype(float),
            )
        return totals / lengths[:, None]


def train_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 8000,
    hidden_size: int = 12,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on excerpts of up to ``sample_rows`` rows, balanced by language.

    Rows with a null or ``und`` label, or with no letters, are ignored. If no rows remain, the model has no
    languages. Training is deterministic regardless of how the input is partitioned.
    """
    sample = _balanced_sample(labelled_docs, sample_rows, seed)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    languages = tuple(labels.dictionary.to_pylist())
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(len(languages), hidden_size, _BYTE_FEATURES, rng)
    data, offsets = flatten_bytes(sample["excerpt"])
    label_offsets = lengths_to_offsets(np.bincount(labels.indices.to_numpy()))

    def compute_batch_gradients() -> Weights:
        batch_labels = rng.integers(len(languages), size=_WINDOWS_PER_UPDATE)
        rows = rng.integers(
            label_offsets[batch_labels], label_offsets[batch_labels + 1]
        )
        text_starts = offsets[rows]
        text_ends = offsets[rows + 1]
        window_starts = rng.integers(
            text_starts,
            np.maximum(text_starts, text_ends - WINDOW_BYTES),
            endpoint=True,
        )
        return network.gradients(
            _extract_byte_windows(data, window_starts, text_ends), batch_labels
        )

    if len(languages) > 1:
        optimize_with_adam(network.weights, compute_batch_gradients, steps, rate=0.03)
    return LanguageModel(languages, network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, its predicted language ``lang_pred``, and two confidence measures from 0 to 1.

    ``score`` is the mean-pooled probability, and ``byte_share`` is the share of bytes classified as that language.
    Only the text is used. Null texts and texts with no letters get ``und`` and zeros. Null and duplicate ids are kept.
    """
    return documents.select(
        "doc_id", _predict_language(documents, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the full rows whose predicted language scores above ``min_score``, which excludes ``und``.

    A model with no languages cannot score texts, so every row that contains a letter is kept.
    """
    if not model.languages:
        return documents.filter(text_or_empty().rlike(r"\p{L}"))
    return documents.filter(_predict_language(documents, model)["score"] > min_score)


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_memory():
            yield from map(model.judge, batches)

    ship_package(documents.sparkSession)
    limit_arrow_batch_size(documents.sparkSession)
    return F.arrow_udf(
        predict_batches, "lang_pred string, score double, byte_share double"
    )(text_or_empty())


def _extract_byte_windows(
    data: np.ndarray, window_starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    positions = window_starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < text_ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )


def _balanced_sample(labelled_docs: DataFrame, sample_rows: int, seed: int) -> pa.Table:
    """Return a sorted sample of ``lang`` and ``excerpt``. Each language is downsampled by hash before ranking."""
    text = text_or_empty()
    lang = F.col("lang").cast("string")
    valid_docs = labelled_docs.filter((lang != UNDETERMINED) & text.rlike(r"\p{L}"))
    counts = valid_docs.groupBy(lang).count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return pa.schema({"lang": pa.string(), "excerpt": pa.string()}).empty_table()
    count_by_lang = F.create_map(*(F.lit(value) for pair in counts for value in pair))
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 11)
    start = (
        F.pmod(
            row_hash, F.greatest(F.length(text) - _EXCERPT_CHARS, F.lit(0)) + 1
        ).cast("int")
        + 1
    )
    approx_rank = row_hash / float(1 << 53) * count_by_lang[lang]
    candidates = valid_docs.filter(approx_rank < sample_rows / len(counts)).select(
        approx_rank.alias("turn"),
        lang.alias("lang"),
        F.substring(text, start, _EXCERPT_CHARS).alias("excerpt"),
    )
    sample = candidates.orderBy(*candidates.columns).limit(sample_rows).toArrow()
    return sample.sort_by([("lang", "ascending"), ("excerpt", "ascending")])
