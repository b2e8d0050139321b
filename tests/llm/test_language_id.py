"""Tests for language identification: GRU numerical gradient checks and accuracy on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from eventmart.llm import queries
from eventmart.llm.gru import PADDING, ByteGru
from eventmart.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import (
    documents,
    physical_plan,
    generate_text,
    read_test_table,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, collect_rows, get_dataset_path

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages. The first two have identical character frequencies and differ only in character order.
SYLLABLES = {"up": ["abc", "de"], "down": ["cba", "ed"], "far": ["жи", "ол"]}


def generate_sentence(lang, seed, num_words=40):
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_sentence(lang, n), lang)
        for lang, count in zip(SYLLABLES, (600, 20, 20))
        for n in range(count)
    ]
    edge_case_rows = [
        (None, None, "up"),
        (None, generate_sentence("up", 0), "up"),
        (1, "", "up"),
        (2, "123", "digits"),
        (3, "abc", None),
    ]
    return with_conflicting_columns(
        create_df(spark, rows + edge_case_rows, LABELLED_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, sample_rows=150, steps=80)


def make_small_network():
    network = ByteGru.untrained(
        labels=3, hidden=4, features=2, random=np.random.default_rng(0)
    )
    return ByteGru(
        {name: value.astype(float) for name, value in network.weights.items()}
    )


def test_backpropagation_matches_numerical_gradients():
    network = make_small_network()
    labels = np.array([2, 0])
    windows = np.array([[1, 2, 3, 1, 0, 2], [3, 3, 1, PADDING, PADDING, PADDING]]).T

    def compute_loss():
        return -np.log(
            network.label_positions(windows)[:, labels, [0, 1]][windows != PADDING]
        ).mean()

    for name, gradient in network.gradients(windows, labels).items():
        for index in np.ndindex(gradient.shape):
            baseline_loss = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            ), name
            network.weights[name][index] -= 1e-7


def test_network_uses_bidirectional_context_and_ignores_padding():
    def predict(*symbols):
        return make_small_network().label_positions(np.array([symbols]).T)[1, :, 0]

    assert predict(1, 2, 3, PADDING, PADDING) == pytest.approx(predict(1, 2, 3))
    assert predict(9, 2, 3) != pytest.approx(predict(1, 2, 3)) and predict(
        1, 2, 9
    ) != pytest.approx(predict(1, 2, 3))


def test_identifies_languages_of_held_out_documents(spark):
    true_labels = {row["doc_id"]: row["lang"] for row in read_test_table("documents")}
    result_df = queries.document_languages(spark, get_dataset_path("sf0.01"))
    rows = result_df.collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(result_df)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, "some words", "secret" if zlib.crc32(b"%d" % n) % 4 == 2 else "open")
        for n in range(40)
    ]
    create_df(spark, rows, LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_multiset(
        queries.document_languages(spark, str(tmp_path)).select("lang_pred")
    ) == {("open",): 40}


def test_prediction_uses_byte_order_and_full_text(model):
    mostly_down = f"{generate_sentence('up', 'head', 10_000)} {generate_sentence('down', 'tail', 30_000)}"
    predictions = model.judge(
        pa.array([*(generate_sentence(lang, "new") for lang in SYLLABLES), mostly_down])
    ).to_pylist()
    assert [prediction["lang_pred"] for prediction in predictions] == [
        *SYLLABLES,
        "down",
    ]
    assert predictions[-1]["byte_share"] == pytest.approx(0.75, abs=0.03)


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = train_language_model(labelled.repartition(3), sample_rows=150, steps=80)
    assert retrained.languages == model.languages == ("down", "far", "up")
    assert all(
        np.array_equal(retrained.network.weights[name], value)
        for name, value in model.network.weights.items()
    )


def test_classifies_and_filters_edge_case_rows(spark, model):
    mixed_text = " ".join(
        generate_sentence(lang, 1, 300).encode()[:1500].decode(errors="ignore")
        for lang in SYLLABLES
    )
    valid_rows = [
        (None, generate_sentence("far", 1)),
        (5, generate_sentence("up", 1)),
        (5, generate_sentence("up", 1)),
    ]
    docs_df = documents(
        spark, [(1, None), (2, ""), (3, "12 + 3 😀"), (4, mixed_text), *valid_rows]
    )
    assert collect_rows(identify_languages(docs_df, model).filter("doc_id < 4")) == [
        (n, "und", 0, 0) for n in (1, 2, 3)
    ]
    filtered_df = filter_by_language_score(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and collect_rows(filtered_df.select("doc_id", "text")) == valid_rows
    )
    assert collect_rows(identify_languages(documents(spark, []), model)) == []


def test_model_without_labels_predicts_undetermined_and_keeps_text_with_letters(spark):
    model = train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    docs_df = documents(spark, [(1, "words"), (2, "42")])
    assert collect_multiset(identify_languages(docs_df, model).select("lang_pred")) == {
        ("und",): 2
    }
    assert collect_rows(filter_by_language_score(docs_df, model).select("doc_id")) == [
        (1,)
    ]
