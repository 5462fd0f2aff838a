"""Test language identification: network gradients, held-out accuracy and edge cases."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from glucostride.llm import queries
from glucostride.llm.frames import bounded_sample
from glucostride.llm.gru import PADDING, BidirectionalGRU
from glucostride.llm.language_id import (
    identify_languages,
    keep_identified,
    train_language_model,
)
from tests.llm.building import documents, normalize_rows, edge_case_rows, table

# Synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"up": ["abc", "bcd", "cda"], "down": ["cba", "dcb", "adc"]}


def random_language_text(language, n_words, seed=0):
    return " ".join(Random(seed).choices(SYLLABLES[language], k=n_words))


def make_labelled_df(spark, rows):
    return table(spark, rows, text="string", lang="string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_language_text(language, 40, seed), language)
        for seed in range(20)
        for language in SYLLABLES
    ]
    invalid_rows = [
        (None, "up"),
        ("1234", "digits"),
        (random_language_text("up", 40), None),
    ]
    return train_language_model(make_labelled_df(spark, rows + invalid_rows), steps=60)


def test_sampling_balances_languages_despite_heavy_duplication(spark):
    rows = [
        (random_language_text(language, 40, seed), language)
        for seed in range(500)
        for language in SYLLABLES
    ]
    skewed_df = make_labelled_df(spark, rows + rows[:1] * 10_000).select("lang", "text")
    language_counts = dict(
        bounded_sample(skewed_df, 400, balanced_by="lang")
        .groupBy("lang")
        .count()
        .collect()
    )
    assert language_counts == pytest.approx({"up": 200, "down": 200}, abs=30)


def test_backpropagation_agrees_with_finite_differences():
    network = BidirectionalGRU(hidden=3, n_classes=3)
    rng = np.random.default_rng(1)
    windows = rng.integers(4, size=(7, 5))
    labels = rng.integers(3, size=5)
    windows[4:, 0] = PADDING

    def compute_loss():
        label_probs = network.probabilities(windows)[:, labels, np.arange(5)]
        return -np.log(label_probs[windows != PADDING]).mean(dtype=np.float64)

    for parameter, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        step = (0.01 * rng.normal(size=parameter.shape) * (gradient != 0)).astype(
            np.float32
        )
        parameter += step
        loss_plus = compute_loss()
        parameter -= 2 * step
        loss_minus = compute_loss()
        parameter += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02, abs=2e-7
        )


def test_padding_does_not_affect_predictions():
    network = BidirectionalGRU(hidden=4, n_classes=2)
    text = np.array([[1], [2], [3]])
    padded_probs = network.probabilities(np.vstack([text, [[PADDING]] * 4]))
    assert (
        padded_probs[:3] == pytest.approx(network.probabilities(text))
        and not padded_probs[3:].any()
    )


def test_pools_predictions_over_entire_text(model):
    mixed_text = (
        f"{random_language_text('up', 3000)} {random_language_text('down', 9000)}"
    )
    assert model.languages == ["down", "up"]
    assert model.pooled(pa.array([mixed_text]))[0] == pytest.approx(
        [0.75, 0.25], abs=0.02
    )


def test_labels_edge_case_rows_with_language_or_undetermined(spark, model):
    rows = [
        *edge_case_rows(),
        (1, random_language_text("up", 5)),
        (2, random_language_text("down", 5)),
        (3, "12 + 3 😀"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert normalize_rows(row[:1] for row in predictions) == normalize_rows(
        row[:1] for row in rows
    )
    assert all(0.5 <= row.score <= 1 or row[1:] == ("und", 0) for row in predictions)
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        None,
        3,
        900,
        901,
        902,
    }
    assert {row[:2] for row in predictions} > {(1, "up"), (2, "down")}


def test_filter_keeps_monolingual_documents_with_all_columns(spark, model):
    mixed_text = f"{random_language_text('up', 50)} {random_language_text('down', 50)}"
    docs_df = documents(
        spark,
        [(1, random_language_text("up", 50)), (2, mixed_text), (3, None), (4, "42")],
    )
    assert (
        keep_identified(docs_df, model, 0.8).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("a", "xx")], ("xx", 1))]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    model = train_language_model(make_labelled_df(spark, rows))
    assert (
        identify_languages(documents(spark, [(1, "abc")]), model).first()[1:]
        == expected
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample(spark, sample, sample_dir):
    true_labels = dict(sample.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and len(is_correct) > 150
        and np.mean(is_correct) > 0.98
    )
