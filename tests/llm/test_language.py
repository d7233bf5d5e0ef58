"""Tests for language identification, including gradient checks and accuracy on held-out documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from heatwise.llm import queries
from heatwise.llm.byte_cnn import PAD_BYTE, WINDOW_SIZE, Network, Windows, train_network
from heatwise.llm.language import (
    TrainingConfig,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.made_up import (
    SYLLABLES,
    make_edge_case_rows,
    make_corpus,
    get_physical_plan,
    generate_text,
)

FAST_TRAINING = TrainingConfig(max_documents=45, n_steps=60)


def make_labelled_rows() -> list[dict]:
    rng = random.Random(4)
    return [
        {"text": generate_text(rng, 50, lang), "lang": lang}
        for lang in [*["en"] * 300, *["de"] * 30, *["el"] * 4]
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_corpus(spark, make_labelled_rows()), FAST_TRAINING)


def test_windows_cover_every_byte_once():
    texts = ["", "É" * 200, "a" * WINDOW_SIZE, "b"]
    windows = Windows.of(pa.array(texts))
    for index, text in enumerate(texts):
        text_bytes = windows.data[windows.owner == index, :WINDOW_SIZE].ravel()
        assert text_bytes[text_bytes != PAD_BYTE].tobytes() == text.lower().encode()
        assert windows.weight[windows.owner == index].sum() == len(text.encode())


def test_gradients_match_finite_differences():
    windows = np.random.default_rng(0).integers(97, 123, (6, WINDOW_SIZE + 4), np.uint8)
    labels = np.arange(6) % 3
    network = Network(
        *[
            weights.astype(float)
            for weights in train_network(windows, labels, 2, n_steps=1, seed=0)
        ]
    )

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        weights[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient[max_index], rel=1e-3
        )


def test_model_learns_rare_languages_and_predicts_from_full_text(model):
    rng = random.Random(9)
    texts = [
        *(generate_text(rng, 8, lang) for lang in SYLLABLES),
        f"{generate_text(rng, 2000)} {generate_text(rng, 4000, 'de')}",
    ]
    languages, scores = model.predict(pa.array(texts))
    assert languages.tolist() == [*SYLLABLES, "de"] and 0.5 < scores[-1] < 0.8


def test_fit_ignores_row_order_and_duplicates(spark, model):
    refit_model = fit_language_model(
        make_corpus(spark, make_labelled_rows()[::-1] + make_labelled_rows()[:50]),
        FAST_TRAINING,
    )
    assert all(
        np.array_equal(*pair) for pair in zip(model.network, refit_model.network)
    )


def test_language_identification_handles_edge_cases(awkward_docs, no_docs, model):
    predictions_df = identify_languages(awkward_docs, model)
    rows = predictions_df.collect()
    assert len(rows) == len(
        make_edge_case_rows()
    ) and "Exchange" not in get_physical_plan(predictions_df)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in SYLLABLES and 0 < row.score <= 1)
            if has_letter
            else row.lang_pred == "und"
        )

    rows_with_letters = Counter(
        row for row in awkward_docs.collect() if any(map(str.isalpha, row.text or ""))
    )
    untrained_model = fit_language_model(no_docs)
    assert (
        Counter(
            drop_unidentified(
                awkward_docs, fit_language_model(awkward_docs, FAST_TRAINING), 0
            ).collect()
        )
        == rows_with_letters
    )
    assert (
        Counter(drop_unidentified(awkward_docs, untrained_model).collect())
        == rows_with_letters
    )
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(awkward_docs, untrained_model).collect()
    } == {("und", 0)}
    assert identify_languages(no_docs, model).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, small_dir, sample_docs):
    held_out = [
        row for row in queries.languages(spark, small_dir).collect() if row.held_out
    ]
    assert 0.2 < len(held_out) / len(sample_docs) < 0.45
    assert (
        np.mean([row.lang_pred == sample_docs[row.doc_id].lang for row in held_out])
        > 0.95
    )
