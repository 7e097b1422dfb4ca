"""Tests for language identification. Two of the synthetic languages differ only in letter order."""

from random import Random

import numpy as np
import pytest

from reelgauge.llm.gru import ByteGru, pad_sequences
from reelgauge.llm.language import (
    LanguageModel,
    find_language_spans,
    identify_languages,
)

SYLLABLES = {
    "up": ["abc", "bcd", "cde "],
    "down": ["cba", "dcb", " edc"],
    "far": ["灯", "台", "守"],
}


def generate_language_text(language, n_syllables, random=Random(11)):
    return "".join(random.choices(SYLLABLES[language], k=n_syllables))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, 40), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    rows += [(None, "none"), ("123", "digits"), ("abc", None)]
    return LanguageModel.fit(
        spark.createDataFrame(rows, "text string, lang string"), n_steps=80
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weight.astype(float) for weight in ByteGru.random(4, 3, rng).weights)
    )
    inputs = pad_sequences([b"abcab", b"ca"], 5)
    labels = np.array([2, 0])

    def compute_loss():
        label_probs = network.probabilities(inputs)[:, labels, [0, 1]]
        return -np.log(label_probs[label_probs > 0]).mean()

    for weight, gradient in zip(
        network.weights, network.gradients(inputs, labels), strict=True
    ):
        delta = 1e-7 * rng.normal(size=weight.shape)
        base_loss = compute_loss()
        weight += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        weight -= delta


def test_gru_is_bidirectional_and_ignores_padding():
    network = ByteGru.random(8, 2, np.random.default_rng(1))
    baseline, first_changed, last_changed = network.probabilities(
        pad_sequences([b"abc", b"xbc", b"abx"], 3)
    ).T
    assert not np.allclose(baseline[:, 1], first_changed[:, 1])
    assert not np.allclose(baseline[:, 1], last_changed[:, 1])
    assert np.allclose(
        network.probabilities(pad_sequences([b"abc"], 9))[:3].T[0], baseline
    )


def test_handles_edge_case_rows_and_column_collisions(frame, model):
    mixed_text = generate_language_text("up", 100_000) + generate_language_text(
        "down", 300_000
    )
    expected = [
        (generate_language_text(language, 8), language) for language in SYLLABLES
    ] * 2
    expected += [(None, "und"), ("", "und"), ("12 … €", "und"), (mixed_text, "down")]
    docs = frame(
        "text string, lang_pred int, lang string", [(t, 1, "up") for t, _ in expected]
    )
    rows = identify_languages(docs, model).collect()
    assert [(row.text, row.lang_pred) for row in rows] == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.6 < row.score <= 1
        for row in rows
    )
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_spans_mark_language_boundaries(frame, model):
    docs = frame(
        "text string",
        [
            (generate_language_text("far", 100) + generate_language_text("up", 100),),
            (None,),
        ],
    )
    mixed_row, null_row = find_language_spans(docs, model).collect()
    first, *_, last = mixed_row.spans
    assert (first.lang, last.lang, null_row.spans) == ("far", "up", [])
    assert abs(first.length - 300) < 10 and last.start + last.length == len(
        mixed_row.text.encode()
    )


def test_predicts_undetermined_without_training_examples(frame):
    docs = frame("text string, lang string", [("abc", None)])
    assert identify_languages(docs, LanguageModel.fit(docs)).first()[2:] == ("und", 0.0)
