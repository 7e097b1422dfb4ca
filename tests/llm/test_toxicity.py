"""All texts are synthetic; words starting with "rude" are placeholders for insults."""

from random import Random

import numpy as np
import pytest

from reelgauge.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, score_toxicity
from reelgauge.storage.sinks import create_literal_df
from tests.llm.support import DOC_SCHEMA

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxicity_text(rng, is_toxic):
    """Generate a text. Non-toxic texts also contain "get" and "lost", but never as a bigram."""
    words = [f"w{int(rng.paretovariate(0.4))}" for _ in range(80)] + [
        "get w1",
        "w1 lost",
    ]
    if is_toxic:
        words += rng.choice([[f"rude{rng.randrange(5)}"], ["get lost"]]) * 3
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(9)
    docs = [(n, generate_toxicity_text(rng, n % 8 == 0)) for n in range(800)] + [
        (900, None),
        (None, "w1"),
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(800)] + [
        (0, 1),
        (1, None),
        (900, 0),
        (None, 1),
    ]
    return ToxicityModel.fit(
        create_literal_df(spark, DOC_SCHEMA, docs),
        create_literal_df(spark, LABEL_SCHEMA, labels),
    )


def test_classifies_unseen_texts_by_unigrams_and_bigrams(frame, model):
    rng = Random(10)
    docs_df = frame(
        DOC_SCHEMA, [(n, generate_toxicity_text(rng, n % 2)) for n in range(200)]
    )
    assert {row.doc_id for row in drop_toxic(docs_df, model).collect()} == set(
        range(0, 200, 2)
    )


def test_conditional_probabilities_sum_to_one_for_both_models(model):
    words = np.append(model.models.words, np.uint64(12345))
    for context in (
        *words[:: len(words) // 40],
        *words[model.models.backoff_weights.argmin(0)],
    ):
        bigrams = np.stack([np.full_like(words, context), words], axis=1).ravel()
        probabilities = model.models.probabilities(bigrams, np.full(len(words), 2))[
            1::2
        ]
        assert probabilities.sum(axis=0, dtype=float) == pytest.approx([1, 1], abs=1e-4)


def test_handles_edge_case_rows_and_column_name_collisions(frame, model):
    prefix = "w1 w2 w3 " * 300_000
    texts = [
        None,
        "",
        "?!",
        prefix,
        prefix + "rude1 " * 50_000,
        "“RUDE1”, rude2!",
        "rude1 rude2",
    ]
    scored_df = score_toxicity(
        frame("text string, score string", [(t, "x") for t in texts]), model
    )
    assert scored_df.dtypes == [("text", "string"), ("score", "double")]
    null, empty, punctuation, long_clean, toxic_suffix, unnormalised, plain = (
        row.score for row in scored_df.collect()
    )
    assert (
        0 <= null == empty == punctuation < THRESHOLD
        and long_clean < THRESHOLD <= toxic_suffix
    )
    assert THRESHOLD <= unnormalised == plain <= 1
    assert score_toxicity(frame(DOC_SCHEMA, []), model).isEmpty()


@pytest.mark.parametrize("labels, n_kept", [([], 2), ([(1, 0)], 2), ([(1, 1)], 0)])
def test_predicts_constant_class_when_labels_lack_a_class(frame, labels, n_kept):
    docs_df = frame(DOC_SCHEMA, [(1, "a b"), (2, None)])
    assert (
        drop_toxic(
            docs_df, ToxicityModel.fit(docs_df, frame(LABEL_SCHEMA, labels))
        ).count()
        == n_kept
    )
