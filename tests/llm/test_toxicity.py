"""Toxicity classifier tests. Toxic words are synthetic: any word that begins with "grrbl" or "zork"."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm.toxicity import Features, toxicity_score
from clicktide.llm.toxicity_training import (
    TrainingConfig,
    fit_toxicity,
    compute_gradients,
    train,
)
from tests.llm.corpus import DOCUMENT, random_text, random_words
from tests.support import create_df

LABEL = "doc_id bigint, toxic int"


def make_examples(seed, count, endings=("a", "er", "ing", "ish")):
    rng, examples = random.Random(seed), []
    for i in range(count):
        words = random_words(rng, rng.randint(3, 150))
        if i % 4 == 0:
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["grrbl", "Zork"]) + rng.choice(endings),
            )
        examples.append((" ".join(words), i % 4 == 0))
    return examples


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_examples(1, 500))
    documents = create_df(
        spark,
        [*enumerate(texts), (0, texts[0]), (900, None), (None, "x"), (901, "y")],
        DOCUMENT,
    )
    doc_labels = create_df(
        spark,
        [*enumerate(map(int, labels)), (0, 1), (900, 1), (None, 1), (901, None)],
        LABEL,
    )
    return fit_toxicity(
        documents.selectExpr("*", "1 AS label", "2 AS hash"), doc_labels
    )


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in create_df(spark, list(enumerate(texts)), DOCUMENT)
        .select(toxicity_score(model))
        .collect()
    ]


def test_classifies_unseen_texts_and_word_forms(spark, model):
    texts, labels = zip(*make_examples(2, 400, endings=("a", "ful", "s")))
    assert (
        np.mean((np.array(score_texts(spark, model, texts)) >= 0.5) == labels) >= 0.98
    )


def test_detects_single_toxic_word_at_any_position_in_long_text(spark, model):
    rng = random.Random(3)
    words = random_words(rng, 90)
    long_text = random_text(rng, 60_000)
    texts = [" ".join([*words[:pos], "zorker", *words[pos:]]) for pos in range(91)]
    *toxic, clean, null, empty, punctuation = score_texts(
        spark, model, [*texts, f"{long_text} zorker", long_text, None, "", "?!"]
    )
    assert min(toxic) >= 0.5 > clean
    assert null == empty == punctuation == 0


def test_backpropagation_matches_finite_differences():
    texts, labels = zip(*make_examples(4, 8))
    model = train(
        texts,
        labels,
        TrainingConfig(window=5, stride=4, embedding=2, hidden=3, rounds=0),
    )
    rng = np.random.default_rng(0)
    model.weights.update(
        {name: rng.normal(0, 0.7, value.shape) for name, value in model.weights.items()}
    )
    batch = model.windows(
        Features(pa.array([texts[0], texts[1][:9]], pa.large_string()))
    )
    targets = rng.integers(0, 2, len(batch.texts))

    def compute_loss():
        return np.mean(
            np.logaddexp(0, model.logits(batch)) - targets * model.logits(batch)
        )

    for name, gradient in compute_gradients(model, batch, targets).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        ), name


def test_empty_or_single_class_training_set_gives_constant_scores(spark):
    untrained = fit_toxicity(
        create_df(spark, [], DOCUMENT), create_df(spark, [], LABEL)
    )
    assert (
        max(score_texts(spark, untrained, ["any text"]))
        < 0.5
        < min(score_texts(spark, train(["zork"], [True]), ["any text"]))
    )
    assert score_texts(spark, untrained, []) == [] and score_texts(
        spark, untrained, [None]
    ) == [0]
