"""Licence detection: a paragraph classifier predicts a licence family, and template matching confirms the prediction.

The classifier is a multinomial logistic regression on binary word unigram and bigram features. It is trained on a
bounded sample, and inference uses only column expressions.
"""

from __future__ import annotations

import json
import random
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    exp,
    expr,
    from_json,
    get,
    greatest,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType

from clicktide.functions.columns import evaluate_once
from clicktide.functions.literals import array_literal
from clicktide.llm.license_texts import HARD_NEGATIVES, TEMPLATES
from clicktide.llm.sampling import sample_texts

UNKNOWN = "unknown"
_WORD = r"[\p{L}\p{Nd}]+"
# Matches a blank line, or a line break after the end of a sentence. Lines wrapped mid-sentence are not split.
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"


@dataclass(frozen=True)
class TrainingConfig:
    """Training data and optimiser settings.

    At most ``sample_paragraphs`` paragraphs of up to ``sample_chars`` characters each are sampled from the corpus.
    """

    sample_paragraphs: int = 2000
    sample_chars: int = 2000
    variants_per_template: int = 30
    word_loss: float = 0.06
    steps: int = 200
    learning_rate: float = 0.15
    l1: float = 1e-5
    l2: float = 1e-5
    seed: int = 7


@dataclass(frozen=True)
class LicenseModel:
    """Linear model of each family's calibrated log-odds against the unknown class: ``bias`` plus n-gram ``weights``.

    ``weights`` is ordered by descending n-gram frequency. ``templates`` holds the bigrams of each family's templates.
    """

    families: list[str]
    bias: list[float]
    weights: dict[str, list[float]]
    templates: list[list[list[str]]]


def word_ngrams(text: str) -> tuple[list[str], list[str]]:
    words = regex.findall(_WORD, text.lower())
    return words, [f"{first} {second}" for first, second in zip(words, words[1:])]


def fit_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    training: TrainingConfig = TrainingConfig(),
    text: str = "text",
) -> LicenseModel:
    """Fit the classifier on augmented ``templates``, using a sample of the corpus as the unknown class.

    One candidate paragraph is selected per document, and the candidates with the lowest hashes are sampled.
    """
    split = documents.select(
        F.split(text, PARAGRAPH_BREAK).alias("parts"), xxhash64(text).alias("hash")
    )
    candidates = evaluate_once(
        split, text=get("parts", pmod("hash", size("parts")).cast("int"))
    )
    eligible = candidates.where(length("text") <= training.sample_chars).select(
        "text", lit(UNKNOWN).alias("label")
    )
    sample = sample_texts(
        eligible,
        training.sample_paragraphs,
        training.sample_paragraphs * training.sample_chars,
    )
    return train(templates, [row.text for row in sample.collect()], training)


def train(
    templates: Mapping[str, Sequence[str]],
    background: Sequence[str],
    training: TrainingConfig = TrainingConfig(),
) -> LicenseModel:
    """Fit on 80% of the examples and calibrate on the rest. Background texts with a licence notice are excluded."""
    families = sorted(templates)
    bigrams = [
        [sorted(set(word_ngrams(text)[1])) for text in templates[family]]
        for family in families
    ]
    notices = [set(template) for family in bigrams for template in family]
    background = [
        text
        for text in background
        if not _resembles_notice(set(word_ngrams(text)[1]), notices)
    ]
    texts, labels = zip(
        *_build_training_examples(
            [templates[family] for family in families], background, training
        )
    )

    known_grams = {
        gram
        for family in families
        for text in templates[family]
        for grams in word_ngrams(text)
        for gram in grams
    }
    example_grams = [
        known_grams.intersection(sum(word_ngrams(text), [])) for text in texts
    ]
    doc_freq = Counter(
        gram
        for grams, label in zip(example_grams, labels)
        if label == len(families)
        for gram in grams
    )
    vocabulary = {
        gram: index
        for index, gram in enumerate(
            sorted(known_grams, key=lambda gram: (-doc_freq[gram], gram))
        )
    }
    features = np.zeros((len(texts), len(vocabulary) + 1), np.float32)
    for row, grams in zip(features, example_grams):
        row[[-1, *map(vocabulary.get, grams)]] = 1

    labels, held_out = np.array(labels), np.arange(len(texts)) % 5 == 0
    weights = _fit_logistic_regression(
        features[~held_out], labels[~held_out], len(families) + 1, training
    )
    scale, shift = _calibrate(features[held_out] @ weights, labels[held_out])
    weights = (scale * weights.astype(float)).round(4)
    nonzero_weights = {
        gram: weights[index].tolist()
        for gram, index in vocabulary.items()
        if weights[index].any()
    }
    return LicenseModel(
        families, (weights[-1] + shift).tolist(), nonzero_weights, bigrams
    )


def _resembles_notice(bigrams: set[str], notices: list[set[str]]) -> bool:
    return any(2 * len(bigrams & notice) >= len(notice) for notice in notices)


def _build_training_examples(
    templates: list[Sequence[str]], background: list[str], training: TrainingConfig
) -> list[tuple[str, int]]:
    """Augment each template with word dropout and surrounding background text. The last label is the unknown class."""
    rng = random.Random(training.seed)

    def augment(text: str, label: int) -> list[tuple[str, int]]:
        variants = []
        for _ in range(training.variants_per_template):
            words = [
                word
                for word in text.split()
                if rng.random() >= training.word_loss or len(text) < 60
            ]
            prefix, suffix = (
                rng.choice(background) if background and rng.random() < 0.4 else ""
                for _ in "ab"
            )
            variants.append((" ".join([prefix, *words, suffix]), label))
        return variants

    class_texts = [*templates, HARD_NEGATIVES]
    examples = [
        example
        for label, texts in enumerate(class_texts)
        for text in texts
        for example in augment(text, label)
    ]
    examples += [(text, len(templates)) for text in ["", *background]]
    rng.shuffle(examples)
    return examples


def _class_probabilities(log_odds: np.ndarray) -> np.ndarray:
    """Compute the softmax over the families and the unknown class, which is appended last with log-odds of 0."""
    logits = np.pad(log_odds, [(0, 0), (0, 1)])
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, num_classes: int, training: TrainingConfig
) -> np.ndarray:
    """Run proximal gradient descent with per-weight step sizes. The L1 penalty zeroes out uninformative weights."""
    targets = np.eye(num_classes, dtype=np.float32)[labels]
    weights = np.zeros((features.shape[1], num_classes - 1), np.float32)
    mean_sq_gradient = np.zeros_like(weights)
    for step in range(training.steps):
        errors = (_class_probabilities(features @ weights) - targets)[:, :-1]
        gradient = features.T @ errors / len(labels) + training.l2 * weights
        mean_sq_gradient += (gradient**2 - mean_sq_gradient) / min(step + 1, 50)
        step_sizes = training.learning_rate / (np.sqrt(mean_sq_gradient) + 1e-4)
        weights -= step_sizes * gradient
        weights[:-1] -= np.clip(
            weights, -step_sizes * training.l1, step_sizes * training.l1
        )[:-1]
    return weights


def _calibrate(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the log-odds scale and shift (relative to the unknown class) that minimise held-out log loss.

    Targets are smoothed by one example per class (Platt, 1999) to avoid overconfidence on separable data.
    """
    num_classes = log_odds.shape[1] + 1
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = np.eye(num_classes)[labels] * (1 - smoothing) + smoothing / num_classes

    def log_loss(params: tuple[float, float]) -> float:
        return -(
            targets
            * np.log(_class_probabilities(params[0] * log_odds + params[1]) + 1e-12)
        ).sum()

    return min(
        (
            (scale, shift)
            for scale in np.geomspace(0.25, 4, 17)
            for shift in np.linspace(-4, 4, 17)
        ),
        key=log_loss,
    )


def classify_paragraphs(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.5,
    separator: str = PARAGRAPH_BREAK,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Split documents on the ``separator`` regex and classify each paragraph, without a shuffle.

    Returns ``doc_id``, ``paragraph`` (zero-based), ``text``, ``family`` (``unknown`` if none reaches
    ``min_probability``), that class's ``probability``, the highest ``similarity`` to any of the family's templates (the
    fraction of the template's bigrams found in the paragraph), and ``confirmed`` (whether a family was predicted and
    reaches ``min_similarity``). A null text is treated as one empty paragraph.
    """
    exploded = posexplode(F.split(coalesce(text, lit("")), separator)).alias(
        "paragraph", "text"
    )
    paragraphs = _with_ngrams(
        documents.select(col(id_column).alias("doc_id"), exploded), model
    )
    predictions = _with_prediction(
        evaluate_once(paragraphs, log_odds=_log_odds(model)), min_probability
    )

    def compute_containment(bigrams: Column) -> Column:
        return try_divide(size(array_intersect(bigrams, "grams")), size(bigrams))

    templates = get(
        array_literal(model.templates, ArrayType(ArrayType(StringType()))), "best"
    )
    with_similarity = evaluate_once(
        predictions,
        family=coalesce(
            get(array_literal(model.families, StringType()), "best"), lit(UNKNOWN)
        ),
        similarity=coalesce(
            array_max(transform(templates, compute_containment)), lit(0.0)
        ),
    )
    confirmed = (col("best").isNotNull() & (col("similarity") >= min_similarity)).alias(
        "confirmed"
    )
    return with_similarity.select(
        "doc_id", "paragraph", "text", "family", "probability", "similarity", confirmed
    )


def _with_ngrams(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Add the sparse feature column ``grams``: the distinct n-grams that appear in the model's weights or templates."""
    vocabulary = {
        *model.weights,
        *(
            gram
            for family in model.templates
            for template in family
            for gram in template
        ),
    }
    starts_gram = _membership_sql("word", {gram.split()[0] for gram in vocabulary})
    in_vocabulary = _membership_sql("gram", vocabulary)
    bigrams_sql = f"transform(words, (word, at) -> if({starts_gram}, concat(word, ' ', get(words, at + 1)), null))"
    grams = expr(
        f"array_distinct(filter(concat(words, {bigrams_sql}), gram -> {in_vocabulary}))"
    )
    tokenized = evaluate_once(
        paragraphs, words=regexp_extract_all(lower("text"), lit(_WORD), 0)
    )
    return evaluate_once(tokenized, grams=grams).drop("words")


def _log_odds(model: LicenseModel) -> Column:
    weights = from_json(lit(json.dumps(model.weights)), "map<string, array<double>>")
    gram_weights = transform(
        expr(f"filter(grams, gram -> {_membership_sql('gram', model.weights)})"),
        lambda gram: weights[gram],
    )
    bias = array_literal(model.bias, DoubleType())
    return aggregate(
        gram_weights, bias, lambda acc, x: zip_with(acc, x, lambda a, b: a + b)
    )


def _with_prediction(scored: DataFrame, min_probability: float) -> DataFrame:
    """Add ``best`` (the predicted family's index, or null for unknown) and its ``probability`` from ``log_odds``."""
    top_log_odds = col("top")
    max_logit = greatest("top", lit(0.0))
    sum_exp = aggregate(
        "log_odds",
        exp(-max_logit),
        lambda acc, log_odds: acc + exp(log_odds - max_logit),
    )
    is_license = exp(top_log_odds - max_logit) / col("total") >= min_probability
    return evaluate_once(
        evaluate_once(evaluate_once(scored, top=array_max("log_odds")), total=sum_exp),
        best=when(is_license, array_position("log_odds", top_log_odds).cast("int") - 1),
        probability=exp(when(is_license, top_log_odds).otherwise(0.0) - max_logit)
        / col("total"),
    )


def _membership_sql(variable: str, grams: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate for a hash lookup. N-grams are letters, digits and spaces, so need no escaping."""
    return (
        f"{variable} IN ('', " + ", ".join(f"'{gram}'" for gram in sorted(grams)) + ")"
    )


def scan_licenses(paragraphs: DataFrame) -> DataFrame:
    """Aggregate ``classify_paragraphs`` output by ``doc_id``. Only first paragraphs and licence notices are shuffled.

    ``license`` is the family of the most probable confirmed paragraph (the earliest on ties), or ``unknown`` if there
    is none. ``paragraph``, ``probability`` and ``similarity`` come from that paragraph, or are null. ``licenses`` lists
    all confirmed families, and ``unconfirmed`` those predicted but never confirmed. Null and empty texts are
    ``unknown``. Rows with the same id, including null, are grouped together. Empty input returns no rows.
    """
    family = col("family")
    confirmed = col("confirmed")
    sort_key = struct(
        "probability",
        (-col("paragraph")).alias("earliness"),
        "paragraph",
        "family",
        "similarity",
    )
    per_document = (
        paragraphs.where((family != UNKNOWN) | (col("paragraph") == 0))
        .groupBy("doc_id")
        .agg(
            F.max(when(confirmed, sort_key)).alias("best"),
            sort_array(collect_set(when(confirmed, family))).alias("licenses"),
            sort_array(collect_set(when(family != UNKNOWN, family))).alias("seen"),
        )
    )
    return per_document.select(
        "doc_id",
        coalesce("best.family", lit(UNKNOWN)).alias("license"),
        "best.paragraph",
        "best.probability",
        "best.similarity",
        "licenses",
        array_except("seen", "licenses").alias("unconfirmed"),
    )
