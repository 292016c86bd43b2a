"""Fitting the toxicity network to labels of whole documents, each of which learns through its worst window.

Such labels are too weak to find a few telling words among all others from a random start. So the first column of each
embedding starts as the feature's log-count ratio (Wang and Manning, 2012), less what chance or a much more telling
feature would explain. Backpropagation then trains the embeddings together with the network.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clicktide.llm import recurrent
from clicktide.llm.sampling import fit_in_task, sample_texts
from clicktide.llm.shingles import minhash_signatures, shingle_hashes
from clicktide.llm.toxicity import Features, ToxicityModel, Windows
from clicktide.llm.workers import (
    iter_text_chunks,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)

# A toxic text is no evidence for a feature if another of its features is this many times more surprising.
_EXPLAIN_AWAY_RATIO = 3
_MAX_EVIDENCE = 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """The network's shape and how it is fitted. At most ``sample_texts`` and ``sample_bytes`` per label are read."""

    sample_texts: int = 2500
    sample_bytes: int = 8 << 20
    window: int = 32
    stride: int = 26
    embedding: int = 6
    hidden: int = 12
    vocabulary: int = 4096
    rounds: int = 3
    steps_per_round: int = 80
    batch: int = 96
    learning_rate: float = 0.01
    embedding_rate: float = 0.001
    seed: int = 7


class _FeatureCounts(NamedTuple):
    """Features with the numbers of toxic and clean texts that have them."""

    hashes: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray


class _Lexicon:
    """The most telling and the most common features of one kind."""

    def __init__(self, parts: list[_FeatureCounts], size: int) -> None:
        hashes, toxic, clean = map(np.concatenate, zip(*parts))
        order = np.argsort(hashes)
        firsts = run_bounds(hashes[order])[:-1]
        toxic, clean = (
            np.add.reduceat(counts[order], firsts, dtype=np.float32)
            for counts in (toxic, clean)
        )
        self._base = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
        self._by_chance = np.log(1 + np.count_nonzero(toxic > 2))
        surprise = self._ratio_and_surprise(toxic, clean)[1]
        kept = np.union1d(
            *(
                np.argsort(-rank, kind="stable")[: size // 2]
                for rank in (surprise, toxic + clean)
            )
        )
        self.hashes = hashes[order[firsts[kept]]]
        self.surprise = surprise[kept]
        self._clean = clean[kept]

    def evidence(self, toxic: np.ndarray) -> np.ndarray:
        """Given the toxic texts that count for each feature: its log-count ratio times the belief that it is real."""
        ratio, surprise = self._ratio_and_surprise(toxic, self._clean)
        return np.clip(ratio, 0, _MAX_EVIDENCE) * recurrent.sigmoid(
            surprise - self._by_chance
        )

    def _ratio_and_surprise(
        self, toxic: np.ndarray, clean: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        share = (toxic + self._base / 2) / (toxic + clean + 0.5)
        for_it = np.log(share / self._base)
        against_it = np.log((1 - share) / (1 - self._base))
        return for_it - against_it, (toxic * for_it + clean * against_it) * (for_it > 0)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents that ``labels`` marks as toxic (not 0) or clean (0).

    Rows with a null id, label or text teach nothing, and copies of a text count once per label.
    """
    known = labels.select(id_column, col(label).cast("boolean")).toDF("id", "label")
    texts = documents.select(id_column, text).toDF("id", "text")
    sample = sample_texts(texts, training.sample_texts, training.sample_bytes, known)
    return fit_in_task(sample, partial(train, training=training))


def train(
    texts: Sequence[str],
    labels: Sequence[bool],
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit to a sample in memory. With one label only, every text with words gets it; with none, all are clean."""
    random = np.random.default_rng(training.seed)
    texts, labels = _drop_near_duplicates(
        pa.array(texts or [""]), np.array(labels or [0], np.float32)
    )
    parts = list(iter_text_chunks(texts))
    sizes = [len(part) for part in parts]
    lexicons = _build_lexicons(
        parts, np.split(labels, lengths_to_offsets(sizes)[1:-1]), training.vocabulary
    )

    weights = recurrent.initial_weights(2 * training.embedding, training.hidden, random)
    for kind, lexicon in lexicons.items():
        weights[kind] = random.normal(
            0, 0.02, (len(lexicon.hashes), training.embedding)
        ).astype(np.float32)
    vocabulary = {kind: lexicon.hashes for kind, lexicon in lexicons.items()}
    model = ToxicityModel(vocabulary, weights, training.window, training.stride)
    sample = Windows.join([model.windows(Features(part)) for part in parts], sizes)
    if len(np.unique(labels[sample.texts])) < 2:
        weights["heads"][:] = 0
        weights["prior"][:] = _MAX_EVIDENCE if labels.all() else -_MAX_EVIDENCE
    else:
        toxic = labels[sample.texts] > 0
        _initialize_embeddings(
            weights,
            lexicons,
            Windows(sample.words[toxic], sample.texts[toxic], sample.bags),
        )
        _run_gradient_descent(model, sample, labels, training, random)
    return model


def _drop_near_duplicates(
    texts: pa.Array, labels: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Copies of one toxic text would make all its words look telling. They are known by a shared sampled shingle."""
    tokens = np.concatenate(
        [
            minhash_signatures(*shingle_hashes(part, 5), 2)
            for part in iter_text_chunks(texts)
        ]
    )
    kept = np.intersect1d(
        *(np.unique(2.0 * token + labels, return_index=True)[1] for token in tokens.T)
    )
    return texts.take(kept), labels[kept]


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(a.astype(np.int64) << 32 | b)
    pairs = pairs[run_bounds(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_lexicons(
    parts: list[pa.Array], labels: list[np.ndarray], size: int
) -> dict[str, _Lexicon]:
    counted = [
        dict(_count(Features(part), part_labels))
        for part, part_labels in zip(parts, labels)
    ]
    return {
        kind: _Lexicon([part[kind] for part in counted], size) for kind in counted[0]
    }


def _count(
    features: Features, labels: np.ndarray
) -> Iterator[tuple[str, _FeatureCounts]]:
    words, texts = _distinct_pairs(
        features.tokens,
        np.repeat(np.arange(len(labels)), np.diff(features.text_offsets)),
    )
    for kind, sizes in features.counts.items():
        encoded = pa.array(features.hashes[kind]).dictionary_encode()
        found = encoded.indices.to_numpy()[
            concat_ranges(lengths_to_offsets(sizes)[words], sizes[words])
        ]
        found, holders = _distinct_pairs(found, np.repeat(texts, sizes[words]))
        toxic = np.bincount(found, labels[holders]).astype(np.int32)
        yield kind, _FeatureCounts(
            encoded.dictionary.to_numpy(),
            toxic,
            np.bincount(found).astype(np.int32) - toxic,
        )


def _initialize_embeddings(
    weights: recurrent.Weights, lexicons: dict[str, _Lexicon], toxic: Windows
) -> None:
    words, texts = _distinct_pairs(
        toxic.words.ravel(), np.repeat(toxic.texts, toxic.words.shape[1])
    )
    held, strongest = {}, np.zeros(texts.max() + 1)
    for kind, lexicon in lexicons.items():
        bags = toxic.bags[kind].take(words)
        held[kind] = rows, holders = _distinct_pairs(
            bags.rows, np.repeat(texts, np.diff(bags.offsets))
        )
        np.maximum.at(strongest, holders, lexicon.surprise[rows])
    for kind, (rows, holders) in held.items():
        counts = (
            lexicons[kind].surprise[rows] * _EXPLAIN_AWAY_RATIO >= strongest[holders]
        )
        weights[kind][:, 0] = lexicons[kind].evidence(
            np.bincount(rows[counts], minlength=len(weights[kind]))
        )


def _run_gradient_descent(
    model: ToxicityModel,
    sample: Windows,
    labels: np.ndarray,
    training: TrainingConfig,
    random: np.random.Generator,
) -> None:
    """In each round, find every text's worst window, and take gradient steps on those."""
    rates = dict.fromkeys(model.weights, training.learning_rate)
    optimiser = recurrent.Adam(
        model.weights, rates | dict.fromkeys(model.vocabulary, training.embedding_rate)
    )
    chosen = np.empty(0, np.int64)
    for number in range(training.rounds):
        # Before the network has learned anything, the evidence in the embeddings tells which window is the worst.
        badness = (
            model.logits(sample)
            if number
            else model.embed(sample).sum(axis=1)[sample.words].max(axis=1)
        )
        worst = np.lexsort((-badness, sample.texts))[run_bounds(sample.texts)[:-1]]
        # Every window of a clean text is clean, so those of earlier rounds stay.
        chosen = np.union1d(worst, chosen[labels[sample.texts[chosen]] == 0])
        for _ in range(training.steps_per_round):
            batch = sample.take(random.choice(chosen, training.batch))
            optimiser.step(
                compute_gradients(model, batch, labels[batch.texts]),
                1 - number / training.rounds,
            )


def compute_gradients(
    model: ToxicityModel, batch: Windows, labels: np.ndarray
) -> recurrent.Weights:
    """The gradients of the windows' mean cross-entropy, down to the embeddings."""
    embedded = model.embed(batch)
    run = model.read(embedded, batch.words, training=True)
    found, to_inputs = recurrent.backward(
        model.weights, run, (recurrent.sigmoid(run.logits) - labels) / len(labels)
    )
    to_embedded = np.stack(
        [
            np.bincount(batch.words.T.ravel(), feature.ravel(), len(embedded))
            for feature in to_inputs.swapaxes(0, 1)
        ],
        1,
    )
    for (kind, bags), part in zip(
        batch.bags.items(), np.hsplit(to_embedded.astype(embedded.dtype), 2)
    ):
        found[kind] = bags.gradient(model.weights[kind], part)
    return found
