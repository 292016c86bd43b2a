"""Toxicity scoring with a bidirectional recurrent network over overlapping sliding windows of a text.

Each word's embedding is concatenated with the max-pooled embeddings of its character n-grams, so unseen forms of a
known stem still contribute. A text's score is its maximum window score. ``toxicity_training`` fits the model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from clicktide.llm import recurrent
from clicktide.llm.words import Words
from clicktide.llm.workers import lengths_to_offsets, concat_ranges, make_text_udf

# Lengths of the character features, in UTF-8 bytes: word prefixes (stems) and inner n-grams.
STEM_LENGTHS = range(3, 10)
GRAM_LENGTH = 5
_WINDOWS_PER_PASS = 512
_CHUNK_BYTES = 15 << 17


class Features:
    """A dictionary-encoded chunk of texts, where ``tokens`` indexes the distinct words and their n-grams."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts)
        encoded = pa.array(words.hashes).dictionary_encode()
        self.text_offsets = words.offsets
        self.tokens = encoded.indices.to_numpy()
        word_positions = np.empty(len(encoded.dictionary), np.int64)
        word_positions[self.tokens] = np.arange(len(self.tokens))
        starts = words.starts[word_positions]
        lengths = words.lengths[word_positions]

        stem_counts = np.clip(lengths - STEM_LENGTHS.start + 1, 0, len(STEM_LENGTHS))
        ngram_counts = stem_counts + np.maximum(lengths - GRAM_LENGTH, 0)
        ngram_indices = concat_ranges(0, ngram_counts)
        ngram_offsets = np.maximum(
            ngram_indices - np.repeat(stem_counts, ngram_counts) + 1, 0
        )
        ngram_lengths = np.where(
            ngram_offsets, GRAM_LENGTH, ngram_indices + STEM_LENGTHS.start
        )
        ngram_hashes = words.span_hashes(
            np.repeat(starts, ngram_counts) + ngram_offsets, ngram_lengths
        )
        self.hashes = {
            "words": encoded.dictionary.to_numpy(),
            "grams": ngram_hashes + (ngram_offsets > 0),
        }
        self.counts = {
            "words": np.ones(len(word_positions), np.int64),
            "grams": ngram_counts,
        }


@dataclass(frozen=True)
class EmbeddingBags:
    """Embedding table row indices for each distinct word. Word ``i`` uses ``rows[offsets[i]:offsets[i + 1]]``."""

    rows: np.ndarray
    offsets: np.ndarray

    def take(self, word_ids: np.ndarray) -> EmbeddingBags:
        sizes = self.offsets[word_ids + 1] - self.offsets[word_ids]
        return EmbeddingBags(
            self.rows[concat_ranges(self.offsets[word_ids], sizes)],
            lengths_to_offsets(sizes),
        )

    def pool(self, table: np.ndarray) -> np.ndarray:
        """Max-pool the embeddings in each bag. Empty bags yield zeros."""
        pooled = np.zeros((len(self.offsets) - 1, table.shape[1]), table.dtype)
        nonempty_bags = np.flatnonzero(np.diff(self.offsets))
        pooled[nonempty_bags] = np.maximum.reduceat(
            table[self.rows], self.offsets[nonempty_bags]
        )
        return pooled

    def gradient(self, table: np.ndarray, grad_pooled: np.ndarray) -> np.ndarray:
        bag_ids = np.repeat(np.arange(len(grad_pooled)), np.diff(self.offsets))
        gradient = np.zeros_like(table)
        np.add.at(
            gradient,
            self.rows,
            grad_pooled[bag_ids] * (table[self.rows] == self.pool(table)[bag_ids]),
        )
        return gradient


@dataclass(frozen=True)
class Windows:
    """Sliding windows of words.

    ``words[window, step]`` indexes ``bags``, where the last bag is empty and used for padding. ``texts`` holds the
    index of each window's source text.
    """

    words: np.ndarray
    texts: np.ndarray
    bags: dict[str, EmbeddingBags]

    @property
    def padding(self) -> int:
        return len(self.bags["words"].offsets) - 2

    @classmethod
    def join(cls, chunks: list[Windows], text_counts: list[int]) -> Windows:
        """Concatenate the windows of several chunks, offsetting their word and text indices."""
        *word_offsets, padding_id = lengths_to_offsets(
            [chunk.padding for chunk in chunks]
        )
        word_ids = [
            np.where(chunk.words < chunk.padding, chunk.words + offset, padding_id)
            for chunk, offset in zip(chunks, word_offsets)
        ]
        text_ids = [
            chunk.texts + offset
            for chunk, offset in zip(chunks, lengths_to_offsets(text_counts))
        ]
        bags = {}
        for kind in chunks[0].bags:
            sizes = np.concatenate(
                [*(np.diff(chunk.bags[kind].offsets[:-1]) for chunk in chunks), [0]]
            )
            bags[kind] = EmbeddingBags(
                np.concatenate([chunk.bags[kind].rows for chunk in chunks]),
                lengths_to_offsets(sizes),
            )
        return cls(
            np.concatenate(word_ids, dtype=np.int32), np.concatenate(text_ids), bags
        )

    def take(self, indices: np.ndarray) -> Windows:
        """Select the windows at ``indices``, keeping only the bags they reference."""
        used_ids, remapped_ids = np.unique(
            np.append(self.words[indices], self.padding), return_inverse=True
        )
        bags = {kind: bags.take(used_ids) for kind, bags in self.bags.items()}
        return Windows(
            remapped_ids[:-1].reshape(-1, self.words.shape[1]),
            self.texts[indices],
            bags,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sliding-window toxicity classifier.

    ``vocabulary`` holds the hashes of known words and n-grams. Their embeddings are ``weights["words"]`` and
    ``weights["grams"]``.
    """

    vocabulary: dict[str, np.ndarray]
    weights: recurrent.Weights
    window: int
    stride: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window probability for each text, or 0 for a text without words."""
        windows = self.windows(Features(texts))
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            windows.texts,
            recurrent.sigmoid(self.logits(windows).astype(np.float64)),
        )
        return scores

    def windows(self, features: Features) -> Windows:
        """Build a window every ``stride`` words, plus one aligned to the end of the text, to cover every word."""
        bags = {}
        for kind, known_hashes in self.vocabulary.items():
            rows = (
                pc.index_in(features.hashes[kind], pa.array(known_hashes))
                .fill_null(-1)
                .to_numpy()
            )
            matched_indices = np.flatnonzero(rows >= 0)
            bags[kind] = EmbeddingBags(
                rows[matched_indices],
                np.searchsorted(
                    matched_indices,
                    lengths_to_offsets(np.append(features.counts[kind], 0)),
                ),
            )

        lengths = np.diff(features.text_offsets)
        max_starts = np.maximum(lengths - self.window, 0)
        window_counts = (lengths > 0) * (1 - (-max_starts // self.stride))
        text_ids = np.repeat(np.arange(len(lengths)), window_counts)
        starts = features.text_offsets[text_ids] + np.minimum(
            concat_ranges(0, window_counts) * self.stride, max_starts[text_ids]
        )
        positions = starts[:, None] + np.arange(self.window)
        positions[positions >= features.text_offsets[text_ids + 1, None]] = -1
        return Windows(
            np.append(features.tokens, len(features.counts["words"])).astype(np.int32)[
                positions
            ],
            text_ids,
            bags,
        )

    def embed(self, windows: Windows) -> np.ndarray:
        return np.hstack(
            [bags.pool(self.weights[kind]) for kind, bags in windows.bags.items()]
        )

    def read(
        self, embeddings: np.ndarray, word_ids: np.ndarray, training: bool = False
    ) -> recurrent.ForwardPass:
        return recurrent.forward(
            self.weights,
            embeddings.take(word_ids.T, axis=0).mT,
            word_ids.T < len(embeddings) - 1,
            training,
        )

    def logits(self, windows: Windows) -> np.ndarray:
        embeddings = self.embed(windows)
        batches = np.array_split(
            windows.words, len(windows.words) // _WINDOWS_PER_PASS + 1
        )
        return np.concatenate(
            [self.read(embeddings, word_ids).logits for word_ids in batches]
        )


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the maximum toxicity probability (0 to 1) over all windows of the text, without truncation.

    A text that is null or has no words scores 0. Each row is scored independently, so no shuffle is needed.
    """
    return make_text_udf(
        lambda: lambda texts: pa.array(model.score(texts)), "double", _CHUNK_BYTES
    )(text)
