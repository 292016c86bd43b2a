"""Word shingle hashing, MinHash signatures and exact comparison of shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from clicktide.llm.words import Words, mix64
from clicktide.llm.workers import (
    iter_text_chunks,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)

_WORD_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_SHINGLES_PER_STEP = 1 << 15
_MATRIX_CELLS = 1 << 22


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash for each ``width``-word shingle of the non-null ``texts``, and each text's offset.

    A shorter text yields one shingle of all its words, and a text without words yields one of all its characters.
    """
    words = Words(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded_hashes = np.zeros(words.offsets[-1] + width * (len(texts) + 1), np.uint64)
    padded_hashes[starts] = words.span_hashes(
        words.text_starts[:-1], np.diff(words.text_starts)
    )
    padded_hashes[concat_ranges(starts, word_counts)] = words.hashes

    rolling_hashes = padded_hashes[:-width].copy()
    for position in range(1, width):
        rolling_hashes *= _WORD_HASH_MULTIPLIER
        rolling_hashes += padded_hashes[position : position - width]
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    return mix64(
        rolling_hashes[concat_ranges(starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return ``num_hashes`` MinHash values per set.

    Two sets agree on each value with a probability equal to their Jaccard similarity.
    """
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | np.uint64(1)
    min_hashes = np.empty((num_hashes, len(offsets) - 1), np.uint64)
    batch_bounds = run_bounds(offsets[:-1] // _SHINGLES_PER_STEP)
    for start, end in zip(batch_bounds, batch_bounds[1:]):
        batch_hashes = hashes[offsets[start] : offsets[end]]
        batch_offsets = offsets[start:end] - offsets[start]
        for row, multiplier in zip(min_hashes, multipliers):
            row[start:end] = np.minimum.reduceat(
                batch_hashes * multiplier, batch_offsets
            )
    return np.ascontiguousarray(mix64(min_hashes).T, np.uint32)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    shingle_sets = []
    for chunk in iter_text_chunks(texts):
        hashes, offsets = shingle_hashes(chunk, width)
        shingle_sets += [
            shingles[run_bounds(shingles)[:-1]]
            for shingles in map(np.sort, np.split(hashes, offsets[1:-1]))
        ]
    return shingle_sets


def similarity_to_consensus(
    texts: pa.Array, width: int, reference_indices: np.ndarray
) -> np.ndarray:
    """Return each text's Jaccard similarity to the shingles found in a majority of the ``reference_indices`` texts."""
    shingle_sets = _shingle_sets(texts, width)
    candidates, doc_freqs = np.unique(
        np.concatenate([shingle_sets[index] for index in reference_indices]),
        return_counts=True,
    )
    consensus = candidates[2 * doc_freqs > len(reference_indices)]
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])
    shared_counts = np.add.reduceat(
        np.isin(np.concatenate(shingle_sets), consensus),
        lengths_to_offsets(set_sizes)[:-1],
        dtype=np.int64,
    )
    return shared_counts / (set_sizes + len(consensus) - shared_counts)


def count_shared_shingles(
    texts: pa.Array, width: int, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct shingles shared by each ``left``/``right`` text pair, and each text's set size."""
    shingle_sets = _shingle_sets(texts, width)
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])
    all_shingles = np.concatenate(shingle_sets)
    order = np.argsort(all_shingles)
    doc_freqs = np.diff(run_bounds(all_shingles[order]))
    # Only shingles that occur in multiple texts can be shared. They form the columns of a binary text-shingle matrix.
    rows = np.repeat(np.arange(len(shingle_sets), dtype=np.int32), set_sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    batch_size = _MATRIX_CELLS // len(shingle_sets)
    shared_counts = np.zeros((len(set_sizes[left]), len(set_sizes[right])))
    for start in range(0, len(doc_freqs), batch_size):
        batch_freqs = doc_freqs[start : start + batch_size]
        matrix = np.zeros((len(shingle_sets), len(batch_freqs)), np.float32)
        matrix[
            rows[offsets[start] : offsets[start + len(batch_freqs)]],
            np.repeat(np.arange(len(batch_freqs)), batch_freqs),
        ] = 1
        shared_counts += matrix[left] @ matrix[right].T
    return shared_counts, set_sizes
