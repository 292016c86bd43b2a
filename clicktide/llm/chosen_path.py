"""Task-local recursion for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np

from clicktide.llm.words import mix64
from clicktide.llm.workers import run_bounds

_PAIRS_PER_STEP = 1 << 14


@dataclass(frozen=True)
class ChosenPath:
    """Similarity threshold, target recall and size limits for the chosen-path join.

    A pair with similarity ``threshold`` is found with probability at least ``recall``; recall rises with similarity.
    Each text is represented by ``tokens`` sampled shingles. Buckets of up to ``small_bucket`` texts are compared
    pairwise, and larger ones are split, at most ``max_depth`` times. Splitting a bucket of more than ``task_bucket``
    texts requires a shuffle. Exact comparison runs on blocks of about ``block_texts`` texts or ``block_shingles``
    shingles. Near-duplicates spanning more than ``crowd_blocks`` blocks are treated as a large cluster, whose core
    needs no pairwise comparison.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    tokens: int = 64
    max_depth: int = 4
    small_bucket: int = 24
    task_bucket: int = 20_000
    block_texts: int = 1024
    block_shingles: int = 1 << 19
    crowd_blocks: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")

    @cached_property
    def branches(self) -> np.ndarray:
        """Branch probabilities. They sum to ``1 / threshold``, so a matching pair survives in one branch on average."""
        return np.minimum(
            1 / self.threshold - np.arange(math.ceil(1 / self.threshold)), 1
        )

    @cached_property
    def _agreement(self) -> np.ndarray:
        """Binomial distribution of the number of tokens shared by a pair at the threshold."""
        n, p = self.tokens, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    @cached_property
    def min_shared(self) -> int:
        """Minimum shared tokens for a pair to be compared exactly. Uses a tenth of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement), (1 - self.recall) / 10, side="right"
            )
        )

    @cached_property
    def runs(self) -> int:
        """Minimum runs to reach the target recall, even for a pair that must share a bucket down to ``max_depth``."""
        similarity = np.arange(self.tokens + 1) / self.tokens
        survival_prob = (np.arange(self.tokens + 1) >= max(self.min_shared, 1)) * 1.0
        if self._agreement @ survival_prob <= self.recall:
            raise ValueError("Too few tokens for this threshold and recall")
        # All pairs share the same roots, so only branches with probability 1 are counted at the root level.
        for branch_probs in [
            *[self.branches] * (self.max_depth - 1),
            np.floor(self.branches),
        ]:
            survival_prob = 1 - np.prod(
                1 - np.outer(branch_probs, similarity * survival_prob), axis=0
            )
        return next(
            runs
            for runs in count(1)
            if self._agreement @ (1 - survival_prob) ** runs <= 1 - self.recall
        )

    def split(
        self, rows: np.ndarray, paths: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each bucket on sampled token positions. Texts with the same token there share a child bucket."""
        children = []
        for branch, probability in enumerate(self.branches, 1):
            seeds = mix64(mix64(paths) + np.uint64(branch))
            selected = np.flatnonzero(seeds / 2.0**64 <= probability)
            positions = (seeds[selected] % np.uint64(self.tokens)).astype(np.intp)
            children.append(
                (
                    rows[selected],
                    mix64(seeds[selected] ^ tokens[rows[selected], positions]),
                )
            )
        return tuple(map(np.concatenate, zip(*children)))

    def candidate_groups(
        self, paths: np.ndarray, depths: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Finish the recursion on complete buckets and return the connected components of the candidate pairs.

        Each row is labelled with the lowest row index in its component. A bucket that is still large at the maximum
        depth becomes one component, so that none of its pairs is lost.
        """
        rows = roots = np.arange(len(paths))
        for level in count():
            order = np.argsort(paths)
            rows, paths = rows[order], paths[order]
            bounds = run_bounds(paths)
            sizes = np.repeat(np.diff(bounds), np.diff(bounds))
            starts = np.repeat(bounds[:-1], np.diff(bounds))
            is_small = sizes <= self.small_bucket
            at_max_depth = depths[rows] + level >= self.max_depth
            roots = merge(
                roots,
                rows[at_max_depth & ~is_small],
                rows[starts[at_max_depth & ~is_small]],
            )
            n_following = np.where(
                is_small, starts + sizes - 1 - np.arange(len(rows)), 0
            )
            roots = self._brute_force(roots, rows, n_following, tokens)
            if (is_small | at_max_depth).all():
                return roots
            rows, paths = self.split(
                rows[~(is_small | at_max_depth)],
                paths[~(is_small | at_max_depth)],
                tokens,
            )

    def _brute_force(
        self,
        roots: np.ndarray,
        rows: np.ndarray,
        n_following: np.ndarray,
        tokens: np.ndarray,
    ) -> np.ndarray:
        """Compare each row's tokens with the next ``n_following`` rows in its bucket, skipping connected pairs."""
        for offset in range(1, n_following.max(initial=0) + 1):
            indices = np.flatnonzero(n_following >= offset)
            indices = indices[roots[rows[indices]] != roots[rows[indices + offset]]]
            for batch in np.array_split(indices, len(indices) // _PAIRS_PER_STEP + 1):
                a, b = rows[batch], rows[batch + offset]
                is_candidate = (
                    np.count_nonzero(tokens[a] == tokens[b], axis=1) >= self.min_shared
                )
                roots = merge(roots, a[is_candidate], b[is_candidate])
        return roots


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of each ``(a, b)`` pair and return each row's root, the lowest index in its component."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots
