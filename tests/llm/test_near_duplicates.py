from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm import near_duplicates
from clicktide.llm.chosen_path import ChosenPath, merge
from clicktide.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from clicktide.llm.shingles import minhash_signatures
from clicktide.llm.workers import rebatch_by_key
from tests.llm.corpus import DOCUMENT, ascii_lower_words, random_text, random_words
from tests.support import row_multiset, create_df

TINY_LIMITS = ChosenPath(small_bucket=2, task_bucket=12, max_depth=2, block_texts=7)


def make_corpus():
    rng = random.Random(1)
    vocab = [f"w{i}" for i in range(400)]
    base_words = random_words(rng, 120)
    long_text = random_text(rng, 30_000)
    texts = [random_text(rng, rng.randint(1, 80)) for _ in range(40)]
    # A chain in which only adjacent texts match, then a pair at Jaccard similarity exactly 0.8 and a text just below.
    texts += [" ".join(vocab[start : start + 104]) for start in range(0, 100, 10)]
    texts += [" ".join(vocab[300 : 300 + length]) for length in (54, 44, 35)]
    texts += [
        " ".join([*base_words[:pos], "edit", *base_words[pos + 1 :]])
        for pos in range(0, 120, 3)
    ]
    texts += [texts[-1]] * 30 + [long_text, f"{long_text} more"]
    texts += [None, "", "?!", "?!", "!?", "Two words", "two, WORDS.", "words two"]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[0],
        (None, texts[1]),
        (None, "a text without an id"),
        (2, "another text under a known id"),
    ]


def brute_force_near_duplicates(rows):
    def shingle(text):
        words = ascii_lower_words(text)
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else {text or ""}
        )

    sets = [shingle(text) for _, text in rows]
    classes = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                classes[a] | classes[b],
            )
            for member in merged:
                classes[member] = merged
    min_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in classes
    ]
    return [(row[0], *values) for row, *values in zip(rows, min_ids, link_counts)]


@pytest.mark.parametrize(
    "method",
    [ChosenPath(), TINY_LIMITS],
    ids=["default", "oversized buckets and groups"],
)
def test_classes_and_link_counts_match_brute_force(spark, method):
    documents = create_df(spark, make_corpus(), DOCUMENT).selectExpr(
        "*", "1 AS digest", "2 AS class_id"
    )
    assert row_multiset(near_duplicate_classes(documents, method)) == row_multiset(
        brute_force_near_duplicates(make_corpus())
    )


def make_near_duplicates(edit_counts, seed=2):
    """Return one variant of a 200-word text per entry in ``edit_counts``, with that many words replaced."""
    rng, texts = random.Random(seed), []
    base_words = random_words(rng, 200)
    for i, count in enumerate(edit_counts):
        positions = rng.sample(range(len(base_words)), count)
        texts.append(
            " ".join(
                f"edit{i}" if pos in positions else word
                for pos, word in enumerate(base_words)
            )
        )
    return texts


def test_dense_clusters_with_outliers_match_brute_force(spark):
    texts = make_near_duplicates([1, 1, 1, 2, 2, 3, 4, 6] * 15) + make_near_duplicates(
        [1, 2, 3] * 20, seed=3
    )
    rows = [*enumerate(texts[1:] + texts[1:20]), (None, texts[0]), (7, texts[9])]
    classes = near_duplicate_classes(
        create_df(spark, rows, DOCUMENT), ChosenPath(block_texts=8)
    )
    assert row_multiset(classes) == row_multiset(brute_force_near_duplicates(rows))


def test_skips_pairwise_comparisons_within_cluster_core(spark, monkeypatch):
    original_verify = near_duplicates._verify
    partner_counts = []

    def verify_spy(documents, assignments, method):
        partner_counts.extend(
            len(assignment.partners) for assignment in assignments.collect()
        )
        return original_verify(documents, assignments, method)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    documents = create_df(
        spark, list(enumerate(make_near_duplicates([1] * 1_000))), DOCUMENT
    )
    classes = near_duplicate_classes(documents, ChosenPath(block_texts=10))
    assert row_multiset(classes) == row_multiset(
        [(doc_id, 0, 999) for doc_id in range(1_000)]
    )
    # Without the cluster core optimisation, each text would be replicated to 100 comparison tiles.
    assert sum(partner_counts) <= 10_000


def test_deduplication_keeps_one_complete_row_per_class(spark):
    rows = [
        (3, "a b c", 1),
        (1, "A b c", 2),
        (1, "A b c", 2),
        (None, "a b c", 3),
        (None, "alone", 4),
        (5, None, 5),
    ]
    deduplicated = drop_near_duplicates(create_df(spark, rows, f"{DOCUMENT}, node int"))
    assert row_multiset(deduplicated) == row_multiset(
        [(1, "A b c", 2), (None, "alone", 4), (5, None, 5)]
    )


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(create_df(spark, [], DOCUMENT)).isEmpty()


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_meets_target_recall_at_similarity_threshold(recall):
    method = ChosenPath(recall=recall)
    num_pairs = 3_000
    shingles = np.random.default_rng(0).integers(
        0, 1 << 64, (num_pairs, 100), np.uint64
    )
    sets = np.stack([shingles[:, :90], shingles[:, 10:]], axis=1)
    signatures = minhash_signatures(
        sets.ravel(), 90 * np.arange(2 * num_pairs + 1), method.tokens
    )
    rows = np.repeat(np.arange(2 * num_pairs), method.runs)
    paths = np.tile(np.arange(method.runs, dtype=np.uint64), 2 * num_pairs)
    for _ in range(method.max_depth):
        rows, paths = method.split(rows, paths, signatures)
    representatives = method.candidate_groups(
        paths, np.full(len(rows), method.max_depth), signatures[rows]
    )
    classes = merge(np.arange(2 * num_pairs), rows, rows[representatives])
    false_negatives = np.count_nonzero(classes[::2] != classes[1::2])
    assert (
        false_negatives
        <= (1 - recall) * num_pairs + 2 * ((1 - recall) * num_pairs) ** 0.5
    )


def test_rebatch_by_key_merges_groups_spanning_batches():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1, 2], [2], [2], [3], [3, 4], [5, 5])
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1], [2, 2, 2], [3, 3], [4], [5, 5]]
