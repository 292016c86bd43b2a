from __future__ import annotations

import random
import re

import pytest

from clicktide import session
from clicktide.llm import decontamination
from tests.llm.corpus import DOCUMENT, ascii_lower_words
from tests.support import row_multiset, create_df, get_physical_plan

ITEM = "item_id bigint, text string"


def run_contamination_report(spark, documents, items, ngram_size=4, slop=0):
    index = decontamination.build_index(
        create_df(spark, documents, DOCUMENT).selectExpr("*", "1 AS doc", "2 AS term")
    )
    windows = decontamination.benchmark_windows(
        create_df(spark, items, ITEM), ngram_size
    )
    rows = decontamination.contamination_report(
        index, decontamination.find_benchmark_matches(index, windows, slop)
    ).collect()
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    ]


def brute_force_report(documents, items, ngram_size=4):
    for doc_id, text in documents:
        words = ascii_lower_words(text)
        matched_positions = set()
        matched_items = set()
        for item_id, item_words in (
            (item_id, ascii_lower_words(text)) for item_id, text in items
        ):
            size = min(ngram_size, len(item_words))
            windows = {
                tuple(item_words[start : start + size])
                for start in range(len(item_words) - size + 1)
            } - {()}
            for start in range(len(words)):
                if tuple(words[start : start + size]) in windows:
                    matched_positions.update(range(start, start + size))
                    matched_items.add(item_id)
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_items - {None})
        ), bool(matched_positions)


@pytest.mark.parametrize(
    ("slop", "broadcast_rows"),
    [(2, 10**6), (0, 0)],
    ids=["with slop", "without broadcasts"],
)
def test_exact_matches_agree_with_brute_force(spark, monkeypatch, slop, broadcast_rows):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)

    def make_text(count):
        words = rng.choices(
            "a A b é É Éb ÉB 7 rare".split(), [9, 3, 5, 2, 2, 1, 1, 2, 1], k=count
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    documents = [(doc_id, make_text(rng.randrange(70))) for doc_id in range(60)]
    documents += [
        documents[0],
        (1, make_text(30)),
        (None, make_text(30)),
        (70, None),
        (71, ""),
        (72, "a " * 5_000 + "end"),
    ]
    items = [(item_id, make_text(rng.randint(3, 8))) for item_id in range(8, 20)]
    items += [items[0], (9, "rare 7"), (None, "b b b b"), (30, None), (31, "?")]
    items += [(32, "a a a a a"), (33, "END"), (34, "new")]
    report = run_contamination_report(spark, documents, items, slop=slop)
    assert row_multiset((*row[:4], row[5]) for row in report) == row_multiset(
        brute_force_report(documents, items)
    )


def test_proximity_match_allows_insertions_within_slop_but_not_reordering(spark):
    texts = ["one two three one", "one x two three x one", "one two x x x three one"]
    texts += ["two one three one", "one two three"]
    report = sorted(
        run_contamination_report(
            spark, list(enumerate(texts)), [(5, "one two three one")], slop=2
        )
    )
    assert [row[3:5] for row in report] == [
        ((5,), ()),
        ((), (5,)),
        ((), ()),
        ((), ()),
        ((), ()),
    ]


@pytest.mark.parametrize("rare_terms", [1, 2, 3])
def test_match_is_found_once_at_any_offset_in_long_text(spark, rare_terms):
    offsets = [0, 1, *range(1_016, 1_028)]
    quotes = {"one two three four": True, "one x x two three x x four": False}
    documents = [
        (offset, "x " * offset + quote) for offset in offsets for quote in quotes
    ]
    # The last row makes the second word the rarest term, so the search looks for the others on both sides of it.
    documents += [
        (None, "one two three four"),
        (5, None),
        (6, ""),
        (7, "four three one"),
    ]
    index = decontamination.build_index(create_df(spark, documents, DOCUMENT))
    phrases = decontamination.benchmark_windows(
        create_df(spark, [(1, "one two three four")], ITEM)
    ).toDF("phrase", "terms")
    matches = decontamination.search(index, phrases, 2, rare_terms).join(
        index.documents, "doc"
    )
    expected = [
        (offset, offset, offset + len(quote.split()), exact)
        for offset in offsets
        for quote, exact in quotes.items()
    ]
    assert row_multiset(
        matches.select("doc_id", "start", "stop", "exact")
    ) == row_multiset([*expected, (None, 0, 4, True)])


def test_candidates_are_not_reshuffled_per_term(spark, monkeypatch):
    index = decontamination.build_index(
        create_df(spark, [(1, "one two three four")], DOCUMENT)
    )
    windows = decontamination.benchmark_windows(
        create_df(spark, [(1, "one two three four")], ITEM)
    )
    plans = []
    original_write_and_read = session._write_and_read

    def spy_write_and_read(df, path):
        plans.append(get_physical_plan(df))
        return original_write_and_read(df, path)

    monkeypatch.setattr(session, "_write_and_read", spy_write_and_read)
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            decontamination.find_benchmark_matches(index, windows, slop=2).count() == 1
        )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        re.sub(r"#\d+L?", "", "".join(plans)),
    )
    # Each of the two intersections shuffles both sides. The only other shuffle lists the remaining documents.
    assert sorted(key for key in shuffle_keys if "doc" in key) == [
        "doc",
        *["doc, stretch"] * 4,
    ]


def test_common_terms_over_broadcast_limit_are_searched_only_in_candidate_documents(
    spark, monkeypatch
):
    posting_counts = []
    original_lists_of = decontamination._lists_of

    def spy_lists_of(terms, postings):
        posting_counts.append(postings.count())
        return original_lists_of(terms, postings)

    monkeypatch.setattr(decontamination, "_lists_of", spy_lists_of)
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 1)
    items = [(1, "one two three four")]
    documents = [
        *items,
        (1, "three four " * 20),
        (None, "one two three four"),
        (2, None),
        (3, ""),
    ]
    report = run_contamination_report(spark, documents, items)
    assert row_multiset((*row[:4], row[5]) for row in report) == row_multiset(
        brute_force_report(documents, items)
    )
    assert posting_counts[-1] == 8


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, "the Secret answer", 1),
        (2, "the answer", 2),
        (3, None, 3),
        (None, "secret answer", 4),
    ]
    clean_rows = [*rows[1:3], (None, "no secret", 5)]
    windows = decontamination.benchmark_windows(
        create_df(spark, [(1, "secret answer")], ITEM)
    )
    documents = create_df(spark, [*rows, clean_rows[-1]], f"{DOCUMENT}, doc int")
    assert row_multiset(
        decontamination.drop_contaminated(documents, windows)
    ) == row_multiset(clean_rows)


def test_empty_input_returns_no_matches(spark):
    assert run_contamination_report(spark, [], [(1, "a")]) == []
    assert run_contamination_report(spark, [(1, "a")], []) == [(1, 1, 0, (), (), False)]
