from __future__ import annotations

import random

import numpy as np
import pytest

from clicktide.llm import language
from tests.llm.corpus import random_text
from tests.support import row_multiset, create_df, get_physical_plan

LABELLED = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ten"),
    "bb": ("ak", "ol", "im", "net"),
    "cc": ("да", "но", "字", "ñé"),
}


def naive_phrase_starts(reference: bytes, text: bytes) -> list[int]:
    starts = [0]
    for end in range(1, len(text)):
        if text[starts[-1] : end + 1] not in reference:
            starts.append(end)
    return starts


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abcd "])
def test_phrases_are_longest_matches_across_lane_boundaries(alphabet):
    rng = random.Random(1)
    reference = bytes(rng.choices(alphabet, k=700))
    text = bytes(rng.choices(alphabet + b"z", k=900)) + reference * 3 + alphabet * 400
    starts = language.CrossParser(language.SuffixAutomaton(reference)).phrase_starts(
        np.frombuffer(text, np.uint8)
    )
    assert np.flatnonzero(starts).tolist() == naive_phrase_starts(reference, text)


def test_long_periodic_text_is_parsed_in_one_pass():
    starts = language.CrossParser(language.SuffixAutomaton(b"baab")).phrase_starts(
        np.full(3_000_000, 97, np.uint8)
    )
    assert starts[::2].all() and not starts[1::2].any()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    langs = ["aa"] * 40 + ["bb", "cc"] * 3
    rows = [
        (None, random_text(rng, 150, syllables=SYLLABLES[lang]), lang) for lang in langs
    ]
    rows += [rows[0], (1, None, "dd"), (2, "123", "ee"), (3, "unlabelled", None)]
    return language.fit_languages(
        create_df(spark, rows, LABELLED).selectExpr("*", "1 AS label"),
        reference_bytes=16_000,
    )


def test_identifies_unseen_texts_despite_imbalanced_references(spark, model):
    rng = random.Random(3)
    rows = [
        (0, random_text(rng, 8, syllables=SYLLABLES[lang]).upper(), lang)
        for lang in [*SYLLABLES] * 40
    ]
    prefix = random_text(rng, 9_000, syllables=SYLLABLES["aa"])
    body = random_text(rng, 30_000, syllables=SYLLABLES["bb"])
    predictions = language.identify_language(
        create_df(spark, [*rows, (1, f"{prefix} {body}", "bb")], LABELLED), model
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert all(
        row.lang == row.lang_pred and 0.5 < row.lang_score <= 1
        for row in predictions.collect()
    )
    assert get_physical_plan(predictions).count("over_texts(") == 1


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    rows = [
        (1, None, None),
        (2, "", None),
        (None, "12 — 🌱\0", None),
        (4, "kalomi tenka", None),
        (5, "qqq", None),
    ]
    documents = create_df(spark, rows, LABELLED).selectExpr("*", "7 AS lang_pred")
    predictions = (
        language.identify_language(documents, model)
        .select("lang_pred", "lang_score")
        .collect()
    )
    assert predictions[:3] == [("und", 0)] * 3 and predictions[3].lang_pred == "aa"
    assert row_multiset(language.keep_languages(documents, model)) == row_multiset(
        [(*rows[3], 7)]
    )
    assert language.keep_languages(documents, model, ["bb"]).isEmpty()


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = language.fit_languages(create_df(spark, [], LABELLED))
    assert row_multiset(
        language.identify_language(create_df(spark, [("text",)], "text string"), model)
    ) == row_multiset([("text", "und", 0)])
    assert language.identify_language(create_df(spark, [], LABELLED), model).isEmpty()
