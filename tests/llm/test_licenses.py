from __future__ import annotations

import random

import numpy as np
import pytest

from clicktide.llm import licenses
from tests.llm.corpus import DOCUMENT, random_text, uses_python_udf
from tests.support import create_df, get_physical_plan

# Phrasings that do not appear in the templates.
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "The library may be used under the GNU Lesser General Public License": "LGPL",
    'LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (THE "LICENSE");': "Apache",
    "// Copyright 2020 Someone. All rights reserved": "proprietary",
    "Photos are licensed under CC BY-NC 3.0": "CC-BY-NC",
    "Text is licensed under CC BY-SA 3.0; other terms may apply": "CC-BY-SA",
    "The data set is licensed under CC BY 4.0 by its makers": "CC-BY",
    "Our code is hereby released under the MIT license, see the file": "MIT",
    "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy of this\n# software": "MIT",
    "They renewed their fishing license at the public office.": "unknown",
    "We reserved a table for all of us.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(doc_id, f"the {random_text(rng, 20)} of this is") for doc_id in range(200)]
    return licenses.fit_licenses(
        create_df(
            spark, [*rows, (None, None), (1, ""), (2, "All rights reserved.")], DOCUMENT
        )
    )


def test_unseen_notices_get_expected_family_and_regression_probability(spark, model):
    paragraphs = licenses.classify_paragraphs(
        create_df(spark, [(1, "\n\n".join(NOTICES))], DOCUMENT), model
    )
    assert "Exchange" not in get_physical_plan(paragraphs) and not uses_python_udf(
        get_physical_plan(paragraphs)
    )
    rows = paragraphs.collect()
    assert {
        row.text: row.family if row.confirmed else "unknown" for row in rows
    } == NOTICES
    for row in rows:
        ngrams = set(sum(licenses.word_ngrams(row.text), [])) & set(model.weights)
        odds = np.exp(
            [
                *np.sum(
                    [model.bias, *(model.weights[ngram] for ngram in ngrams)], axis=0
                ),
                0,
            ]
        )
        assert row.probability == pytest.approx(
            odds[[*model.families, "unknown"].index(row.family)] / odds.sum()
        )


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    documents = create_df(
        spark, [(1, "Photos are licensed under CC BY-NC 3.0")], DOCUMENT
    )
    (row,) = licenses.scan_licenses(
        licenses.classify_paragraphs(documents, model, min_similarity=0.95)
    ).collect()
    assert (row.license, row.licenses, row.unconfirmed) == ("unknown", [], ["CC-BY-NC"])


def test_edge_case_documents_get_one_row_each(spark, model):
    filler = random_text(random.Random(2), 40_000)
    mit_notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, f"x.\n{filler} {mit_notice}\n{filler} {mit_notice}"),
        (None, mit_notice),
    ]
    rows += [(4, f"{mit_notice}\nAll rights reserved.")]
    documents = create_df(spark, [*rows, rows[-1]], DOCUMENT).selectExpr(
        "*", "1 AS family", "2 AS words"
    )
    scanned = licenses.scan_licenses(licenses.classify_paragraphs(documents, model))
    results = {row.doc_id: row for row in scanned.collect()}
    expected = {1: [], 2: [], 3: ["MIT"], None: ["MIT"], 4: ["MIT", "proprietary"]}
    assert {doc_id: row.licenses for doc_id, row in results.items()} == expected
    assert (
        results[1].license,
        results[3].license,
        results[3].paragraph,
        results[3].similarity,
    ) == ("unknown", "MIT", 1, 1)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [], DOCUMENT)
    model = licenses.fit_licenses(empty_df, training=licenses.TrainingConfig(steps=2))
    assert licenses.scan_licenses(
        licenses.classify_paragraphs(empty_df, model)
    ).isEmpty()
