"""Tests for the predefined corpus queries and the corpus pipeline, run against the sample tables."""

from __future__ import annotations

import re

import duckdb
import pytest
from pyspark.sql.functions import avg, expr

import corpus_pipeline
from clicktide.llm import queries, queries_sql
from clicktide.sources.tables import read_table
from tests.support import row_multiset


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def tables(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "benchmark", "labels"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicates, queries_sql.LINK_COUNTS),
    ],
    ids=["search", "contamination", "links"],
)
def test_query_matches_reference_sql(spark, data_dir, tables, query, sql):
    expected = tables.sql(sql)
    assert row_multiset(
        query(spark, data_dir).select(*expected.columns)
    ) == row_multiset(expected.fetchall())


def test_language_accuracy_on_held_out_set(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions.where("held_out").agg(avg(expr("int(lang = lang_pred)"))).first()[0]
        >= 0.97
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    predictions = queries.document_toxicity(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.02


def test_detects_all_license_notices_without_false_positives(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    notices = {
        "Apache": "Licensed under the Apache License",
        "CC-BY-NC": "Licensed under CC BY-NC",
        "GPL": "the GNU General Public License",
        "MIT": "Released under the MIT License",
        "proprietary": "All rights reserved",
    }
    rows = (
        queries.document_licenses(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        family in row.licenses
        for row in rows
        for family, notice in notices.items()
        if notice in row.text
    )
    assert all(
        re.search("(?i)licens|rights|released", row.text)
        for row in rows
        if row.licenses
    )


def test_pipeline_filters_corpus_and_packs_clean_documents(spark, data_dir, tables):
    def fetch_ids(sql):
        return {row[0] for row in tables.sql(sql).fetchall()}

    packed = {
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir)
        .select("doc_id")
        .distinct()
        .collect()
    }
    contaminated = fetch_ids(
        f"FROM ({queries_sql.BENCHMARK_CONTAMINATION}) WHERE contaminated"
    )
    duplicates = fetch_ids(
        "SELECT doc_id FROM documents QUALIFY doc_id > min(doc_id) OVER (PARTITION BY text)"
    )
    toxic = fetch_ids("FROM labels WHERE toxic = 1")
    clean = (
        fetch_ids("FROM labels WHERE toxic = 0")
        & fetch_ids(f"FROM ({queries_sql.LINK_COUNTS}) WHERE n_links = 0")
    ) - contaminated
    assert contaminated and duplicates and not packed & (contaminated | duplicates)
    assert len(packed & toxic) <= 0.3 * len(toxic) and len(
        packed & clean
    ) >= 0.97 * len(clean)
