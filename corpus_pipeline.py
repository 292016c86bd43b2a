"""Pipeline that turns raw documents into packed training sequences. Part of ``clicktide.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also contains the ``labels`` and ``benchmark`` tables.
Filter stages return the retained documents unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.llm.decontamination import benchmark_windows, drop_contaminated
from clicktide.llm.language import keep_languages
from clicktide.llm.near_duplicates import drop_near_duplicates
from clicktide.llm.packing import pack
from clicktide.llm.queries import (
    default_tokenizer_file,
    fit_language_model,
    fit_toxicity_model,
)
from clicktide.llm.toxicity import toxicity_score
from clicktide.session import ScratchSpace, materialize
from clicktide.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity probability is below 0.5 in every window."""
    return docs.where(toxicity_score(fit_toxicity_model(docs, sf_dir)) < 0.5)


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain letters and whose predicted language is more likely than all others combined."""
    return keep_languages(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        docs, benchmark_windows(read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 1,024-token sequences that each match the corpus source mix, and return their segments with token ids."""
    return pack(docs, default_tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(final_stage(spark, docs, sf_dir))
