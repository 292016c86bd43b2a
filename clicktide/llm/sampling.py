"""Size-limited stratified sampling of labelled texts, and model fitting on those samples."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64
from pyspark.sql.types import DoubleType, StructType

from clicktide.functions.literals import create_small_dataframe
from clicktide.llm.workers import map_batches
from clicktide.session import ScratchSpace

MAX_SAMPLE_TEXTS = 200_000
MAX_SAMPLE_BYTES = 256 << 20

Model = TypeVar("Model")


def sample_texts(
    documents: DataFrame,
    max_texts: int,
    max_bytes: int,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Sample distinct, untruncated texts, up to ``max_texts`` and ``max_bytes`` per label.

    Returns ``(label, hash, text)`` rows sorted in a single partition. ``documents`` needs a ``text`` column and either
    a ``label`` column or an ``id`` to join with ``labels``. Texts are selected in hash order, so the sample does not
    depend on partitioning, and only selected texts are shuffled. Texts that are unlabelled, empty or larger than
    ``max_bytes`` are skipped. Raises ``ValueError`` if there are so many labels that the sample would exceed
    ``MAX_SAMPLE_TEXTS`` or ``MAX_SAMPLE_BYTES``.
    """
    hashed_df = documents.withColumn("hash", xxhash64("text"))
    sizes_df = (
        hashed_df.withColumn("bytes", octet_length("text"))
        .drop("text")
        .where(col("bytes").between(1, max_bytes))
    )
    labelled_df = (
        sizes_df
        if labels is None
        else sizes_df.distinct().join(labels.distinct(), "id")
    )

    sampled_rows = []
    for _, rows in groupby(
        _sample_per_label(labelled_df.select("label", "hash", "bytes"), max_texts),
        key=lambda row: row.label,
    ):
        rows = list(rows)[:max_texts]
        sampled_rows += [
            row
            for row, cumulative_bytes in zip(
                rows, accumulate(row.bytes for row in rows)
            )
            if cumulative_bytes <= max_bytes
        ]
    if sum(row.bytes for row in sampled_rows) > MAX_SAMPLE_BYTES:
        raise ValueError(
            "The sample would be too large; use fewer labels or fewer bytes per label"
        )

    sample_keys_df = create_small_dataframe(
        documents.sparkSession, sampled_rows, labelled_df.select("label", "hash").schema
    )
    matched_df = hashed_df.select("hash", "text").join(
        broadcast(sample_keys_df), "hash"
    )
    sample_df = matched_df.groupBy("label", "hash").agg(F.min("text").alias("text"))
    return sample_df.repartition(1).sortWithinPartitions("label", "hash")


def fit_in_task(sample_df: DataFrame, fit: Callable[[list[str], list], Model]) -> Model:
    """Run ``fit(texts, labels)`` on an executor over the output of ``sample_texts`` and return the model."""
    model_rows = map_batches(
        sample_df, _fit_partition, "model binary", fit=fit
    ).collect()
    return pickle.loads(model_rows[0].model) if model_rows else fit([], [])


def _fit_partition(
    batches: Iterator[pa.RecordBatch], fit: Callable
) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    model = fit([row["text"] for row in rows], [row["label"] for row in rows])
    yield pa.record_batch({"model": [pickle.dumps(model)]})


def _sample_per_label(candidates_df: DataFrame, sample_size: int) -> list[Row]:
    """Collect slightly more than ``sample_size`` rows per label, in sorted order.

    Filtering on a hash threshold avoids shuffling all of a label's rows to a single task.
    """
    spark = candidates_df.sparkSession
    max_labels = MAX_SAMPLE_TEXTS // sample_size
    with ScratchSpace(spark) as scratch:
        candidates_df = scratch.table(candidates_df.dropna().distinct())
        fractions = (
            candidates_df.groupBy("label")
            .agg((sample_size + 6 * sample_size**0.5 + 10) / count("*"))
            .take(max_labels + 1)
        )
        if len(fractions) > max_labels:
            raise ValueError(
                "The sample would be too large; use fewer labels or fewer texts per label"
            )
        schema = StructType([candidates_df.schema["label"]]).add("share", DoubleType())
        with_fraction_df = candidates_df.join(
            broadcast(create_small_dataframe(spark, fractions, schema)), "label"
        )
        return sorted(
            with_fraction_df.where(
                col("hash") / 2.0**64 + 0.5 <= col("share")
            ).collect()
        )
