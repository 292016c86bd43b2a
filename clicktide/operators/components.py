"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from clicktide.operators.joins import lookup_join
from clicktide.session import ScratchSpace, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node (``least``) and ``size`` of its connected component.

    The input is a list of edges ``(a, b)`` without self-loops. Each iteration merges every node into its neighbour
    with the lowest hash. This removes a constant fraction of the nodes regardless of topology, so even a long chain
    converges in a logarithmic number of progressively smaller iterations. High-degree nodes and components of any
    size are distributed across tasks.
    """
    with ScratchSpace(input_edges.sparkSession) as scratch:
        edges = scratch.table(
            input_edges.select(
                stack(lit(2), "a", "b", "b", "a").alias("a", "b")
            ).distinct()
        )
        merges: list[DataFrame] = []
        while not merges or not edges.isEmpty():
            min_sort_key = least(
                F.min(_node_sort_key("b", len(merges))),
                _node_sort_key("a", len(merges)),
            )
            merges.append(
                scratch.table(
                    edges.groupBy("a").agg(min_sort_key["node"]).toDF("node", "into")
                )
            )
            contracted = (
                _with_merge_target(
                    _with_merge_target(edges, "a", merges[-1]), "b", merges[-1]
                )
                .select("next_a", "next_b")
                .toDF("a", "b")
            )
            edges = scratch.table(
                contracted.where(col("a") != col("b")).distinct(), replacing=edges
            )

        # Propagate labels from the last (smallest) iteration back to the first.
        labels = merges.pop()
        for merge_df in reversed(merges):
            propagated = _with_merge_target(merge_df, "into", labels).select(
                "node", col("next_into").alias("into")
            )
            labels = scratch.table(propagated, replacing=labels)
        components = scratch.table(
            labels.groupBy("into").agg(
                F.min("node").alias("least"), count("*").alias("size")
            )
        )
        return materialize(lookup_join(labels, components, "into").drop("into"))


def _with_merge_target(df: DataFrame, column: str, merge_df: DataFrame) -> DataFrame:
    """Add ``next_<column>``: the node's merge target, or the node itself if it has none."""
    target = f"next_{column}"
    return lookup_join(df, merge_df.toDF(column, target), column, "left").withColumn(
        target, coalesce(target, column)
    )


def _node_sort_key(column: str, iteration: int) -> Column:
    """Return the node sort key for an iteration. The first sorts by node ID, collapsing stars centred on their minimum."""
    return struct(
        (xxhash64(column, lit(iteration)) if iteration else lit(0)).alias("hash"),
        col(column).alias("node"),
    )
