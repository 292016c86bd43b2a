"""Near-duplicate clustering using a chosen-path Jaccard similarity join on word shingles.

1. Exact duplicates are collapsed into one text, keyed by its digest.
2. Each run of the chosen-path recursion buckets the texts by sampled shared tokens. Buckets too large for a task are
   split by further shuffles; the rest of the recursion runs within tasks and produces candidate groups.
3. In a large cluster of near-duplicates, the texts close to its consensus form a core. The triangle inequality
   guarantees that they are all linked, so their links are counted without pairwise comparisons.
4. Candidates are partitioned into blocks, and each pair of blocks that shares a group but no core forms a tile. A pair
   of texts belongs to one tile, however many runs found it, where its exact Jaccard similarity is computed.
5. Tiles emit link counts and spanning edges rather than all pairs. The connected components are the final classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from clicktide.llm.chosen_path import ChosenPath, merge
from clicktide.llm.shingles import (
    count_shared_shingles,
    minhash_signatures,
    shingle_hashes,
    similarity_to_consensus,
)
from clicktide.llm.words import mix64
from clicktide.llm.workers import (
    to_binary_array,
    map_batches,
    to_bytes_and_offsets,
    run_bounds,
    make_text_udf,
    rebatch_by_key,
)
from clicktide.operators.components import connected_components
from clicktide.operators.joins import lookup_join
from clicktide.session import ScratchSpace, broadcast_if_small, materialize

# Maximum number of texts sampled from a large cluster to compute its consensus.
_VOTERS = 9
_NO_CORE = -1
_ROUNDING = 1e-9


def near_duplicate_classes(
    documents: DataFrame,
    method: ChosenPath = ChosenPath(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the minimum id in its component) and ``n_links`` (linked row count).

    Two rows are linked if the Jaccard similarity of their full texts' lower-cased word shingle sets reaches the
    threshold. There are no false positives, and identical texts are always linked. The cost of a large cluster scales
    with its size times the number of its texts outside the core, and is split into tiles of bounded size.

    A text shorter than a shingle is linked to texts with the same words, and a text with no words to identical texts.
    Null text is treated as empty. Rows with null or duplicate ids are counted normally, and a class with only null ids
    has a null ``class_id``. Other columns are ignored, and empty input returns no rows.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        rows, classes = _cluster_documents(
            documents.select(id_column, text).toDF("doc_id", "text"), method, scratch
        )
        return materialize(
            lookup_join(
                rows, classes.select("digest", "least", "n_links"), "digest", "left"
            ).select(
                "doc_id",
                coalesce("least.doc_id", "doc_id").alias("class_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    method: ChosenPath = ChosenPath(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, the one with the minimum id, per class of ``near_duplicate_classes``, with all columns."""
    with ScratchSpace(documents.sparkSession) as scratch:
        rows, classes = _cluster_documents(
            documents.select(id_column, text).toDF("doc_id", "text"), method, scratch
        )
        members = lookup_join(rows, classes.select("digest", "least"), "digest")
        node = _node_key("doc_id", "digest")
        node_counts = members.groupBy(
            node.alias("node"), (node == col("least")).alias("leads")
        ).count()
        duplicates = materialize(
            node_counts.where(~col("leads") | (col("count") > 1)).drop("count")
        )

    keyed = documents.select(
        _node_key(id_column, _digest(text)).alias("node"), struct("*").alias("row")
    )
    deduplicated = keyed.join(
        broadcast_if_small(duplicates.select("node")), "node", "left_anti"
    )
    duplicated_leaders = duplicates.where("leads").select("node")
    if not duplicated_leaders.isEmpty():
        leader_rows = keyed.join(
            broadcast_if_small(duplicated_leaders), "node", "left_semi"
        )
        deduplicated = deduplicated.unionByName(leader_rows.dropDuplicates(["node"]))
    return deduplicated.select("row.*")


def _digest(text: str) -> Column:
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def _node_key(doc_id: str, digest: Column | str) -> Column:
    """Build a row key that sorts by id with nulls last. As a struct, it is also a null-safe join key."""
    digest = col(digest) if isinstance(digest, str) else digest
    return struct(
        col(doc_id).isNull().alias("nameless"),
        col(doc_id).alias("doc_id"),
        digest.alias("digest"),
    )


def _cluster_documents(
    documents: DataFrame, method: ChosenPath, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc_id, digest)`` for all rows, and ``(digest, least, n_links)`` for each text that has a link."""
    sketch_udf = make_text_udf(
        lambda: partial(_compute_minhash_sketches, method=method),
        "shingles long, tokens binary",
    )
    hashed_docs = documents.withColumn("digest", _digest("text"))
    rows = scratch.table(
        hashed_docs.withColumn("sketch", sketch_udf("text")).select(
            "doc_id", "digest", "sketch.*"
        )
    )
    distinct_texts = rows.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("shingles").alias("shingles"),
        first("tokens").alias("tokens"),
    )
    texts = scratch.table(
        distinct_texts.withColumn("set", monotonically_increasing_id())
    )

    groups = scratch.table(
        _find_candidate_groups(texts.select("set", "tokens"), method, scratch)
    )
    candidates = _with_cores(
        hashed_docs, _assign_anchors(groups, texts, scratch), method, scratch
    )
    assignments = scratch.table(_assign_comparison_blocks(candidates, method, scratch))
    verified = scratch.table(
        _verify(hashed_docs, assignments, method).unionByName(
            _core_links(candidates, scratch)
        )
    )

    edges = (
        verified.where(col("node") != col("leader"))
        .select("node", "leader")
        .toDF("a", "b")
    )
    linked = (
        verified.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(edges), "node")
    )
    classes = texts.select(
        "digest", "copies", _node_key("doc_id", "digest").alias("node")
    ).join(linked, "node", "left")
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    classes = classes.select(
        "digest", coalesce("least", "node").alias("least"), n_links.alias("n_links")
    )
    return rows.select("doc_id", "digest"), scratch.table(
        classes.where(col("n_links") > 0)
    )


def _compute_minhash_sketches(texts: pa.Array, method: ChosenPath) -> pa.Array:
    hashes, offsets = shingle_hashes(texts, method.shingle_words)
    tokens = to_binary_array(
        minhash_signatures(hashes, offsets, method.tokens).ravel(),
        method.tokens * np.arange(len(offsets)),
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), tokens], ["shingles", "tokens"]
    )


def _token_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        to_bytes_and_offsets(batch["tokens"])[0].view(np.uint32).reshape(len(batch), -1)
    )


def _find_candidate_groups(
    sketches: DataFrame, method: ChosenPath, scratch: ScratchSpace
) -> DataFrame:
    """Return candidate groups as ``(group, set)`` rows. All runs are processed together, each from its own root."""
    frontier = sketches.withColumn(
        "paths", sequence(lit(1).cast("long"), lit(method.runs))
    )
    small_buckets = []
    for depth in range(1, method.max_depth + 1):
        entries = scratch.table(
            map_batches(frontier, _extend_paths, "set long, path long", method=method)
        )
        bucket_sizes = scratch.table(
            entries.groupBy("path").count().where(col("count") > 1)
        )
        is_oversized = col("count") > method.task_bucket
        collisions = scratch.table(
            lookup_join(entries, bucket_sizes, "path"), replacing=entries
        )
        small_buckets.append(
            collisions.where(~is_oversized).select(
                "set", "path", lit(depth).alias("depth")
            )
        )
        oversized = collisions.where(is_oversized)
        if oversized.isEmpty():
            break
        frontier = sketches.join(
            oversized.groupBy("set").agg(collect_list("path").alias("paths")), "set"
        )

    buckets = (
        sketches.join(reduce(DataFrame.union, small_buckets), "set")
        .repartition("path")
        .sortWithinPartitions("path")
    )
    groups = map_batches(
        buckets, _finish_recursion, "group long, set long", method=method
    )
    return groups.distinct().union(oversized.select("path", "set"))


def _extend_paths(
    batches: Iterator[pa.RecordBatch], method: ChosenPath
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.repeat(np.arange(len(batch)), batch["paths"].value_lengths())
        rows, paths = method.split(
            rows,
            batch["paths"].flatten().to_numpy().view(np.uint64),
            _token_matrix(batch),
        )
        yield pa.record_batch(
            {"set": batch["set"].take(rows), "path": paths.view(np.int64)}
        )


def _finish_recursion(
    batches: Iterator[pa.RecordBatch], method: ChosenPath
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "path"):
        paths, set_ids = (
            batch[name].to_numpy().view(np.uint64) for name in ("path", "set")
        )
        leaders = method.candidate_groups(
            paths, batch["depth"].to_numpy(), _token_matrix(batch)
        )
        # Derive each group id from its members so that identical groups from different runs can be deduplicated.
        group_ids = np.zeros(len(batch), np.uint64)
        np.add.at(group_ids, leaders, mix64(set_ids + np.uint64(1)))
        non_singleton = np.bincount(leaders)[leaders] > 1
        yield pa.record_batch(
            {"group": group_ids[leaders].view(np.int64), "set": batch["set"]}
        ).filter(non_singleton)


def _assign_anchors(
    groups: DataFrame, texts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each candidate with its ``groups`` and ``anchor``, the minimum set id across those groups.

    Near-duplicates usually share an anchor.
    """
    leaders = scratch.table(groups.groupBy("group").agg(F.min("set").alias("leader")))
    anchors = (
        lookup_join(groups, leaders, "group")
        .groupBy("set")
        .agg(F.min("leader").alias("anchor"), collect_list("group").alias("groups"))
    )
    node = _node_key("doc_id", "digest").alias("node")
    return scratch.table(
        texts.join(anchors, "set").select(
            node, "copies", "shingles", "anchor", "groups"
        )
    )


def _split_into_blocks(
    candidates: DataFrame, keys: list[str], method: ChosenPath, scratch: ScratchSpace
) -> DataFrame:
    """Add ``parts``, the minimum number of blocks needed per key, and ``part``, each text's hash-assigned block."""
    num_blocks = greatest(
        count("*") / method.block_texts, F.sum("shingles") / method.block_shingles
    )
    block_counts = scratch.table(
        candidates.groupBy(keys).agg(ceil(num_blocks).alias("parts"))
    )
    return lookup_join(candidates, block_counts, keys).withColumn(
        "part", pmod(xxhash64("node.digest"), col("parts"))
    )


def _with_texts(documents: DataFrame, seats: DataFrame) -> DataFrame:
    texts = documents.select(_node_key("doc_id", "digest").alias("node"), "text")
    return texts.join(broadcast_if_small(seats), "node").dropDuplicates(["node"])


def _with_cores(
    documents: DataFrame,
    candidates: DataFrame,
    method: ChosenPath,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``core``: the anchor, for texts within half the maximum Jaccard distance of a large cluster's consensus.

    The same sample of texts is replicated to every block of a cluster, so all blocks use the same consensus.
    """
    large_clusters = _split_into_blocks(candidates, ["anchor"], method, scratch).where(
        col("parts") > method.crowd_blocks
    )
    if large_clusters.isEmpty():
        return candidates.withColumn("core", lit(_NO_CORE).cast("long"))
    sample = large_clusters.groupBy("anchor", pmod(xxhash64("node"), lit(_VOTERS))).agg(
        F.min("node").alias("node")
    )
    flagged = large_clusters.join(
        sample.select("node", lit(True).alias("votes")), "node", "left"
    ).fillna({"votes": False})
    assignments = scratch.table(
        flagged.select("node", "anchor", "part", "parts", "votes")
    )
    target_blocks = when(col("votes"), sequence(lit(0), col("parts") - 1)).otherwise(
        array("part")
    )
    tiles = (
        _with_texts(documents, assignments)
        .withColumn("visited", explode(target_blocks))
        .select(
            xxhash64("anchor", "visited").alias("tile"),
            (col("visited") == col("part")).alias("home"),
            "votes",
            "node",
            "text",
        )
    )
    partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
    core_nodes = map_batches(
        partitioned, _find_near_consensus, tiles.select("node").schema, method=method
    )
    with_core_flag = candidates.join(
        core_nodes.withColumn("close", lit(True)), "node", "left"
    )
    core = when(col("close"), col("anchor")).otherwise(_NO_CORE)
    return scratch.table(
        with_core_flag.select(*candidates.columns, core.alias("core")),
        replacing=candidates,
    )


def _find_near_consensus(
    batches: Iterator[pa.RecordBatch], method: ChosenPath
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        for start, stop in pairwise(run_bounds(batch["tile"].to_numpy())):
            tile = batch[start:stop]
            is_sampled, in_own_block = (
                tile[name].to_numpy(zero_copy_only=False) for name in ("votes", "home")
            )
            similarity = similarity_to_consensus(
                tile["text"], method.shingle_words, np.flatnonzero(is_sampled)
            )
            yield tile.select(["node"]).filter(
                in_own_block & (similarity >= (1 + method.threshold) / 2 + _ROUNDING)
            )


def _core_links(candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each core member's ``node``, its core's ``leader``, and its count of ``links`` to the other members."""
    members = candidates.where(col("core") != _NO_CORE).select("node", "copies", "core")
    cores = scratch.table(
        members.groupBy("core").agg(
            F.min("node").alias("leader"), F.sum("copies").alias("rows")
        )
    )
    return lookup_join(members, cores, "core").select(
        "node", "leader", (col("rows") - col("copies")).alias("links")
    )


def _assign_comparison_blocks(
    candidates: DataFrame, method: ChosenPath, scratch: ScratchSpace
) -> DataFrame:
    """Return ``node``, ``copies``, ``block`` and ``partners`` (blocks to compare with) for each text left to verify."""
    members = _split_into_blocks(
        candidates, ["anchor", "core"], method, scratch
    ).select(
        "node",
        "copies",
        "core",
        xxhash64("anchor", "core", "part").alias("block"),
        explode("groups").alias("group"),
    )
    blocks_by_core = members.groupBy("group", "core").agg(
        collect_set("block").alias("blocks")
    )
    groups = blocks_by_core.groupBy("group").agg(
        collect_list(struct("core", "blocks")).alias("sides")
    )
    unverified = F.filter(
        "sides", lambda side: (side["core"] != col("core")) | (side["core"] == _NO_CORE)
    )
    partner_blocks = groups.withColumn("core", explode("sides.core")).select(
        "group", "core", sort_array(flatten(unverified["blocks"])).alias("blocks")
    )
    comparisons = lookup_join(
        members,
        scratch.table(partner_blocks.where(size("blocks") > 0)),
        ["group", "core"],
    )
    partners = array_distinct(flatten(collect_set("blocks")))
    return comparisons.groupBy("node", "copies", "block").agg(
        partners.alias("partners")
    )


def _verify(documents: DataFrame, seats: DataFrame, method: ChosenPath) -> DataFrame:
    """Verify candidates by exact Jaccard similarity, using the block assignments in ``seats``.

    Returns one row per tile and linked text: its ``node``, and its component ``leader`` and ``links`` in that tile.
    """
    block, partner = col("block"), col("partner")
    tiles = (
        _with_texts(documents, seats)
        .withColumn("partner", explode("partners"))
        .select(
            xxhash64(least(block, partner), greatest(block, partner)).alias("tile"),
            (block <= partner).alias("left"),
            (block >= partner).alias("right"),
            "node",
            "copies",
            "text",
        )
    )
    node_type = tiles.schema["node"].dataType
    schema = (
        StructType()
        .add("node", node_type)
        .add("leader", node_type)
        .add("links", LongType())
    )
    partitioned = tiles.repartition("tile").sortWithinPartitions(
        "tile", "right", "node"
    )
    return map_batches(partitioned, _compare_tiles, schema, method=method)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], method: ChosenPath
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        is_left, is_right, copies = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("left", "right", "copies")
        )
        leaders = np.arange(len(batch))
        links = np.zeros(len(batch), np.int64)
        for start, stop in pairwise(run_bounds(batch["tile"].to_numpy())):
            tile = slice(start, stop)
            left = slice(0, is_left[tile].sum())
            right = slice((~is_right[tile]).sum(), None)
            overlap, sizes = count_shared_shingles(
                batch["text"][tile], method.shingle_words, left, right
            )
            a, b = np.nonzero(
                overlap / (sizes[left, None] + sizes[right] - overlap)
                >= method.threshold
            )
            a, b = a[a < b + right.start], b[a < b + right.start] + right.start
            np.add.at(links[tile], a, copies[tile][b])
            np.add.at(links[tile], b, copies[tile][a])
            leaders[tile] = start + merge(np.arange(stop - start), a, b)
        result = pa.record_batch(
            {
                "node": batch["node"],
                "leader": batch["node"].take(leaders),
                "links": links,
            }
        )
        yield result.filter(links > 0)
