"""Benchmark decontamination over a positional inverted index of the training corpus."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from clicktide.functions.columns import evaluate_once
from clicktide.operators.joins import lookup_join
from clicktide.session import (
    ScratchSpace,
    broadcast_if_small,
    fits_broadcast,
    materialize,
    settings,
    get_shuffle_partitions,
)

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Postings join candidates on blocks of 2**_BLOCK_BITS positions, keeping the join cheap for heavily repeated terms.
_BLOCK_BITS = 5
# Candidates are partitioned by start position bucket (``stretch``) to spread very long documents across tasks.
_STRETCH_BITS = 10
_STRETCH = ("doc", "stretch")
# Lets a join reuse its inputs' partitioning even when they are partitioned on only a subset of the join keys.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def _words(text: Column | str) -> Column:
    return coalesce(
        regexp_extract_all(text, lit(WORD), 0), array().cast("array<string>")
    )


def _term_id(word: Column) -> Column:
    """Hash a word to a 64-bit id after lower-casing A to Z. ``lower`` is fast, but only correct for pure ASCII."""
    is_ascii = octet_length(word) == length(word)
    return xxhash64(
        when(is_ascii, lower(word)).otherwise(
            translate(word, ascii_uppercase, ascii_lowercase)
        )
    )


@dataclass(frozen=True)
class PositionalIndex:
    """Postings ``(term, doc, position)`` for every word in a corpus, partitioned by document and sorted by term.

    ``doc`` is a surrogate key for the indexed rows. Each row also has one entry with a null term, which stores its
    ``doc_id`` and, in ``position``, its word count. Write ``entries`` to Parquet to reuse the index for later
    benchmarks.
    """

    entries: DataFrame

    @property
    def postings(self) -> DataFrame:
        return self.entries.where(col("term").isNotNull()).select(
            "term", "doc", "position"
        )

    @property
    def documents(self) -> DataFrame:
        word_count = col("position").cast("long").alias("n_words")
        return self.entries.where(col("term").isNull()).select(
            "doc", "doc_id", word_count
        )


def build_index(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    segment_bytes: int | None = 6 << 20,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> PositionalIndex:
    """Index every word of every row. Each task sorts and stores the index segment for its own documents.

    Sorting postings needs about twenty times the size of the compressed text, so documents are first rebalanced into
    partitions of ``segment_bytes``, whose postings fit in memory. Pass ``None`` to keep the existing partitioning.

    A null text has no words. Rows with a null or duplicate id are indexed like any other.
    """
    rows = documents.select(id_column, text).toDF("id", "text")
    numbered = (rows.hint("rebalance") if segment_bytes else rows).withColumn(
        "doc", monotonically_increasing_id()
    )
    words_with_sentinel = concat(_words("text"), array(lit(None).cast("string")))
    word = col("word")
    entries = numbered.select(
        "doc", "id", posexplode(words_with_sentinel).alias("position", "word")
    ).select(
        when(word.isNotNull(), _term_id(word)).alias("term"),
        "doc",
        "position",
        when(word.isNull(), col("id")).alias("doc_id"),
    )
    aqe_conf = (
        {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(segment_bytes)}
        if segment_bytes
        else {}
    )
    with settings(documents.sparkSession, aqe_conf):
        return PositionalIndex(store(entries.sortWithinPartitions("term")))


def benchmark_windows(
    items: DataFrame, window: int = 10, id_column: str = "item_id", text: str = "text"
) -> DataFrame:
    """Return ``(item_id, terms)`` for each distinct sliding window of ``window`` words.

    A shorter item produces a single window, and an empty item produces none.
    """
    rows = items.select(id_column, text).toDF("item_id", "text")
    tokenized = evaluate_once(rows, terms=transform(_words("text"), _term_id)).where(
        size("terms") > 0
    )
    starts = sequence(lit(1), greatest(size("terms") - window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("terms", start, window))
    return tokenized.select("item_id", explode(windows).alias("terms")).distinct()


def search(
    index: PositionalIndex, phrases: DataFrame, slop: int = 0, rare_terms: int = 2
) -> DataFrame:
    """Return matches ``(phrase, doc, start, stop, exact)`` for phrases ``(phrase, terms)``, whose ids must be unique.

    A phrase matches where its words occur in order, each within ``slop`` of its expected position relative to the
    rarest word. The match is ``exact`` if the words are adjacent. It spans the positions ``[start, stop)``.

    Candidate start positions are the postings of each phrase's rarest term minus that term's offset. They are
    intersected with the posting lists of the next rarest terms, ``rare_terms`` lists in total. The long posting lists
    of common terms are then read only for the remaining documents.

    Only postings and surviving candidates are shuffled, by position bucket. The much larger result of joining them
    with phrases and their terms is generated, joined and aggregated within each bucket's task.
    """
    spark = phrases.sparkSession
    rarity = col("rarity")
    rare_terms = max(rare_terms, 1)
    with ScratchSpace(spark) as scratch, settings(spark, _JOIN_IN_PLACE):
        terms = scratch.table(_rank_terms_by_rarity(phrases, index.postings, scratch))
        (max_offset,) = terms.agg(zeroifnull(F.max("offset"))).first()
        rare_postings = scratch.table(
            _lists_of(terms.where(rarity < rare_terms), index.postings)
        )

        rarest_terms = terms.where(rarity == 0)
        candidates = _generate_candidates(
            rarest_terms,
            _assign_position_buckets(
                _lists_of(rarest_terms, rare_postings), max_offset, 0
            ),
        )
        for rank in range(1, rare_terms):
            terms_at_rank = terms.where(rarity == rank)
            postings = _assign_position_buckets(
                _lists_of(terms_at_rank, rare_postings), max_offset, slop
            )
            matched = _intersect_postings(
                candidates,
                terms_at_rank,
                postings,
                slop,
                sought=least("length", lit(rank + 1)),
            )
            candidates = scratch.table(matched, replacing=candidates)

        common_terms = terms.where(rarity >= rare_terms)
        common_postings = _filter_postings(
            candidates.select("doc").distinct(), common_terms, index.postings, scratch
        )
        postings = _assign_position_buckets(common_postings, max_offset, slop)
        return materialize(
            _filter_ordered_matches(
                _intersect_postings(
                    candidates, common_terms, postings, slop, sought=col("length")
                )
            )
        )


def _rank_terms_by_rarity(
    phrases: DataFrame, postings: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Rank each phrase's terms by corpus frequency. ``rarity`` is 0 for the term with the shortest posting list."""
    terms = phrases.select(
        "phrase",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    query_terms = broadcast_if_small(terms.select("term").distinct())
    frequencies = scratch.table(
        postings.groupBy("term").count().join(query_terms, "term", "left_semi")
    )
    rarity_window = Window.partitionBy("phrase").orderBy(
        col("count").asc_nulls_first(), "offset"
    )
    return lookup_join(terms, frequencies, "term", "left").withColumn(
        "rarity", row_number().over(rarity_window) - 1
    )


def _lists_of(terms: DataFrame, postings: DataFrame) -> DataFrame:
    return lookup_join(postings, terms.select("term").distinct(), "term", "left_semi")


def _filter_postings(
    docs: DataFrame, terms: DataFrame, postings: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the postings for ``terms`` in ``docs``, filtering by term first only if that needs no shuffle."""
    query_terms = terms.select("term").distinct()
    if fits_broadcast(query_terms):
        return lookup_join(
            postings.join(broadcast(query_terms), "term", "left_semi"),
            docs,
            "doc",
            "left_semi",
        )
    # Materialize first, because a lookup join that cannot broadcast scans its input three times.
    return _lists_of(
        terms, scratch.table(lookup_join(postings, docs, "doc", "left_semi"))
    )


def _assign_position_buckets(
    postings: DataFrame, max_offset: int, slop: int
) -> DataFrame:
    """Replicate each posting to every ``stretch`` bucket where a phrase containing it could start (usually one)."""
    position = col("position")
    buckets = sequence(
        _position_bucket(position - max_offset - slop),
        _position_bucket(position + slop),
    )
    return _repartition_by_bucket(postings.withColumn("stretch", explode(buckets)))


def _position_bucket(start: Column) -> Column:
    return shiftright(greatest(start, lit(0)), _STRETCH_BITS)


def _repartition_by_bucket(df: DataFrame) -> DataFrame:
    # Rows fan out after this shuffle, so set the partition count to stop AQE from coalescing small partitions.
    return df.repartition(get_shuffle_partitions(df.sparkSession), *_STRETCH)


def _generate_candidates(rarest_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Generate one candidate per posting of each phrase's rarest term, in the bucket where the phrase would start."""
    start = col("position") - col("offset")
    hits = array(struct("offset", "position"))
    joined = lookup_join(
        postings, rarest_terms.select("term", "phrase", "length", "offset"), "term"
    )
    candidates = joined.where(_position_bucket(start) == col("stretch"))
    return candidates.select(
        "phrase", "length", *_STRETCH, start.alias("start"), hits.alias("hits")
    )


def _intersect_postings(
    candidates: DataFrame,
    terms: DataFrame,
    postings: DataFrame,
    slop: int,
    sought: Column,
) -> DataFrame:
    """Add ``postings`` of ``terms`` within ``slop`` as hits, then keep candidates with ``sought`` matched words."""
    postings = postings.withColumn("block", shiftright("position", _BLOCK_BITS)).alias(
        "posting"
    )

    expected_pos = col("start") + col("offset")
    blocks = sequence(
        shiftright(expected_pos - slop, _BLOCK_BITS),
        shiftright(expected_pos + slop, _BLOCK_BITS),
    )
    probes = lookup_join(
        _repartition_by_bucket(candidates),
        terms.select("phrase", "term", "offset"),
        "phrase",
        "left",
    )
    probes = probes.withColumn("block", explode_outer(blocks)).alias("probe")
    join_conditions = [
        col(f"probe.{key}") == col(f"posting.{key}")
        for key in (*_STRETCH, "term", "block")
    ]
    joined = probes.join(
        postings,
        [*join_conditions, F.abs(col("position") - expected_pos) <= slop],
        "left",
    )

    # A short phrase may have no words in ``terms``, in which case its candidates pass through unchanged.
    is_hit = col("position").isNotNull()
    has_no_terms = col("offset").isNull()
    grouped = (
        joined.where(is_hit | has_no_terms)
        .groupBy("phrase", "length", "probe.doc", "probe.stretch", "start", "hits")
        .agg(
            sort_array(collect_list(when(is_hit, struct("offset", "position")))).alias(
                "found"
            )
        )
    )
    extended = grouped.withColumn("hits", concat("hits", "found")).drop("found")
    return extended.where(size(array_distinct("hits.offset")) == sought)


def _filter_ordered_matches(candidates: DataFrame) -> DataFrame:
    """Keep candidates that match every word in order. Greedily taking each word's earliest valid hit is sufficient."""

    def extend_chain(chain: Column, hit: Column) -> Column:
        is_after_last = hit["position"] > coalesce(
            try_element_at(chain, lit(-1)), lit(-1)
        )
        is_next = (hit["offset"] == size(chain)) & is_after_last
        return when(is_next, array_append(chain, hit["position"])).otherwise(chain)

    exact_hits = F.filter(
        "hits", lambda hit: hit["position"] == col("start") + hit["offset"]
    )
    chained = evaluate_once(
        candidates,
        chain=aggregate(sort_array("hits"), array().cast("array<int>"), extend_chain),
        exact=size(exact_hits) == col("length"),
    )
    is_exact, start = col("exact"), col("start")
    return chained.where(size("chain") == col("length")).select(
        "phrase",
        "doc",
        when(is_exact, start).otherwise(array_min("chain")).alias("start"),
        when(is_exact, start + col("length"))
        .otherwise(array_max("chain") + 1)
        .alias("stop"),
        "exact",
    )


def find_benchmark_matches(
    index: PositionalIndex, windows: DataFrame, slop: int = 0
) -> DataFrame:
    """Return every occurrence ``(item_id, doc, start, stop, exact)`` of the windows from ``benchmark_windows``.

    Windows shared by several items are searched only once.
    """
    windows = materialize(windows.withColumn("phrase", xxhash64("terms")))
    matches = search(index, windows.select("phrase", "terms").distinct(), slop)
    return lookup_join(matches, windows.select("phrase", "item_id"), "phrase").drop(
        "phrase"
    )


def contamination_report(index: PositionalIndex, matches: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_benchmark_matches`` into one row per indexed document.

    ``n_hit`` counts how many of its ``n_words`` are covered by exact matches; any such match sets ``contaminated``.
    ``items`` lists the sorted ids of items with an exact match, and ``near_items`` those that match only within the
    slop. Items with the same id count as one, and items with a null id contribute to ``n_hit`` but are not listed. An
    empty benchmark produces no hits.
    """
    is_exact = col("exact")
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = greatest(
        "start", F.max(when(is_exact, col("stop"))).over(preceding_window)
    )
    coverage = matches.withColumn(
        "fresh", when(is_exact, greatest(col("stop") - uncovered_start, lit(0)))
    )
    hits = coverage.groupBy("doc").agg(
        F.sum("fresh").alias("n_hit"),
        sort_array(collect_set(when(is_exact, col("item_id")))).alias("items"),
        sort_array(collect_set("item_id")).alias("matched"),
    )
    empty_array = array().cast(hits.schema["items"].dataType)
    return index.documents.join(hits, "doc", "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("items", empty_array).alias("items"),
        coalesce(array_except("matched", "items"), empty_array).alias("near_items"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    windows: DataFrame,
    slop: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop documents that match any window from ``benchmark_windows``, preserving all columns.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    doc_key = struct(
        documents[id_column].alias("id"), xxhash64(documents[text]).alias("hash")
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        index = build_index(
            documents.select(doc_key, text).toDF("doc_id", "text"), store=scratch.table
        )
        matched = find_benchmark_matches(index, windows, slop).select("doc").distinct()
        contaminated = broadcast_if_small(
            materialize(
                index.documents.join(matched, "doc").select("doc_id").distinct()
            )
        )
    return documents.join(contaminated, doc_key == contaminated["doc_id"], "left_anti")
