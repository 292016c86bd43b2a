"""Ready-made corpus queries. Each is a function of ``(spark, data_dir)`` over whole tables of that folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from clicktide.llm import (
    chat,
    decontamination,
    language,
    licenses,
    toxicity,
    url_filter,
    vector_search,
)
from clicktide.llm.near_duplicates import near_duplicate_classes
from clicktide.llm.packing import pack
from clicktide.llm.sharding import shard_by_bytes
from clicktide.llm.toxicity_training import fit_toxicity
from clicktide.llm.url_filter import ALLOW, BLOCK, Rule
from clicktide.sources.tables import read_table

SHARDS = 24
ROW_OVERHEAD_BYTES = 8
LANGUAGE_FOLDS = 3
TOXICITY_FOLDS = 5
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold that a model must not learn from."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def fit_language_model(documents: DataFrame) -> language.LanguageModel:
    return language.fit_languages(documents.where(~held_out(LANGUAGE_FOLDS, 1)))


def fit_toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity(documents, labels.where(~held_out(TOXICITY_FOLDS, 0)))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of a document lies in sequences of 1,024 tokens that all mix the sources as the corpus does."""
    pieces = pack(read_table(spark, data_dir, "documents"), default_tokenizer_file())
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class and number of links, at a Jaccard similarity of 0.8 on shingles of five words."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def chat_audit(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, and digest what can be read back from those: all turns, and all targets."""
    return chat.expand_replies(
        turns, keep_unanswered=True, per_conversation=_digest_examples
    )


def _digest_examples(examples: DataFrame) -> DataFrame:
    read = examples.select(
        "conv_id",
        when(col("is_last"), chat.parse_turns("text")).alias("turns"),
        struct("example", chat.extract_target_text().alias("text")).alias("target"),
        length("text").alias("chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    digested = read.withColumns(
        {"n_turns": array_size("turns"), "turns": sha2(array_join(lines, ""), 256)}
    )
    conversations = digested.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("turns").alias("turns_sha256"),
        array_join(sort_array(collect_list("target"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    loss = [
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
    ]
    return conversations.select(
        "conv_id", "n_turns", "turns_sha256", *loss, "formatted_chars", "n_examples"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language by a model that has not seen the held-out third."""
    documents = read_table(spark, data_dir, "documents")
    identified = language.identify_language(documents, fit_language_model(documents))
    fold = held_out(LANGUAGE_FOLDS, 1).alias("held_out")
    return identified.select(
        "doc_id", fold, "lang_pred", col("lang_score").alias("score")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 24 shards of near-equal bytes, shuffled by a hash that makes equal texts neighbours."""
    size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_by_bytes(documents, [xxhash64("text"), "doc_id"], size, SHARDS).select(
        "doc_id",
        size.alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, in fixed point."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.to_fixed_point("embedding", 1024).alias("vector")
    )
    queries = vectors.where(col("vec_id") % 100 == 0)
    return vector_search.top_k(
        vector_search.build_approximation_file(vectors), queries, 10
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity by a model that has not seen the labels of the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    score = toxicity.toxicity_score(fit_toxicity_model(documents, data_dir))
    scored = documents.select(
        "doc_id", held_out(TOXICITY_FOLDS, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words inside ten-word windows of benchmark items, and the items that it only nearly quotes."""
    index = decontamination.build_index(read_table(spark, data_dir, "documents"))
    windows = decontamination.benchmark_windows(
        read_table(spark, data_dir, "benchmark")
    )
    report = decontamination.contamination_report(
        index, decontamination.find_benchmark_matches(index, windows, slop=2)
    )
    names = array_join(sort_array(col("items").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha2(names, 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked: by the longest rule that fits, or else by its host's reputation."""
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence families whose notices each document holds."""
    documents = read_table(spark, data_dir, "documents")
    return licenses.scan_licenses(
        licenses.classify_paragraphs(documents, licenses.fit_licenses(documents))
    )
