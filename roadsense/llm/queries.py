"""Predefined corpus queries with production settings. Tables are read from ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm import (
    decontamination,
    hard_negatives,
    language_model,
    lexical_search,
    licenses,
    mixing,
    ngrams,
    quality,
    sharding,
    simhash,
    token_counts,
    urls,
)
from roadsense.llm.expressions import TEXT
from roadsense.sources.dataset import Dataset
from roadsense.sources.filesystem import escape_globs
from roadsense.sources.store import Store

RING = sharding.HashRing(shards=40)
# Per-record storage overhead, excluding the text.
RECORD_OVERHEAD_BYTES = 16
NEAR_DUPLICATES = simhash.SimHash(shingle_words=4, max_distance=4)
MIX = mixing.Mix(mixing.cyclic_weights([5, 2, 1]), volume=1.0, max_epochs=3)
HELD_OUT = "crc32(string(doc_id)) % 7 <=> 2"
URL_RULES = (
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
)
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
ANCHORS = "id % 100 = 0"
MINING = hard_negatives.MiningConfig(
    positives=5, negatives=5, window_percent=(80, 100), scale=256
)
RANKING = lexical_search.Bm25(saturation_tenths=20, length_percent=50)
DOCUMENTS_PER_ITEM = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_globs(Dataset(spark, data_dir).path(name)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents suitable for training, based on their quality metrics and their source's failure rate."""
    return quality.evaluate_documents(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_rate",
        "host_verdict",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Row counts of the 40 shards differ by at most one."""
    records = with_record_columns(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return build_shard_manifest(records.drop("text"))


def with_record_columns(docs: DataFrame) -> DataFrame:
    """Add or replace ``size`` and ``text_crc32`` so shard readers can verify record integrity."""
    size = F.expr(f"octet_length({TEXT}) + {RECORD_OVERHEAD_BYTES}L")
    return docs.withColumns({"size": size, "text_crc32": F.expr(f"crc32({TEXT})")})


def build_shard_manifest(records: DataFrame) -> DataFrame:
    """Assign shards and return the manifest columns, followed by the remaining columns.

    ``law`` is set to ``rows``, meaning shards are balanced by row count. Each assignment therefore depends on the
    other records, so ``grown_shard`` (the shard on a larger ring) cannot be derived from the id alone and is null.
    """
    balancing_cols = {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    sharded = sharding.assign_shards(records, RING).withColumns(balancing_cols)
    manifest_cols = (
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    )
    return sharded.select(
        *manifest_cols, F.expr(f"* EXCEPT ({', '.join(manifest_cols)})")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses detected by exact name match and by notice text."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a bigram model trained on 6/7 of the corpus. The rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    counts = ngrams.count_ngrams(docs.filter(f"NOT ({HELD_OUT})"))
    return language_model.score_documents(docs, counts).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{counts.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        f"{counts.false_positive_rate}D AS false_positive_rate",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its cluster of exact and near duplicates."""
    groups = simhash.group_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATES
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling through 5, 2, 1 and at most three epochs."""
    return mixing.count_repetitions(
        read_table(spark, data_dir, "documents"), MIX
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
        "weight",
    )


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a classifier trained on the labelled URLs."""
    return urls.classify_urls(
        pages, urls.train_url_classifier(labelled_urls), URL_RULES
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect documents that share a 10-gram with a benchmark item, and report the matching items and spans."""
    benchmark = decontamination.Benchmark(read_table(spark, data_dir, "benchmark"))
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "array_join(transform(spans, s -> concat_ws(':', s.start, s.end)), ',') AS spans",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 4,096-token context window."""
    vocabulary = token_counts.load_vocabulary(TOKENIZER, tokenizer_dir)
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def training_triples(embeddings: DataFrame) -> DataFrame:
    """For every 100th id, mine the top five positives, each with five hard negatives at 80-100% of its score."""
    return hard_negatives.mine_hard_negatives(embeddings, ANCHORS, MINING)


def top_bm25_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 for each benchmark item, to review for paraphrased contamination."""
    index = lexical_search.build_index(
        read_table(spark, data_dir, "documents"), RANKING
    )
    return lexical_search.search(
        index, read_table(spark, data_dir, "benchmark"), DOCUMENTS_PER_ITEM
    )
