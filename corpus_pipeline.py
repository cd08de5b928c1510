"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the
last returns rows from its input without modifying their values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsense.llm import decontamination, mixing, quality, queries, simhash
from roadsense.sources.filesystem import TemporaryFolder, escape_globs
from roadsense.sources.scratch import scratch_path, scratch_scope, write_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a blocked source.

    Null and empty texts fail, long texts are not truncated, and thresholds are inclusive. Null sources and ids are
    treated as ordinary values. Duplicate rows are all kept or all dropped. Extra columns are preserved, and empty
    input produces empty output.
    """
    return quality.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group (nulls last).

    Null and empty texts are duplicates of each other, and long texts are not truncated. A hash breaks ties between
    duplicate rows and rows with the same id. Extra columns are preserved, and empty input produces empty output.
    """
    return simhash.drop_near_duplicates(docs, queries.NEAR_DUPLICATES)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Null and empty texts are kept, and long texts are scanned in full. Ids are ignored, so duplicate rows are all
    kept or all dropped. Extra columns are preserved, and empty input produces empty output.
    """
    benchmark = decontamination.Benchmark(
        queries.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target proportion. Upsampled documents keep their ids.

    Null and empty texts are sampled normally but contribute no words, and long texts are counted in full. Null is
    treated as a separate source. Rows with the same id and text are sampled together. Extra columns are preserved,
    and empty input produces empty output.
    """
    return mixing.mix_documents(docs, queries.MIX)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and its own slot, including duplicate rows and rows with duplicate or null ids.

    Null text has the same size and checksum as empty text, and long texts are not truncated. Manifest columns
    overwrite input columns of the same name; other columns are preserved. Empty input produces empty output.
    """
    return queries.build_shard_manifest(queries.with_record_columns(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet and reading it back.

    A stage's scratch tables and the previous stage's output are deleted as soon as the new output is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_dir = None
    output_root = scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(spark, output_root, name)
        with scratch_scope(spark):
            stage_df = stage(spark, docs, sf_dir)
            write_parquet(stage_df, stage_dir.url)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(stage_df.schema).parquet(escape_globs(stage_dir.url))
        previous_dir = stage_dir
    return docs
