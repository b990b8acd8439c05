"""Pipeline from raw documents to token shards: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents`, `labels` and `benchmark` tables.
Every stage except the last returns rows from its input and preserves the input schema. Empty input produces empty
output. Each stage's result is written as Parquet under `spark.checkpoint.dir` and read back by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.llm.decontamination import Decontaminator
from tierhouse.llm.jobs import (
    read_table,
    build_standard_mix,
    round_trip_token_shards,
    fit_quality_rules,
)
from tierhouse.llm.simhash import NearDuplicates
from tierhouse.scratch import save


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike those labelled good. Null or empty text counts as short."""
    return fit_quality_rules(docs, read_table(spark, sf_dir, "labels")).apply(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest id per group. Texts with no words form one group."""
    return NearDuplicates(shingle_words=3, max_distance=3).apply(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with null or empty text are kept."""
    return Decontaminator().apply(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that every source, including null, approximates its target size."""
    return build_standard_mix(docs).apply(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token shards and return metadata for each row.

    Null or empty text is encoded as just the end-of-document token.
    """
    return round_trip_token_shards(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the output of the final stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = save(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
