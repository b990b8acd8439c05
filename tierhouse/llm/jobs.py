"""Predefined jobs. Each takes (spark, data_dir) and applies one operator to a whole table with standard settings.

`data_dir` contains the Parquet tables `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    sample_distinct_labelled_documents,
    build_document_key,
)
from tierhouse.llm.decontamination import Decontaminator
from tierhouse.llm.license_catalogue import load_standard_licenses
from tierhouse.llm.licenses import scan_licenses
from tierhouse.llm.mixing import CorpusMixture, assign_cyclic_weights
from tierhouse.llm.pages.extraction import extract_main_text, train_extractor
from tierhouse.llm.pages.layouts import generate_synthetic_pages
from tierhouse.llm.quality_classifier import score_documents, train_classifier
from tierhouse.llm.quality_rules import LikelihoodRatio, QualityRules
from tierhouse.llm.secret_samples import generate_training_samples
from tierhouse.llm.secret_scan import SECRET_PATTERNS, CharBigramModel, find_secrets
from tierhouse.llm.simhash import NearDuplicates
from tierhouse.llm.tokenization import read_tokens, write_tokens
from tierhouse.llm.toxicity import ClassifierChain, with_seeded_categories
from tierhouse.operators.joins import lookup, bloom_semi_join
from tierhouse.operators.layout import repartition_if_small
from tierhouse.scratch import save, create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def fit_quality_rules(docs: DataFrame, labels: DataFrame) -> QualityRules:
    """Fit quality rules by comparing the full corpus with all documents labelled as high quality."""
    high_quality_docs = bloom_semi_join(
        docs.select("doc_id", "text"), labels.where("quality = 1"), ["doc_id"]
    )
    return QualityRules(LikelihoodRatio.fit(docs, high_quality_docs))


def build_standard_mix(docs: DataFrame) -> CorpusMixture:
    """Plan a mixture with a corpus-sized word budget, round-robin source weights 1, 2, 3 and at most three epochs."""
    return CorpusMixture.plan(
        docs, assign_cyclic_weights(docs, [1, 2, 3]), budget_share=1.0, max_epochs=3
    )


def round_trip_token_shards(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `docs` as token shards to a new scratch folder, read them back and return a summary per document."""
    spark = docs.sparkSession
    shard_dir = create_scratch_folder(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        shard_dir,
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json",
        end_id=0,
    )
    return read_tokens(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's start offset in the bit-packed shards, token count and token id checksum."""
    return round_trip_token_shards(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, likelihood ratio and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    return fit_quality_rules(docs, read_table(spark, data_dir, "labels")).judge(docs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, along with its source's target."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).repetitions()


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard licences matching each document's full text or any of its paragraphs or lines."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), load_standard_licenses(spark)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page with a model trained on the built-in synthetic layouts."""
    pages = read_table(spark, data_dir, "pages")
    extractor = train_extractor(generate_synthetic_pages(spark))
    return extract_main_text(pages, extractor, ["page_id", "url"]).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching item."""
    return Decontaminator().flag(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full secret matches as kind:start:end, with counts and a digest of the regex-only matches."""
    docs = read_table(spark, data_dir, "documents")
    kinds = F.lit(list(SECRET_PATTERNS))
    matches = find_secrets(docs, CharBigramModel.fit(generate_training_samples(docs)))
    span_struct = F.struct(
        F.expr("match_start AS start"),
        F.array_position(kinds, F.col("kind")).alias("rank"),
        "end",
        "kind",
    )
    spans_by_doc = matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(span_struct)).alias("spans")
    )

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return (
            F.zeroifnull(F.array_size(matching_spans)).cast("long").alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return lookup(
        docs.select(*build_document_key()),
        spans_by_doc,
        DOCUMENT_KEY_COLUMNS,
        match_nulls=True,
    ).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != "random")), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality with a neural network trained without the 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    scores = score_documents(docs, train_classifier(docs, train_labels, "quality"))
    return scores.select(
        "doc_id", _is_held_out(), "score", F.expr("int(score >= 0.3D) AS predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    return NearDuplicates(shingle_words=3, max_distance=3).groups(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's per-category and overall toxicity probabilities, training without the 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    toxicity_labels = train_labels.select(
        "doc_id", F.col("toxic").alias("score")
    ).dropna()
    categories = save(
        with_seeded_categories(
            sample_distinct_labelled_documents(docs, toxicity_labels, max_rows=30_000),
            "score",
        )
    ).rows
    scores = ClassifierChain.fit(docs, categories, max_rows=30_000).score(docs)
    return scores.select(
        "doc_id",
        F.expr("score > 0.5 AS toxic"),
        "score",
        *categories.columns[1:-1],
        _is_held_out(),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
