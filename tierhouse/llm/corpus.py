"""Shared helpers for the LLM operators: tokenization, document keys and labelled sampling."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import column, with_column_evaluated_once
from tierhouse.operators.joins import lookup, semi_join

WORD_PATTERN = r"\S+"  # In Java regexes, whitespace is U+0009 to U+000D and U+0020.
TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def text() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def build_document_key() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64(text()).alias("text_hash")]


def pack_row_struct() -> Column:
    """Pack all columns into a `row` struct so their names cannot collide with intermediate columns."""
    return F.struct("*").alias("row")


def filter_by_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (`left_semi`) or drop (`left_anti`) the rows whose document key is in the distinct `keys`."""
    keyed_docs = docs.select(pack_row_struct(), *build_document_key())
    return lookup(
        keyed_docs,
        keys.select(*DOCUMENT_KEY_COLUMNS),
        DOCUMENT_KEY_COLUMNS,
        how,
        match_nulls=True,
    ).select("row.*")


def words(value: Column) -> Column:
    """Split text into words on ASCII whitespace. Splitting on a single literal character avoids regex matching."""
    for whitespace_char in "\t\n\v\f\r":
        value = F.replace(value, F.lit(whitespace_char), F.lit(" "))
    return F.array_remove(F.split(value, " "), "")


def terms(value: Column) -> Column:
    """Extract lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(value), F.lit(TERM_PATTERN), 0)


def build_array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array from a single JSON literal, which is much faster to construct and plan than one literal per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), separators=(",", ":"))), f"array<{element_type}>"
    )


def iter_batch_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Group consecutive items into (start, end) ranges totalling about `target_size` each, to bound task memory."""
    batch_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    )
    return pairwise([*batch_starts.tolist(), len(sizes)])


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` documents with `doc_id`, `text` and the label columns.

    Duplicate ids are collapsed into one row with the minimum text and the maximum of each label.
    Only the sampled ids are broadcast, and only their texts are shuffled.
    """
    label_columns = [name for name in labels.columns if name != "doc_id"]
    label_aggs = [F.max(column(name)).alias(name) for name in label_columns]
    matched_labels = (
        semi_join(labels, docs, ["doc_id"]).groupBy("doc_id").agg(*label_aggs)
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sampled_docs = docs.select("doc_id", text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id").agg(F.min("text").alias("text"), *label_aggs)


def sample_distinct_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Like `sample_labelled_documents`, but deduplicate by text before sampling.

    Duplicates are collapsed into one row with the minimum id and the maximum of each label. An id with several texts
    uses the one with the smallest digest. Deduplication is by digest, so only the sampled texts are shuffled.
    """
    label_aggs = [
        F.max(column(name)).alias(name) for name in labels.columns if name != "doc_id"
    ]
    digest = F.sha2(text(), 256)
    doc_labels = labels.groupBy("doc_id").agg(*label_aggs)
    digests = (
        with_column_evaluated_once(docs, "_digest", digest)
        .groupBy("doc_id")
        .agg(F.min("_digest").alias("_digest"))
    )
    deduplicated = (
        digests.join(doc_labels, "doc_id")
        .groupBy("_digest")
        .agg(F.min("doc_id").alias("doc_id"), *label_aggs)
    )
    sampled_labels = deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sampled_docs = (
        docs.select("doc_id", text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .where(digest == F.col("_digest"))
    )
    return sampled_docs.groupBy("doc_id").agg(F.min("text").alias("text"), *label_aggs)
