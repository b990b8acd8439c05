"""Test quality metrics against a pure Python reference, and likelihood ratio scores against their formula."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_incompressible_corpus,
    corpus,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    frame,
    settings,
    get_shuffle_write_bytes,
)
from tierhouse.llm.jobs import fit_quality_rules
from tierhouse.llm.quality_rules import LikelihoodRatio, QualityRules

NEUTRAL_RULES = QualityRules(LikelihoodRatio([0.0]))


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def reference_ngrams(text: str) -> list[tuple]:
    tokens = text.split() + re.findall("%+", text)
    return [(token, None, False) for token in tokens] + [
        (*pair, True) for pair in zip(tokens, [*tokens[1:], None])
    ]


def compute_ngram_buckets(
    spark, texts: list[str], num_buckets: int
) -> dict[str, list[int]]:
    ngrams = frame(
        spark,
        "first string, second string, is_pair boolean",
        {n for t in texts for n in reference_ngrams(t)},
    )
    hash_expr = (
        "if(is_pair, hash(hash(first), nvl2(second, hash(second), NULL)), hash(first))"
    )
    bucket_by_ngram = {
        row[:3]: row[3] % num_buckets
        for row in ngrams.selectExpr("*", hash_expr).collect()
    }
    return {
        text: [bucket_by_ngram[ngram] for ngram in reference_ngrams(text)]
        for text in texts
    }


def test_quality_metrics_match_reference(spark):
    half_repeated = " ".join(
        f"w{n}" for n in [*range(15), *range(15), *range(100, 130)]
    )
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n \nx\n \nx\r\nx",
        "#*$%&|<> é",
        "ab c d a bc d",
        half_repeated,
        half_repeated[:-5],
    ]
    mixed_whitespace = " a\tb\nc\vd\fe\rf  g\x1ch\x85i\xa0j\u2003k\x00l 😀#😀$ "
    rows = [
        *enumerate(
            [*texts, mixed_whitespace, generate_text(1, 49), generate_text(1, 50)]
        ),
        *EDGE_CASE_ROWS,
    ]
    expected = [
        (
            doc_id,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
            0.0,
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(NEUTRAL_RULES.judge(corpus(spark, rows)), expected)
    assert_rows_equal(
        NEUTRAL_RULES.apply(corpus(spark, rows)),
        add_conflicting_columns(
            row for row in rows if not reference_quality_metrics(row[1])[-1]
        ),
    )


def test_hash_collisions_are_not_counted_as_repeats(spark):
    candidates = spark.range(300_000).select(
        F.md5(F.col("id").cast("string")).alias("word")
    )
    hash_groups_df = candidates.groupBy(F.hash("word")).agg(
        F.min("word").alias("one"), F.max("word").alias("other")
    )
    _, word, colliding_word = hash_groups_df.where("one != other").first()
    rows = [
        (0, f"{word} a b {colliding_word} a b"),
        (6, f"{word} a b x {colliding_word} a b y {word} a b"),
    ]
    assert_rows_equal(
        NEUTRAL_RULES.judge(corpus(spark, rows)).select("doc_id", "n_repeat_words"),
        [(0, 0), (6, 6)],
    )


def test_scores_match_formula_and_reject_only_out_of_distribution_text(spark):
    texts = [
        generate_text(n) if n % 5 else generate_text(n).replace(" ", "%%% ")
        for n in range(100)
    ]
    trusted = [text for text in texts[:40] if "%" not in text]
    ratio = LikelihoodRatio.fit(
        corpus(spark, enumerate(texts)),
        corpus(spark, enumerate(trusted)),
        4096,
        smoothing=10,
    )
    buckets = compute_ngram_buckets(spark, texts, 4096)
    raw_counts, trusted_counts = (
        Counter(bucket for text in dataset for bucket in buckets[text])
        for dataset in (texts, trusted)
    )

    def reference_score(text: str) -> float:
        ratios = [
            (trusted_counts[b] + 10)
            / (raw_counts[b] * trusted_counts.total() / raw_counts.total() + 10)
            for b in buckets[text]
        ]
        return sum(round(math.log(value), 3) for value in ratios) / len(ratios)

    scored_df = (
        QualityRules(ratio)
        .judge(corpus(spark, enumerate(texts)))
        .select("doc_id", "kept", "score")
    )
    assert_rows_equal(
        scored_df,
        [(n, "%" not in text, reference_score(text)) for n, text in enumerate(texts)],
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(scored_df))


def test_ratio_is_neutral_when_trusted_or_raw_corpus_is_empty(spark):
    for raw, trusted in ((EDGE_CASE_ROWS[:5], []), ([], EDGE_CASE_ROWS[:5])):
        assert (
            LikelihoodRatio.fit(
                corpus(spark, raw), corpus(spark, trusted), buckets=4
            ).log_ratios
            == [0.0] * 4
        )
    assert NEUTRAL_RULES.judge(corpus(spark)).isEmpty()


def test_fit_counts_each_positive_document_once_despite_duplicate_labels(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'word' || id AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id < 25000) AS quality")
    fitted = fit_quality_rules(docs, labels.union(labels.where("doc_id % 2 = 0"))).ratio
    expected = LikelihoodRatio.fit(docs, docs.where("doc_id < 25000"))
    assert (
        sum(
            actual_value != expected_value
            for actual_value, expected_value in zip(
                fitted.log_ratios, expected.log_ratios, strict=True
            )
        )
        == 0
    )


def test_label_join_does_not_shuffle_text_when_labels_are_not_broadcast(spark):
    docs = make_incompressible_corpus(spark, 2000)
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 > 0) AS quality")
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        fitted = fit_quality_rules(docs, labels).ratio
    assert 0 < get_shuffle_write_bytes(spark) - shuffle_bytes_before < 2000 * 6500 / 5
    assert fitted == LikelihoodRatio.fit(docs, docs.where("doc_id % 3 > 0"))
