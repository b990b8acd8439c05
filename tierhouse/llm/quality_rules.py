"""Quality filtering by word and repetition counts, and by a likelihood ratio between trusted text and the raw corpus.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023): unigrams and
bigrams are hashed into buckets, and each corpus is modeled as a multinomial over them. A text's tokens are its words
followed by its punctuation runs. The log ratio is normalized by n-gram count and thresholded, with no resampling.
Only built-in Spark functions are used. Fitting shuffles only bucket counts, and scoring needs no shuffle.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import (
    alias_columns,
    all_of,
    with_column_evaluated_once,
)
from tierhouse.llm.corpus import (
    WORD_PATTERN,
    build_array_literal,
    text,
    pack_row_struct,
    words,
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NON_PUNCTUATION_PATTERN = r"\P{Punct}+"
_REPETITION_WINDOW_SIZE = 3


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratio of relative n-gram frequency in the trusted corpus to that in the raw corpus."""

    log_ratios: list[float]

    @classmethod
    def fit(
        cls,
        raw_df: DataFrame,
        trusted_df: DataFrame,
        buckets: int = 1 << 16,
        smoothing: float = 10,
    ) -> LikelihoodRatio:
        """Fit the ratios from all n-grams in the `text` column of both corpora.

        `smoothing` is added to each trusted count, and a proportional amount to each raw count, so sparse buckets
        have a ratio near 1. If either corpus has no words, all ratios are 1.
        """
        raw_counts, trusted_counts = (
            _count_ngrams_by_bucket(docs, buckets) for docs in (raw_df, trusted_df)
        )
        scale = sum(trusted_counts) / max(sum(raw_counts), 1)
        ratios = (
            (n_trusted + smoothing) / (n_raw * scale + smoothing)
            for n_trusted, n_raw in zip(trusted_counts, raw_counts)
        )
        return cls(
            [round(math.log(ratio), 3) for ratio in ratios]
            if any(raw_counts)
            else [0.0] * buckets
        )

    def per_ngram(self) -> Column:
        """Return the mean log ratio over the hashes in the `tokens` and `bigrams` columns, or 0 if there are none."""
        lookup_table = build_array_literal(self.log_ratios, "double")
        buckets = F.lit(len(self.log_ratios))
        ngrams = F.concat("tokens", "bigrams")
        total = F.aggregate(
            ngrams,
            F.lit(0.0),
            lambda acc, ngram: acc + F.get(lookup_table, F.pmod(ngram, buckets)),
        )
        return total / F.greatest(2 * F.size("tokens"), F.lit(1))


@dataclass(frozen=True)
class QualityRules:
    """Keeps documents that pass the length and repetition checks and have a mean log ratio of at least `min_score`.

    Text that is equally likely under both corpora scores 0. The default threshold is below that, so noise does not
    cause documents to be dropped from a clean corpus.
    """

    ratio: LikelihoodRatio
    min_score: float = -0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return quality metrics for each row of `docs`, including duplicates, based only on that row's text.

        `word_chars`: characters in words. `n_symbols`: occurrences of #*$%&|<>. `n_dup_lines`: lines that contain a
        word and duplicate an earlier line. `n_repeat_words`: words in three-word windows that occur more than once.
        `base_failed`: too short or too repetitive. Null or empty text gets 0 for every count and fails.
        """
        return self._judged(docs, F.col("doc_id"))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that pass the quality rules."""
        return self._judged(docs, pack_row_struct()).where("kept").select("row.*")

    def _judged(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        df = _with_ngrams(docs.select(passthrough_col, text()))
        df = with_column_evaluated_once(
            df,
            "lines",
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        counts = {
            "n_words": F.size("words"),
            "word_chars": F.length(F.concat_ws("", "words")),
            "n_symbols": F.regexp_count(
                F.concat_ws("", "signs"), F.lit(_SYMBOL_PATTERN)
            ),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "n_repeat_words": F.col("n_repeat_words"),
        }
        metrics_df = _with_repeated_word_count(df).select(
            df.columns[0],
            *alias_columns(
                {name: count.cast("long") for name, count in counts.items()}
            ),
            self.ratio.per_ngram().alias("score"),
        )
        n_words, score = F.col("n_words"), F.col("score")
        failed = (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        flags = {"base_failed": failed, "kept": ~failed & (score >= self.min_score)}
        return metrics_df.select(df.columns[0], *counts, *alias_columns(flags), score)


def _extract_punctuation(value: Column) -> Column:
    """Extract runs of ASCII punctuation. Splitting on the rest is cheaper than trying a match at every position."""
    return F.array_remove(F.split(value, _NON_PUNCTUATION_PATTERN), "")


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add `words`, `signs` (punctuation), `tokens` (their hashes) and `bigrams` (each hashed with the next, if any)."""
    df = with_column_evaluated_once(
        with_column_evaluated_once(df, "words", words(F.col("text"))),
        "signs",
        _extract_punctuation(F.col("text")),
    )
    df = with_column_evaluated_once(
        df,
        "tokens",
        F.concat(
            *(
                F.transform(col_name, lambda t: F.hash(t))
                for col_name in ("words", "signs")
            )
        ),
    )
    next_tokens = F.slice("tokens", 2, F.size("tokens"))
    return with_column_evaluated_once(
        df,
        "bigrams",
        F.zip_with("tokens", next_tokens, lambda first, second: F.hash(first, second)),
    )


def _count_ngrams_by_bucket(docs: DataFrame, buckets: int) -> list[int]:
    """Count the `_with_ngrams` hashes per bucket. Tokens are exploded here because Spark has no codegen for lambdas."""
    tokenized_df = with_column_evaluated_once(
        docs.select(text()),
        "spelt",
        F.concat(words(F.col("text")), _extract_punctuation(F.col("text"))),
    )
    exploded_df = tokenized_df.select(
        "spelt", F.posexplode("spelt").alias("place", "token")
    )
    pairs_df = exploded_df.selectExpr(
        "hash(token) AS first", "get(spelt, place + 1) AS second"
    )
    ngrams_df = pairs_df.selectExpr(
        "stack(2, first, hash(first, nvl2(second, hash(second), NULL))) AS ngram"
    )
    buckets_df = ngrams_df.select(F.pmod("ngram", F.lit(buckets)).alias("bucket"))
    counts = dict(buckets_df.groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, in O(n log n) for n words.

    Each window is packed into a long, with its hash in the high bits and its position in the low bits, so sorting
    makes equal hashes adjacent. Those few candidate pairs are then compared word by word. If any pair differs, the
    text's windows are sorted by their words instead, so hash collisions cannot affect the count.
    """
    n_words = F.size("words")
    sorted_keys = F.col("ordered")

    def get_window_words(start: Column) -> list[Column]:
        return [
            F.get("words", start + offset) for offset in range(_REPETITION_WINDOW_SIZE)
        ]

    def build_sort_key(bigram: Column, start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(bigram, F.get("bigrams", start + 1)), 32
        ).bitwiseOR(start)

    def has_same_words(pair: Column) -> Column:
        return all_of(
            map(operator.eq, get_window_words(pair[0]), get_window_words(pair[1]))
        )

    def get_adjacent_pairs(
        values: Column, get_start: Callable[[Column], Column], indices: Column
    ) -> Column:
        return F.transform(
            indices,
            lambda i: F.array(
                get_start(F.get(values, i)), get_start(F.get(values, i + 1))
            ),
        )

    n_windows = F.greatest(n_words - _REPETITION_WINDOW_SIZE + 1, F.lit(0))
    df = with_column_evaluated_once(
        df, "starts", F.slice(F.sequence(F.lit(0), n_words), 1, n_windows)
    )
    window_keys = F.transform(F.slice("bigrams", 1, n_windows), build_sort_key)
    df = with_column_evaluated_once(
        with_column_evaluated_once(df, "numbered", window_keys),
        "ordered",
        F.sort_array("numbered"),
    )
    hash_matches = F.filter(
        "starts",
        lambda i: F.shiftright(
            F.get(sorted_keys, i).bitwiseXOR(F.get(sorted_keys, i + 1)), 32
        )
        == 0,
    )
    df = with_column_evaluated_once(
        df,
        "pairs",
        get_adjacent_pairs(
            sorted_keys,
            lambda key: key.bitwiseAND(0xFFFFFFFF).cast("int"),
            hash_matches,
        ),
    )

    sorted_windows = F.sort_array(
        F.transform(
            "starts",
            lambda i: F.struct(F.concat_ws(" ", *get_window_words(i)), i.alias("at")),
        )
    )
    fallback_pairs = F.transform(
        F.array(sorted_windows),
        lambda windows: get_adjacent_pairs(
            windows, lambda entry: entry.at, F.col("starts")
        ),
    )
    pairs = F.when(F.forall("pairs", has_same_words), F.col("pairs")).otherwise(
        F.filter(fallback_pairs[0], has_same_words)
    )
    repeated_positions = F.transform(
        F.array_distinct(F.flatten(pairs)),
        lambda i: F.array(*(i + offset for offset in range(_REPETITION_WINDOW_SIZE))),
    )
    return with_column_evaluated_once(
        df, "n_repeat_words", F.size(F.array_distinct(F.flatten(repeated_positions)))
    )
