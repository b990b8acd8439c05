"""Finding credentials by their usual forms, and by how random their characters are.

Two Markov models over characters are trained, one of random strings and one of ordinary identifiers. A long run of
key characters is a finding if their ratio reaches a learnt threshold. All of it is built-in functions. Findings are
scored where the text is read, so only their lengths and scores are shuffled, and never a secret itself.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import with_column_evaluated_once
from tierhouse.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    build_array_literal,
    build_document_key,
    text,
)
from tierhouse.scratch import saved_for_now

# For each kind of finding: a pattern that ends with the secret as its one group, and the secret's least length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
    "random": (r"(?<![\w+/-])([\w+/-]{16,}={0,2})", 16),
}

_CHAR_CLASSES = string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-="
_ALPHABET = "".join(_CHAR_CLASSES)


@dataclass(frozen=True)
class CharBigramModel:
    """For each pair of characters: log P(second | first) among random strings, less that among identifiers.

    A string counts as random if its mean ratio is `threshold` or more; by default, if random is the likelier.
    """

    log_ratios: list[float]
    threshold: float = 0.01

    @classmethod
    def fit(
        cls, samples: DataFrame, class_share: float = 0.3, alarm_cost: float = 10
    ) -> CharBigramModel:
        """Count the pairs in all `samples` (`text`, boolean `is_random`). Rows with a null are left out.

        `class_share` of each probability comes from a coarser model, which knows only lower case, upper case, digits
        and signs. That keeps words of a language that the samples lack from looking random. Without samples of both
        kinds all ratios are 0, and the models find nothing.

        The threshold is the one that errs least on a fifth of the samples, as scored by models of the others. In that,
        the share of identifiers that are flagged weighs `alarm_cost` times the share of keys that are missed.
        """
        held_out = (F.xxhash64("text") % 5 == 0).alias("held_out")
        counts = np.zeros((2, 2, len(_ALPHABET), len(_ALPHABET)))
        with saved_for_now(
            samples.select("text", "is_random", held_out).dropna()
        ) as saved:
            pairs = saved.rows.select(
                "held_out",
                "is_random",
                F.explode(_bigram_indices(text())).alias("pair"),
            )
            for held, is_random, pair, count in (
                pairs.groupBy(*pairs.columns).count().collect()
            ):
                counts[int(held), int(is_random)].flat[pair] = count
            trial = cls(_log_ratios(counts[0], class_share))
            enough = counts.any(axis=(2, 3)).all()
            threshold = (
                trial._best_threshold(saved.rows.where("held_out"), alarm_cost)
                if enough
                else trial.threshold
            )
        return cls(_log_ratios(counts.sum(0), class_share), threshold)

    def log_ratio(self, value: Column) -> Column:
        """The log-likelihood ratio of a string, per pair of characters. Above 0, random is the likelier."""
        table = build_array_literal(self.log_ratios, "double")
        total = F.aggregate(
            _bigram_indices(value),
            F.lit(0.0),
            lambda so_far, pair: so_far + F.get(table, pair),
        )
        return total / F.greatest(F.length(value) - 1, F.lit(1))

    def _best_threshold(self, unseen: DataFrame, alarm_cost: float) -> float:
        """To a hundredth. Samples are cut to the least length of a finding, at which they are hardest to tell apart."""
        step = F.floor(
            100 * self.log_ratio(F.left("text", F.lit(SECRET_PATTERNS["random"][1])))
        ).alias("step")
        tally = unseen.groupBy(step).agg(
            F.count_if("is_random"), F.count_if(~F.col("is_random"))
        )
        steps, keys, identifiers = np.array(sorted(tally.collect())).T
        cost = keys.cumsum() / keys.sum() + alarm_cost * (
            1 - identifiers.cumsum() / identifiers.sum()
        )
        below = cost.argmin()
        return (
            float(steps[below] + 1 + np.append(steps, steps[-1] + 1)[below + 1]) / 200
        )


def find_secrets(
    docs: DataFrame, models: CharBigramModel, min_log_ratio: float | None = None
) -> DataFrame:
    """`doc_id`, `kind`, `start`, `end` and `log_ratio` of each secret, in code points from 0 and without the end.

    The matches of one kind are leftmost and do not overlap; those of different kinds may. The kind "random" needs
    `min_log_ratio`, by default the models' threshold, and the others stay whatever their ratio. A null or empty text
    has no findings, and rows that repeat both id and text have theirs once.

    `match_start` follows, which in an assignment is where the name before the secret begins, and then `text_hash`,
    which tells apart the texts that share an id.
    """
    min_log_ratio = models.threshold if min_log_ratio is None else min_log_ratio
    # Each piece runs from the end of one match to the end of the next, so their lengths add up to the offsets.
    pieces = [
        F.regexp_extract_all("text", F.lit(rf"\G(?s:.*?){pattern}"), 0)
        for pattern, _ in SECRET_PATTERNS.values()
    ]
    by_kind = docs.select(*build_document_key(), text()).select(
        *DOCUMENT_KEY_COLUMNS, F.posexplode(F.array(*pieces)).alias("kind", "pieces")
    )
    matches = by_kind.select(
        *DOCUMENT_KEY_COLUMNS, "kind", F.posexplode("pieces").alias("place", "piece")
    )

    def extracted(name: str, group: int) -> Column:
        parts = [
            F.regexp_extract(name, pattern, group)
            for pattern, _ in SECRET_PATTERNS.values()
        ]
        return F.coalesce(
            *(F.when(F.col("kind") == kind, part) for kind, part in enumerate(parts))
        )

    matches = with_column_evaluated_once(matches, "match", extracted("piece", 0))
    measured = with_column_evaluated_once(
        matches, "secret", extracted("match", 1)
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "kind",
        "place",
        F.length("piece").alias("advance"),
        F.length("match").alias("match_length"),
        F.length("secret").alias("length"),
        models.log_ratio(F.col("secret")).alias("log_ratio"),
    )
    end = F.sum("advance").over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "kind").orderBy("place")
    )
    kind, least = (
        F.get(F.lit(values), F.col("kind"))
        for values in (list(SECRET_PATTERNS), [n for _, n in SECRET_PATTERNS.values()])
    )
    is_secret = (F.col("length") >= least) & (
        (kind != "random") | (F.col("log_ratio") >= min_log_ratio)
    )
    found = measured.distinct().withColumn("end", end).where(is_secret)
    start = F.expr("`end` - length AS start")
    match_start = F.expr("`end` - match_length AS match_start")
    return found.select(
        "doc_id",
        kind.alias("kind"),
        start,
        "end",
        "log_ratio",
        match_start,
        "text_hash",
    )


def _bigram_indices(value: Column) -> Column:
    """The number of each two neighbouring characters that are both in the alphabet."""

    def number(first: Column, second: Column) -> Column:
        row, place = (
            F.instr(F.lit(_ALPHABET), character) for character in (first, second)
        )
        return F.when(
            (row > 0) & (place > 0) & (second != ""),
            (row - 1) * len(_ALPHABET) + place - 1,
        )

    return F.array_compact(
        F.zip_with(F.split(value, ""), F.split(F.substr(value, F.lit(2)), ""), number)
    )


def _log_ratios(counts: np.ndarray, class_share: float) -> list[float]:
    ordinary, random = (_transition_probabilities(side, class_share) for side in counts)
    return (
        (np.log(random / ordinary) * counts.any(axis=(1, 2)).all())
        .round(3)
        .ravel()
        .tolist()
    )


def _transition_probabilities(counts: np.ndarray, class_share: float) -> np.ndarray:
    member = np.array(
        [[character in group for group in _CHAR_CLASSES] for character in _ALPHABET],
        float,
    )
    class_counts = member.T @ counts @ member + 1
    coarse = (
        member
        @ (class_counts / class_counts.sum(1, keepdims=True) / member.sum(0))
        @ member.T
    )
    fine = (counts + coarse) / (counts.sum(1, keepdims=True) + 1)
    return class_share * coarse + (1 - class_share) * fine
