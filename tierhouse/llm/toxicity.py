"""Multi-label toxicity classification with a linear classifier chain (Read et al., "Classifier Chains", 2011).

Each classifier is a logistic regression on bag-of-words features and the probabilities predicted by earlier
classifiers. Training uses out-of-fold probabilities to avoid leakage, so later classifiers weight them according to
their accuracy on unseen text. Term features are binary, so an insult has the same weight regardless of document
length. Scoring uses only built-in functions and shuffles only documents that contain a vocabulary term.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import (
    alias_columns,
    column,
    with_column_evaluated_once,
)
from tierhouse.llm.corpus import (
    build_array_literal,
    sample_distinct_labelled_documents,
    iter_batch_ranges,
    terms,
    text,
)
from tierhouse.llm.optimizers import lbfgs, sigmoid
from tierhouse.operators.joins import lookup
from tierhouse.scratch import saved_for_now
from tierhouse.session import create_small_dataframe

# Keywords used to assign categories to documents already labelled as toxic.
SEED_WORDS = {
    "insult": [
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ],
    "contempt": [
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ],
    "threat": ["die", "hurt", "kill", "murder", "shoot", "stab"],
}

_MIN_EVIDENCE = 10
_PAIRS_PER_BATCH = 1 << 16


def with_seeded_categories(
    df: DataFrame,
    label_column: str,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> DataFrame:
    """Derive per-category labels from the overall `label_column`, with the columns in classifier chain order.

    A toxic document is assigned every category for which it contains a seed word, or "other" if none match.
    """
    is_toxic = column(label_column) == 1
    tokenized = with_column_evaluated_once(df, "_terms", terms(text()))
    seed_matches = {
        name: F.arrays_overlap("_terms", F.lit(list(words)))
        for name, words in seed_words.items()
    }
    seed_matches["other"] = ~reduce(operator.or_, seed_matches.values(), F.lit(False))
    categories = {
        name: (is_toxic & is_match).cast("int")
        for name, is_match in seed_matches.items()
    }
    return tokenized.select("doc_id", *alias_columns(categories), column(label_column))


@dataclass(frozen=True)
class ClassifierChain:
    """A trained chain. Each array in `links` holds the term weights, a bias, and one weight per earlier classifier."""

    categories: Sequence[str]
    vocabulary: Sequence[str]
    links: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, folds: int = 3
    ) -> ClassifierChain:
        """Fit one classifier per binary column of `labels` except `doc_id`, in order, on up to `max_rows` documents.

        Rows with a null label are dropped; if no rows remain, every probability is 0.5. Texts are deduplicated.
        The vocabulary is all terms significantly associated with a category, and only their indices are collected.
        """
        categories = [name for name in labels.columns if name != "doc_id"]
        label_array = F.array(*(column(name).cast("int") for name in categories)).alias(
            "marks"
        )
        valid_labels = labels.select("doc_id", label_array).where(
            "array_size(array_compact(marks)) = array_size(marks)"
        )
        sampled_docs = sample_distinct_labelled_documents(docs, valid_labels, max_rows)
        sample = sampled_docs.select(
            "doc_id", "marks", _distinct_terms().alias("terms")
        )
        positive_counts = F.array(
            *(F.zeroifnull(F.sum(F.col("marks")[i])) for i in range(len(categories)))
        )
        with saved_for_now(sample, {"positives": positive_counts}) as materialized:
            doc_terms = materialized.rows.select(
                "doc_id", "marks", F.explode("terms").alias("term")
            )
            term_counts = doc_terms.groupBy("term").agg(
                F.count("*").alias("holders"), positive_counts.alias("positives")
            )
            g_score = _g_statistic(
                materialized.measured["positives"], materialized.row_count
            )
            selected_terms = term_counts.select(
                "term", g_score.alias("evidence")
            ).where(F.col("evidence") > _MIN_EVIDENCE)
            g_score_by_term = dict(selected_terms.collect())
            vocabulary = sorted(g_score_by_term)
            features = _vocabulary_indices(doc_terms, vocabulary)
            table = (
                materialized.rows.select("doc_id", "marks")
                .join(features, "doc_id", "left")
                .toArrow()
                .sort_by("doc_id")
            )

        term_indices = table["numbers"].combine_chunks()
        feature_indices = (
            pc.list_parent_indices(term_indices).to_numpy(),
            term_indices.flatten().to_numpy(),
        )
        targets = (
            pc.list_flatten(table["marks"]).to_numpy().reshape(-1, len(categories))
        )
        # With many terms, some pass the G-test by chance, so regularize those near the threshold more strongly.
        leeway = 1 - _MIN_EVIDENCE / np.array(
            [g_score_by_term[term] for term in vocabulary]
        )
        return cls(
            categories,
            vocabulary,
            fit_chain_weights(
                feature_indices, len(vocabulary), targets, folds, leeway=leeway
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and one probability per category for each row.

        Null or empty text gets the base rates of a document with no vocabulary terms. Rows with the same id,
        including a null id, are scored as one document.
        """
        doc_terms = docs.select("doc_id", F.explode(_distinct_terms()).alias("term"))
        scored = lookup(
            docs.select("doc_id"),
            _vocabulary_indices(doc_terms, self.vocabulary),
            ["doc_id"],
            match_nulls=True,
        )
        for i, weights in enumerate(self.links):
            scored = with_column_evaluated_once(
                scored, f"p{i}", self._probability(weights)
            )
        return scored.select(
            "doc_id",
            *(F.col(f"p{i}").alias(name) for i, name in enumerate(self.categories)),
        )

    def _probability(self, weights: np.ndarray) -> Column:
        term_weights, (bias, *chain_weights) = (
            part.tolist() for part in np.split(weights, [len(self.vocabulary)])
        )
        weight_array = build_array_literal(term_weights, "double")
        term_score = F.aggregate(
            "numbers", F.lit(0.0), lambda acc, index: acc + F.get(weight_array, index)
        )
        chain_score = sum(
            weight * F.col(f"p{i}") for i, weight in enumerate(chain_weights)
        )
        return 1 / (1 + F.exp(-(F.zeroifnull(term_score) + bias + chain_score)))


def fit_chain_weights(
    feature_indices: tuple[np.ndarray, np.ndarray],
    n_terms: int,
    targets: np.ndarray,
    folds: int,
    l2_penalty: float = 0.1,
    leeway: np.ndarray | float = 1.0,
) -> list[np.ndarray]:
    """Fit one weight vector per column of `targets`. `feature_indices` holds the (row, term) indices of nonzeros.

    Each term weight is divided by its `leeway` in the L2 penalty, so a smaller value means stronger regularization.
    """
    row_indices, term_indices = feature_indices
    sum_by_row = _make_group_sum(row_indices, term_indices, len(targets))
    sum_by_term = _make_group_sum(term_indices, row_indices, n_terms)
    dense_features, fold_ids, chain_weights = (
        np.ones((len(targets), 1)),
        np.arange(len(targets)) % folds,
        [],
    )

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return sum_by_row(weights) + dense_features @ weights[n_terms:]

    def fit_classifier(target: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
        scales = np.concatenate(
            [np.broadcast_to(leeway, n_terms), np.ones(dense_features.shape[1])]
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = compute_logits(scales * weights)
            errors = train_mask * (sigmoid(logits) - target)
            gradient = scales * np.concatenate(
                [sum_by_term(errors), errors @ dense_features]
            )
            loss = train_mask @ (np.logaddexp(0, logits) - target * logits)
            return (
                loss + l2_penalty / 2 * weights @ weights,
                gradient + l2_penalty * weights,
            )

        return scales * lbfgs(objective, n_terms + dense_features.shape[1], steps=80)

    for target in targets.T:
        train_masks = [
            fold_ids != fold
            for fold in range(folds)
            if len(chain_weights) + 1 < targets.shape[1]
        ]
        with ThreadPoolExecutor(folds + 1) as pool:
            full_weights, *fold_weights = pool.map(
                partial(fit_classifier, target), [np.ones(len(targets)), *train_masks]
            )
        chain_weights.append(full_weights)
        if fold_weights:
            out_of_fold_logits = [
                (fold_ids == fold) * compute_logits(weights)
                for fold, weights in enumerate(fold_weights)
            ]
            dense_features = np.column_stack(
                [dense_features, sigmoid(sum(out_of_fold_logits))]
            )
    return chain_weights


def _make_group_sum(
    group_ids: np.ndarray, value_indices: np.ndarray, n_groups: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that sums values by group, in batches sized to fit the CPU cache."""
    sorted_indices = value_indices[np.argsort(group_ids, kind="stable")].astype(np.intp)
    group_sizes = np.bincount(group_ids)
    nonempty_groups = np.flatnonzero(group_sizes)
    offsets = np.concatenate([[0], np.cumsum(group_sizes[nonempty_groups])])
    batches = [
        (
            nonempty_groups[start:stop],
            sorted_indices[offsets[start] : offsets[stop]],
            offsets[start:stop] - offsets[start],
        )
        for start, stop in iter_batch_ranges(
            group_sizes[nonempty_groups], _PAIRS_PER_BATCH
        )
    ]

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        result = np.zeros(n_groups)
        for batch_groups, batch_indices, batch_offsets in batches:
            result[batch_groups] = np.add.reduceat(values[batch_indices], batch_offsets)
        return result

    return sum_by_group


def _distinct_terms() -> Column:
    return F.array_distinct(terms(text()))


def _vocabulary_indices(doc_terms: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return the sorted vocabulary indices (`numbers`) for each `doc_id` with at least one `term` in the vocabulary."""
    entries = ({"term": term, "number": index} for index, term in enumerate(vocabulary))
    indexed = doc_terms.join(
        F.broadcast(
            create_small_dataframe(
                doc_terms.sparkSession, entries, "term string, number int"
            )
        ),
        "term",
    )
    return indexed.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("number")).alias("numbers")
    )


def _g_statistic(positive_counts: Sequence[int], doc_count: int) -> Column:
    """Return a term's maximum G statistic over the categories in which it is overrepresented."""
    doc_frequency, statistics = F.col("holders"), []
    for i, base_rate in enumerate(
        count / max(doc_count, 1) for count in positive_counts
    ):
        positives = F.col("positives")[i]
        cells = (positives, doc_frequency * base_rate), (
            doc_frequency - positives,
            doc_frequency * (1 - base_rate),
        )
        statistic = 2 * sum(
            F.zeroifnull(observed * F.log(F.try_divide(observed, expected)))
            for observed, expected in cells
        )
        statistics.append(F.when(positives > doc_frequency * base_rate, statistic))
    return F.greatest(F.lit(0.0), *statistics)
