"""Test the classifier chain against held-out labels and its scoring formula. The insults are synthetic test data."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text
from tests.support import assert_rows_equal, frame
from tierhouse.llm.optimizers import sigmoid
from tierhouse.llm.toxicity import (
    ClassifierChain,
    fit_chain_weights,
    with_seeded_categories,
)

SEED_TERMS = {"insult": ["idiot"], "threat": ["kill"]}


def test_classifies_held_out_documents_including_non_seed_terms(spark):
    suffixes = ["Idiot!", "KILL", "dummkopf", "idiom", "", ""]
    rows = [
        (
            n,
            f"{generate_text(n, 20_000 if n == 240 else 30)} {suffixes[n % 6]}",
            int(n % 6 < 3),
        )
        for n in range(270)
    ]
    labelled_df = corpus(
        spark, [*rows[:240], (-1, None, None)], "doc_id bigint, text string, toxic int"
    )
    docs_df = corpus(spark, [*(row[:2] for row in rows), *EDGE_CASE_ROWS])
    scores_df = ClassifierChain.fit(
        docs_df, with_seeded_categories(labelled_df, "toxic", SEED_TERMS)
    ).score(docs_df)
    assert scores_df.columns == ["doc_id", "insult", "threat", "other", "toxic"]
    expected = [(n, n % 6 == 0, n % 6 == 1, n % 6 == 2, n % 6 < 3) for n, *_ in rows]
    non_toxic = [(n, False, False, False, False) for n, _ in EDGE_CASE_ROWS]
    assert_rows_equal(
        [(n, *(value > 0.5 for value in values)) for n, *values in scores_df.collect()],
        expected + non_toxic,
    )


@pytest.mark.parametrize("max_rows", [30_000, 201])
def test_duplicates_of_long_toxic_document_do_not_change_model(spark, max_rows):
    insults = [f"rude{n}" for n in range(8)]
    rows = [
        (n, f"{generate_text(n, 30)} {insults[n % 8] if n < 48 else ''}", int(n < 48))
        for n in range(200)
    ]
    duplicates = [
        (n, " ".join(f"plain{k}" for k in range(1500)) + " rude0", 1)
        for n in range(200, 300)
    ]

    def fit_chain(rows: list[tuple]) -> ClassifierChain:
        labelled_df = corpus(spark, rows, "doc_id bigint, text string, toxic int")
        return ClassifierChain.fit(
            labelled_df, labelled_df.select("doc_id", "toxic"), max_rows
        )

    chain = fit_chain(rows + duplicates)
    baseline_chain = fit_chain(rows + duplicates[:1])
    held_out_df = corpus(
        spark,
        [
            (n, f"{generate_text(900 + n, 30)} {word}")
            for n, word in enumerate([*insults, "plain7", ""])
        ],
    )
    assert_rows_equal(
        chain.score(held_out_df).selectExpr("doc_id", "toxic > 0.5"),
        [(n, n < 8) for n in range(10)],
    )
    assert chain.vocabulary == baseline_chain.vocabulary and np.allclose(
        chain.links, baseline_chain.links
    )


def test_vocabulary_includes_all_predictive_terms(spark):
    term_groups = [
        " ".join(f"rude{group}x{n}" for n in range(100)) for group in range(15)
    ]
    rows = [(n, term_groups[n % 15] if n < 90 else "", int(n < 90)) for n in range(400)]
    labelled_df = corpus(
        spark,
        [(n, f"{n} {text}", label) for n, text, label in rows],
        "doc_id int, text string, toxic int",
    )
    chain = ClassifierChain.fit(labelled_df, labelled_df.select("doc_id", "toxic"))
    assert len(chain.vocabulary) == 1500
    assert chain.score(corpus(spark, enumerate(term_groups))).where(
        "toxic > 0.5"
    ).count() == len(term_groups)


def test_each_classifier_uses_preceding_probabilities_as_features(spark):
    chain = ClassifierChain(
        ["a", "b"], ["x", "y"], [np.array([2.0, 0, -1]), np.array([0, 0.5, -2, 3])]
    )
    first_probs = sigmoid(np.array([1.0, -1.0]))
    expected = zip(
        [1, 2],
        first_probs.tolist(),
        sigmoid(np.array([-1.5, -2]) + 3 * first_probs).tolist(),
    )
    assert_rows_equal(chain.score(corpus(spark, [(1, "x X y"), (2, None)])), expected)


def test_overfitted_classifier_gets_low_downstream_weight():
    indices = np.arange(300)
    target = np.random.default_rng(0).integers(2, size=300)
    _, second_weights = fit_chain_weights(
        (indices, indices), 300, np.column_stack([target, target]), folds=3
    )
    assert second_weights[-1] < 0.5


def test_probabilities_default_to_one_half_without_labels(spark):
    chain = ClassifierChain.fit(
        corpus(spark), frame(spark, "doc_id bigint, rude int, toxic int")
    )
    assert_rows_equal(chain.score(corpus(spark, [(1, "text")])), [(1, 0.5, 0.5)])
    assert chain.score(corpus(spark)).isEmpty()
