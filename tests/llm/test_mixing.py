"""Test source targets against an exact water-filling reference, and sampled sizes against those targets."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, frame
from tierhouse.llm.jobs import build_standard_mix
from tierhouse.llm.mixing import CorpusMixture

SCHEMA = "doc_id bigint, text string, source string"


def reference_water_fill(sizes: dict, weights: dict) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: Fraction(remaining_budget * weight, sum(uncapped_weights.values()))
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped_weights
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped_targets
        capped_targets |= newly_capped


def test_sampled_size_is_within_half_a_document_of_water_filling_target(spark):
    rng = random.Random(1)
    doc_counts = {
        "hot": 900,
        "Z": 200,
        "a": 60,
        "é": 25,
        "\uffff": 3,
        "😀": 150,
        None: 90,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "w " * rng.randint(0, 40), source) for n, source in enumerate(sources)
    ] + [(-1, None, "empty")]
    sizes = Counter({"empty": 0})
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_water_fill(
        sizes, {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    )

    mix = build_standard_mix(corpus(spark, rows, SCHEMA))
    repetitions = sorted(mix.repetitions().collect())
    assert_rows_equal(
        [row[:4] for row in repetitions],
        [(n, len(split_words(t)), sizes[s], float(targets[s])) for n, t, s in rows],
    )
    for source, target in targets.items():
        source_rows = [row for row in repetitions if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 20
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )
    copies = {row.doc_id: row.copies for row in repetitions}
    assert_rows_equal(
        mix.apply(corpus(spark, rows, SCHEMA)),
        add_conflicting_columns(r for r in rows for _ in range(copies[r[0]])),
    )
    assert_rows_equal(
        build_standard_mix(
            corpus(spark, rows[::-1], SCHEMA).repartition(3)
        ).repetitions(),
        repetitions,
    )


def test_excludes_sources_without_positive_weight_and_leaves_excess_budget_unused(
    spark,
):
    docs = corpus(
        spark, [(1, "a b", "x"), (2, "c", "y"), (3, "d", "z"), (4, "e", None)], SCHEMA
    )
    weights = frame(
        spark,
        "source string, weight double",
        [("x", 0.1), ("x", 0.2), ("y", -1.0), (None, None)],
    )
    repetitions_df = (
        CorpusMixture.plan(docs, weights, budget_share=9, max_epochs=2)
        .repetitions()
        .select("doc_id", "target", "copies")
    )
    assert_rows_equal(
        repetitions_df, [(1, 4.0, 2), (2, 0.0, 0), (3, 0.0, 0), (4, 0.0, 0)]
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_single_source_is_sampled_exactly_once(spark, rows):
    docs = corpus(spark, [(*row, None) for row in rows], SCHEMA)
    assert_rows_equal(build_standard_mix(docs).apply(docs), docs)
