"""Test benchmark overlap detection against a brute-force search over all alignments."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, settings
from tierhouse.llm.decontamination import Decontaminator

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_max_token_matches(text: str, item: str) -> int | None:
    """Return the maximum number of matching tokens in any 13-token window, or None if below the match threshold."""
    doc_tokens = re.findall("[a-z]+", text.lower())
    item_tokens = item.split()
    max_matches = 0
    for offset in range(-len(item_tokens), len(doc_tokens)):
        matches = [
            0 <= offset + n < len(doc_tokens) and doc_tokens[offset + n] == token
            for n, token in enumerate(item_tokens)
        ]
        max_matches = max(
            max_matches,
            *(sum(matches[start : start + 13]) for start in range(len(matches))),
        )
    window_size = min(13, len(item_tokens))
    return max_matches if max_matches >= window_size - 2 * window_size // 13 else None


@pytest.mark.parametrize(
    ("filter_words", "broadcast_bytes"), [(1 << 20, 1 << 20), (1, -1)]
)
def test_overlaps_match_brute_force_reference(spark, filter_words, broadcast_bytes):
    rng = random.Random(3)
    items = [generate_text(1000 + length, length) for length in (5, 8, 12, 13, 25)]
    texts = []
    for doc_id in range(120):
        passage = rng.choice(items).split()[rng.choice([0, 0, 0, 1, 12]) :]
        for position in rng.sample(range(len(passage)), min(doc_id % 6, len(passage))):
            passage[position] = "other"
        padding = [
            generate_text(doc_id + seed_offset, rng.choice([0, 1, 9]))
            for seed_offset in (0, 500)
        ]
        texts.append(
            f"{padding[0]} “{rng.choice([' ', ', ', chr(10)]).join(passage).title()}” {padding[1]}"
        )
    matches = (
        (n, k, reference_max_token_matches(text, item))
        for n, text in enumerate(texts)
        for k, item in enumerate(items)
    )
    expected = [match for match in matches if match[2]]
    assert {5, 7, 8, 11, 12, 13} == {matched_tokens for *_, matched_tokens in expected}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        decontaminator = Decontaminator(filter_words=filter_words)
        overlaps_df = decontaminator.overlaps(
            corpus(spark, enumerate(texts)),
            frame(spark, BENCHMARK_SCHEMA, enumerate(items)),
        )
        assert_rows_equal(
            overlaps_df.select("doc_id", "item_id", "matched_tokens"), expected
        )


def test_allowed_substitutions_scale_with_item_length(spark):
    items = {
        length: [f"w{length}x{n}" for n in range(length)] for length in range(1, 14)
    }
    texts = []
    expected = []
    for length, item in items.items():
        for positions in (
            positions
            for count in range(3)
            for positions in combinations(range(length), count)
        ):
            if len(positions) <= (length >= 7) + (length >= 13):
                expected.append((len(texts), length, length - len(positions)))
            passage = " ".join(
                "other" if n in positions else word for n, word in enumerate(item)
            )
            texts.append(
                f"{generate_text(1, len(texts) % 3)} {passage} {generate_text(2, len(texts) % 2)}"
            )
    benchmark = frame(
        spark,
        BENCHMARK_SCHEMA,
        [(0, "?"), *((length, " ".join(item)) for length, item in items.items())],
    )
    overlaps_df = Decontaminator().overlaps(
        corpus(spark, enumerate([*texts, "", "?"])), benchmark
    )
    assert_rows_equal(
        overlaps_df.select("doc_id", "item_id", "matched_tokens"), expected
    )


def test_detects_contamination_at_end_of_edge_case_documents(spark):
    contaminated_rows = [EDGE_CASE_ROWS[5], EDGE_CASE_ROWS[8], EDGE_CASE_ROWS[10]]
    items = [(7, " ".join(text.split()[-13:])) for _, text in contaminated_rows] * 2 + [
        (None, None),
        (8, ""),
    ]
    docs = corpus(spark, EDGE_CASE_ROWS)
    benchmark = frame(spark, BENCHMARK_SCHEMA, items)
    assert_rows_equal(
        Decontaminator().apply(docs, benchmark),
        add_conflicting_columns(
            r for r in EDGE_CASE_ROWS if r not in contaminated_rows
        ),
    )
    expected_flags = [
        (n, True, 7, 13) if n in (-6, -8, None) else (n, False, None, None)
        for n, _ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(Decontaminator().flag(docs, benchmark), expected_flags)


def test_large_window_counts_all_matching_tokens(spark):
    item = generate_text(1, 50).split()
    substitution_positions = [(), (0, 49), (24, 31), (10, 31, 45)]
    texts = [
        " ".join("other" if n in positions else word for n, word in enumerate(item))
        for positions in substitution_positions
    ]
    decontaminator = Decontaminator(window=50, masks=("1" * 8 + "0" + "1" * 7,))
    flags_df = decontaminator.flag(
        corpus(spark, enumerate(texts)),
        frame(spark, BENCHMARK_SCHEMA, [(7, " ".join(item))]),
    )
    assert_rows_equal(
        flags_df.select("doc_id", "matched_tokens"),
        [(0, 50), (1, 48), (2, 48), (3, None)],
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert_rows_equal(
        Decontaminator().flag(
            corpus(spark, [(1, generate_text(1))]), frame(spark, BENCHMARK_SCHEMA)
        ),
        [(1, False, None, None)],
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        Decontaminator(masks=("111111",))
