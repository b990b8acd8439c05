"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, frame, settings
from tierhouse.llm.simhash import NearDuplicates, assign_anchor_buckets


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset]:
    groups = {}
    for fingerprint in fingerprints:
        matching_groups = (
            groups[other]
            for other in groups
            if ((fingerprint ^ other) % 2**64).bit_count() <= max_distance
        )
        groups |= dict.fromkeys(
            merged := frozenset({fingerprint}).union(*set(matching_groups)), merged
        )
    return groups


def test_groups_match_reference_and_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 900)
    texts = [
        long_text,
        long_text.upper(),
        f"{long_text} end",
        f"start {long_text} end",
        "One",
        "one  Two",
        "É a b c",
        "é a b c",
        "a b c d",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    fingerprints = {row: reference_simhash(row[1]) for row in rows}
    groups = reference_duplicate_groups(set(fingerprints.values()), 3)
    canonical_rows = {
        row: min(
            (
                other
                for other in rows
                if fingerprints[other] in groups[fingerprints[row]]
            ),
            key=lambda r: (r[0] is None, r[0]),
        )
        for row in rows
    }
    assert canonical_rows[3, texts[3]] == (0, long_text)
    expected = [
        (row[0], f"{value:016x}", canonical_rows[row][0])
        for row, value in fingerprints.items()
    ]
    assert_rows_equal(NearDuplicates().groups(corpus(spark, rows)), expected)
    assert_rows_equal(
        NearDuplicates().apply(corpus(spark, rows)),
        add_conflicting_columns(set(canonical_rows.values())),
    )


@pytest.mark.parametrize(("max_distance", "tile_size"), [(3, 2048), (3, 8), (4, 2048)])
def test_components_match_reference_for_chains_pairs_and_skewed_buckets(
    spark, max_distance, tile_size
):
    rng, fingerprints = random.Random(2), set()

    def flip_random_bits(
        value: int, num_bits: int, positions: range = range(64)
    ) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    for distance in [1, 2, 3, 3, 3, 4, 5] * 30:
        fingerprints |= {
            (value := rng.getrandbits(64)),
            flip_random_bits(value, distance),
        }
    fingerprints |= {(value := flip_random_bits(value, 3)) for _ in range(12)} | {
        flip_random_bits(0, 5, range(30, 46)) for _ in range(120)
    }
    fingerprints = {value - 2**64 * (value >> 63) for value in fingerprints}
    fingerprints_df = frame(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        components_df = NearDuplicates(
            max_distance=max_distance, tile_size=tile_size
        ).components(fingerprints_df)
    roots = {
        value: min(group)
        for value, group in reference_duplicate_groups(
            fingerprints, max_distance
        ).items()
    }
    assert_rows_equal(
        components_df, [(value, root) for value, root in roots.items() if value != root]
    )


def test_anchors_are_codewords_within_expected_hamming_distance(spark):
    for anchor, is_primary, fingerprint in assign_anchor_buckets(
        spark.range(50).selectExpr("xxhash64(id) AS fingerprint"), 3
    ).collect():
        half, codeword = (fingerprint >> 32 * (anchor >> 32)) % 2**32, anchor % 2**32
        assert not np.bitwise_xor.reduce(
            [bit for bit in range(32) if codeword >> bit & 1]
        )
        assert (half ^ codeword).bit_count() <= (1 if is_primary else 2)


def test_empty_corpus_has_no_groups(spark):
    assert NearDuplicates().groups(corpus(spark)).isEmpty()
