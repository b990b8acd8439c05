"""Near-duplicate detection using SimHash and an anchor-points similarity join.

The join follows Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (2014).
Anchors are the codewords of a covering code, so every fingerprint has a home anchor within the covering radius. Each
fingerprint also probes every anchor within that radius plus the distance threshold. By the triangle inequality, it
probes the home anchor of each of its neighbors, so comparing within each anchor bucket finds every matching pair.

A code over all 64 bits would replicate each fingerprint to ten thousand anchors. Instead, each 32-bit half is covered
separately with half the threshold, since any matching pair has one half within that distance. The code is a Hamming
code with covering radius 1 and 2^27 codewords. At a threshold of 3 bits, a fingerprint probes 33 anchors on average.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    build_array_literal,
    build_document_key,
    filter_by_document_key,
    text,
    pack_row_struct,
    words,
)
from tierhouse.operators.components import connected_components
from tierhouse.operators.joins import lookup
from tierhouse.scratch import save

_HALF_BITS = 32
_COVERING_RADIUS = 1
_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class NearDuplicates:
    """Clusters documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Probes per fingerprint grow about tenfold with every two bits of `max_distance`. To handle skew, an anchor with
    more than `tile_size` home or probe rows is split into tiles of about that size, compared by separate tasks.
    """

    shingle_words: int = 3
    max_distance: int = 3
    tile_size: int = 2048

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the hexadecimal `fingerprint` and `component_id`, the minimum id in the document's cluster.

        Rows with the same id and text are deduplicated. Texts without words have fingerprint 0 and are matched like
        any others. Rows with a null id also link documents, and a cluster of only such rows has a null id.
        """
        hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
            "fingerprint"
        )
        return self._members(docs).select(
            "doc_id", hex_fingerprint, F.col("keeper.doc_id").alias("component_id")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs` to one row per cluster, keeping the minimum id and breaking ties by text hash."""
        is_canonical = F.col("keeper.doc_id").eqNullSafe(F.col("doc_id")) & (
            F.col("keeper.text_hash") == F.col("text_hash")
        )
        duplicates = (
            self._members(docs)
            .where(~is_canonical | (F.col("n_rows") > 1))
            .select(*DOCUMENT_KEY_COLUMNS, is_canonical.alias("stays"))
        )
        duplicates = save(duplicates, {"repeated": F.count_if("stays")})
        unique_df = filter_by_document_key(docs, duplicates.rows, "left_anti")
        if not duplicates.measured["repeated"]:
            return unique_df
        canonical_copies_df = filter_by_document_key(
            docs, duplicates.rows.where("stays"), "left_semi"
        )
        return unique_df.union(
            canonical_copies_df.select(pack_row_struct(), *build_document_key())
            .dropDuplicates(DOCUMENT_KEY_COLUMNS)
            .select("row.*")
        )

    def components(self, fingerprints_df: DataFrame) -> DataFrame:
        """Map distinct `fingerprint` values to `root`, the minimum of their component. Roots themselves are omitted."""
        is_home = F.col("at_home")
        count_tiles = lambda condition: F.ceil(F.count_if(condition) / self.tile_size)
        buckets_df = assign_anchor_buckets(fingerprints_df, self.max_distance)
        grid_sizes_df = buckets_df.groupBy("anchor").agg(
            count_tiles(is_home).alias("down"), count_tiles(~is_home).alias("across")
        )
        skewed_anchors_df = save(grid_sizes_df.where("down > 1 OR across > 1")).rows
        grid_df = (
            lookup(buckets_df, skewed_anchors_df, ["anchor"])
            .fillna(1, ["down", "across"])
            .where("down > 0")
        )

        # Replicate home records along one grid row and probes along one column, so each pair shares exactly one tile.
        salt = F.pmod(
            F.xxhash64("fingerprint"),
            F.when(is_home, F.col("down")).otherwise(F.col("across")),
        )
        replica_idx = F.explode(
            F.sequence(
                F.lit(0), F.when(is_home, F.col("across")).otherwise(F.col("down")) - 1
            )
        )
        tile = F.expr("if(at_home, line * across + step, step * across + line) AS tile")
        tiled_df = (
            grid_df.withColumn("line", salt)
            .withColumn("step", replica_idx)
            .select("anchor", tile, is_home, "fingerprint")
        )
        sorted_df = tiled_df.repartition("anchor", "tile").sortWithinPartitions(
            "anchor", "tile"
        )
        edges_df = sorted_df.mapInArrow(
            partial(_spanning_edges, max_distance=self.max_distance),
            "high long, low long",
        )
        return connected_components(edges_df).toDF("fingerprint", "root")

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each document's fingerprint and canonical document (`keeper`). Equal fingerprints are searched once."""
        fingerprints_df = save(compute_fingerprints(docs, self.shingle_words)).rows
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY_COLUMNS)
        distinct_df = save(
            fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("keeper"))
        ).rows
        components_df = lookup(
            distinct_df,
            self.components(distinct_df.select("fingerprint")),
            ["fingerprint"],
        )
        components_df = components_df.withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        canonical_df = lookup(
            components_df.drop("keeper"),
            components_df.groupBy("root").agg(F.min("keeper").alias("keeper")),
            ["root"],
        )
        return lookup(fingerprints_df, canonical_df, ["fingerprint"])


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the 64-bit SimHash `fingerprint` and row count `n_rows` for each distinct id and text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including duplicates. Only
    A to Z are lowercased. A text shorter than `shingle_words` forms a single shingle. Bit counts are aggregated
    map-side, so only one row per document is shuffled.
    """
    lowercased = F.translate(text(), string.ascii_uppercase, string.ascii_lowercase)
    words_df = docs.select(*build_document_key(), words(lowercased).alias("words"))
    n_shingles = F.greatest(F.size("words") - (shingle_words - 1), F.lit(1))
    windows = F.arrays_zip(
        *(
            F.slice("words", offset + 1, n_shingles).alias(f"w{offset}")
            for offset in range(shingle_words)
        )
    )
    shingles_df = words_df.select(
        *DOCUMENT_KEY_COLUMNS, F.posexplode_outer(windows).alias("place", "shingle")
    )
    shingle_hash = F.xxhash64(
        F.concat_ws(" ", *(f"shingle.w{offset}" for offset in range(shingle_words)))
    )
    hashed_df = shingles_df.select(
        *DOCUMENT_KEY_COLUMNS,
        "place",
        F.when(F.isnotnull("place"), shingle_hash).otherwise(0).alias("hash"),
    )

    # Each sum packs the counters for one bit of each half. No text has 2^30 words, so they cannot overflow.
    packed_sums = [
        F.expr(
            f"sum(shiftrightunsigned(hash, {bit}) & {1 << _HALF_BITS | 1}L) AS ones_{bit}"
        )
        for bit in range(_HALF_BITS)
    ]
    n_rows = F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_rows")
    bit_counts_df = hashed_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.count("place").alias("shingles"), n_rows, *packed_sums
    )
    count_exprs = [
        f"(ones_{bit} & {(1 << _HALF_BITS) - 1}L)" for bit in range(_HALF_BITS)
    ]
    count_exprs += [
        f"shiftright(ones_{bit}, {_HALF_BITS})" for bit in range(_HALF_BITS)
    ]
    bit_exprs = (
        f"if(2 * {count} > shingles, shiftleft(1L, {bit}), 0L)"
        for bit, count in enumerate(count_exprs)
    )
    return bit_counts_df.select(
        *DOCUMENT_KEY_COLUMNS,
        F.expr(" | ".join(bit_exprs)).alias("fingerprint"),
        "n_rows",
    )


def assign_anchor_buckets(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Emit an (`anchor`, `at_home`, `fingerprint`) row for each half's home anchor and for every anchor it probes.

    The syndrome of a half is the XOR of the positions of its set bits, and anchors are the values with syndrome 0.
    Flipping a set of bits therefore yields an anchor if and only if their positions XOR to the half's syndrome.
    """
    probe_masks: list[list[int]] = [[] for _ in range(_HALF_BITS)]
    for n_flips in range(_COVERING_RADIUS + max_distance // 2 + 1):
        for positions in combinations(range(_HALF_BITS), n_flips):
            probe_masks[reduce(operator.xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    masks_by_syndrome = build_array_literal(
        [[masks[0], *masks] for masks in probe_masks], "array<bigint>"
    )

    # Tag the upper half with an extra high bit so that anchors of the two halves never collide.
    lower = f"fingerprint & {(1 << _HALF_BITS) - 1}L"
    upper = f"shiftrightunsigned(fingerprint, {_HALF_BITS}) | {1 << _HALF_BITS}L"
    halves_df = fingerprints_df.selectExpr(
        "fingerprint", f"explode(array({lower}, {upper})) AS half"
    )
    parity_masks = [
        sum(1 << position for position in range(_HALF_BITS) if position >> bit & 1)
        for bit in range(_HALF_BITS.bit_length() - 1)
    ]
    syndrome = " + ".join(
        f"bit_count(half & {mask}L) % 2 * {1 << bit}"
        for bit, mask in enumerate(parity_masks)
    )
    exploded_df = halves_df.select(
        "*",
        F.posexplode(F.get(masks_by_syndrome, F.expr(syndrome))).alias("move", "flips"),
    )
    return exploded_df.selectExpr(
        "half ^ flips AS anchor", "move = 0 AS at_home", "fingerprint"
    )


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare home and probe rows within each tile, emitting one star graph per component rather than every pair."""
    for tile_ids, is_home, fingerprints in _iter_complete_tiles(batches):
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        home_nodes, probe_nodes, roots = (
            node_indices[is_home],
            node_indices[~is_home],
            np.arange(len(nodes)),
        )
        probe_starts, probe_stops = (
            np.searchsorted(tile_ids[~is_home], tile_ids[is_home], side)
            for side in ("left", "right")
        )
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(probe_stops - probe_starts) // _PAIRS_PER_BATCH)
            )
            + 1
        )
        for home_chunk, starts, counts in zip(
            *(
                np.split(values, split_points)
                for values in (home_nodes, probe_starts, probe_stops - probe_starts)
            )
        ):
            left = np.repeat(home_chunk, counts)
            right = probe_nodes[
                np.arange(len(left))
                + np.repeat(starts - (np.cumsum(counts) - counts), counts)
            ]
            is_match = (
                np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                <= max_distance
            )
            _union_sets(roots, left[is_match], right[is_match])
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]}
        )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the tile ids, home flags and fingerprints of sorted rows, in chunks that never split a tile."""
    pending = np.empty((4, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [
                pending,
                [values.to_numpy(zero_copy_only=False) for values in batch.columns],
            ]
        )
        tile_ids = np.cumsum((np.diff(rows[:2], prepend=rows[:2, :1]) != 0).any(axis=0))
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield tile_ids[:last_tile_start], rows[2, :last_tile_start] == 1, rows[
            3, :last_tile_start
        ]
        pending = rows[:, last_tile_start:]
    yield pending[1], pending[2] == 1, pending[3]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place, compressing paths so every node points to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
