"""Detect benchmark contamination in training text using spaced seeds, which tolerate a few token substitutions.

A spaced seed is the hash of the tokens at a mask's 1 positions; tokens at its 0 positions may differ (Ma et al.,
"PatternHunter", 2002). Corpus seeds are joined to benchmark seeds, and each hit is verified by comparing the
surrounding tokens. A fixed-size Bloom filter drops almost all non-matching seeds map-side, so the benchmark
need not fit in memory and the corpus is never shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import with_column_evaluated_once
from tierhouse.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    build_document_key,
    filter_by_document_key,
    iter_batch_ranges,
    text,
)
from tierhouse.operators.joins import lookup
from tierhouse.scratch import save

_BATCH_BYTES = 4 << 20
# Offsets of the three 6-bit fields in a seed that select the bits it sets in its Bloom filter word.
_BLOOM_FILTER_SHIFTS = (40, 46, 52)
_WORD_BITS = 31  # Bits in an int, excluding the sign bit.


@dataclass(frozen=True)
class Decontaminator:
    """Detect texts that match a benchmark item on `window` aligned tokens with at most `substitutions` mismatches.

    Tokens are case-insensitive runs of letters and digits. An item shorter than the window must occur in full, with
    the allowed substitutions scaled to its length and rounded down. There is no minimum length: a single-token item
    overlaps every text containing that token. The `masks` are validated to guarantee a hit for every full-window
    overlap. The broadcast Bloom filter has at most `filter_words` 64-bit words; it works well up to about
    five benchmark seeds per word, beyond which more false positives reach the join.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    filter_words: int = 1 << 20

    def __post_init__(self):
        alignments = [
            {shift + position for position in _get_set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(alignment.isdisjoint(replaced) for alignment in alignments):
                raise ValueError(
                    f"The masks would miss an overlap whose tokens {replaced} are replaced"
                )

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per overlapping pair of document and benchmark item (`item_id`, `text`).

        `first_token` is the position of the first confirmed hit in the document, and `matched_tokens` is the maximum
        number of matching tokens in a window. If several items contain the same passage, the smallest id is reported.
        """
        overlap_aggs = F.min("position").alias("first_token"), F.max("matched").alias(
            "matched_tokens"
        )
        return (
            self._confirmed_hits(docs, benchmark)
            .groupBy(*DOCUMENT_KEY_COLUMNS, "item_id")
            .agg(*overlap_aggs)
        )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's `contaminated` flag, smallest overlapping `item_id` and maximum `matched_tokens`.

        Rows with the same id, including null, get the same result. Null and empty texts are never flagged, and an
        empty benchmark flags nothing.
        """
        hit_aggs = F.min("item_id").alias("item_id"), F.max("matched").alias(
            "matched_tokens"
        )
        hits_by_doc = (
            self._confirmed_hits(docs, benchmark).groupBy("doc_id").agg(*hit_aggs)
        )
        flagged = lookup(
            docs.select("doc_id"), hits_by_doc, ["doc_id"], match_nulls=True
        )
        return flagged.selectExpr(
            "doc_id",
            "matched_tokens IS NOT NULL AS contaminated",
            "item_id",
            "matched_tokens",
        )

    def apply(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop the rows whose own text overlaps a benchmark item."""
        contaminated_keys = (
            self._confirmed_hits(docs, benchmark)
            .select(*DOCUMENT_KEY_COLUMNS)
            .distinct()
        )
        return filter_by_document_key(docs, save(contaminated_keys).rows, "left_anti")

    def _confirmed_hits(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        thresholds = F.lit(
            [length - self._tolerated(length) for length in range(self.window + 1)]
        )
        min_matches = F.get(
            thresholds, F.least(F.col("n_tokens"), F.lit(self.window)).cast("int")
        ).alias("needed")
        masks = self._masks_for(benchmark)
        item_seeds = self._seeds(
            benchmark.select("item_id", text()), masks
        ).withColumnRenamed("around", "wanted")
        item_seeds = save(
            item_seeds.groupBy("seed", "wanted", min_matches).agg(
                F.min("item_id").alias("item_id")
            )
        ).rows

        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
        bloom_words = (
            item_seeds.groupBy(F.pmod("seed", F.lit(self.filter_words)))
            .agg(F.expr(f"bit_or({bitmask_sql})"))
            .toArrow()
        )
        bloom = np.zeros(self.filter_words, np.int64)
        bloom[bloom_words[0].to_numpy()] = bloom_words[1].to_numpy()

        candidates = self._seeds(
            docs.select(*build_document_key(), text()),
            masks,
            docs.sparkSession.sparkContext.broadcast(bloom),
        )
        return self._with_matched(
            candidates.join(item_seeds, "seed"), min(map(len, masks))
        ).where("matched >= needed")

    def _tolerated(self, length: int) -> int:
        return length * self.substitutions // self.window

    def _masks_for(self, benchmark: DataFrame) -> dict[str, list[int]]:
        """Map each mask to the item lengths it applies to, with lengths capped at `window`.

        If a short item is split into k + 1 equal segments, k substitutions leave one intact, so its mask is one
        contiguous segment. Each mask costs a pass over the corpus tokens, so only lengths in the benchmark get one.
        """
        masks = {mask: [self.window] for mask in self.masks}
        lengths = benchmark.select(text()).mapInArrow(
            _iter_token_count_batches, "n_tokens long"
        )
        for (length,) in sorted(
            lengths.where(F.col("n_tokens").between(1, self.window - 1))
            .distinct()
            .collect()
        ):
            masks.setdefault(
                "1" * (length // (self._tolerated(length) + 1)), []
            ).append(length)
        return masks

    def _seeds(
        self,
        texts: DataFrame,
        masks: Mapping[str, Sequence[int]],
        bloom: Broadcast | None = None,
    ) -> DataFrame:
        """Return each candidate seed with its `position`, its text's `n_tokens` and the token hashes `around` it."""
        schema = f"{texts.drop('text').schema.toDDL()}, seed long, position long, n_tokens long, around array<int>"
        return texts.mapInArrow(
            partial(_iter_seed_batches, masks=masks, window=self.window, bloom=bloom),
            schema,
        )

    def _with_matched(self, hits: DataFrame, min_mask_length: int) -> DataFrame:
        """Add `matched`, the highest token match count of any window around the hit, using one bit per matching token."""
        context_size = 2 * self.window - min_mask_length
        word_mask = (1 << _WORD_BITS) - 1
        match_bits = [
            f"if(around[{i}] = wanted[{i}] AND around[{i}] != 0, {1 << i % _WORD_BITS}, 0)"
            for i in range(context_size)
        ]
        bitmap_words = [
            F.expr(" | ".join(match_bits[offset : offset + _WORD_BITS]))
            for offset in range(0, context_size, _WORD_BITS)
        ]

        def count_matches(start: int) -> Column:
            window_mask = (1 << self.window) - 1 << start
            popcounts = (
                f"bit_count(agreement[{i}] & {window_mask >> i * _WORD_BITS & word_mask})"
                for i in range(len(bitmap_words))
            )
            return F.expr(" + ".join(popcounts))

        max_matches = F.greatest(
            F.lit(0), *map(count_matches, range(context_size - self.window + 1))
        )
        return with_column_evaluated_once(
            hits, "agreement", F.array(*bitmap_words)
        ).withColumn("matched", max_matches)


def _iter_token_count_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in iter_batch_ranges(
            pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
        ):
            *_, token_counts = _hash_tokens(batch["text"][start:end], gap=0)
            yield pa.record_batch([np.unique(token_counts)], ["n_tokens"])


def _iter_seed_batches(
    batches: Iterator[pa.RecordBatch],
    masks: Mapping[str, Sequence[int]],
    window: int,
    bloom: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.arange(
        min(map(len, masks)) - window, window
    )  # Spans every window that can contain a seed.
    for batch in batches:
        for start, end in iter_batch_ranges(
            pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
        ):
            tokens, text_starts, token_counts = _hash_tokens(
                batch["text"][start:end], gap=window
            )
            tokens_int64 = tokens.astype(np.int64)
            length = len(tokens) - window
            for mask_index, mask in enumerate(masks):
                seeds = np.full(length, mask_index)
                for offset in _get_set_bit_positions(mask):
                    seeds = (
                        seeds + tokens_int64[offset : offset + length]
                    ) * 0x2545F4914F6CDD1D
                seeds ^= seeds >> 32
                is_candidate = (tokens[:length] != 0) & (
                    tokens[_get_set_bit_positions(mask)[-1] :][:length] != 0
                )
                if bloom:
                    bloom_words = bloom.value[seeds % len(bloom.value)]
                    for shift in _BLOOM_FILTER_SHIFTS:
                        is_candidate &= bloom_words >> (seeds >> shift & 63) & 1 == 1
                positions = np.flatnonzero(is_candidate)
                row_indices = np.searchsorted(text_starts, positions, "right") - 1
                if (
                    not bloom
                ):  # Benchmark side: each item uses only the masks for its length.
                    mask_applies = np.isin(
                        np.minimum(token_counts[row_indices], window), masks[mask]
                    )
                    positions = positions[mask_applies]
                    row_indices = row_indices[mask_applies]
                context = pa.FixedSizeListArray.from_arrays(
                    tokens[positions[:, None] + context_offsets].ravel(),
                    len(context_offsets),
                )
                seed_columns = (
                    seeds[positions],
                    positions - text_starts[row_indices],
                    token_counts[row_indices],
                    context.cast(pa.list_(pa.int32())),
                )
                keys = batch.drop_columns("text").take(start + row_indices)
                column_names = [
                    *keys.column_names,
                    "seed",
                    "position",
                    "n_tokens",
                    "around",
                ]
                yield pa.record_batch([*keys.columns, *seed_columns], column_names)


def _hash_tokens(
    texts: pa.Array, gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened token hashes, and each text's start offset and token count.

    Each text is surrounded by `gap` zeros. Hashes are always odd, so they never collide with this padding.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " "
    )
    trimmed = pc.ascii_trim_whitespace(normalized)
    tokens = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )  # "" would yield one empty token.
    token_counts = tokens.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    dict_encoded = tokens.flatten().dictionary_encode()
    vocabulary = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = (np.fromiter(map(zlib.crc32, vocabulary), np.uint32) | 1).view(np.int32)[
        dict_encoded.indices.to_numpy()
    ]
    offsets = np.concatenate([[0], np.cumsum(token_counts)])
    return (
        np.insert(hashes, offsets.repeat(gap), 0),
        offsets[:-1] + gap * np.arange(1, len(offsets)),
        token_counts,
    )


def _get_set_bit_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]
