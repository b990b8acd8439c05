"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "row words tokens text_hash score kept size target copies fingerprint item_id seed kind start a.b".split()


def generate_text(seed: int, length: int = 80) -> str:
    rng = random.Random(seed)
    syllables = "an ber co di el fa gu in lo me nu or pa re si to".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
    )


# Null, empty, blank, very short and very long texts; a duplicate row, an id with two different texts, and null ids.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "É"),
    (-5, "two words 😀"),
    (-6, generate_text(-6, 60_000)),
    (-7, generate_text(-70)),
    (-7, generate_text(-70)),
    (-8, generate_text(-80)),
    (-8, generate_text(-81)),
    (None, generate_text(-90)),
    (None, None),
]


def corpus(
    spark: SparkSession,
    rows: Iterable[tuple] = (),
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from `rows`, adding a literal column for each name in `CONFLICTING_COLUMNS`."""
    return frame(spark, schema, rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def make_incompressible_corpus(spark: SparkSession, num_rows: int) -> DataFrame:
    """Create documents of 100 SHA-256 digests (about 6,500 bytes per document) that compress poorly in a shuffle."""
    digests_expr = "transform(sequence(1, 100), n -> sha2(id || '-' || n, 256))"
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "id AS doc_id", f"concat_ws(' ', {digests_expr}) AS text"
    )


def add_conflicting_columns(rows: Iterable[tuple]) -> list[tuple]:
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
