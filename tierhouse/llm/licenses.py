"""Recognising licences by the digest of their canonical text.

A text is made canonical as the SPDX matching guidelines describe: case, white space, punctuation, list markers and
copyright lines do not count, and neither do equivalent spellings. Its SHA-256 digest is then hash-joined to those of
the known licences. So are the digests of its paragraphs and lines, which finds a notice within a longer document.
A match is always of an entire text, paragraph or line: one changed word, or a mention in passing, is no match.
All of it is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import with_column_evaluated_once
from tierhouse.llm.corpus import text
from tierhouse.operators.joins import lookup
from tierhouse.scratch import save

# Spellings, or their stems, that count as the same. Hyphens and spaces within words are dropped anyway.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "version": "v",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX_PATTERN = r"^[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE_PATTERN = r"(?:copyright[ :]*(?:\(c\)|[©<\[]|\d{4})|\(c\) *\d{4}|©).*(?:\R[^\w\n]*+all rights reserved)?"
_LIST_MARKER_PATTERN = r"\(?(?:\d\d?|[a-z])[.)] "

# So many digests take some tens of megabytes. A larger catalogue is joined by a shuffle.
_MAX_BROADCAST_DIGESTS = 200_000


def normalize_license_text(value: Column) -> Column:
    """The letters and digits of a text that count, still in its lines."""
    result = F.regexp_replace(
        F.lower(value),
        f"(?m){_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})",
        "",
    )
    result = F.regexp_replace(
        F.replace(result, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        result = F.replace(result, F.lit(variant), F.lit(spelling))
    return result


def find_license_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """`doc_id`, `license_id` and `whole_text` for each text, paragraph or line that is one of `known`.

    `known` has `license_id` and `text`, with as many texts per licence as it has wordings. Of licences with the
    same canonical text, the least id is named. A known text of which nothing counts matches nothing.
    """
    wordings = known.select(
        "license_id", _remove_newlines(normalize_license_text(text())).alias("wording")
    )
    digests = wordings.where("wording != '' AND license_id IS NOT NULL").groupBy(
        F.sha2("wording", 256).alias("digest")
    )
    saved = save(digests.agg(F.min("license_id").alias("license_id")))
    digests = saved.rows.hint(
        "broadcast" if saved.row_count <= _MAX_BROADCAST_DIGESTS else "shuffle_hash"
    )

    lines = with_column_evaluated_once(
        docs.select("doc_id", text()), "lines", normalize_license_text(F.col("text"))
    )
    paragraphs = F.split(
        _remove_newlines(F.replace("lines", F.lit("\n\n"), F.lit(" "))), " "
    )
    units = F.array_distinct(
        F.concat(
            F.array(_remove_newlines(F.col("lines"))),
            paragraphs,
            F.split("lines", "\n"),
        )
    )
    candidates = lines.select("doc_id", F.posexplode(units).alias("place", "wording"))
    hashed = candidates.selectExpr(
        "doc_id", "place = 0 AS whole_text", "sha2(wording, 256) AS digest"
    )
    return hashed.join(digests, "digest").select("doc_id", "license_id", "whole_text")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """For each row: `licenses`, sorted and joined by commas, their number, and the licence that the whole text is.

    A null or empty text has none. Rows that share an id, null included, share what is found in any of them.
    """
    found = (
        find_license_matches(docs, known)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("license_id")).alias("ids"),
            F.min(F.when(F.col("whole_text"), F.col("license_id"))).alias(
                "whole_text_license"
            ),
        )
    )
    return lookup(docs.select("doc_id"), found, ["doc_id"], match_nulls=True).select(
        "doc_id",
        F.concat_ws(",", "ids").alias("licenses"),
        F.zeroifnull(F.array_size("ids")).cast("long").alias("n_licenses"),
        "whole_text_license",
    )


def _remove_newlines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"), F.lit(""))
