"""Test secret patterns against Python's `re`, and the bigram model on unseen strings. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter

import pytest

from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text
from tests.support import assert_rows_equal, frame, collect_sorted_values
from tierhouse.llm.jobs import document_secrets
from tierhouse.llm.secret_samples import generate_training_samples
from tierhouse.llm.secret_scan import CharBigramModel, find_secrets

PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]
IDENTIFIERS = """
    getCustomerInvoiceTotal MAXIMUM_RETRY_ATTEMPTS shipping-address-line-2 src/main/java/org/widgets
    antidisestablishment
    AbstractSingletonProxyFactoryBean release_notes_2024_final Donaudampfschifffahrt prepare_training_batches
""".split()


def reference_pattern_spans(text: str | None) -> list[str]:
    spans = [
        (*match.span(), rank, kind)
        for rank, (kind, pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [
        f"{kind}:{start}:{end}"
        for start, end, _, kind in sorted(spans, key=lambda span: span[::2])
    ]


def test_pattern_findings_match_reference(spark, tmp_path):
    rng = random.Random(4)
    prefixes = ["token=", "Secret' : \"", "API_KEY:", "to\N{KELVIN SIGN}en=", "AKIA"]
    fragments = [*prefixes, "0123456789", "abcdef", "XYZ7", " ", "\n", "😀", "."]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(150)] + [
        "token=secret: abcdefghijklmnop"
    ]
    rows = [
        *enumerate(
            [*texts, f"{generate_text(1, 50_000)} 😀 " + "0123456789abcdef " * 3000]
        ),
        (0, texts[0]),
        *EDGE_CASE_ROWS,
    ]
    corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def summarize_spans(spans: list[str]) -> tuple:
        counts = (sum(span.startswith(kind) for span in spans) for kind, *_ in PATTERNS)
        return *counts, hashlib.sha256(",".join(spans).encode()).hexdigest(), spans

    result_rows = document_secrets(spark, str(tmp_path)).collect()
    actual = [
        (*row[:-1], re.findall(r"(?:assign|access|hex):[\d:]+", row.spans))
        for row in result_rows
    ]
    assert_rows_equal(
        actual,
        [
            (doc_id, *summarize_spans(reference_pattern_spans(text)))
            for doc_id, text in rows
        ],
    )


def test_assignment_span_starts_at_key_name_and_duplicate_ids_are_not_merged(
    spark, tmp_path
):
    # These are fake test credentials.
    expected = {
        (1, '😀 token = "0000000000000000"'): (1, 0, 1, "assign:2:27,hex:11:27"),
        (2, "Password: correcthorse"): (1, 0, 0, "assign:0:22"),
        (2, "password = short " + "0" * 16): (0, 0, 1, "hex:17:33"),
        (None, "AKIA" + "A" * 14): (0, 1, 0, "access:0:18"),
        (None, None): (0, 0, 0, ""),
    }
    corpus(spark, expected).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        document_secrets(spark, str(tmp_path)).drop("spans"),
        [
            (row[0], *counts, hashlib.sha256(spans.encode()).hexdigest())
            for row, (*counts, spans) in expected.items()
        ],
    )


def test_finding_reports_match_and_secret_offsets(spark):
    # This is a fake test password.
    findings_df = find_secrets(
        corpus(spark, [(1, "é passwd='correcthorse'")]), CharBigramModel([0.0])
    )
    assert_rows_equal(
        findings_df.select("kind", "match_start", "start", "end"),
        [("assign", 2, 10, 22)],
    )


@pytest.mark.parametrize(
    "corpus_rows", [[], [(1, " loremipsumdolorsit, consecteturadipiscing.")]]
)
def test_model_flags_random_strings_but_not_identifiers(spark, corpus_rows):
    rng = random.Random(5)
    model = CharBigramModel.fit(
        generate_training_samples(corpus(spark, corpus_rows), rows=4000)
    )
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(100)
    ]
    findings_df = find_secrets(
        corpus(spark, enumerate(f"é {text}." for text in keys + IDENTIFIERS)), model
    )
    assert_rows_equal(
        findings_df.select("kind", "start", "end").distinct(), [("random", 2, 34)]
    )
    assert len(
        flagged_ids := collect_sorted_values(findings_df, "doc_id")
    ) >= 97 and max(flagged_ids) < len(keys)


def test_detects_alphabetic_and_base32_keys(spark):
    rng = random.Random(6)
    model = CharBigramModel.fit(generate_training_samples(corpus(spark), rows=4000))
    alphabets = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.ascii_uppercase + "234567",
    )
    key_formats = [(alphabet, length) for alphabet in alphabets for length in (16, 32)]
    # These are fake test keys.
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet, length in key_formats
        for _ in range(100)
    ]
    findings_df = find_secrets(
        corpus(spark, enumerate(keys + IDENTIFIERS)), model
    ).where("kind = 'random'")
    counts_by_format = Counter(
        doc_id // 100 for doc_id in collect_sorted_values(findings_df, "doc_id")
    )
    assert (
        set(counts_by_format) == set(range(len(key_formats)))
        and min(counts_by_format.values()) >= 90
    )


def test_model_is_neutral_without_valid_samples(spark):
    samples = frame(
        spark,
        "text string, is_random boolean",
        [(None, True), ("", False), ("ab", None)],
    )
    model = CharBigramModel.fit(samples)
    assert not any(model.log_ratios) and find_secrets(corpus(spark), model).isEmpty()
