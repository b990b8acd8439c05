"""Test which text variants match a known license. Copyright holder names are fictional."""

from __future__ import annotations

import textwrap
from importlib import resources

from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text
from tests.support import assert_rows_equal, frame
from tierhouse.llm.license_catalogue import read_licenses, load_standard_licenses
from tierhouse.llm.licenses import scan_licenses

LICENSE_TEXTS_DIR = resources.files("tierhouse.llm") / "license_texts"
MIT, BSD = (
    (LICENSE_TEXTS_DIR / f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause")
)


def test_matches_license_variants_but_not_modified_or_partial_text(spark):
    mit_variant = (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
        .upper()
    )
    bsd_variant = (
        BSD.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")
    )
    cases = [
        (
            f"MIT License\r\n\r\nCopyright (c) 2020 A. Nobody\r\n\r\n{textwrap.fill(mit_variant, 40)}",
            "MIT",
            "MIT",
        ),
        (
            textwrap.indent(
                f"© Nobody Ltd\nAll rights reserved.\n\n{bsd_variant}", " // "
            ),
            "BSD-3-Clause",
            "BSD-3-Clause",
        ),
        ("released under the MIT licence", "MIT", "MIT"),
        (
            f"{generate_text(1, 50_000)}\nLicensed under Apache v2.0.\nAvailable under CC BY 4.0",
            "Apache-2.0,CC-BY-4.0",
            None,
        ),
        (
            "a\n\nThis work is licensed under the\nGNU General Public License, version 3.\n\nb",
            "GPL-3.0",
            None,
        ),
        (MIT.replace("without restriction", "with restriction"), "", None),
        (MIT[:400], "", None),
        ("This is not released under the MIT License.", "", None),
    ]
    docs = corpus(
        spark, [*((n, case[0]) for n, case in enumerate(cases)), *EDGE_CASE_ROWS]
    )
    expected = [
        (n, ids, len(ids.split(",")) if ids else 0, whole_text_license)
        for n, (_, ids, whole_text_license) in enumerate(cases)
    ]
    assert_rows_equal(
        scan_licenses(docs, load_standard_licenses(spark)),
        expected + [(n, "", 0, None) for n, _ in EDGE_CASE_ROWS],
    )


def test_matches_full_text_of_long_licenses_with_or_without_appendix(spark):
    names = """Apache-2.0 BSL-1.0 CC-BY-3.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 EPL-1.0 EPL-2.0 GFDL-1.2 GFDL-1.3
        GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0 Unlicense""".split()
    texts = {
        name: (LICENSE_TEXTS_DIR / "full" / f"{name}.txt").read_text("utf-8")
        for name in names
    }
    cases = [
        *texts.items(),
        ("Apache-2.0", texts["Apache-2.0"].partition("APPENDIX:")[0]),
        ("GPL-2.0", textwrap.indent(texts["GPL-2.0"].upper(), "# ")),
        (None, texts["GPL-3.0"][:20_000]),
        (None, texts["MPL-2.0"].replace("non-exclusive", "exclusive")),
    ]
    result_df = scan_licenses(
        corpus(spark, enumerate(text for _, text in cases)),
        load_standard_licenses(spark),
    )
    assert_rows_equal(
        result_df.select("doc_id", "whole_text_license"),
        enumerate(name for name, _ in cases),
    )


def test_catalogue_loads_from_files_and_handles_ties_and_nulls(spark, tmp_path):
    for name in ("Own-2.0", "Own-1.0"):
        (tmp_path / f"{name}.txt").write_text(
            "Copyright <year> <owner>\nUse it as you like."
        )
    invalid_df = frame(
        spark,
        "license_id string, text string",
        [("Blank", "..."), ("Null", None), (None, "x")],
    )
    catalogue = read_licenses(spark, str(tmp_path)).union(invalid_df)
    rows = [(1, "use it, as you like")] * 2 + [(2, ""), (3, "x")]
    expected = [(1, "Own-1.0", 1, "Own-1.0")] * 2 + [(2, "", 0, None), (3, "", 0, None)]
    assert_rows_equal(scan_licenses(corpus(spark, rows), catalogue), expected)
    assert scan_licenses(corpus(spark), invalid_df.limit(0)).isEmpty()
