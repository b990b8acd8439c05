"""Licence catalogues as union-compatible DataFrames of `license_id` and `text`."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.session import create_small_dataframe

# Unversioned SPDX id -> (aliases used in notices, versions).
_LICENSE_FAMILIES = {
    "0BSD": (["Zero-Clause BSD"], []),
    "AGPL": (["GNU Affero General Public", "GNU AGPL"], ["3.0"]),
    "Apache": (["Apache Software"], ["1.1", "2.0"]),
    "BSD-2-Clause": (["2-Clause BSD", "Simplified BSD"], []),
    "BSD-3-Clause": (["3-Clause BSD", "New BSD"], []),
    "BSL": (["Boost Software"], ["1.0"]),
    "CC-BY": (["Creative Commons Attribution"], ["3.0", "4.0"]),
    "CC-BY-NC": (["Creative Commons Attribution-NonCommercial"], ["3.0", "4.0"]),
    "CC-BY-NC-ND": (
        ["Creative Commons Attribution-NonCommercial-NoDerivatives"],
        ["3.0", "4.0"],
    ),
    "CC-BY-NC-SA": (
        ["Creative Commons Attribution-NonCommercial-ShareAlike"],
        ["3.0", "4.0"],
    ),
    "CC-BY-ND": (["Creative Commons Attribution-NoDerivatives"], ["3.0", "4.0"]),
    "CC-BY-SA": (["Creative Commons Attribution-ShareAlike"], ["3.0", "4.0"]),
    "CC0": (["Creative Commons Zero"], ["1.0"]),
    "EPL": (["Eclipse Public"], ["1.0", "2.0"]),
    "GFDL": (["GNU Free Documentation"], ["1.2", "1.3"]),
    "GPL": (["GNU General Public", "GNU GPL"], ["2.0", "3.0"]),
    "ISC": ([], []),
    "LGPL": (["GNU Lesser General Public", "GNU LGPL"], ["2.1", "3.0"]),
    "MIT": ([], []),
    "MPL": (["Mozilla Public"], ["1.1", "2.0"]),
    "Unlicense": ([], []),
    "Zlib": ([], []),
}

# A one-line notice consists of one phrase from each list, followed by a licence name.
_NOTICE_PARTS = (
    [
        "",
        "This code is",
        "This file is",
        "This project is",
        "This software is",
        "This work is",
    ],
    ["available under", "distributed under", "licensed under", "released under"],
    ["", "a", "the", "the terms of the"],
)

# The text after this marker explains how to apply the licence and is often omitted from copies.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def load_standard_licenses(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue: common licence texts, headers for the common long ones and one-line notices for all."""
    variants = [("LicenseRef-All-Rights-Reserved", "All rights reserved.")]
    names = []
    for family, (aliases, versions) in _LICENSE_FAMILIES.items():
        for version in versions or [""]:
            license_id = f"{family}-{version}" if version else family
            variants.append((license_id, f"SPDX-License-Identifier: {license_id}"))
            names += [
                (license_id, template.format(alias, version_label))
                for alias in (family, *aliases)
                for version_label in (version, version.removesuffix(".0"))
                for template in (
                    "{} {}",
                    "{} {} License",
                    "{} License {}",
                    "{} version {}",
                    "{} License, version {}",
                )
                if version or "version" not in template
            ]
    license_dir = resources.files(__package__) / "license_texts"
    for file in (
        file
        for file in (*license_dir.iterdir(), *(license_dir / "full").iterdir())
        if file.is_file()
    ):
        license_id, body = file.name.removesuffix(".txt"), file.read_text("utf-8")
        titles = (
            "",
            f"{license_id} License",
            f"The {license_id} License",
            f"The {license_id} License ({license_id})",
        )
        variants += [(license_id, f"{title}\n{body}") for title in titles]
        terms, end_marker, _ = body.partition(_END_OF_TERMS)
        if end_marker:
            variants += [(license_id, terms), (license_id, terms + end_marker)]

    notices = _build_license_df(spark, sorted(set(names)))
    for prefixes in reversed(_NOTICE_PARTS):
        exploded = notices.withColumn("part", F.explode(F.lit(prefixes)))
        notices = exploded.selectExpr("license_id", "concat(part, ' ', text) AS text")
    return _build_license_df(spark, variants).union(notices)


def read_licenses(spark: SparkSession, license_dir: str) -> DataFrame:
    """Read licences from files named `<license id>.txt`, such as the `text` folder of the SPDX licence list."""
    files = spark.read.text(license_dir, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    return files.select(license_id.alias("license_id"), F.col("value").alias("text"))


def _build_license_df(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    records = ({"license_id": license_id, "text": text} for license_id, text in texts)
    return create_small_dataframe(spark, records, "license_id string, text string")
