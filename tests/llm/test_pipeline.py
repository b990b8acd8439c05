"""Integration tests that run the pipeline stages in sequence and the built-in jobs on the recorded datasets."""

from __future__ import annotations

import html
import re
import zlib

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_incompressible_corpus,
    corpus,
    generate_text,
)
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    frame,
    settings,
    get_shuffle_write_bytes,
    collect_sorted_values,
)
from tierhouse.llm import jobs
from tierhouse.scratch import save

SCHEMA = "doc_id bigint, text string, source string"
CLEAN_ROWS = [(n, generate_text(n, 400), "web" if n else "books") for n in range(20)]
REJECTED_TEXTS = [
    generate_text(50).replace(" ", " | "),
    "too short",
    CLEAN_ROWS[3][1],
    CLEAN_ROWS[4][1].upper(),
    f"{generate_text(51)} {generate_text(99, 20)}",
]
ROWS = [
    *CLEAN_ROWS,
    *((50 + n, text, "web") for n, text in enumerate(REJECTED_TEXTS)),
    *((*row, None) for row in EDGE_CASE_ROWS),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": corpus(spark, ROWS, SCHEMA),
        "labels": frame(
            spark,
            "doc_id bigint, quality int",
            [*((n, 1) for n in range(-6, 10)), (50, 0), (None, None)],
        ),
        "benchmark": frame(
            spark,
            "item_id bigint, text string",
            [(1, generate_text(99, 20)), (None, None)],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_outputs_expected_rows_and_preserves_columns(spark, data_dir):
    docs = corpus(spark, ROWS, SCHEMA)
    ids_by_stage = []
    input_rows = set(docs.collect())
    for _, stage in corpus_pipeline.STAGES:
        assert set(docs.collect()) <= input_rows
        docs = save(stage(spark, docs, data_dir)).rows
        ids_by_stage.append(collect_sorted_values(docs, "doc_id"))
    clean_ids = [None, -8, -8, -7, -6, *range(20)]
    assert ids_by_stage[:3] == [
        [*clean_ids[:4], *clean_ids[3:], 52, 53, 54],
        [*clean_ids, 54],
        clean_ids,
    ]
    assert ids_by_stage[3] == ids_by_stage[4] and ids_by_stage[3].count(0) == 3
    assert_rows_equal(corpus_pipeline.run(spark, data_dir), docs)


def test_text_is_shuffled_only_for_sorting_when_labels_are_not_broadcast(
    spark, tmp_path
):
    docs = make_incompressible_corpus(spark, 2000)
    docs.selectExpr("doc_id", "int(doc_id % 3 > 0) AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for stage in (corpus_pipeline.filter_by_quality, corpus_pipeline.pack_tokens):
            docs = save(stage(spark, docs, str(tmp_path))).rows
    assert 0 < get_shuffle_write_bytes(spark) - shuffle_bytes_before < 1.3 * 2000 * 6500
    assert collect_sorted_values(docs, "doc_id") == list(range(2000))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_produces_empty_output(spark, data_dir, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, corpus(spark, [], SCHEMA), data_dir
    ).isEmpty()


@pytest.mark.parametrize(
    ("job", "verdict", "least"),
    [
        (jobs.quality_scores, "predicted = quality", 0.95),
        (jobs.toxicity_scores, "int(scores.toxic) = labels.toxic", 0.9),
    ],
)
def test_classifiers_meet_minimum_accuracy_on_held_out_labels(
    spark, job, verdict, least
):
    sf_dir = get_data_dir("sf0.01")
    scores = (
        job(spark, sf_dir)
        .alias("scores")
        .join(jobs.read_table(spark, sf_dir, "labels").alias("labels"), "doc_id")
    )
    rows = scores.selectExpr("doc_id", "held_out", f"{verdict} AS right").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_correct = [row.right for row in rows if row.held_out]
    assert sum(held_out_correct) >= least * len(held_out_correct)


def test_page_texts_extracts_article_blocks_from_recorded_pages(spark):
    sf_dir, expected = get_data_dir("sf0.01"), []
    for page in jobs.read_table(spark, sf_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(jobs.page_texts(spark, sf_dir), expected)
