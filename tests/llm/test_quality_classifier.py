"""Test the classifier's computations against reference calculations, and its predictions against held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text
from tests.support import assert_rows_equal, frame
from tierhouse.llm.quality_classifier import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    ByteConvNet,
    compute_chunk_offsets,
    extract_chunks,
    score_documents,
    train_classifier,
)

LABEL_SCHEMA = "doc_id bigint, good int"


@pytest.mark.parametrize("length", [0, 1, 256, 257, 509, 510, 9000])
def test_chunks_cover_every_convolution_window(length):
    covered = {
        start + offset
        for start in compute_chunk_offsets(length)
        for offset in range(CHUNK_BYTES - FILTER_WIDTH + 1)
    }
    assert covered == set(range(max(length, CHUNK_BYTES) - FILTER_WIDTH + 1))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    data = generate_text(1, 120).encode()
    shapes = [layer.shape for layer in vars(ByteConvNet.untrained(rng)).values()]
    network = ByteConvNet(*(rng.normal(0, 0.2, shape) for shape in shapes))
    gradients = network.gradients(
        extract_chunks(data, compute_chunk_offsets(len(data)))[None], np.array([1])
    )
    for layer, gradient in zip(vars(network).values(), gradients):
        perturbation = rng.normal(0, 1e-8, layer.shape)
        baseline_prob = network.probability(data)
        layer += perturbation
        assert np.log(baseline_prob / network.probability(data)) == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_classifies_held_out_documents_using_full_text(spark):
    texts = [
        (
            generate_text(n, 20 + n)
            if n % 3
            else generate_text(n, 20 + n).replace(" ", "!! ")
        )
        for n in range(150)
    ]
    texts += [
        generate_text(1, 60) + texts[0] * 200,
        texts[0] * 3 + generate_text(1, 5000),
    ]
    docs = corpus(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    labels = frame(
        spark,
        LABEL_SCHEMA,
        [
            *((n, int(n % 3 > 0)) for n in range(90)),
            (1, 1),
            (None, 0),
            (-1, None),
            (999, 0),
        ],
    )
    network = train_classifier(docs, labels, "good", max_rows=80, steps=60)
    assert [network.probability(text.encode()) > 0.5 for text in texts[90:]] == [
        n % 3 > 0 for n in range(90, 152)
    ]
    expected = [
        (n, network.probability((text or "").encode()))
        for n, text in [*enumerate(texts), *EDGE_CASE_ROWS]
    ]
    assert_rows_equal(score_documents(docs, network), expected)


def test_scores_default_to_one_half_without_labels(spark):
    network = train_classifier(corpus(spark), frame(spark, LABEL_SCHEMA), "good")
    assert network.probability(b"") == network.probability(b"text") == 0.5
    assert score_documents(corpus(spark), network).isEmpty()
