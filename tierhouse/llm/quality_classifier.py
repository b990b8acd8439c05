"""A document quality classifier using a byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks. Convolution, global max pooling and a hidden layer produce one logit per
chunk, and the document's probability is the sigmoid of the mean logit. Scoring requires no shuffle and keeps only
one small batch of chunk activations in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import column
from tierhouse.llm.corpus import sample_labelled_documents, text
from tierhouse.llm.optimizers import adam, sigmoid

CHUNK_BYTES, FILTER_WIDTH = 256, 4
_FILTERS, _HIDDEN = 32, 16
_PADDING_ID = (
    256  # Token ID outside the byte range, used to pad texts shorter than one chunk.
)

_CHUNKS_PER_BATCH = 32
_SAMPLED_CHUNKS = 8
_BATCH_CHUNKS = 3
_BATCH_DOCUMENTS = 32


@dataclass(frozen=True)
class ByteConvNet:
    """A byte-level CNN. `filters` is indexed by (window position, token ID, filter)."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteConvNet:
        """Initialise a network that predicts a probability of 0.5 for every input."""
        filters = rng.normal(0, 0.1, (FILTER_WIDTH, _PADDING_ID + 1, _FILTERS))
        hidden = rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN))
        params = filters, hidden, np.zeros(_HIDDEN), np.zeros(_HIDDEN), np.zeros(1)
        return cls(*(param.astype(np.float32) for param in params))

    def probability(self, data: bytes) -> float:
        offsets = compute_chunk_offsets(len(data))
        logit_sum = 0.0
        for start in range(0, len(offsets), _CHUNKS_PER_BATCH):
            pooled = self._responses(
                extract_chunks(data, offsets[start : start + _CHUNKS_PER_BATCH])
            ).max(axis=0)
            logit_sum += float(self._head(pooled)[1].sum())
        return float(sigmoid(logit_sum / len(offsets)))

    def gradients(self, chunks: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each parameter array.

        `chunks` has one row per target, with the same number of chunks in every row.
        """
        flat_chunks = chunks.reshape(-1, CHUNK_BYTES)
        feature_maps = self._responses(flat_chunks)
        max_positions = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0)
        activations, logits = self._head(pooled)

        errors = sigmoid(logits.reshape(len(targets), -1).mean(axis=1)) - targets
        grad_logits = np.repeat(errors, chunks.shape[1]) / len(flat_chunks)
        grad_preactivations = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = grad_preactivations @ self.hidden.T
        grad_filters = np.zeros_like(self.filters)
        for offset, grad_slice in enumerate(grad_filters):
            token_ids = np.take_along_axis(flat_chunks, max_positions + offset, axis=1)
            np.add.at(
                grad_slice,
                (token_ids, np.arange(_FILTERS)),
                grad_pooled.astype(grad_slice.dtype),
            )
        grad_hidden = pooled.T @ grad_preactivations
        grad_output = activations.T @ grad_logits
        return [
            grad_filters,
            grad_hidden,
            grad_preactivations.sum(axis=0),
            grad_output,
            grad_logits.sum(keepdims=True),
        ]

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by (position, chunk, filter).

        With one-hot inputs, the convolution reduces to one table lookup per window position.
        """
        token_ids = np.ascontiguousarray(chunks.T, np.intp)
        n_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        feature_maps = self.filters[0].take(token_ids[:n_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                token_ids[offset : offset + n_positions], axis=0
            )
        return feature_maps

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return activations, activations @ self.output + self.output_bias


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_rows: int = 8000,
    steps: int = 500,
    seed: int = 0,
) -> ByteConvNet:
    """Train a binary classifier on the 0/1 column `label_col` of `labels_df`.

    Null labels are dropped; if no labels remain, the network is returned untrained. Samples at most `max_rows`
    documents and eight evenly spaced chunks spanning each one, so a row takes 4 KB regardless of text length.
    """
    valid_labels_df = labels_df.select(
        "doc_id", column(label_col).cast("int").alias("label")
    ).where("label IS NOT NULL")
    texts_df = sample_labelled_documents(docs_df, valid_labels_df, max_rows).selectExpr(
        "doc_id", "binary(text) AS text", "label"
    )
    sample = (
        texts_df.mapInArrow(_sample_chunks, texts_df.schema).toArrow().sort_by("doc_id")
    )
    chunks = np.frombuffer(b"".join(sample["text"].to_pylist()), np.uint16).reshape(
        -1, _SAMPLED_CHUNKS, CHUNK_BYTES
    )
    targets = sample["label"].to_numpy()
    rng = np.random.default_rng(seed)
    network = ByteConvNet.untrained(rng)

    def compute_batch_gradients() -> list[np.ndarray]:
        doc_indices = rng.integers(len(chunks), size=_BATCH_DOCUMENTS)
        chunk_indices = rng.integers(
            _SAMPLED_CHUNKS, size=(_BATCH_DOCUMENTS, _BATCH_CHUNKS)
        )
        return network.gradients(
            chunks[doc_indices[:, None], chunk_indices], targets[doc_indices]
        )

    adam(
        list(vars(network).values()),
        compute_batch_gradients,
        steps if len(chunks) else 0,
        rate=0.02,
    )
    return network


def score_documents(docs_df: DataFrame, network: ByteConvNet) -> DataFrame:
    """Return `doc_id` and `score` (the probability of label 1), scoring each row independently on its full text.

    A null or empty text is scored as a single chunk of padding.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.probability(data.as_py()) for data in batch["text"]]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())}
            )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text().cast("binary").alias("text")
    )
    return texts_df.mapInArrow(score_batches, "doc_id long, score double")


def compute_chunk_offsets(length: int, n_chunks: int | None = None) -> np.ndarray:
    """Return start offsets for `n_chunks` evenly spaced chunks.

    Defaults to the fewest chunks needed for every convolution window to fit entirely within a chunk.
    """
    max_offset = max(length - CHUNK_BYTES, 0)
    n_chunks = n_chunks or 1 - (-max_offset // (CHUNK_BYTES - FILTER_WIDTH + 1))
    return np.arange(n_chunks) * max_offset // max(n_chunks - 1, 1)


def extract_chunks(data: bytes, offsets: np.ndarray) -> np.ndarray:
    token_ids = np.frombuffer(data, np.uint8)
    if len(token_ids) < CHUNK_BYTES:
        token_ids = np.concatenate(
            [token_ids, np.full(CHUNK_BYTES - len(token_ids), _PADDING_ID)]
        )
    return token_ids[offsets[:, None] + np.arange(CHUNK_BYTES)].astype(np.uint16)


def _sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (data.as_py() for data in batch["text"])
        sampled = [
            extract_chunks(
                data, compute_chunk_offsets(len(data), _SAMPLED_CHUNKS)
            ).tobytes()
            for data in texts
        ]
        yield batch.set_column(1, "text", pa.array(sampled, pa.binary()))
