"""Train the page structure model on labelled pages and use it to extract main text.

Each node is classified as boilerplate, content or frame (an ancestor of the article, which can contain both).
Evidence propagates through the tree, so a two-word paragraph inside an article is kept while a long comment in a
comment list is dropped. Extraction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierhouse.functions.columns import column
from tierhouse.llm.pages.dom import TEXT_TAG, Page, parse
from tierhouse.llm.pages.features import extract_node_features
from tierhouse.llm.pages.tree_model import Forest, TreeModel

BOILERPLATE, CONTENT, FRAME = STATES = range(3)

_NODES_PER_BATCH = 10_000
_PAGES_PER_TASK = 200

# One row per node. `up` is the row offset back to the node's parent.
_NODE_SCHEMA = pa.schema(
    {"up": pa.int64(), "depth": pa.int64(), "observations": pa.list_(pa.string())}
)
_LABELLED_NODE_SCHEMA = pa.schema(
    [
        *_NODE_SCHEMA,
        *(pa.field(name, pa.int64()) for name in ("state", "draw", "place")),
    ]
)


@dataclass(frozen=True)
class Extractor:
    """A trained model and its feature vocabulary."""

    model: TreeModel
    vocabulary: pa.Array

    def main_texts(
        self, pages: Sequence[Page], min_probability: float = 0.5
    ) -> list[str]:
        _, marginals, _ = self.model.infer(
            _build_forest(_build_node_table(pages), self.vocabulary)
        )
        content_mask = iter((marginals[CONTENT] >= min_probability).tolist())
        return [
            "\n".join(
                node.text
                for node, keep in zip(page.nodes, content_mask)
                if keep and node.text
            )
            for page in pages
        ]


def train_extractor(
    labelled_df: DataFrame, max_pages: int = 1000, max_nodes: int = 1500
) -> Extractor:
    """Train an extractor on the `html` and `main_text` columns. `main_text` has one line per article block.

    Uses a deterministic sample of up to `max_pages` deduplicated pages, skipping any with more than `max_nodes` nodes.
    Rows with nulls are dropped. If no pages remain, the model is untrained and extracts nothing.
    """
    valid_df = (
        labelled_df.select("html", "main_text")
        .dropna()
        .withColumn("draw", F.xxhash64("html", "main_text"))
    )
    sample_df = (
        valid_df.distinct()
        .orderBy("draw")
        .limit(max_pages)
        .repartition(max_pages // _PAGES_PER_TASK + 1)
    )
    nodes_df = sample_df.mapInArrow(
        partial(_iter_labelled_node_batches, max_nodes=max_nodes),
        from_arrow_schema(_LABELLED_NODE_SCHEMA),
    )
    table = nodes_df.toArrow().sort_by([("draw", "ascending"), ("place", "ascending")])
    vocabulary = pc.list_flatten(table["observations"]).unique().sort()
    model = TreeModel.fit(
        _build_forest(table, vocabulary),
        table["state"].to_numpy(),
        len(STATES),
        len(vocabulary) + 1,
    )
    return Extractor(model, vocabulary)


def extract_main_text(
    pages_df: DataFrame,
    extractor: Extractor,
    passthrough_cols: Sequence[str],
    min_probability: float = 0.5,
) -> DataFrame:
    """Return `passthrough_cols` and the main `text` extracted from each row's full `html`.

    The text contains every block whose marginal content probability is at least `min_probability`, one per line in
    document order. Null HTML and pages without an article yield an empty string. Rows are processed independently.
    """
    text_idx = len(passthrough_cols)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                text
                for pages in _iter_page_batches(batch[text_idx])
                for text in extractor.main_texts(pages, min_probability)
            ]
            yield batch.set_column(
                text_idx, "text", pa.array(texts, batch[text_idx].type)
            )

    input_df = pages_df.select(
        *map(column, passthrough_cols), F.coalesce("html", F.lit("")).alias("text")
    )
    return input_df.mapInArrow(extract_batches, input_df.schema)


def label_nodes(page: Page, main_text: str) -> list[int]:
    """Label each node by aligning the page's text blocks with `main_text`.

    Matched blocks and their ancestors are content, up to and including the lowest element that contains them all.
    Elements above that are frames, and all other nodes are boilerplate.
    """
    leaf_indices = [idx for idx, node in enumerate(page.nodes) if node.tag == TEXT_TAG]
    blocks = [page.nodes[idx].text for idx in leaf_indices]
    lines = main_text.split("\n")
    match_counts = [0] * len(page.nodes)
    for start, _, count in SequenceMatcher(
        None, blocks, lines, autojunk=False
    ).get_matching_blocks():
        for idx in leaf_indices[start : start + count]:
            match_counts[idx] = 1
    for idx in range(len(match_counts) - 1, 0, -1):
        match_counts[page.nodes[idx].parent] += match_counts[idx]
    common_ancestors = [
        idx
        for idx, count in enumerate(match_counts)
        if count == match_counts[0] and page.nodes[idx].tag != TEXT_TAG
    ]
    article_idx = common_ancestors[-1]
    return [
        BOILERPLATE if not count else FRAME if idx < article_idx else CONTENT
        for idx, count in enumerate(match_counts)
    ]


def _iter_labelled_node_batches(
    batches: Iterator[pa.RecordBatch], max_nodes: int
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        page = parse(row["html"])
        if (n_nodes := len(page.nodes)) <= max_nodes:
            label_columns = (
                label_nodes(page, row["main_text"]),
                [row["draw"]] * n_nodes,
                np.arange(n_nodes),
            )
            yield from pa.table(
                [*_build_node_table([page]).columns, *label_columns],
                _LABELLED_NODE_SCHEMA,
            ).to_batches()


def _iter_page_batches(html_array: pa.Array) -> Iterator[list[Page]]:
    """Yield parsed pages in batches large enough to amortise the overhead of message passing."""
    pages, n_nodes = [], 0
    for html in html_array:
        pages.append(parse(html.as_buffer().to_pybytes().decode(errors="replace")))
        n_nodes += len(pages[-1].nodes)
        if n_nodes >= _NODES_PER_BATCH:
            yield pages
            pages, n_nodes = [], 0
    yield pages


def _build_node_table(pages: Sequence[Page]) -> pa.Table:
    parent_offsets = [
        idx - node.parent for page in pages for idx, node in enumerate(page.nodes)
    ]
    depths = [node.depth for page in pages for node in page.nodes]
    return pa.table(
        [
            parent_offsets,
            depths,
            [features for page in pages for features in extract_node_features(page)],
        ],
        _NODE_SCHEMA,
    )


def _build_forest(nodes: pa.Table, vocabulary: pa.Array) -> Forest:
    """Encode a node table as a forest. Out-of-vocabulary features map to `len(vocabulary)`, which has zero weight."""
    feature_ids = pc.index_in(
        pc.list_flatten(nodes["observations"]), vocabulary
    ).fill_null(len(vocabulary))
    node_indices = np.arange(len(nodes))
    counts = pc.list_value_length(nodes["observations"]).to_numpy()
    parents = node_indices - nodes["up"].to_numpy()
    return Forest(
        parents,
        nodes["depth"].to_numpy(),
        np.repeat(node_indices, counts),
        feature_ids.to_numpy().astype(np.intp),
    )
