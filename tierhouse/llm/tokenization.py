"""Write a corpus as bit-packed token ids in document order, and read it back.

A dataset is a directory of shards (see `token_shards`) and a Parquet `manifest` that lists them. Each task attempt
uses unique file names, and Spark commits the manifest last, so a retried task leaves at worst an orphan file.
The directory must also be accessible to pyarrow: a mounted disk, HDFS, S3, GCS or ADLS.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierhouse.llm.corpus import iter_batch_ranges, text
from tierhouse.llm.encoding import Encoder
from tierhouse.llm.token_shards import ShardReader, ShardWriter, bit_width
from tierhouse.operators.ordered import OrderedGroups, sum_before
from tierhouse.session import shuffle_partitions
from tierhouse.storage import storage_of

_SHARD_INT_COLUMNS = (
    "partition",
    "sequence",
    "first_doc_id",
    "last_doc_id",
    "n_documents",
    "n_tokens",
)
_SHARD_SCHEMA = pa.schema(
    [("file", pa.string()), *((name, pa.int64()) for name in _SHARD_INT_COLUMNS)]
)

_BYTES_PER_BATCH = 4 << 20
_TOKENS_PER_BATCH = 1 << 20


def write_tokens(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_ids: int = 1 << 27,
    block_ids: int = 1 << 16,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the tokens to a new dataset in ascending `doc_id` order.

    Every row is a document: null or empty text yields only `end_id`, and duplicate rows are preserved. Null ids sort
    first, and ties are broken by text hash. Empty input produces an empty manifest. A task rolls over to a new shard
    once it has written `shard_ids` tokens, and each block holds at most `block_ids` tokens.
    """
    spark = docs.sparkSession
    storage = storage_of(docs.sparkSession)
    if storage.exists(f"{dataset_dir}/manifest"):
        raise FileExistsError(f"{dataset_dir} holds a token dataset already")
    tokenizer_config = Path(tokenizer_path).read_text("utf-8")
    # Each Python worker unpickles a broadcast once, so an encoder cached in it is reused across the worker's tasks.
    shared = spark.sparkContext.broadcast({"arguments": (tokenizer_config, end_id)})
    new_shard = partial(
        ShardWriter,
        bits=bit_width(Encoder(tokenizer_config, end_id).largest_id),
        block_ids=block_ids,
    )
    write_partition = partial(
        _write_shards,
        uri=storage.uri(dataset_dir),
        shared=shared,
        new_shard=new_shard,
        shard_ids=shard_ids,
    )

    # Salt with the input partition id to spread duplicates across ranges. Their relative order does not matter.
    tiebreakers = F.xxhash64(text()).alias("tie"), F.spark_partition_id().alias(
        "origin"
    )
    keyed_df = docs.select(F.col("doc_id").cast("long"), text(), *tiebreakers)
    sorted_df = keyed_df.repartitionByRange(
        "doc_id", "tie", "origin"
    ).sortWithinPartitions("doc_id", "tie")
    shards_df = sorted_df.select("doc_id", "text").mapInArrow(
        write_partition, from_arrow_schema(_SHARD_SCHEMA)
    )
    manifest = OrderedGroups.of(shards_df, [], ["partition", "sequence"]).scan(
        start=sum_before("n_tokens")
    )
    manifest.rows.drop("partition", "sequence").write.parquet(f"{dataset_dir}/manifest")
    shared.destroy()


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read one row per shard: its `file`, first and last document ids, counts, and global token offset `start`."""
    return spark.read.parquet(f"{dataset_dir}/manifest")


def read_tokens(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, global token offset `start`, `n_tokens` and `ids` (little-endian uint32)."""
    shards_df = (
        read_manifest(spark, dataset_dir)
        .select("file", "start")
        .repartition(shuffle_partitions(spark))
    )
    read_partition = partial(_read_shards, uri=storage_of(spark).uri(dataset_dir))
    return shards_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    shared: Broadcast,
    new_shard: partial[ShardWriter],
    shard_ids: int,
) -> Iterator[pa.RecordBatch]:
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(*shared.value["arguments"])
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    encoded_chunks = (
        (
            batch["doc_id"][start:stop],
            *shared.value["encoder"].encode(batch["text"][start:stop]),
        )
        for batch in batches
        for start, stop in iter_batch_ranges(
            pc.binary_length(batch["text"]).to_numpy(), _BYTES_PER_BATCH
        )
    )
    for shard_idx, chunk in enumerate(encoded_chunks):
        shard_path = f"shards/{partition_id:06d}-{shard_idx:04d}-{attempt_id}.tokens"
        writer = new_shard(f"{uri}/{shard_path}")
        writer.append(*chunk)
        while writer.n_tokens < shard_ids and (chunk := next(encoded_chunks, None)):
            writer.append(*chunk)
        manifest_entry = {
            "file": shard_path,
            "partition": partition_id,
            "sequence": shard_idx,
            **writer.close(),
        }
        yield pa.RecordBatch.from_pylist([manifest_entry], _SHARD_SCHEMA)


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        with ShardReader(f"{uri}/{manifest_entry['file']}") as reader:
            doc_ids, token_counts = reader.doc_ids, np.diff(reader.starts)
            for start, stop in iter_batch_ranges(token_counts, _TOKENS_PER_BATCH):
                offsets = reader.starts[start : stop + 1]
                buffers = (4 * (offsets - offsets[0])).astype(np.int32), reader.ids(
                    offsets[0], offsets[-1]
                )
                token_ids = pa.Array.from_buffers(
                    pa.binary(), stop - start, [None, *map(pa.py_buffer, buffers)]
                )
                columns = (
                    doc_ids[start:stop],
                    manifest_entry["start"] + offsets[:-1],
                    token_counts[start:stop],
                    token_ids,
                )
                yield pa.record_batch(
                    list(columns), ["doc_id", "start", "n_tokens", "ids"]
                )
