"""Test lossless round trips of bit packing, shard files and a full corpus, using the tokenizer as the reference."""

from __future__ import annotations

import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests import support
from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text
from tierhouse.llm.encoding import Encoder
from tierhouse.llm.jobs import round_trip_token_shards
from tierhouse.llm.token_shards import ShardReader, ShardWriter, bit_width, pack, unpack
from tierhouse.llm.tokenization import read_manifest, read_tokens, write_tokens

FRAGMENTS = ["Word", "'s", "<|endoftext|>", *"a',.7éàí×😀   \n\t\xa0\x85\u2003\u3000"]


def get_tokenizer_path(name: str = "byte_bpe_50k") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@cache
def both_encoders(name: str = "byte_bpe_50k") -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_file(get_tokenizer_path(name)), Encoder(
        Path(get_tokenizer_path(name)).read_text("utf-8"), 0
    )


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k") -> list[int]:
    return [*both_encoders(name)[0].encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous_and_round_trips(bits):
    ids = [
        2**bits - 1,
        *np.random.default_rng(bits).integers(2**bits, size=20).tolist(),
    ]
    packed = pack(np.array(ids, np.uint32), bits)
    assert packed == sum(
        value << index * bits for index, value in enumerate(ids)
    ).to_bytes(3 * bits, "little")
    assert (
        unpack(packed, bits).tolist() == [*ids, 0, 0, 0]
        and bit_width(2**bits - 1) == bits
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    ids, end_offsets = both_encoders(name)[1].encode(pa.array(["skipped", *texts])[1:])
    assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_shard_supports_random_access_by_range_and_doc_id(tmp_path):
    writer = ShardWriter(f"{tmp_path}/one", bits=5, block_ids=11)
    ids = np.arange(30, dtype=np.uint32)
    writer.append(pa.array([None, -4]), ids[:13], np.array([1, 13]))
    writer.append(pa.array([9]), ids[13:], np.array([17]))
    assert writer.close() == {
        "first_doc_id": None,
        "last_doc_id": 9,
        "n_documents": 3,
        "n_tokens": 30,
    }
    with ShardReader(f"{tmp_path}/one") as shard:
        assert all(
            shard.ids(start, end).tolist() == list(range(start, end))
            for end in range(31)
            for start in range(end + 1)
        )
        assert shard.doc_ids.to_pylist() == [None, -4, 9] and shard.document(
            -4
        ).tolist() == list(range(1, 13))
        with pytest.raises(KeyError):
            shard.document(0)
        with pytest.raises(IndexError):
            shard.ids(0, 31)
    (tmp_path / "cut").write_bytes((tmp_path / "one").read_bytes()[:-1])
    with pytest.raises(ValueError, match="not a finished"):
        ShardReader(f"{tmp_path}/cut")


def test_corpus_round_trips_across_shards_in_doc_id_order(spark, tmp_path):
    rows = [*((n * 37 % 101, generate_text(n, n)) for n in range(60)), *EDGE_CASE_ROWS]
    output_dir = str(tmp_path / "a dataset é")
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 4,
    }
    with support.settings(spark, {**spark_conf, "spark.sql.shuffle.partitions": 3}):
        write_tokens(
            corpus(spark, rows),
            output_dir,
            get_tokenizer_path(),
            end_id=0,
            shard_ids=500,
            block_ids=100,
        )
        result_rows = read_tokens(spark, output_dir).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in result_rows
    ]
    support.assert_rows_equal(
        actual, [(doc_id, reference_token_ids(text)) for doc_id, text in rows]
    )
    assert [row.doc_id for row in result_rows] == sorted(
        (n for n, _ in rows), key=lambda n: (n is not None, n)
    )
    assert [row.start + row.n_tokens for row in result_rows] == list(
        accumulate(len(ids) for _, ids in actual)
    )
    shards = read_manifest(spark, output_dir).collect()
    with ShardReader(f"{output_dir}/{shards[0].file}") as shard:
        assert len(shards) > 3 and shard.bits == 16
    with pytest.raises(FileExistsError):
        write_tokens(corpus(spark), output_dir, get_tokenizer_path(), end_id=0)


def test_checksums_are_computed_over_uint32_token_ids(spark):
    text_ids, null_text_ids = (
        np.array(reference_token_ids(text), "<u4") for text in ("Hello, world", None)
    )
    expected = [(1, 0, 4, zlib.crc32(text_ids)), (2, 4, 1, zlib.crc32(null_text_ids))]
    support.assert_rows_equal(
        round_trip_token_shards(corpus(spark, [(2, None), (1, "Hello, world")])),
        expected,
    )
