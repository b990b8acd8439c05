"""Shard format for token ids, bit-packed at the vocabulary's minimum width. Reading needs only numpy and pyarrow.

Shard layout (all numbers are little-endian):

    blocks      token ids of `bits` bits each, LSB first; each block is byte-aligned and padded to a multiple of 8 ids
    block table int64 pairs, one per block plus an end sentinel: the block's token offset and byte offset
    doc ids     int64, ascending; documents with a null id come first, and their entries are placeholders
    doc starts  int64, one per document plus an end sentinel: the document's token offset
    footer      int64 each: bit width, block count, document count, null id count; then the magic bytes "TOKENS01"

Reading any token range takes one search of the block table and fetches only the bytes that contain it.
"""

from __future__ import annotations

import re
import struct

import numpy as np
import pyarrow as pa
from pyarrow import fs

_MAGIC = b"TOKENS01"
_FOOTER_FORMAT = "<4q8s"
_PACK_GROUP_SIZE = 8  # A group of this many ids is byte-aligned at any bit width.


def bit_width(max_id: int) -> int:
    return max(max_id.bit_length(), 1)


def pack(token_ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids, each of which must be less than 2^bits."""
    groups = np.pad(token_ids, (0, -len(token_ids) % _PACK_GROUP_SIZE)).reshape(
        -1, _PACK_GROUP_SIZE
    )
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(_PACK_GROUP_SIZE):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = (groups[:, lane].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        for byte in range((shift + bits + 7) // 8):
            packed[:, byte_offset + byte] |= shifted[:, byte]
    return packed.tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Decode the token ids written by `pack`, including the zero padding in the last group."""
    n_groups = len(data) // bits
    padded = data + bytes(bits + 8)
    token_ids = np.empty((n_groups, _PACK_GROUP_SIZE), "<u4")
    for lane in range(_PACK_GROUP_SIZE):
        byte_offset, shift = divmod(lane * bits, 8)
        token_ids[:, lane] = (
            np.ndarray(n_groups, "<u8", padded, byte_offset, (bits,)) >> shift
            & (1 << bits) - 1
        )
    return token_ids.ravel()


class ShardWriter:
    """Writes a new shard from documents sorted by ascending id, nulls first. Only the index is kept in memory."""

    def __init__(self, uri: str, bits: int, block_ids: int):
        filesystem, path = _locate(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        self._file = filesystem.open_output_stream(path, compression=None)
        self._bits, self._block_ids = bits, block_ids
        self._blocks: list[tuple[int, int]] = []
        self._doc_ids: list[pa.Array] = []
        self._ends = [np.zeros(1, np.int64)]
        self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, end_offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated `token_ids` and the end offset of each."""
        for start in range(0, len(token_ids), self._block_ids):
            self._blocks.append((self.n_tokens + start, self._file.tell()))
            self._file.write(
                pack(token_ids[start : start + self._block_ids], self._bits)
            )
        self._doc_ids.append(
            pa.concat_arrays([doc_ids])
        )  # Copy so the batch holding the texts can be freed.
        self._ends.append(end_offsets + self.n_tokens)
        self.n_tokens += len(token_ids)

    def close(self) -> dict:
        """Write the index and footer, close the file and return the shard's metadata."""
        doc_ids = pa.concat_arrays(self._doc_ids)
        blocks = [*self._blocks, (self.n_tokens, self._file.tell())]
        with self._file as file:
            for table in (blocks, doc_ids.fill_null(0), np.concatenate(self._ends)):
                file.write(np.asarray(table, "<i8").tobytes())
            file.write(
                struct.pack(
                    _FOOTER_FORMAT,
                    self._bits,
                    len(self._blocks),
                    len(doc_ids),
                    doc_ids.null_count,
                    _MAGIC,
                )
            )
        first_id = doc_ids[0].as_py()
        last_id = doc_ids[-1].as_py()
        return {
            "first_doc_id": first_id,
            "last_doc_id": last_id,
            "n_documents": len(doc_ids),
            "n_tokens": self.n_tokens,
        }


class ShardReader:
    """Random-access reader for a shard at an absolute path or URI. Use it as a context manager."""

    def __init__(self, uri: str):
        filesystem, path = _locate(uri)
        self._file = filesystem.open_input_file(path)
        footer_offset = self._file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = (
            self._file.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
            if footer_offset >= 0
            else b""
        )
        if not footer.endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a finished token shard")
        self.bits, n_blocks, n_documents, self._unnamed, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        lengths = [2 * (n_blocks + 1), n_documents, n_documents + 1]
        index = np.frombuffer(
            self._file.read_at(8 * sum(lengths), footer_offset - 8 * sum(lengths)),
            "<i8",
        )
        block_table, self._doc_ids, self.starts = np.split(
            index, np.cumsum(lengths[:2])
        )
        self._block_starts = block_table[0::2]
        self._block_offsets = block_table[1::2]

    def __enter__(self) -> ShardReader:
        return self

    def __exit__(self, *error) -> None:
        self._file.close()

    @property
    def doc_ids(self) -> pa.Array:
        return pa.array(
            self._doc_ids, mask=np.arange(len(self._doc_ids)) < self._unnamed
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at shard offsets [start, stop). The range may span documents and blocks."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(
                f"Positions {start} to {stop} are not among the shard's {self.starts[-1]}"
            )
        chunks = [np.empty(0, "<u4")]
        block_idx = np.searchsorted(self._block_starts, start, "right") - 1
        while start < stop:
            count = min(stop, self._block_starts[block_idx + 1]) - start
            group_idx, n_skipped = divmod(
                start - self._block_starts[block_idx], _PACK_GROUP_SIZE
            )
            n_bytes = -(-(n_skipped + count) // _PACK_GROUP_SIZE) * self.bits
            data = self._file.read_at(
                n_bytes, self._block_offsets[block_idx] + group_idx * self.bits
            )
            chunks.append(unpack(data, self.bits)[n_skipped : n_skipped + count])
            start, block_idx = start + count, block_idx + 1
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with `doc_id`, including its end-of-document token."""
        doc_idx = self._unnamed + np.searchsorted(
            self._doc_ids[self._unnamed :], doc_id
        )
        if doc_idx == len(self._doc_ids) or self._doc_ids[doc_idx] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self.starts[doc_idx], self.starts[doc_idx + 1])


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
