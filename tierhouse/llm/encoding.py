"""Encode batches of texts as token ids with the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_MAX_CACHE_ENTRIES = 800_000
_MAX_CACHED_PIECE_BYTES = 32

# Non-ASCII Unicode whitespace code points.
_UNICODE_WHITESPACE = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# Pieces that a byte-level pre-tokenizer would not split, and the code points it maps unprintable bytes to.
_LATIN_WORD_PATTERN = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_BYTE_TO_CODE_POINT = {
    byte: 256 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


class Encoder:
    """Batch encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)` and appends `end_id`.

    Byte-level BPE never merges a word with the following space, comma or full stop, so texts are split at those
    boundaries and each distinct piece is encoded once and stored in a bounded cache. This is several times faster,
    since most words repeat. Other tokenizers encode whole texts. Truncation and padding are always disabled.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark allocates one core per task.
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = _splits_after_words(json.loads(tokenizer_json))
        self._end_id = end_id
        self._memo: dict[bytes, bytes] = {}

    @property
    def largest_id(self) -> int:
        return max(self._end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and the end offset of each text."""
        _, offsets, data = pa.concat_arrays([texts]).cast(pa.large_binary()).buffers()
        piece_offsets = text_offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        if self._by_word:
            is_boundary = _find_word_boundaries(
                np.frombuffer(data, np.uint8, text_offsets[-1])
            )
            is_boundary[text_offsets] = True
            piece_offsets = np.flatnonzero(is_boundary)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(piece_offsets) - 1,
            [None, pa.py_buffer(piece_offsets), data],
        )
        dict_encoded = pieces.dictionary_encode()
        _, offsets, data = (
            self._encoded(dict_encoded.dictionary).take(dict_encoded.indices).buffers()
        )

        next_piece_indices = (
            np.searchsorted(piece_offsets, text_offsets[1:], "right") - 1
        )
        end_offsets = (
            np.frombuffer(offsets, np.int64, len(piece_offsets))[next_piece_indices]
            // 4
        )
        token_ids = np.insert(
            np.frombuffer(data, np.uint32, end_offsets[-1]), end_offsets, self._end_id
        )
        return token_ids, end_offsets + np.arange(1, len(texts) + 1)

    def _encoded(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece as packed 32-bit integers."""
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        encodings = list(map(self._memo.get, pieces))
        for index in [index for index, ids in enumerate(encodings) if ids is None]:
            piece = pieces[index]
            encodings[index] = array("I", self._ids_of(piece)).tobytes()
            if (
                len(self._memo) < _MAX_CACHE_ENTRIES
                and len(piece) <= _MAX_CACHED_PIECE_BYTES
            ):
                self._memo[piece] = encodings[index]
        return pa.array(encodings, pa.large_binary())

    def _ids_of(self, piece: bytes) -> list[int]:
        """Encode one piece. Plain words skip preprocessing, which costs twice as much as the tokenizer model itself."""
        text = piece.decode(errors="replace")
        if self._by_word and _LATIN_WORD_PATTERN.fullmatch(text):
            return [
                token.id
                for token in self._model.tokenize(
                    piece.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _splits_after_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", ())
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or config["model"].get("dropout")
        )
        and not any(
            re.search(r"[\s,.]", token["content"]) or token["content"].isalpha()
            for token in added_tokens
        )
        and not any(token["rstrip"] for token in added_tokens)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of safe split points over the UTF-8 byte offsets, including the end offset.

    An offset is marked if a whitespace run definitely starts there, or if it is a comma or full stop after a word.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    byte = data[2:]
    prev_byte = data[1:-1]
    is_boundary[2:-1] = (
        ((byte == ord(",")) | (byte == ord(".")))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    space_offsets = (
        np.flatnonzero(
            ((byte == ord(" ")) | (byte == ord("\n"))) & (prev_byte > ord(" "))
        )
        + 2
    )
    prev_pairs = (
        data[space_offsets - 2].astype(np.uint16) << 8 | data[space_offsets - 1]
    )
    is_boundary[space_offsets] = ~np.isin(
        prev_pairs,
        [int.from_bytes(chr(space).encode()[-2:]) for space in _UNICODE_WHITESPACE],
    )
    return is_boundary
