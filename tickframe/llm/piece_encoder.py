"""Cache token ids so the tokenizers library encodes each distinct word once, not per occurrence."""

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tickframe.llm.arrays import (
    get_bytes_and_offsets,
    to_binary_array,
    lengths_to_offsets,
)

PIECE_CACHE_SIZE = 1_500_000

_BYTES_PER_PIECE = 40
_MAX_CHUNKS = 512
_PIECES_PER_CALL = 128
_BYTES_PER_LOOKUP = 1 << 15
# The last UTF-8 byte of every whitespace character.
_WHITESPACE_END_BYTES = bytes(
    [*range(0x09, 0x0E), 0x20, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
)


class PieceEncoder:
    """Encoder that matches the library's output without special tokens, then appends an end id.

    Texts are split only where a standard byte-level tokenizer is guaranteed to split them, and
    each piece's token ids are cached. Other tokenizer types receive the unsplit texts.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = (
            _build_safe_split_table(self._tokenizer)
            if _is_standard_byte_level(self._tokenizer)
            else None
        )
        self._token_bytes = _token_bytes(self._tokenizer)
        self._end_id = end_id
        self._memory = PieceCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if self._cuts is None:
            ids, offsets = self._call_library(texts)
        else:
            ids, offsets = self._encode_in_pieces(*get_bytes_and_offsets(texts))
        terminated_ids = np.insert(ids, offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(
            (offsets + np.arange(len(offsets))).astype(np.int32), terminated_ids
        )

    def _encode_in_pieces(self, data: np.ndarray, offsets: np.ndarray):
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data), _BYTES_PER_LOOKUP):
            block = data[start : start + _BYTES_PER_LOOKUP + 1].astype(np.uint16)
            is_boundary[start + 1 : start + len(block)] = self._cuts.take(
                block[:-1] << 8 | block[1:]
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        packed_ids, piece_offsets = get_bytes_and_offsets(self._ids_of(pieces))
        return (
            packed_ids.view(np.int32),
            piece_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _ids_of(self, pieces: pa.DictionaryArray) -> pa.Array:
        """Return the packed token ids of each piece, encoding each distinct cache miss once."""
        hit_indices, cached_ids = self._memory.recall(pieces.dictionary)
        slots = np.full(len(pieces.dictionary), -1, np.int32)
        slots[hit_indices] = np.arange(len(hit_indices))
        new_pieces = pieces.dictionary.filter(slots < 0)
        slots[slots < 0] = len(hit_indices) + np.arange(len(new_pieces))
        new_ids = self._packed_ids(new_pieces)
        self._memory.add(new_pieces, new_ids)
        return pa.concat_arrays([*cached_ids, new_ids]).take(slots[pieces.indices])

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces concatenated at safe boundaries, then split ids by token byte length."""
        data, offsets = get_bytes_and_offsets(pieces)
        is_batch_boundary = np.ones(len(offsets), bool)
        is_batch_boundary[1:-1] = ~self._cuts[
            data[offsets[1:-1] - 1], data[offsets[1:-1]]
        ]
        is_batch_boundary[::_PIECES_PER_CALL] = True
        ids, _ = self._call_library(
            to_binary_array(data, offsets[is_batch_boundary]).view(pa.string())
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids.view(np.uint8), 4 * token_offsets)

    def _call_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_offsets(
            list(map(len, id_lists))
        )


class PieceCache:
    """Bounded cache mapping pieces to their packed token ids.

    Entries stay in the chunks they were added in, so the cache grows without copying.
    """

    def __init__(self):
        self._pieces: list[pa.Array] = []
        self._ids: list[pa.Array] = []

    def recall(self, pieces: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
        """Return the indices of cache hits in the distinct ``pieces``, and their ids in chunks."""
        indices = pc.index_in(pa.chunked_array(self._pieces, pa.binary()), pieces)
        ids = pa.chunked_array(self._ids, pa.binary()).filter(indices.is_valid())
        return indices.drop_null().to_numpy(), ids.chunks

    def add(self, pieces: pa.Array, ids: pa.Array) -> None:
        """Cache new pieces. Evict the newest first, since the oldest include the frequent ones."""
        if len(pieces):
            self._pieces.append(pieces)
            self._ids.append(ids)
        while self._overflows():
            midpoint = len(self._pieces) // 2
            del self._pieces[midpoint:], self._ids[midpoint:]

    def _overflows(self) -> bool:
        total_bytes = sum(chunk.nbytes for chunk in chain(self._pieces, self._ids))
        return (
            sum(map(len, self._pieces)) > PIECE_CACHE_SIZE
            or total_bytes > _BYTES_PER_PIECE * PIECE_CACHE_SIZE
            or len(self._pieces) > _MAX_CHUNKS
        )


def _is_standard_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer uses the standard byte-level regex and covers every byte."""
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    pre_tokenizer_config = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
    expected_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        tokenizer.normalizer is None
        and expected_config.items() <= pre_tokenizer_config.items()
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of byte pairs that can be split without changing the token ids."""
    can_split = np.zeros((256, 256), bool)
    can_split[:, list(string.whitespace.encode())] = True
    can_split[list(_WHITESPACE_END_BYTES)] = False
    alphanumeric = (string.ascii_letters + string.digits).encode()
    can_split[np.ix_(list(alphanumeric), list(string.punctuation.encode()))] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        content_bytes = list(token.content.encode())
        can_split[content_bytes[:-1], content_bytes[1:]] = False
    return can_split


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token of a standard byte-level tokenizer, indexed by id."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths
