"""BPE encoding and decoding of a corpus, each in a single pass without a shuffle.

The vocabulary is loaded once on the driver and serialized in the UDF closure. Texts and token id
lists of any length are streamed through the transducers in fixed-size chunks.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tickframe.llm.arrays import (
    SLICE_BYTES,
    split_ranges_by_size,
    get_list_offsets,
    lengths_to_offsets,
    iter_text_slices,
)
from tickframe.llm.bpe_transducer import Decoder, Encoder
from tickframe.llm.bpe_vocabulary import BpeVocabulary
from tickframe.llm.columns import sanitize_text

CHUNK_LENGTH = 1 << 14


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, matching the tokenizers library.

    No special tokens are added and nothing is truncated or padded; a special token that appears in
    the text is encoded as its id. Null text yields an empty list. Null and duplicate ``doc_id``
    values are preserved, other columns are ignored, and empty input returns no rows.
    """
    vocabulary = BpeVocabulary(tokenizer_path)

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in iter_text_slices(batches):
            yield _to_list_array([_encode(encoder, text) for text in texts.to_pylist()])

    return docs.select("doc_id", bpe_encode(sanitize_text()).alias("token_ids"))


def decode_documents(
    encoded_docs: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, returning ``doc_id`` and ``text``.

    See ``Decoder`` for ``readable``. Null lists are treated as empty; null and unknown token ids
    are skipped.
    """
    vocabulary = BpeVocabulary(tokenizer_path)

    @arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary, readable)
        for id_lists in batches:
            ids, offsets = id_lists.flatten().fill_null(
                -1
            ).to_numpy(), get_list_offsets(id_lists)
            for start, stop in split_ranges_by_size(offsets, SLICE_BYTES // 4):
                rows = (ids[offsets[i] : offsets[i + 1]] for i in range(start, stop))
                yield pa.array([_decode(decoder, row) for row in rows], pa.string())

    return encoded_docs.select("doc_id", bpe_decode("token_ids").alias("text"))


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Round-trip documents through the tokenizer in a single pass to audit model input.

    Each output row has ``doc_id``, ``token_ids``, ``ids_sha256`` (of the ids as little-endian 32-bit
    integers) and the ``decoded`` text. Edge cases are handled as in ``encode_documents``.
    """
    vocabulary = BpeVocabulary(tokenizer_path)

    @arrow_udf("token_ids array<int>, ids_sha256 string, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary, readable)
        for texts in iter_text_slices(batches):
            encoded = [_encode(encoder, text) for text in texts.to_pylist()]
            digests = [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in encoded]
            decoded = [_decode(decoder, ids) for ids in encoded]
            yield pa.StructArray.from_arrays(
                [_to_list_array(encoded), digests, decoded],
                ["token_ids", "ids_sha256", "decoded"],
            )

    round_trip_df = docs.select("doc_id", bpe_round_trip(sanitize_text()).alias("both"))
    return round_trip_df.select("doc_id", "both.*")


def _encode(encoder: Encoder, text: str) -> np.ndarray:
    return np.frombuffer(
        b"".join(encoder.feed(*chunk) for chunk in _pieces(text)), np.int32
    )


def _decode(decoder: Decoder, ids: np.ndarray) -> str:
    return "".join(decoder.feed(*chunk) for chunk in _pieces(ids))


def _pieces[T: (str, np.ndarray)](sequence: T) -> Iterator[tuple[T, bool]]:
    for start in range(0, len(sequence), CHUNK_LENGTH):
        yield sequence[start : start + CHUNK_LENGTH], start + CHUNK_LENGTH >= len(
            sequence
        )


def _to_list_array(id_arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets(list(map(len, id_arrays))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(id_arrays))
