import hashlib
import json
import random
from itertools import batched
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import to_multiset, generate_text
from tests.llm.tricky_text import TEXTS
from tests.support import create_df, get_physical_plan
from tickframe.llm.bpe import decode_documents, encode_and_decode, encode_documents
from tickframe.llm.bpe_transducer import Decoder, Encoder
from tickframe.llm.bpe_vocabulary import BpeVocabulary, compute_required_lookahead
from tickframe.llm.settings import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def both(request):
    path = get_tokenizer_path(request.param)
    return BpeVocabulary(path), Tokenizer.from_file(path)


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_size: int
) -> tuple[list[int], int]:
    """Encode ``chunk_size`` characters at a time; return the token ids and peak buffer size."""
    id_bytes, max_buffered = b"", 0
    for chunk in batched(text, chunk_size):
        id_bytes += encoder.feed("".join(chunk))
        max_buffered = max(max_buffered, encoder.held_back)
    return (
        np.frombuffer(id_bytes + encoder.feed("", last=True), np.int32).tolist(),
        max_buffered,
    )


def test_chunked_encoding_and_decoding_match_reference_tokenizer(both):
    vocabulary, tokenizer = both
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    @settings(deadline=None, max_examples=500)
    @given(TEXTS, st.sampled_from([1, 2, 3, 7, 1_000]))
    def check_round_trip(text, chunk_size):
        ids, _ = encode_in_chunks(encoder, text, chunk_size)
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        decoded = "".join(map(decoder.feed, batched(ids, chunk_size))) + decoder.feed(
            [], last=True
        )
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)

    check_round_trip()


@pytest.mark.parametrize(
    "text",
    [
        "a" * 9001,
        "!?" * 4000,
        " " * 8000 + "x",
        "世界" * 2000,
        "".join(generate_text(2000, 0).split()),
    ],
    ids=["letter", "marks", "blanks", "ideographs", "syllables"],
)
def test_buffer_is_bounded_by_lookahead_for_very_long_words(both, text):
    vocabulary, tokenizer = both
    ids, max_buffered = encode_in_chunks(Encoder(vocabulary), text, 37)
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    assert max_buffered < 2 * vocabulary.lookahead + 40


def test_lookahead_is_longest_chain_of_dependent_merges():
    assert compute_required_lookahead([["a", "b"], ["c", "d"]]) == 2
    assert compute_required_lookahead([["a", "b"], ["b", "c"], ["c", "d"]]) == 2
    assert compute_required_lookahead([["c", "d"], ["b", "c"], ["a", "b"]]) == 4
    with pytest.raises(ValueError, match="out of order"):
        compute_required_lookahead([["ab", "c"], ["a", "b"]])


def test_decoding_random_ids_matches_reference_tokenizer(both):
    vocabulary, tokenizer = both
    rng = random.Random(0)
    decoder = Decoder(vocabulary)
    ids = [rng.randrange(rng.choice([256, 60_000])) for _ in range(3_000)]
    decoded = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.feed(
        [], last=True
    )
    assert decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_normalizer(tmp_path):
    config = json.loads(Path(get_tokenizer_path(WORD_TOKENIZER)).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        BpeVocabulary(str(tmp_path / "other.json"))


def test_single_pass_and_two_pass_round_trips_match_reference_tokenizer(docs, rows):
    path = get_tokenizer_path(WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for row in rows:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        digest = hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        expected.append(
            (row["doc_id"], tuple(ids), digest, tokenizer.decode(ids, False))
        )
    actual_df = encode_and_decode(docs, path)
    assert get_physical_plan(actual_df).count("ArrowEvalPython") <= 1
    assert to_multiset(
        (row[0], tuple(row[1]), *row[2:]) for row in actual_df.collect()
    ) == to_multiset(expected)
    decoded_df = decode_documents(encode_documents(docs, path), path)
    assert to_multiset(decoded_df) == to_multiset((row[0], row[3]) for row in expected)


def test_readable_decoding_skips_null_and_unknown_ids(spark):
    path = get_tokenizer_path(WORD_TOKENIZER)
    ids = Tokenizer.from_file(path).encode("Grüße  世界").ids
    rows = [{"doc_id": 1, "token_ids": [None, -1, *ids, 10**6]}, {"doc_id": 2}]
    tokens_df = create_df(spark, rows, "doc_id long, token_ids array<int>")
    decoded_df = decode_documents(tokens_df, path, readable=True)
    assert to_multiset(decoded_df) == to_multiset([(1, "grüße 世界 "), (2, "")])
