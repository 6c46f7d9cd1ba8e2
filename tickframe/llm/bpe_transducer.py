"""Incremental BPE encoder and decoder (transducers) that accept input chunks of any size."""

import codecs
import re
import unicodedata
from array import array
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

from tickframe.llm.arrays import get_bytes_and_offsets
from tickframe.llm.bpe_vocabulary import BpeVocabulary, bytes_to_unicode

WORD_CACHE_SIZE = 400_000

_MAX_CACHED_WORD_LENGTH = 32
# A pre-tokenizer match is final once this many characters follow it.
_PATTERN_LOOKAHEAD = 4


class Encoder:
    """Incrementally encode text as packed 32-bit token ids, emitting each id once it is stable.

    Three short suffixes are buffered: characters that may still form a special token or combine
    with an accent, characters whose word boundary is not yet known, and the last ``lookahead`` bytes
    of an incomplete word. Memory usage is therefore independent of text and word length. Only a
    contiguous run of combining marks is buffered in full, because normalization may reorder it.
    """

    def __init__(self, vocabulary: BpeVocabulary):
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._longest_special = max(map(len, special_tokens), default=1)
        self._whole_words = _WordIdCache(vocabulary)
        self._raw = ""
        self._undecided = ""
        self._unfinished = b""

    @property
    def held_back(self) -> int:
        """The number of buffered characters and bytes awaiting more input."""
        return len(self._raw) + len(self._undecided) + len(self._unfinished)

    def feed(self, text: str, last: bool = False) -> bytes:
        """Encode a chunk and return the newly stable ids. ``last`` flushes and resets the state."""
        *segments, remainder = self._special.split(self._raw + text)
        ids = []
        for plain_text, special_token in batched(segments, 2):
            ids += self._scan(plain_text, True), _pack_ids(
                [self._vocabulary.special[special_token]]
            )
        boundary = (
            len(remainder)
            if last
            else _find_composition_boundary(
                remainder, len(remainder) - self._longest_special
            )
        )
        self._raw = remainder[boundary:]
        return b"".join([*ids, self._scan(remainder[:boundary], last)])

    def _scan(self, raw_text: str, last: bool) -> bytes:
        text = self._undecided + self._vocabulary.normalize(raw_text)
        words = self._vocabulary.words(text)
        word_prefix = ""
        boundary = len(text)
        while words and not last:
            start = text.rindex(words[-1], 0, boundary)
            if start + len(words[-1]) + _PATTERN_LOOKAHEAD <= len(text):
                break
            # A long word is a run of one character class, so matching can resume from its suffix.
            word_prefix = words.pop()[:-_PATTERN_LOOKAHEAD]
            boundary = start + len(word_prefix)
            if word_prefix:
                break
        self._undecided = text[boundary:]
        ids = [self._extend(words.pop(0), True)] if words and self._unfinished else []
        ids += map(self._whole_words.__getitem__, words)
        return b"".join(ids) + (
            self._extend(word_prefix, False) if word_prefix else b""
        )

    def _extend(self, text: str, is_word_end: bool) -> bytes:
        data = self._unfinished + text.encode()
        ids, self._unfinished = _encode_stable_prefix(
            self._vocabulary, data, is_word_end
        )
        return _pack_ids(ids)


class Decoder:
    """Incrementally decode token ids to text, buffering incomplete UTF-8 sequences.

    By default, decoding follows the tokenizer file; if it defines no decoder, the raw tokens are
    joined with spaces. With ``readable``, tokens are always decoded to bytes and end-of-word
    suffixes become spaces. Unknown ids are skipped and malformed bytes become U+FFFD.
    """

    def __init__(self, vocabulary: BpeVocabulary, readable: bool = False):
        self._spelled = not (readable or vocabulary.decodes_bytes)
        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
        # Reserve an extra empty entry at the end for unknown ids.
        token_bytes = [b""] * (max(vocabulary.tokens) + 2)
        for token_id, token in vocabulary.tokens.items():
            if self._spelled:
                token_bytes[token_id] = b" " + token.encode()
            elif set(token) <= char_to_byte.keys():
                stem = token.removesuffix(vocabulary.word_end) if readable else token
                token_bytes[token_id] = bytes(map(char_to_byte.get, stem)) + b" " * (
                    stem != token
                )
            else:
                token_bytes[token_id] = token.encode()
        self._bytes = pa.array(token_bytes, pa.large_binary())
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = False

    def feed(self, ids: Sequence[int] | np.ndarray, last: bool = False) -> str:
        """Decode a chunk and return the complete characters. ``last`` flushes and resets the state."""
        indices = np.minimum(
            np.asarray(ids, np.int64).view(np.uint64), len(self._bytes) - 1
        )
        data = get_bytes_and_offsets(self._bytes.take(indices))[0].tobytes()
        skip_leading_space = self._spelled and not self._begun
        self._begun = not last and (self._begun or bool(data))
        return self._characters.decode(data[skip_leading_space:], last)


class _WordIdCache(dict):
    """Bounded cache of packed token ids by word. Long words are encoded without being cached."""

    def __init__(self, vocabulary: BpeVocabulary):
        self._vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            return _pack_ids(
                _encode_stable_prefix(self._vocabulary, word.encode(), True)[0]
            )
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        self[word] = ids = _pack_ids(self._vocabulary.merge(word.encode(), True))
        return ids


def _encode_stable_prefix(
    vocabulary: BpeVocabulary, data: bytes, is_word_end: bool
) -> tuple[list[int], bytes]:
    """Encode a word's bytes with a sliding window, returning the stable ids and remaining bytes.

    A token is stable once ``lookahead`` bytes follow it. Merging can restart after it,
    because no merge crosses the boundary between two final tokens.
    """
    ids = []
    start = 0
    window_size = 2 * vocabulary.lookahead
    while len(data) - start > window_size:
        window_start = start
        stable_limit = start + window_size - vocabulary.lookahead
        for token_id in vocabulary.merge(data[start : start + window_size], False):
            if (end := start + len(vocabulary.tokens[token_id])) > stable_limit:
                break
            ids.append(token_id)
            start = end
        if start == window_start:
            window_size += vocabulary.lookahead
    if is_word_end:
        return ids + vocabulary.merge(data[start:], True), b""
    return ids, data[start:]


def _find_composition_boundary(text: str, limit: int) -> int:
    """Return the last index up to ``limit`` whose character cannot combine with preceding ones."""
    for i in range(limit, 0, -1):
        is_vowel_or_final_jamo = "\u1160" <= text[i] <= "\u11ff"
        if not is_vowel_or_final_jamo and not unicodedata.category(text[i]).startswith(
            "M"
        ):
            return i
    return 0


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
