"""Load a byte-level BPE tokenizer into lookup tables and compute the lookahead its merges need."""

import json
import re
from array import array
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, pre_tokenizers

# The built-in regex of the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The pre-tokenizer regex for vocabularies that drop whitespace and use an end-of-word suffix.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Equivalent patterns for Python's re module, which needs explicit character classes.
_PATTERN_TEMPLATES = {
    BYTE_LEVEL_PATTERN: "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{s}{L}{N}]+"
    "|[{s}]+(?![^{s}])|[{s}]+",
    WORD_END_PATTERN: "[{L}]+|'s|'t|'re|'ve|'m|'ll|'d|[{N}]|[^{s}{L}{N}]+",
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Below the combining marks (U+0300), all Unicode versions agree on classes, case and composition.
_LATIN_CHARS = "".join(map(chr, range(0x300)))
_NON_LATIN_PATTERN = re.compile("[^\x00-\u02ff]")
_NO_MERGE = 1 << 29
# Above this many pairs, NumPy finds the lowest rank faster than a list scan.
_MAX_LINEAR_SEARCH_LENGTH = 64


class BpeVocabulary:
    """Token ids, merges and pre-tokenization rules loaded from a tokenizers library JSON file.

    Supports byte-level vocabularies with or without an end-of-word suffix. Any other
    configuration raises ``ValueError`` to avoid producing a different encoding.
    """

    def __init__(self, tokenizer_path: str):
        config_json = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        model = config["model"]
        pattern = _get_word_pattern(config)
        _validate_tokenizer(config, pattern)
        token_to_id = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.tokens = {
            token_id: token for token, token_id in (token_to_id | self.special).items()
        }
        self.decodes_bytes = config["decoder"] is not None

        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.lookahead = compute_required_lookahead(merges)
        self._inner = [token_to_id[char] for char in bytes_to_unicode()]
        self._final = [token_to_id[char + self.word_end] for char in bytes_to_unicode()]
        self._merged = [token_to_id[left + right] for left, right in merges]
        self._ranks = [{} for _ in range(max(self.tokens) + 1)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[token_to_id[left]][token_to_id[right]] = rank

        self._normalizer = Tokenizer.from_str(config_json).normalizer
        self._lowers = {"type": "Lowercase"} in _get_component_steps(
            config["normalizer"], "normalizers"
        )
        self._splitter = _build_matcher(pattern)
        char_classes = {
            "L": _expand_latin_class(r"\p{L}"),
            "N": _expand_latin_class(r"\p{N}"),
            "s": _expand_latin_class(r"\s"),
        }
        self._latin_words = re.compile(
            _PATTERN_TEMPLATES[pattern].format(**char_classes)
        )

    def normalize(self, text: str) -> str:
        """Apply the tokenizer's Unicode normalization and lowercasing, if configured."""
        if self._normalizer and _NON_LATIN_PATTERN.search(text):
            return self._normalizer.normalize_str(text)
        return text.lower() if self._lowers else text

    def words(self, text: str) -> list[str]:
        """Pre-tokenize normalized ``text`` into words. Merges never cross word boundaries."""
        if _NON_LATIN_PATTERN.search(text):
            return [word for word, _ in self._splitter.pre_tokenize_str(text)]
        return self._latin_words.findall(text)

    def merge(self, data: bytes, is_word_end: bool) -> list[int]:
        """Encode bytes from one word as token ids, merging the lowest-rank, leftmost pair first."""
        ranks, merged_ids = self._ranks, self._merged
        ids = list(map(self._inner.__getitem__, data))
        if is_word_end:
            ids[-1] = self._final[data[-1]]
        pair_ranks = [
            ranks[left].get(right, _NO_MERGE) for left, right in zip(ids, ids[1:])
        ]
        if use_numpy := len(pair_ranks) > _MAX_LINEAR_SEARCH_LENGTH:
            pair_ranks = array("i", pair_ranks)
        while pair_ranks:
            i = (
                int(np.frombuffer(pair_ranks, np.int32).argmin())
                if use_numpy
                else pair_ranks.index(min(pair_ranks))
            )
            if pair_ranks[i] == _NO_MERGE:
                break
            ids[i] = token_id = merged_ids[pair_ranks[i]]
            del ids[i + 1], pair_ranks[i]
            if i:
                pair_ranks[i - 1] = ranks[ids[i - 1]].get(token_id, _NO_MERGE)
            if i < len(pair_ranks):
                pair_ranks[i] = ranks[token_id].get(ids[i + 1], _NO_MERGE)
        return ids


def compute_required_lookahead(merges: list[list[str]]) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    New input can determine whether a merge rule consumes the preceding token. That in turn can
    determine whether a later rule consumes the token before it, if that rule's right operand is
    built from the first rule's left operand, and so on. The longest such dependency chain bounds
    how far back a change can propagate (Berglund and van der Merwe, 2023). Each rule must come
    after the rules that produce its operands.
    """
    merge_by_token = {
        left + right: (rank, left) for rank, (left, right) in enumerate(merges)
    }
    lookback_by_token: dict[str, int] = {}
    for rank, (left, right) in reversed(list(enumerate(merges))):
        is_out_of_order = any(
            part in merge_by_token and merge_by_token[part][0] > rank
            for part in (left, right)
        )
        if is_out_of_order or merge_by_token[left + right][0] != rank:
            raise ValueError(
                f"The merge of {left!r} and {right!r} is out of order or repeated"
            )
        lookback = len(left) + lookback_by_token.get(left, 0)
        prefix = right
        while prefix is not None:
            lookback_by_token[prefix] = max(lookback_by_token.get(prefix, 0), lookback)
            prefix = merge_by_token[prefix][1] if prefix in merge_by_token else None
    # The last byte read is also unstable, since it may turn out to end the word.
    return max(lookback_by_token.values(), default=0) + 1


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise one from U+0100 onwards."""
    printable_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable_bytes else next(fallback_code_points))
        for byte in range(256)
    ]


def _get_word_pattern(config: dict) -> str | None:
    match _get_component_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    return None


def _validate_tokenizer(config: dict, pattern: str | None) -> None:
    model = config["model"]
    decoder = config["decoder"]
    supported_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    supported_normalizers += [_COLLAPSE_WHITESPACE] * (pattern == WORD_END_PATTERN)
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "model": model["type"] != "BPE" or any(map(model.get, unsupported_options)),
        "pre-tokenizer": pattern not in _PATTERN_TEMPLATES,
        "normalizer": any(
            step not in supported_normalizers
            for step in _get_component_steps(config["normalizer"], "normalizers")
        ),
        "added tokens": any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        ),
        "decoder": decoder is not None and decoder["type"] != "ByteLevel",
    }
    if unsupported := [
        component for component, is_unsupported in checks.items() if is_unsupported
    ]:
        raise ValueError(f"Unsupported in this tokenizer: {', '.join(unsupported)}")


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _build_matcher(pattern: str) -> pre_tokenizers.Split:
    return pre_tokenizers.Split(Regex(pattern), "removed", invert=True)


def _expand_latin_class(char_class: str) -> str:
    matches = _build_matcher(char_class).pre_tokenize_str(_LATIN_CHARS)
    return re.escape("".join(char for char, _ in matches))
