"""Word-based language identification with character n-gram backoff for unseen words.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its character n-grams, using the
highest order with at least one known n-gram. A text's score is the mean over its words
(Jauhiainen, Lindén and Jauhiainen, 2016).

Features are counted in Spark. The model is bounded in size and serialised with the tasks, so
prediction needs no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    concat,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tickframe.llm.arrays import (
    get_bytes_and_offsets,
    hash_ngrams,
    get_list_offsets,
    lengths_to_offsets,
    sum_segments,
    iter_text_slices,
)
from tickframe.llm.columns import sanitize_text
from tickframe.workspace import materialize, drop_scratch_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

# Relative frequency assumed for a feature not seen in a language.
_UNSEEN_PROBABILITY = 1e-7
_WHOLE_WORD_ORDER = 0
# Very long words are chunked during training so that no single row holds all their n-grams.
_WORD_CHUNK_PATTERN = ".{1,1000}"
# Size limit for one scoring batch, in text bytes times number of languages.
_MAX_SCORING_CELLS = 12 << 20


class LanguageModel:
    """Sparse per-language log frequencies of words and character n-grams."""

    def __init__(self, entries: pa.Table):
        self.languages = sorted(entries["lang"].unique().to_pylist())
        self._tables = {}
        for order in sorted(entries["order"].unique().to_pylist(), reverse=True):
            rows = entries.filter(pc.field("order") == order).sort_by("feature")
            features, counts = rows["feature"].value_counts().flatten()
            lang_indices = pc.index_in(
                rows["lang"], pa.array(self.languages)
            ).combine_chunks()
            log_ratios = np.log(rows["share"].to_numpy() / _UNSEEN_PROBABILITY)
            weights = pa.StructArray.from_arrays(
                [lang_indices, log_ratios], ["language", "gain"]
            )
            keys = (
                features
                if order == _WHOLE_WORD_ORDER
                else _hash_char_ngrams(features, order)[0]
            )
            offsets = lengths_to_offsets(counts.to_numpy()).astype(np.int32)
            self._tables[order] = keys, pa.ListArray.from_arrays(offsets, weights)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its normalised per-word likelihood."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded_tokens = tokens.flatten().dictionary_encode()
        words = _split_words(encoded_tokens.dictionary)
        encoded_words = words.flatten().dictionary_encode()
        word_scores = self._score_words(encoded_words.dictionary)
        token_scores = sum_segments(
            word_scores.take(encoded_words.indices, 0), get_list_offsets(words)
        )
        token_indices = encoded_tokens.indices.to_numpy()
        offsets = get_list_offsets(tokens)
        counts, *sums = (
            sum_segments(column[token_indices], offsets) for column in token_scores.T
        )

        means = np.column_stack(sums) / np.maximum(counts, 1)[:, None]
        score = means.any(axis=1) / np.exp(
            means - means.max(axis=1, keepdims=True)
        ).sum(axis=1)
        best_indices = np.where(counts > 0, means.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([labels, score], ["lang_pred", "score"])

    def _score_words(self, words: pa.Array) -> np.ndarray:
        """Return one row per word: a has-letter flag followed by a score for each language.

        Scores are log frequencies relative to the unseen-feature baseline.
        """
        scores = np.zeros((len(words), len(self.languages)))
        has_letter = _has_letter(words).to_numpy(zero_copy_only=False)
        pending = np.flatnonzero(has_letter)
        for order in sorted(self._tables, key=lambda order: order != _WHOLE_WORD_ORDER):
            features = words.take(pending)
            word_indices = np.arange(len(pending))
            if order != _WHOLE_WORD_ORDER:
                padded = pc.binary_join_element_wise(
                    "", features.cast(pa.string()), "", " "
                )
                features, word_indices = _hash_char_ngrams(padded, order)
            sums, match_counts = self._look_up(
                order, features, word_indices, len(pending)
            )
            scores[pending] = sums / np.maximum(match_counts, 1)[:, None]
            pending = pending[match_counts == 0]
        return np.column_stack((has_letter, scores))

    def _look_up(
        self, order: int, features: pa.Array, word_indices: np.ndarray, num_words: int
    ):
        """Return each word's summed feature weights by language and its count of known features."""
        keys, weights = self._tables[order]
        key_indices = pc.index_in(features, keys)
        word_indices = word_indices[
            key_indices.is_valid().to_numpy(zero_copy_only=False)
        ]
        matches = weights.take(key_indices.drop_null())
        lang_indices, log_ratios = (
            field.to_numpy() for field in matches.flatten().flatten()
        )
        num_languages = len(self.languages)
        flat_indices = (
            word_indices[pc.list_parent_indices(matches).to_numpy()] * num_languages
            + lang_indices
        )
        sums = np.bincount(flat_indices, log_ratios, num_words * num_languages).reshape(
            num_words, num_languages
        )
        return sums, np.bincount(word_indices, minlength=num_words)


def train_language_model(
    docs: DataFrame,
    documents_per_language: int = 2_000,
    max_ngram_order: int = 5,
    max_entries: int = 200_000,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows where either is null.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by
    hashing id and text. The model keeps the ``max_entries`` (language, feature) pairs with the
    highest relative frequency, which bounds the data sent to each task.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", col("lang").cast("string"), "text"
    )
    label_counts = docs.groupBy(col("lang").cast("string").alias("lang")).count()
    label_counts = materialize(label_counts, "labels")
    if label_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    is_sampled = pmod(xxhash64("doc_id", "text"), col("count")) < documents_per_language
    word_counts = (
        labelled.join(broadcast(label_counts), "lang")
        .filter(is_sampled)
        .select("lang", sanitize_text().alias("text"))
        .mapInArrow(_count_words, "lang string, word string, uses long")
        .withColumn(
            "word", explode(regexp_extract_all("word", lit(_WORD_CHUNK_PATTERN), 0))
        )
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"))
    )
    feature_counts = materialize(
        word_counts.select(
            "lang", "uses", inline(_extract_features(col("word"), max_ngram_order))
        )
        .filter("feature != ' '")
        .groupBy("lang", "order", "feature")
        .agg(F.sum("uses").alias("uses")),
        "language-features",
    )
    totals = feature_counts.groupBy("lang", "order").agg(F.sum("uses").alias("total"))
    entries = (
        feature_counts.join(broadcast(totals), ["lang", "order"])
        .select("lang", "order", "feature", expr("uses / total AS share"))
        .filter(col("share") > _UNSEEN_PROBABILITY)
        .orderBy(desc("share"), "order", "feature", "lang")
        .limit(max_entries)
        .toArrow()
    )
    drop_scratch_tables(label_counts, feature_counts)
    return LanguageModel(entries)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 per row, using the full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties resolve to the first language in code point order, with score 0 if none
    of the text's letters are in the model. Null and duplicate ids pass through, other columns are
    ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _build_prediction_column(model).alias("best")).select(
        "doc_id", "best.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.0
) -> DataFrame:
    """Return the rows that ``identify_languages`` scores above ``min_score``, with all columns.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    return docs.filter(_build_prediction_column(model)["score"] > max(min_score, 0.0))


def _build_prediction_column(model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

    @arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slice_bytes = _MAX_SCORING_CELLS // (len(model.languages) + 1)
        return map(model.predict, iter_text_slices(batches, slice_bytes))

    return predict_language(sanitize_text())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_text_slices(
                [batch["text"].filter(pc.equal(batch["lang"], lang))]
            ):
                tokens, counts = (
                    pc.ascii_split_whitespace(texts).flatten().value_counts().flatten()
                )
                words = _split_words(tokens)
                counts = counts.take(pc.list_parent_indices(words))
                words = words.flatten()
                columns = {
                    "lang": pa.repeat(lang, len(words)),
                    "word": words,
                    "uses": counts,
                }
                yield pa.record_batch(columns).filter(_has_letter(words))


def _extract_features(word: Column, max_ngram_order: int) -> Column:
    """Return the word and the n-grams of its space-padded form as (order, feature) structs."""
    padded = concat(lit(" "), word, lit(" "))

    def tag_with_order(order: int, features: Column) -> Column:
        return transform(
            features,
            lambda text: struct(lit(order).alias("order"), text.alias("feature")),
        )

    ngrams = [
        tag_with_order(order, regexp_extract_all(padded, lit(f"(?=(.{{{order}}})).")))
        for order in range(1, max_ngram_order + 1)
    ]
    return concat(tag_with_order(_WHOLE_WORD_ORDER, array(word)), *ngrams)


def _split_words(tokens: pa.Array) -> pa.Array:
    return pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")


def _has_letter(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words, r"\pL")


def _hash_char_ngrams(strings: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the hash and source string index of every character n-gram in ``strings``."""
    text = get_bytes_and_offsets(strings)[0].tobytes().decode()
    hashes = hash_ngrams(np.frombuffer(text.encode("utf-32-le"), "<u4"), order)
    string_indices = np.repeat(
        np.arange(len(strings)), pc.utf8_length(strings).to_numpy()
    )
    valid_starts = np.flatnonzero(
        string_indices[: len(hashes)] == string_indices[order - 1 :]
    )
    return pa.array(hashes[valid_starts]), string_indices[valid_starts]
