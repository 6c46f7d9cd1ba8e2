"""Tests for the predefined corpus queries and the pipeline on sample and edge-case data."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import to_multiset, documents, generate_text
from tests.support import assert_same_rows
from tickframe.llm import queries, queries_sql, settings
from tickframe.workspace import materialize

REFERENCE_SQL = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
}


@pytest.fixture(scope="module")
def small_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="module")
def texts(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(data) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table().to_pylist()
    assert_same_rows(query(spark, sample_dir), expected)


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = queries.documents(spark, sample_dir).select("doc_id", "lang")
    predictions = (
        queries.language_predictions(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == row.lang
        for row in predictions
        if row.held_out and row.lang_pred != "und"
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.95


def test_training_excludes_held_out_rows_and_null_ids(spark, tmp_path):
    held_out = {i: zlib.crc32(b"%d" % i) % 5 == 0 for i in range(30)} | {None: None}
    labels = {
        i: "aa" if is_held_out is False else "bb" for i, is_held_out in held_out.items()
    }
    rows = [
        {"doc_id": i, "text": generate_text(40, 0, lang), "lang": lang}
        for i, lang in labels.items()
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual_df = queries.language_predictions(spark, str(tmp_path)).drop("score")
    assert any(held_out.values())
    assert to_multiset(actual_df) == to_multiset(
        (i, is_held_out, "aa") for i, is_held_out in held_out.items()
    )


def test_source_mix_size_matches_budget(spark, sample_dir):
    mixed_size, input_size = (
        queries.source_mix(spark, sample_dir).groupBy().sum("taken", "size").first()
    )
    assert mixed_size == pytest.approx(1.5 * input_size, rel=0.03)


def near_duplicate_rows(texts: dict) -> list[tuple]:
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = plain.components(fingerprints, edges)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]


def test_near_duplicates_match_brute_force(spark, small_dir, texts):
    actual_df = queries.near_duplicates(spark, small_dir).drop("component_size")
    assert to_multiset(actual_df) == to_multiset(near_duplicate_rows(texts))


def test_repeated_bytes_match_brute_force(spark, small_dir, texts):
    encoded_texts = list(map(plain.as_bytes, texts.values()))
    assert to_multiset(queries.repeated_bytes(spark, small_dir)) == to_multiset(
        (
            doc_id,
            len(original),
            len(original) - len(remaining),
            len(spans),
            sha256(bytes(remaining)),
        )
        for doc_id, original, (remaining, spans) in zip(
            texts, encoded_texts, plain.remove_repeated_windows(encoded_texts, 400)
        )
    )


def test_repeated_bytes_threshold_uses_byte_length_not_word_count(spark, tmp_path):
    # Both synthetic passages exceed 50 words, but one is a byte below the removal threshold.
    short = generate_text(200, 1)[:399]
    long = generate_text(200, 2)[:400]
    assert min(len(short.split()), len(long.split())) > 50
    rows = list(enumerate([f"({short})", f"[{short}]", f"({long})", f"[{long}]"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual_df = queries.repeated_bytes(spark, str(tmp_path)).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert to_multiset(actual_df) == to_multiset(
        [(0, 401, 0), (1, 401, 0), (2, 402, 400), (3, 402, 400)]
    )


def test_stored_tokens_match_reference_tokenizer(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(
        settings.get_tokenizer_path(settings.BYTE_TOKENIZER)
    )
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_multiset(queries.stored_tokens(spark, small_dir)) == to_multiset(expected)


def test_bpe_round_trip_matches_reference_tokenizer(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(
        settings.get_tokenizer_path(settings.WORD_TOKENIZER)
    )
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(decoded.encode()))
        )
    assert to_multiset(queries.bpe_round_trip(spark, small_dir)) == to_multiset(
        expected
    )


def test_pipeline_mixes_and_encodes_only_deduplicated_documents(
    spark, small_dir, texts
):
    texts_with_letters = {
        i: text for i, text in texts.items() if any(map(str.isalpha, text or ""))
    }
    max_id_by_text = {
        plain.as_bytes(text).lower(): doc_id
        for doc_id, text in texts_with_letters.items()
    }
    deduped_ids = {
        row[2]
        for row in near_duplicate_rows({i: texts[i] for i in max_id_by_text.values()})
    }
    encoded = corpus_pipeline.run(spark, small_dir).collect()
    copy_counts = Counter(row.doc_id for row in encoded)
    assert len(deduped_ids) < len(texts) and copy_counts.keys() <= deduped_ids
    assert max(copy_counts.values()) == 2 and len(encoded) > len(deduped_ids)
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


def test_stages_handle_edge_cases_and_preserve_columns(spark, docs, rows):
    input_rows, counts = to_multiset(docs), []
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        columns = docs.columns
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.columns == columns and to_multiset(docs).keys() <= input_rows.keys()
        counts.append(docs.count())
    assert counts[:3] == ([16, 13, 12] if rows else [0, 0, 0])
    assert encode(spark, docs, "").count() == counts[-1]
