"""Turn raw documents into training tokens: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, including extra columns of any name. Texts are
never truncated, null and duplicate ids are allowed, and empty input produces empty output.

Usage: ``corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickframe.llm import settings
from tickframe.llm.exact_dedup import drop_exact_duplicates
from tickframe.llm.language_id import filter_by_language_score, train_language_model
from tickframe.llm.mixing import assign_cyclic_weights, mix_sources
from tickframe.llm.queries import audited_tokens, documents
from tickframe.llm.simhash import drop_near_duplicates
from tickframe.session import build_session
from tickframe.workspace import materialize, drop_scratch_tables


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows and drop texts in no known language.

    Texts without letters, including null and empty texts, are dropped. Unlabelled and duplicate
    rows are scored like any other row.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, null ids rank last, and identical rows are kept once.
    """
    return drop_exact_duplicates(docs, settings.DEDUP_KEEP_STRATEGY)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near-duplicates.

    Null and blank texts form one group, null ids rank last, and identical rows are kept once.
    """
    return drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source gets its weighted share of the word budget.

    A null source is its own source, null text has no words, and duplicate rows count separately.
    """
    weights = assign_cyclic_weights(docs, settings.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, settings.MIX_BUDGET, settings.MAX_EPOCHS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ids and digests of the ids and the decoded text.

    Null or blank text produces no token ids, and duplicate rows are encoded separately.
    """
    return audited_tokens(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        drop_scratch_tables(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
