"""Run each corpus operator on a full table in a data directory, hashing long output values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size

from tickframe.llm import settings
from tickframe.llm.bpe import encode_and_decode
from tickframe.llm.exact_dedup import find_copies
from tickframe.llm.language_id import identify_languages, train_language_model
from tickframe.llm.maxscore import quantize, top_k_search
from tickframe.llm.mixing import assign_cyclic_weights, plan_mix
from tickframe.llm.simhash import find_near_duplicates
from tickframe.llm.substring_dedup import remove_repeated_passages
from tickframe.llm.suffix_dedup import remove_repeated_bytes
from tickframe.llm.token_files import ids_crc32, read_token_files, write_token_files
from tickframe.llm.url_filter import classify_urls, create_rule_table
from tickframe.workspace import create_scratch_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with all its columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` fold.

    Documents with a null id have no fold: they are scored but excluded from training, and their
    ``held_out`` is null.
    """
    docs = documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % settings.LANGUAGE_FOLDS
    model = train_language_model(docs.filter(fold != 0))
    return identify_languages(docs, model).select(
        "doc_id", (fold == 0).alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    return find_copies(documents(spark, data_dir), settings.DEDUP_KEEP_STRATEGY)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix."""
    docs = documents(spark, data_dir)
    weights = assign_cyclic_weights(docs, settings.SOURCE_WEIGHTS)
    return plan_mix(docs, weights, settings.MIX_BUDGET, settings.MAX_EPOCHS).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return classify_urls(pages, create_rule_table(spark, settings.URL_RULES))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing word sequences duplicated in the corpus."""
    cleaned = remove_repeated_passages(
        documents(spark, data_dir), settings.PASSAGE_WORDS
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate connected component."""
    components = find_near_duplicates(
        documents(spark, data_dir),
        settings.SHINGLE_WORDS,
        settings.MAX_HAMMING_DISTANCE,
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantized inner product."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = quantize(embeddings, "vec_id", "embedding", settings.VECTOR_SCALE)
    queries = vectors.filter(col("id") % settings.QUERY_STRIDE == 0)
    return top_k_search(vectors, queries, settings.NUM_NEIGHBOURS).withColumnRenamed(
        "id", "vec_id"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing long byte sequences duplicated in the corpus."""
    return remove_repeated_bytes(
        documents(spark, data_dir), settings.REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    path = f"{create_scratch_dir(spark, 'token-files')}/tokens"
    tokenizer_path = settings.get_tokenizer_path(settings.BYTE_TOKENIZER)
    write_token_files(
        documents(spark, data_dir), path, tokenizer_path, settings.END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", ids_crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return audited_tokens(documents(spark, data_dir)).drop("token_ids")


def audited_tokens(docs: DataFrame) -> DataFrame:
    """Return the end-of-word BPE ids of ``docs``, with token counts and round-trip digests."""
    return encode_and_decode(
        docs, settings.get_tokenizer_path(settings.WORD_TOKENIZER)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
