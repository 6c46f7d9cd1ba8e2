"""Small synthetic corpora for tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "kept content range row fingerprint size copies slice shard score leader count part carried_1 "
    "token_ids a.b"
).split()

SYLLABLES = {
    "aa": ["ta", "ka", "ma", "na", "ri", "lo", "mi"],
    "bb": ["sch", "ung", "ber", "eit", "ü", "pf", "ge"],
}


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[dict]:
    """Build rows covering nulls in every column, empty and very long texts, ties and duplicates."""
    passage = generate_text(90, 1)
    long_text = generate_text(40_000, 2)
    rows = [
        (1, None, "aa", "web"),
        (2, "", None, "web"),
        (3, " \t\r\n\x0b\x0c", "aa", None),
        (4, "12 + 34 = ?", "aa", "web"),
        (None, generate_text(50, 3), "aa", "books"),
        (None, passage, None, None),
        (5, generate_text(80, 4), "aa", "web"),
        (5, generate_text(80, 4), "aa", "web"),
        (6, generate_text(70, 5, "bb"), "bb", "books"),
        (6, generate_text(70, 6, "bb"), "bb", "books"),
        (7, "Über ALLES", "bb", ""),
        (8, "Über alles", "bb", "Ünder"),
        (9, "über alles", "bb", "web"),
        (10, f"{generate_text(40, 7)}\n{passage}  {generate_text(40, 8)}", "aa", "web"),
        (11, long_text, "aa", "web"),
        (12, f"{long_text} kamana", "aa", "books"),
        (13, "na ri " * 150, "aa", "web"),
        (14, "\x00" * 450 + "x" * 3_000, "aa", "web"),
        (15, "世界 🙂 e\u0301\u00a0<|endoftext|> it's ΟΔΟΣ İ\u2028x", None, "web"),
        (-(2**63), passage.upper(), "aa", "web"),
    ]
    return [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows]


def make_document_rows(texts: list[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that test for name collisions."""
    extra_columns = (lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        create_df(spark, rows, DOCUMENT_SCHEMA)
        .repartition(3)
        .select("*", *extra_columns)
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
