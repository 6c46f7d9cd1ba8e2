"""Pattern-based URL allow/block filtering using only DataFrame functions.

Each rule is indexed by one literal token that every matching URL must contain: the least frequent
one among the input URLs. Joining on a URL's tokens selects a few candidate rules, and only their
regular expressions are evaluated. Rules are a table, so there may be millions. Each distinct
address is classified once, regardless of how many pages share it.
"""

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_instr,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from tickframe.llm.columns import ascii_lower
from tickframe.operators.skew import join_spreading_hot_keys
from tickframe.workspace import materialize, drop_scratch_tables

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Added to every URL's tokens. Used as the index key for rules with no complete literal token.
_MATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    entries = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_entries = entries.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_entries))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: Literal["allow", "block"] = "allow"
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` per row of ``pages`` (``page_id``, ``url``).

    The host follows the first ``://`` up to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
    path runs from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains when the URL's path
    starts with the rule's. ``*`` matches any text, as does a null or empty host or path. The
    longest matching rule takes precedence, with ties resolved to ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A rule with an unknown verdict raises an error.

    Null or duplicate ids and URLs, and URLs of any length, are classified normally. Other columns
    are ignored, and empty input returns no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, not {default!r}")
    url = coalesce(col("url").cast("string"), lit(""))
    urls = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("address", concat("host", "path"))
    addresses = materialize(
        urls.groupBy("address").agg(count("*").alias("pages")), "addresses"
    )
    token_array = array_union(
        split("address", "[^A-Za-z0-9]+"), lit([_MATCH_ALL_TOKEN])
    )
    url_tokens = addresses.select("address", explode(token_array).alias("token"))

    rule_index = materialize(
        _index_rules(_compile_rules(rules), url_tokens), "url-rules"
    )
    best_matches = (
        join_spreading_hot_keys(url_tokens, rule_index, ["token"], "urls", "address")
        .filter(regexp_instr("address", "entry.pattern") > 0)
        .groupBy("address")
        .agg(F.max("entry").alias("entry"))
    )
    verdict = coalesce("entry.verdict", lit(default)).alias("verdict")
    classified = addresses.join(best_matches, "address", "left")
    verdicts = materialize(
        classified.select("address", "pages", "entry.rule", verdict), "verdicts"
    )
    drop_scratch_tables(addresses, rule_index)
    # Include the source partition id in the salt to distribute rows that share a page_id.
    salt_expr = "page_id, spark_partition_id()"
    return join_spreading_hot_keys(
        urls, verdicts, ["address"], "pages", salt_expr
    ).select("page_id", "host", "path", "rule", "verdict")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to an ``entry`` that sorts by precedence and its literal ``tokens``."""
    host = ascii_lower(coalesce("host", lit("")))
    path = coalesce("path", lit(""))
    pattern = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        when(host == "", "[^/]*").otherwise(_wildcard_to_regex(host, "[^/]*")),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    verdict = when(col("verdict").isin(*VERDICTS), col("verdict")).otherwise(
        raise_error(concat(lit("Neither allow nor block: the rule for "), host, path))
    )
    entry = struct(
        length(concat(host, path)).alias("length"),
        verdict.alias("verdict"),
        concat(host, path).alias("rule"),
        pattern.alias("pattern"),
    )
    # Skip tokens next to a wildcard or at the end of the path: they may be part of a longer token.
    raw_tokens = split(concat(host, lit("/"), path, lit("*")), "[^A-Za-z0-9*]+")
    literal_tokens = F.filter(raw_tokens, lambda token: ~token.contains("*"))
    tokens = array_union(literal_tokens, lit([_MATCH_ALL_TOKEN]))
    return rules.select(entry.alias("entry"), tokens.alias("tokens"))


def _index_rules(compiled_rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its least frequent ``token``, with that token's URL count as ``urls``."""
    token_frequency = struct(coalesce("count", lit(0)).alias("urls"), "token")
    return (
        compiled_rules.select("entry", explode("tokens").alias("token"))
        .join(url_tokens.groupBy("token").count(), "token", "left")
        .groupBy("entry")
        .agg(F.min(token_frequency).alias("rarest"))
        .select("entry", "rarest.*")
        .filter("urls > 0")
    )


def _wildcard_to_regex(text: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))
