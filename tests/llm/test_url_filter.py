import re
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import to_multiset
from tests.support import create_df, get_physical_plan
from tickframe.llm import url_filter
from tickframe.llm.settings import URL_RULES
from tickframe.llm.url_filter import classify_urls, create_rule_table

LONG_PATH = "/en/" + "a/" * 100_000

# Synthetic URLs mapped to their expected host, path, matching rule and verdict.
EXPECTED_VERDICTS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?x=/en/": ("example.com", "", None, "allow"),
    "http://EXAMPLE.com/en/1#/fr/": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://my-example.com/en/": ("my-example.com", "/en/", "com/", "allow"),
    "http://example-com/en/": ("example-com", "/en/", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "http://É\n.NET/es/\n": ("É\n.net", "/es/\n", "net/es/", "block"),
    "ftp://net/fr/": ("net", "/fr/", "net/fr/", "block"),
    "http://a.test/b.net/fr/?u=http://c.com/": ("a.test", "/b.net/fr/", None, "allow"),
    f"http://example.com{LONG_PATH}": (
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
}


def create_pages_df(spark, rows):
    schema = "page_id long, url string, host int, token int, entry int, page int, verdict int"
    return create_df(
        spark, [{"page_id": page_id, "url": url} for page_id, url in rows], schema
    )


def test_applies_longest_matching_rule_including_null_and_duplicate_ids(spark):
    rows = [
        *enumerate(EXPECTED_VERDICTS),
        *((None, url) for url in EXPECTED_VERDICTS),
        *enumerate(EXPECTED_VERDICTS),
    ]
    classified_df = classify_urls(
        create_pages_df(spark, rows), create_rule_table(spark, URL_RULES)
    )
    assert to_multiset(classified_df) == to_multiset(
        (page_id, *EXPECTED_VERDICTS[url]) for page_id, url in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(classified_df)
    )


def test_skewed_page_is_distributed_across_tasks(spark, setting, monkeypatch):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_with_small_tasks = partial(
        url_filter.join_spreading_hot_keys, rows_per_task=10
    )
    monkeypatch.setattr(url_filter, "join_spreading_hot_keys", join_with_small_tasks)
    rows = [*enumerate(EXPECTED_VERDICTS), *[(None, "ftp://net/fr/")] * 2_000]
    classified = classify_urls(
        create_pages_df(spark, rows).repartition(20),
        create_rule_table(spark, URL_RULES),
    )
    classified = classified.withColumn("task", spark_partition_id()).collect()
    assert to_multiset(row[:-1] for row in classified) == to_multiset(
        (page_id, *EXPECTED_VERDICTS[url]) for page_id, url in rows
    )
    assert max(to_multiset(row[-1:] for row in classified).values()) < 1_000


def test_wildcards_prefix_matching_and_tie_breaking(spark):
    rules = [
        ("block", "ads*.test", "/"),
        ("allow", "", "/*.pd"),
        ("allow", "tie.test", "/(a"),
        ("block", "tie.test", "/(a"),
    ]
    urls = [
        "x://cdn.ads7.test/1",
        "x://b.test/c/d.pdf",
        "x://tie.test/(ab",
        "x://b.test/pd",
    ]
    classified_df = classify_urls(
        create_pages_df(spark, enumerate(urls)),
        create_rule_table(spark, rules),
        default="block",
    )
    assert [row[3:] for row in sorted(classified_df.collect())] == [
        ("ads*.test/", "block"),
        ("/*.pd", "allow"),
        ("tie.test/(a", "block"),
        (None, "block"),
    ]


def test_rule_is_indexed_by_rarest_complete_token(spark):
    token_counts = {"": 9, "com": 8, "shop": 2, "en": 5, "it": 1}
    tokens = [
        {"token": token} for token, count in token_counts.items() for _ in range(count)
    ]
    rules = url_filter._compile_rules(
        create_rule_table(spark, [("block", "shop.com", "/en/it")])
    )
    index_df = url_filter._index_rules(rules, create_df(spark, tokens, "token string"))
    assert to_multiset(index_df.select("token", "urls")) == {("shop", 2): 1}


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(
        create_pages_df(spark, []), create_rule_table(spark, URL_RULES)
    ).isEmpty()
    classified_df = classify_urls(
        create_pages_df(spark, [(1, "x://a/b")]), create_rule_table(spark, [])
    )
    assert to_multiset(classified_df) == {(1, "a", "/b", None, "allow"): 1}


def test_rejects_rule_with_unknown_verdict(spark):
    with pytest.raises(Exception, match="Neither allow nor block"):
        classify_urls(
            create_pages_df(spark, [(1, "x://a/b")]),
            create_rule_table(spark, [("deny", "a", "/")]),
        )
