"""Tests for URL rule matching on hashed host/path expressions. All URLs are synthetic."""

import itertools
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    write_input_table,
    get_final_plan,
    uses_python_workers,
    read_stored_rows,
    table,
)
from tests.support import assert_same_rows, collect_sorted, rows
from voltlake.llm import queries
from voltlake.llm.urls import RULE_SCHEMA, classify_urls

PAGES_SCHEMA = "page_id long, url string"
CASES = {
    "http://WWW.Example.com/en/a?x#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?u=http://x.net/es/": ("example.com", "", None, "allow"),
    "://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
    "http://É.net/es": ("É.net", "/es", None, "allow"),
    "http://x.net:80/es/": ("x.net:80", "/es/", None, "allow"),
    "http:///es/": ("", "/es/", None, "allow"),
    f"x://{'a.' * 50_000}net/es/": (f"{'a.' * 50_000}net", "/es/", "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_parses_host_and_path_and_applies_rule_precedence(spark, tmp_path):
    result = queries.url_verdicts(
        spark, write_input_table(tmp_path, "pages", enumerate(CASES), PAGES_SCHEMA)
    )
    assert collect_sorted(result, *result.columns) == [
        (i, *expected) for i, expected in enumerate(CASES.values())
    ]
    plan = get_final_plan(result)
    assert plan.count("url:string>") == 1 and not uses_python_workers(plan)


def test_verdicts_match_reference_sql(spark, sample_dir, tmp_path):
    pages = (
        read_stored_rows(sample_dir, "pages", "page_id", "url")
        + [(None, url) for url in CASES] * 2
    )
    input_dir = write_input_table(tmp_path, "pages", pages, PAGES_SCHEMA)
    connection = duckdb.connect()
    connection.read_parquet(f"{input_dir}/pages.parquet").create_view("pages")
    expected = connection.sql(queries.expected_sql("url_verdicts"))
    assert_same_rows(
        queries.url_verdicts(spark, input_dir),
        [dict(zip(expected.columns, row)) for row in expected.fetchall()],
    )


@pytest.mark.parametrize("is_long_list", [False, True])
def test_resolves_hash_prefix_collisions_with_full_digest(spark, request, is_long_list):
    if is_long_list:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(3)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("abc", repeat=n)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for n in range(4)
            for chars in itertools.product("x/", repeat=n)
        ),
    ]
    rules = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(250)
    ]
    url_parts = [(host, path) for host in hosts for path in paths] + [
        ("a.b", "/xx")
    ] * 300

    def find_best_rule(host, path):
        matches = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return max(matches)[2:] if matches else (None, "block")

    pages_df = table(
        spark,
        [(i, "x://" + "".join(parts)) for i, parts in enumerate(url_parts)],
        PAGES_SCHEMA,
    )
    result = classify_urls(
        pages_df, table(spark, rules, RULE_SCHEMA), default="block", prefix_bytes=1
    )
    assert collect_sorted(result, "page_id", "rule", "verdict") == [
        (i, *find_best_rule(*parts)) for i, parts in enumerate(url_parts)
    ]


@pytest.mark.parametrize("planning", ["as_if_large", "nothing_is_small"])
def test_hot_key_rows_are_distributed_across_partitions(spark, request, planning):
    request.getfixturevalue(planning)
    pages_df = spark.range(3200, numPartitions=32).selectExpr(
        "1 AS page_id", "'x://a.org/' AS url"
    )
    result = classify_urls(pages_df, table(spark, [("org", "/", "block")], RULE_SCHEMA))
    partition_sizes = Counter(
        result.select("verdict", F.spark_partition_id()).collect()
    )
    assert {verdict for verdict, _ in partition_sizes} == {"block"}
    assert partition_sizes.total() == 3200 and max(partition_sizes.values()) < 1600


def test_handles_invalid_rules_column_name_collisions_and_empty_input(spark):
    pages_df = table(spark, [(1, "x://a.com/b"), (2, "x://org")], PAGES_SCHEMA)
    pages_df = pages_df.selectExpr("*", "'mine' AS host", "5 AS prefix")
    rules = [(None, "/", "block"), ("a.co", "m/", "block"), ("com", "/", None)]
    rules += [("ORG", None, "block")]
    result = classify_urls(
        pages_df, table(spark, rules, RULE_SCHEMA), keep=["page_id", "host", "prefix"]
    )
    assert collect_sorted(result, *result.columns) == [
        (1, 5, "a.com", "/b", None, "allow"),
        (2, 5, "org", "", "org", "block"),
    ]
    assert (
        collect_sorted(
            classify_urls(pages_df, table(spark, [], RULE_SCHEMA)), "verdict"
        )
        == [("allow",)] * 2
    )
    assert (
        rows(
            classify_urls(
                table(spark, [], PAGES_SCHEMA), table(spark, rules, RULE_SCHEMA)
            )
        )
        == []
    )
