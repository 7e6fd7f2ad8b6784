"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from forecourt.llm.prefix_join import join_prefixes
from forecourt.llm.url_filter import classify_urls
from tests.llm.support import create_documents_df
from tests.support import get_physical_plan, collect_sorted_rows

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def evaluate_url_rules(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    matching_rules = [
        (
            len(rule_host + path_prefix),
            len(rule_host),
            verdict == "block",
            lower(rule_host) + path_prefix,
            verdict,
        )
        for rule_host, path_prefix, verdict in rules
        if f".{lower(host)}".endswith(f".{lower(rule_host)}")
        and path.startswith(path_prefix)
    ]
    return lower(host), path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_nested_rules_match_brute_force(spark, as_if_large, capsys):
    rng = random.Random(0)

    def make_host():
        return ".".join(
            rng.choices(["a", "A", "ab", "b", "É", "a-"], k=rng.randint(1, 4))
        )

    def make_path():
        return "".join(
            rng.choices(["/", "/x", "/X", "/\U0010ffff", "/x\x00"], k=rng.randrange(5))
        )

    rules = [
        (make_host(), make_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = [
        f"http://{make_host()}{make_path()}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(1500)
    ]
    urls += [
        None,
        "",
        "a.b/x",
        "://",
        "x://?://a/x",
        "x://a.b./x",
        "x://a:80/",
        "x://b/x" + "y" * 10**6,
    ]
    pages = [
        *enumerate(urls),
        (7, urls[7]),
        (7, urls[8]),
        (None, urls[9]),
        (None, urls[9]),
    ]
    invalid_rules = [(None, "/", "block"), ("", "/", "block"), ("a", "/", None)]

    classified_df = classify_urls(
        create_documents_df(spark, pages, PAGES),
        create_documents_df(spark, rules + invalid_rules, RULES),
    )
    assert Counter(collect_sorted_rows(classified_df)) == Counter(
        (page_id, *evaluate_url_rules(url, rules)) for page_id, url in pages
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_physical_plan(classified_df, capsys)
    )


def test_handles_empty_pages_or_rules(spark):
    pages_df = spark.createDataFrame([(1, "http://a")], PAGES)
    rules_df = spark.createDataFrame([("a", None, "block")], RULES)
    assert collect_sorted_rows(classify_urls(pages_df, rules_df)) == [
        (1, "a", "", "a", "block")
    ]
    assert collect_sorted_rows(classify_urls(pages_df, rules_df.limit(0), "block")) == [
        (1, "a", "", None, "block")
    ]
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()


def test_hot_key_is_split_across_partitions(spark, as_if_large):
    probes_df = spark.range(20_000).select(
        F.lit("hot key").alias("key"), F.col("id").alias("probe")
    )
    prefixes_df = spark.createDataFrame(
        [("", 0), ("hot", 1), ("hot keys", 2)], "prefix string, value int"
    )
    partition_counts_df = (
        join_prefixes(probes_df, prefixes_df)
        .groupBy(F.spark_partition_id(), "stack")
        .count()
    )
    stacks, counts = zip(*collect_sorted_rows(partition_counts_df, "stack", "count"))
    assert all(stack == [0, 1] for stack in stacks)
    assert sum(counts) == 20_000 and max(counts) < 12_000
