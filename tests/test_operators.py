"""Tests that compare the generic operators with brute-force reference implementations."""

import itertools
import random
import threading
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from forecourt.operators import edit_distance, joins
from forecourt.operators.bitmaps import IdBitmap
from forecourt.operators.components import connected_components
from forecourt.operators.concurrency import run_concurrently
from forecourt.operators.groups import concat_sorted_values
from forecourt.operators.joins import (
    ROW_COUNT,
    hot_key_salts,
    lookup,
    prefilter_by_keys,
)
from forecourt.operators.keys import assign_surrogate_keys, assign_dimension_keys
from tests.support import (
    Crash,
    crash,
    levenshtein,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0, a sixth are null and the rest are rare."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 5000)
    return spark.range(30_000, numPartitions=16).select("id", key.alias("key"))


@pytest.fixture
def names(spark):
    keys = [None, *range(0, 5000, 2)]
    return spark.createDataFrame(
        [(key, f"name {key}") for key in keys], "key long, name string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_equal", [False, True])
def test_salted_lookup_matches_plain_join(
    as_if_large, skewed, names, capsys, how, nulls_equal
):
    lookup_df = names.withColumnRenamed("key", "other")
    join_condition = (
        F.equal_null("key", "other") if nulls_equal else F.col("key") == F.col("other")
    )
    result_df = lookup(skewed, names, "key", how, nulls_equal=nulls_equal)
    assert "_salt" in get_physical_plan(result_df, capsys)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed.join(lookup_df, join_condition, how).drop("other")
    )


def test_lookup_distributes_hot_key_across_tasks(spark, as_if_large, skewed, names):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        partition_counts_df = (
            lookup(skewed, names, "key", "left").groupBy(F.spark_partition_id()).count()
        )
        assert max(count for _, count in partition_counts_df.collect()) < 30_000 / 6


def test_hot_key_salts_scale_with_row_count(spark, as_if_large):
    row_count = (
        F.when(F.col("id") == 0, 10**8).when(F.col("id") <= 2000, 10**5).otherwise(1)
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2000",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        },
    ):
        salts = hot_key_salts(
            spark.range(9000, numPartitions=1).withColumn(ROW_COUNT, row_count), ["id"]
        )
    assert sorted(salts.values()) == [4] * 2000 + [4096]


def test_prefilter_handles_string_keys_above_broadcast_threshold(spark):
    stored_df, keys_df = (
        spark.range(0, 200_000, step).selectExpr("string(nullif(id, 0)) AS name")
        for step in (1, 50)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        filtered_df = prefilter_by_keys(stored_df, keys_df)
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert 4000 < filtered_df.count() < 6000


def test_lookup_broadcasts_only_within_threshold(spark, skewed, capsys):
    small_df, large_df = (spark.range(size).toDF("key") for size in (100, 10**9))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(skewed, small_df, "key", "left"), capsys
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup(skewed, large_df, "key", "left"), capsys
    )


def test_lookup_uses_shuffled_hash_join_only_for_small_partitions(
    spark, skewed, capsys
):
    medium_df, large_df = (spark.range(size).toDF("key") for size in (2 * 10**6, 10**9))
    assert "ShuffledHashJoin" in get_physical_plan(
        lookup(skewed, medium_df, "key", "left"), capsys
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup(skewed, large_df, "key", "left"), capsys
    )


def test_lookup_rejects_mismatched_join_key_types(skewed, names):
    with pytest.raises(TypeError, match="key as int among bigint"):
        lookup(skewed.withColumn("key", F.col("key").cast("int")), names, "key")


def test_prefilter_reduces_large_table_to_small_key_set(spark):
    stored_df = spark.range(2_000_000)
    keys_df = spark.range(3).union(spark.range(2))
    assert collect_sorted_rows(prefilter_by_keys(stored_df, keys_df)) == [
        (0,),
        (1,),
        (2,),
    ]
    assert prefilter_by_keys(keys_df, stored_df) is keys_df


def test_prefilter_pushes_down_id_range_for_large_key_set(
    spark, as_if_large, stored, capsys
):
    filtered_df = prefilter_by_keys(
        stored["bridge_sales"], spark.range(4, 7, 2).toDF("sale_id")
    )
    assert "GreaterThanOrEqual(sale_id,4)" in get_physical_plan(filtered_df, capsys)
    assert collect_sorted_rows(filtered_df, "sale_id") == [
        (4,),
        (5,),
        (6,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_and_independent_of_partitioning(
    spark, as_if_large, partitions
):
    words = [f"{letter}{number}" for letter in "aZé🚗￮" for number in range(100)]
    random.Random(partitions).shuffle(words)
    df = spark.createDataFrame([(word,) for word in [None, *words]], "word string")
    keyed_df = assign_surrogate_keys(
        df.repartition(partitions), "key", ["word"], start=2**31 - 200
    )
    assert collect_sorted_rows(keyed_df, "key", "word") == list(
        enumerate([*sorted(words), None], 2**31 - 200)
    )


def test_dimension_members_reuse_smallest_existing_key(spark):
    stored_df = spark.createDataFrame(
        [(9, "a"), (4, "a"), (5, None), (6, "z")], "key long, x string"
    )
    incoming_df = spark.createDataFrame(
        [("c",), ("a",), (None,), ("b",), ("c",)], "x string"
    )
    members_df = assign_dimension_keys(incoming_df, "key", stored_df, start=10)
    assert collect_sorted_rows(members_df) == [
        ("a", 4, False),
        ("b", 10, True),
        ("c", 11, True),
        (None, 5, False),
    ]


def test_concat_sorted_values_preserves_duplicates(spark):
    rows = [
        ("p", "b"),
        ("p", "a b"),
        ("p", "a"),
        ("p", "a"),
        ("p", None),
        ("q", None),
        (None, ""),
    ]
    result_df = concat_sorted_values(
        spark.createDataFrame(rows, "who string, x string"), "who", "x", ", "
    )
    assert collect_sorted_rows(result_df) == [
        ("p", "a, a, a b, b"),
        ("q", None),
        (None, ""),
    ]


def find_components_reference(edges):
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(-30, 40)]
    edges += [(1500, node) for node in range(1000, 1600)]
    edges += [tuple(rng.sample(range(2000, 2100), 2)) for _ in range(60)]
    edges += [(5000, 5000), (6001, 6000), (6000, 6001)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(components_df) == find_components_reference(edges)


def test_connected_components_is_empty_with_only_self_loops(spark):
    assert connected_components(
        spark.createDataFrame([(1, 1)], "a long, b long")
    ).isEmpty()


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        position = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
        inserted = rng.choice(["", "a", "é", "🚗"])
        text = text[:position] + inserted + text[position + rng.randrange(2) :]
    return text


def find_near_pairs_brute_force(rows):
    return [
        (a[0], b[0], distance)
        for a, b in itertools.combinations([row for row in rows if None not in row], 2)
        if a[1] == b[1] and abs(len(a[2]) - len(b[2])) <= 2
        if (distance := levenshtein(a[2], b[2])) <= 2
    ]


@pytest.mark.parametrize("small_group", [edit_distance.SMALL_GROUP, 3])
def test_similar_pairs_match_brute_force_in_small_and_large_blocks(
    spark, monkeypatch, small_group
):
    monkeypatch.setattr(edit_distance, "SMALL_GROUP", small_group)
    monkeypatch.setattr(edit_distance, "COPIES_PER_TILE", 2)
    rng = random.Random(3)
    lengths = [0, 1, 2, 3, 5, *range(39, 44), 90]
    entries = [(None, "a"), (None, "a"), ("crowded", None)]
    for length in lengths:
        original = "".join(rng.choices("abcé🚗", k=length))
        entries += [("crowded", add_typos(rng, original)) for _ in range(20)]
        entries += [(f"small {length}", add_typos(rng, original)) for _ in range(8)]
    rng.shuffle(entries)
    rows = [(row_id, *entry) for row_id, entry in enumerate(entries)]

    df = spark.createDataFrame(rows, "n long, block string, text string")
    assert collect_sorted_rows(
        edit_distance.find_similar_pairs(df, "n", "block", "text")
    ) == find_near_pairs_brute_force(rows)


def test_exact_duplicate_pairs_are_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(edit_distance, "COPIES_PER_TILE", 10)
    duplicates_df = spark.range(600).withColumns(
        {"block": F.lit("one"), "text": F.lit("same")}
    )
    pairs_df = edit_distance.find_similar_pairs(duplicates_df, "id", "block", "text")
    pairs_per_task = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(pairs_per_task) == 600 * 599 / 2
    assert max(pairs_per_task) < sum(pairs_per_task) / 2


def test_long_repetitive_strings_need_few_bucket_splits(spark, monkeypatch):
    rng = random.Random(4)
    base_texts = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(40)]
    rows = [(n, "one", add_typos(rng, text)) for n, text in enumerate(base_texts * 3)]
    # A common prefix and suffix do not affect edit distance.
    padded_rows = [(n, block, "ab" * 100 + text + "a" * 500) for n, block, text in rows]
    split_spy = Mock(wraps=edit_distance._split_buckets)
    monkeypatch.setattr(edit_distance, "_split_buckets", split_spy)

    df = spark.createDataFrame(padded_rows, "n long, block string, text string")
    assert collect_sorted_rows(
        edit_distance.find_similar_pairs(df, "n", "block", "text")
    ) == find_near_pairs_brute_force(rows)
    assert split_spy.call_count <= 2


def test_concurrent_actions_preserve_order_and_propagate_properties_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("test.owner", "caller")
    assert run_concurrently(lambda: 1, lambda: sc.getLocalProperty("test.owner")) == [
        1,
        "caller",
    ]
    with pytest.raises(Crash):
        run_concurrently(lambda: 1, crash)


def test_concurrent_actions_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def set_and_get_property(value):
        sc.setLocalProperty("test.claim", value)
        barrier.wait()
        return sc.getLocalProperty("test.claim")

    assert run_concurrently(
        lambda: set_and_get_property("first"), lambda: set_and_get_property("second")
    ) == ["first", "second"]


@pytest.mark.parametrize("most_words", [0, 100])
def test_id_bitmap_is_exact_across_int64_range(spark, most_words):
    member_ids = [-(2**63), -1, 0, 63, 2**63 - 1]
    other_ids = [-65, 1, 64, 127, None]
    bitmap = IdBitmap(
        spark.createDataFrame([*member_ids, 0, None], "long"), "value", most_words
    )
    df = spark.createDataFrame(member_ids + other_ids, "long")
    assert collect_sorted_rows(bitmap.only(df, "value")) == list(zip(member_ids))
    assert collect_sorted_rows(bitmap.without(df, "value")) == list(zip(other_ids))


@pytest.mark.parametrize("collide", [False, True])
def test_dimension_lookup_handles_hash_collisions(
    spark, as_if_skewed, monkeypatch, collide
):
    if collide:
        monkeypatch.setattr(joins, "fingerprint", F.xxhash64)
    members = [("a", "b", 1), ("a", None, 2), (None, "a", 3)]
    dimension_df = spark.createDataFrame(
        members, "x string, y string, key long"
    ).coalesce(1)
    fact_df = dimension_df.union(dimension_df).drop("key")
    dimension = joins.Members.of(dimension_df, ["x", "y"], fact_df)
    assert dimension.by_hash is not collide
    assert collect_sorted_rows(
        joins.lookup_dimensions(fact_df, dimension)
    ) == collect_sorted_rows(dimension_df.union(dimension_df))
