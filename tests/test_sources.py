"""Tests for storage layers, scratch storage and the line-based CSV reader."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from forecourt.errors import ConfigurationError, MissingTable, StaleLayer
from forecourt.operators.concurrency import run_concurrently
from forecourt.sources import layer as layer_module
from forecourt.sources import scratch
from forecourt.sources.csv_files import read_csv_lines
from forecourt.sources.files import Folder
from forecourt.sources.layer import Layer
from forecourt.sources.stored import open_tables
from forecourt.sources.views import create_views
from tests.support import Crash, collect_tables, crash, collect_sorted_rows, settings


def test_changes_become_visible_atomically_on_publish(spark, layer):
    layer.replace_all({"a": spark.range(1), "b": spark.range(2)})
    assert not layer.reopen()
    layer.publish(step=1)

    layer.append("a", spark.range(5, 6))
    layer.drop("b")
    previous_snapshot = layer.reopen()
    layer.publish()
    assert collect_tables(previous_snapshot) == {"a": [(0,)], "b": [(0,), (1,)]}
    assert collect_tables(open_tables(spark, layer.path)) == {"a": [(0,), (5,)]}
    assert layer.reopen().marks == {"step": 1}


def test_failed_transaction_is_rolled_back(spark, layer):
    with layer.transaction(step=1):
        layer.replace("a", spark.range(1))
    with pytest.raises(Crash), layer.transaction():
        layer.drop("a")
        with layer.transaction(step=2):
            layer.replace("b", spark.range(2))
        crash()
    with layer.transaction():
        layer.replace("c", spark.range(0))

    published = layer.reopen()
    assert (published.version, published.marks) == (2, {"step": 1})
    assert collect_tables(published) == {"a": [(0,)], "c": []}
    with pytest.raises(MissingTable):
        published["b"]


def test_transaction_cleans_up_only_its_own_scratch_tables(spark, layer):
    def get_scratch_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    existing_df = scratch.materialize(spark.range(3))
    with layer.transaction():
        (transaction_df,) = run_concurrently(lambda: scratch.materialize(existing_df))
        layer.replace("a", transaction_df)
    assert (
        get_scratch_file(existing_df).exists()
        and not get_scratch_file(transaction_df).parent.exists()
    )
    assert collect_tables(layer.reopen()) == {"a": [(0,), (1,), (2,)]}


def test_folder_lists_only_known_tables_that_exist(spark, tmp_path):
    (tmp_path / "snow_sales.parquet").mkdir()
    (tmp_path / "unrelated.parquet").mkdir()
    assert list(open_tables(spark, str(tmp_path))) == ["snow_sales"]


def test_reopen_reads_latest_version(layer):
    for step in range(1, 13):
        layer.publish(step=step)
    assert layer.reopen().marks == {"step": 12}


def test_publish_rejects_stale_writer(spark, layer):
    concurrent_writer = layer.reopen()
    layer.replace("a", spark.range(1))
    concurrent_writer.replace("a", spark.range(2))
    layer.publish()
    with pytest.raises(StaleLayer):
        concurrent_writer.publish()
    assert collect_tables(layer.reopen()) == {"a": [(0,)]}


def test_upserts_replace_by_key_before_and_after_compaction(spark, layer, monkeypatch):
    monkeypatch.setattr(layer_module, "MAX_PATCHES", 2)
    expected = {}
    for step in range(5):
        layer.upsert(
            "t",
            spark.range(step, step + 3).select(F.lit(step).alias("at"), "id"),
            ["id"],
        )
        layer.publish()
        expected.update(dict.fromkeys(range(step, step + 3), step))
        assert collect_sorted_rows(layer.reopen()["t"], "id", "at") == sorted(
            expected.items()
        )


def test_appended_since_returns_only_new_rows_until_table_is_replaced(spark, layer):
    layer.append("t", spark.range(1))
    base_revision = layer.revision("t")
    assert layer.appended_since("t", base_revision).isEmpty()
    layer.append("t", spark.range(1, 2))
    assert collect_sorted_rows(layer.appended_since("t", base_revision)) == [(1,)]
    layer.compact()
    layer.append("t", spark.range(2, 3))
    assert collect_sorted_rows(layer.appended_since("t", base_revision)) == [(1,), (2,)]
    layer.replace("t", layer["t"])
    assert collect_sorted_rows(layer.appended_since("t", base_revision)) == [
        (0,),
        (1,),
        (2,),
    ]


def test_small_patches_are_merged_without_rewriting_the_table(
    spark, layer, monkeypatch
):
    monkeypatch.setattr(layer_module, "MAX_PATCHES", 2)
    layer.replace("t", spark.range(100_000).withColumn("at", F.lit(0)))
    original_parts = list(layer.listing("t").parts)
    for step in (1, 2, 3):
        layer.upsert(
            "t", spark.range(step, step + 2).withColumn("at", F.lit(step)), ["id"]
        )
    assert (layer.listing("t").parts, len(layer.listing("t").patches)) == (
        original_parts,
        1,
    )
    assert collect_sorted_rows(layer["t"].filter("id < 6"), "id", "at") == list(
        enumerate([0, 1, 2, 3, 3, 0])
    )


def test_reopen_advances_from_known_version_without_directory_listing(
    layer, monkeypatch
):
    layer.publish(step=1)
    stale_layer = layer.reopen()
    for step in (2, 3):
        layer.publish(step=step)
    monkeypatch.setattr(Folder, "last_name", crash)
    assert (stale_layer.reopen().marks, stale_layer.as_of(2).marks) == (
        {"step": 3},
        {"step": 2},
    )


def test_append_compacts_small_parts(spark, layer, monkeypatch):
    monkeypatch.setattr(layer_module, "MAX_SMALL_PARTS", 2)
    for step in range(4):
        assert collect_sorted_rows(layer.append("t", spark.range(step, step + 1))) == [
            (step,)
        ]
    assert len(layer.listing("t").parts) == 2
    assert collect_sorted_rows(layer["t"]) == [(0,), (1,), (2,), (3,)]


def test_views_and_compaction_preserve_appends_upserts_and_empty_tables(spark, layer):
    def create_range_df(first_id, last_id, text):
        return spark.range(first_id, last_id + 1).withColumn("text", F.lit(text))

    with layer.transaction():
        layer.append("snow_sales", create_range_df(1, 2, "old"))
        layer.append("snow_sales", create_range_df(3, 3, "added"))
        layer.upsert("snow_sales", create_range_df(2, 4, "newer"), ["id"])
        layer.upsert("snow_sales", create_range_df(4, 4, "newest"), ["id"])
        layer.declare("bridge_sales", spark.range(0).schema)
        layer.replace(
            "shop_colors", create_range_df(1, 1, "red"), partition_by=["text"]
        )
    expected_sales = [(1, "old"), (2, "newer"), (3, "newer"), (4, "newest")]

    create_views(layer, "mixed")
    expected = {
        "snow_sales": expected_sales,
        "bridge_sales": [],
        "colors": [(1, "red")],
    }
    assert (
        collect_tables({name: spark.table(f"mixed.{name}") for name in expected})
        == expected
    )

    layer.compact()
    listing = layer.reopen().listing("snow_sales")
    assert (len(listing.parts), listing.patches) == (1, [])
    assert collect_sorted_rows(layer.reopen()["snow_sales"]) == expected_sales


def test_layer_path_may_contain_glob_characters(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "sales [2022] {a,b}"))
    layer.replace("a", spark.range(1))
    layer.publish()
    assert collect_tables(layer.reopen()) == {"a": [(0,)]}


def test_scratch_path_uses_configured_shared_folder(spark, tmp_path):
    stub_session = SimpleNamespace(
        conf={scratch.SHARED_FOLDER_SETTING: str(tmp_path)},
        sparkContext=spark.sparkContext,
    )
    assert Path(scratch.new_scratch_path(stub_session, "scratch")).is_relative_to(
        tmp_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    files = {
        "a.csv": [f"é{number}" * (number % 7) for number in range(1, 400)],
        "b c.csv": ["header", "", "last"],
        "d.csv.gz": ["header", "packed"],
    }
    (tmp_path / "a.csv").write_text("\n".join(files["a.csv"]) + "\n", encoding="utf-8")
    (tmp_path / "b c.csv").write_bytes("\r\n".join(files["b c.csv"]).encode())
    (tmp_path / "d.csv.gz").write_bytes(
        gzip.compress("\n".join(files["d.csv.gz"]).encode())
    )
    (tmp_path / "empty.csv").touch()

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = collect_sorted_rows(read_csv_lines(spark, str(tmp_path)))
    expected = [
        line for file_lines in files.values() for line in enumerate(file_lines, start=1)
    ]
    assert [(line_no, text) for _, _, line_no, text in lines] == expected
    assert len({line_id for line_id, *_ in lines}) == len(expected)
    assert len({file_name for _, file_name, *_ in lines}) == len(files)
