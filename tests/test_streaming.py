"""Test streaming jobs across multiple micro-batches, including restarts and crash recovery."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.catalog import QUERIES
from forecourt.errors import NotAppendOnly
from forecourt.sources.layer import Layer
from forecourt.streaming import loads, queries
from forecourt.tables import TABLES_BY_NAME
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import (
    SAMPLE_SALES,
    create_arrow_table,
    assert_matches_sql,
    backdate,
    crash,
    expected_sql,
    collect_sorted_rows,
    staged,
    write_tables,
)

KEYS = ["model_id", "color_id", "customer_id"]


class FileStreamSource:
    """Edge-case tables, with one shuffled and streamed as three files, each a year older than the last."""

    def __init__(self, root: Path, streamed_table: str):
        self.complete = write_tables(root, EDGE_CASE_TABLES)
        self.output = root / "output"
        self.folder = root / "arriving"
        self._inbox = self.folder / f"{streamed_table}.parquet"
        self._inbox.mkdir(parents=True)
        for name in TABLES_BY_NAME.keys() - {streamed_table}:
            (self.folder / f"{name}.parquet").symlink_to(root / f"{name}.parquet")
        records = EDGE_CASE_TABLES[streamed_table]
        shuffled = random.Random(5).sample(records, len(records))
        self._batches = [
            create_arrow_table(TABLES_BY_NAME[streamed_table], shuffled[n::3])
            for n in range(3)
        ]

    def deliver(self):
        path = self._inbox / f"{len(self._batches)}.parquet"
        pq.write_table(self._batches.pop(), path)
        backdate(path, years=2 - len(self._batches))

    def run(self, spark, query):
        return query(spark, str(self.folder), str(self.output))


def run_with_crashes(spark, query, source, monkeypatch):
    """Run the query with injected crashes and return the rows after the first batch and the final result."""
    original_publish = Layer.publish

    def crash_after_publishing(layer, **kwargs):
        original_publish(layer, **kwargs)
        crash()

    source.deliver()
    first_batch_rows = collect_sorted_rows(source.run(spark, query))
    for failing_publish in (crash_after_publishing, crash):
        source.deliver()
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            patch.setattr(Layer, "publish", failing_publish)
            source.run(spark, query)
    return first_batch_rows, source.run(spark, query)


@pytest.mark.parametrize(
    ("query", "streamed"),
    [
        (queries.stream_csv_ingest, "csv_lines"),
        (queries.stream_car_colors, "raw_sales"),
        (queries.stream_brand_year_price, "snow_sales"),
        (queries.stream_monthly_price, "bridge_sales"),
        (queries.stream_customer_cars, "raw_sales"),
        (queries.stream_feed_health, "raw_sales"),
    ],
)
def test_stream_matches_sql_despite_out_of_order_batches_and_crashes(
    spark, tmp_path, monkeypatch, query, streamed
):
    source = FileStreamSource(tmp_path, streamed)
    _, result_df = run_with_crashes(spark, query, source, monkeypatch)
    assert_matches_sql(result_df, expected_sql(query), source.complete)


def test_streaming_warehouse_load_preserves_surrogate_keys(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(tmp_path, "raw_sales")
    query = queries.stream_snowflake_load
    first_batch_rows, sales_df = run_with_crashes(spark, query, source, monkeypatch)

    assert first_batch_rows and set(first_batch_rows) < set(
        collect_sorted_rows(sales_df)
    )
    sql_without_keys = (
        f"SELECT * EXCLUDE ({', '.join(KEYS)}) FROM ({expected_sql(query)})"
    )
    assert_matches_sql(sales_df.drop(*KEYS), sql_without_keys, source.complete)
    model_columns = ["brand_name", "model_name", "gasoline_consumption"]
    customer_columns = ["person_name", "phone"]
    for surrogate_key, natural_key_columns in zip(
        KEYS, (model_columns, ["color_name"], customer_columns)
    ):
        dimension_rows = set(
            collect_sorted_rows(sales_df, surrogate_key, *natural_key_columns)
        )
        assert sorted(row[0] for row in dimension_rows) == list(
            range(1, len(dimension_rows) + 1)
        )
        assert len({row[1:] for row in dimension_rows}) == len(dimension_rows)

    warehouse = Layer(spark, str(source.output))
    assert collect_sorted_rows(warehouse[loads.ORIGIN_CONFLICTS]) == [
        ("Duo", "Spain"),
        ("Duo", None),
    ]
    assert warehouse["snow_quarantine"].count() + sales_df.count() == len(
        EDGE_CASE_TABLES["raw_sales"]
    )


def test_late_arriving_earlier_line_replaces_stored_row(spark, stored, layer):
    lines_df = stored["csv_lines"]
    apply_batch = loads.stage_lines(lines_df).apply_batch
    for file_name in ("corrections.csv", "first.csv", "corrections.csv"):
        apply_batch(lines_df.filter(lines_df.file_name == file_name), layer)
    assert collect_sorted_rows(layer["raw_sales"].filter("id <= 2"), "id", "price") == [
        (1, 8100),
        (2, 10000),
    ]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_stream_without_input_files_returns_empty_table(spark, tmp_path, name):
    for table in TABLES_BY_NAME.keys() - {"csv_lines"}:
        (tmp_path / f"{table}.parquet").mkdir()
    assert QUERIES[name](spark, str(tmp_path)).isEmpty()


def test_stream_reads_only_committed_appends_and_raises_on_overwrite(
    spark, layer, tmp_path
):
    def count_streamed_rows():
        report_df = queries.stream_feed_health(
            spark, layer.path, str(tmp_path / "health")
        )
        return sum(row.staged_rows for row in report_df.collect())

    with layer.transaction():
        layer.declare("raw_sales", TABLES_BY_NAME["raw_sales"].schema)
    assert count_streamed_rows() == 0
    with layer.transaction():
        layer.append("raw_sales", staged(spark, SAMPLE_SALES[:2]))
    layer.reopen().append("raw_sales", staged(spark, SAMPLE_SALES))
    assert count_streamed_rows() == 2

    with layer.transaction():
        layer.append("raw_sales", staged(spark, SAMPLE_SALES[2:]))
    layer.compact()
    assert count_streamed_rows() == 6
    with layer.transaction():
        layer.replace("raw_sales", staged(spark, SAMPLE_SALES))
    with pytest.raises(NotAppendOnly):
        count_streamed_rows()
