"""Tests for report scan pruning and incremental report refresh."""

from decimal import Decimal

import pytest

from forecourt.functions.money import DiscountUnit
from forecourt.plans.reports import bridge, flat, refresh, shared, snowflake
from forecourt.sources.folder import TableFolder
from forecourt.sources.layer import Layer
from tests.support import (
    SAMPLE_SALES,
    Crash,
    collect_tables,
    get_physical_plan,
    collect_sorted_rows,
    staged,
    write_tables,
)


def test_reports_push_down_filters_and_prune_columns(stored, capsys):
    snowflake_plan = get_physical_plan(snowflake.monthly_price(stored, 2021), capsys)
    assert "GreaterThanOrEqual(sale_date,2021-01-01)" in snowflake_plan
    assert "struct<price:decimal(18,4),sale_date:date>" in snowflake_plan
    bridge_plan = get_physical_plan(
        bridge.monthly_price(stored, DiscountUnit.PERCENT), capsys
    )
    assert "LessThanOrEqual(sale_date,2022-12-31)" in bridge_plan
    by_prefix_df = shared.customers_by_prefix(stored["shop_customers"], "+7")
    assert "StringStartsWith(phone,+7)" in get_physical_plan(by_prefix_df, capsys)


@pytest.mark.parametrize("design", [snowflake, bridge], ids=["snowflake", "bridge"])
def test_reports_handle_empty_warehouse(spark, tmp_path, design):
    tables = TableFolder(spark, write_tables(tmp_path, {}))
    reports = collect_tables(
        design.standard_reports(tables, DiscountUnit.PERCENT, 2022)
    )
    non_empty_reports = {name: rows for name, rows in reports.items() if rows}
    assert non_empty_reports == {
        "missing_consumption": [(None,)],
        "customers_by_prefix": [(0,)],
    }


def test_year_filter_prunes_flat_sales_partitions(stored, layer, capsys):
    flat.export_by_year(flat.flat_sales(stored), layer)
    sales_2023_df = layer.reopen()[flat.FLAT_SALES].filter("sale_year = 2023")
    assert "PartitionFilters: [isnotnull(sale_year" in get_physical_plan(
        sales_2023_df, capsys
    )
    assert collect_sorted_rows(sales_2023_df, "sale_id") == [(6,)]


def test_refresh_resumes_idempotently_and_includes_late_arriving_sales(
    spark, layer, monkeypatch
):
    raw_df = staged(spark, SAMPLE_SALES[:1], "2021-12-31T23:59:59.999999")
    raw_df = raw_df.union(staged(spark, SAMPLE_SALES[1:2], "2022-01-05"))
    original_publish = Layer.publish

    def fail_after_first_batch(self, **marks):
        if self[refresh.REVISIONS].count() > 1:
            raise Crash
        original_publish(self, **marks)

    def refresh_and_collect(sales_df):
        refresh.refresh_brand_year_price(sales_df, layer.reopen())
        return collect_sorted_rows(
            layer.reopen()[refresh.REPORT], "year", "sales", "price_avg"
        )

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Layer, "publish", fail_after_first_batch)
        refresh_and_collect(raw_df)
    assert collect_sorted_rows(layer.reopen()[refresh.REVISIONS], "load_year") == [
        (2021,)
    ]

    assert (
        refresh_and_collect(raw_df)
        == refresh_and_collect(raw_df)
        == [(2021, 1, 8100), (2022, 1, 10000)]
    )
    late_sales_df = staged(spark, SAMPLE_SALES[2:3], "2022-11-11")
    assert refresh_and_collect(late_sales_df) == [
        (2021, 1, 8100),
        (2022, 2, Decimal("15000.01")),
    ]


def test_refresh_includes_sales_regardless_of_load_time(spark, layer):
    initial_df = staged(spark, SAMPLE_SALES[1:2], "2023-06-01")
    same_load_time_df = initial_df.union(staged(spark, SAMPLE_SALES[2:4], "2023-06-01"))
    earlier_year_df = staged(spark, SAMPLE_SALES[:1], "2021-12-31")
    backdated_df = staged(spark, SAMPLE_SALES[4:], "2023-02-01").union(earlier_year_df)
    for sales_df in (initial_df, same_load_time_df, backdated_df):
        refresh.refresh_brand_year_price(sales_df, layer.reopen())
    assert collect_sorted_rows(layer.reopen()[refresh.REPORT].drop("price_sum")) == [
        ("Alto", 2021, 1, 8100),
        ("Alto", 2022, 2, Decimal("15000.01")),
        ("Orbis", 2022, 1, 50000),
        ("Volt", 2022, 1, 32000),
        ("Volt", 2023, 1, 39900),
    ]
