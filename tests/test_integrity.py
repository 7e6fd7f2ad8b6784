"""Tests for pre-publish validation and the snapshots written by deletes and repairs."""

import pytest
from pyspark.sql import functions as F

from forecourt.plans.integrity import audits, deletes, duplicates
from forecourt.plans.integrity.validation import find_violations
from forecourt.tables import (
    BRIDGE_CAR_COLORS,
    BRIDGE_CARS,
    BRIDGE_TABLES,
    COLORS,
    CUSTOMERS,
    SNOW_MODELS,
    SNOWFLAKE_TABLES,
)
from tests.support import create_df, collect_sorted_rows


def test_validation_reports_each_constraint_violation(spark, stored):
    colors = [(1, "taken id"), (20, "red"), (21, None), (22, None), (None, "c" * 32)]
    car_colors = [(2, 2), (1, 20), (1, 20), (99, 21), (None, 1)]
    inserts = {
        COLORS.name: create_df(spark, COLORS, colors),
        BRIDGE_CAR_COLORS.name: create_df(spark, BRIDGE_CAR_COLORS, car_colors),
    }
    assert find_violations(BRIDGE_TABLES, inserts, stored) == {
        "shop_colors.color_id is null": 1,
        "shop_colors.color_id is repeated": 1,
        "shop_colors.color_name is null": 2,
        "shop_colors.color_name is repeated": 1,
        "shop_colors.color_name is too long": 1,
        "bridge_car_colors.car_id is null": 1,
        "bridge_car_colors.car_id+color_id is repeated": 2,
        "bridge_cars.car_id is referred to but missing": 1,
    }


def test_validation_ignores_existing_violations_and_null_foreign_keys(spark, stored):
    cars_df = create_df(
        spark, BRIDGE_CARS, [(20, None, None, 1), (21, 1, None, 1), (22, 1, None, 1)]
    )
    assert find_violations(BRIDGE_TABLES, {BRIDGE_CARS.name: cars_df}, stored) == {}


def test_audit_is_empty_for_valid_primary_keys(stored):
    violations_df = audits.find_primary_key_violations(stored, SNOWFLAKE_TABLES)
    assert violations_df.isEmpty()
    assert (
        violations_df.dtypes
        == audits.find_primary_key_violations(stored, BRIDGE_TABLES).dtypes
    )


def test_delete_skips_sold_car_and_cascades_to_unsold_car_colors(stored, layer):
    deletes.delete_rows(
        stored, BRIDGE_TABLES, BRIDGE_CARS, F.col("car_id").isin(1, 3), layer
    )
    deleted_ids = {
        name: collect_sorted_rows(
            stored[name].exceptAll(layer.reopen()[name]), "car_id"
        )
        for name in ("bridge_cars", "bridge_car_colors")
    }
    assert deleted_ids == {
        "bridge_cars": [(3,)],
        "bridge_car_colors": [(3,), (3,), (3,)],
    }


def test_color_delete_is_idempotent(stored, layer):
    def delete_red(tables):
        deletes.delete_rows(
            tables, BRIDGE_TABLES, COLORS, F.col("color_name") == " red", layer
        )
        return collect_sorted_rows(
            layer["shop_colors"], "color_id"
        ), collect_sorted_rows(layer["bridge_car_colors"])

    colors, car_colors = delete_red(stored)
    assert colors == [(4,), (5,), (6,), (7,)]
    assert delete_red(layer.reopen()) == (colors, car_colors)


def test_purge_quarantines_all_orphans_without_data_loss(stored, layer):
    deletes.purge_orphans(stored, SNOWFLAKE_TABLES, layer)
    assert audits.find_foreign_key_violations(
        layer.reopen(), SNOWFLAKE_TABLES
    ).isEmpty()
    for table in SNOWFLAKE_TABLES:
        df = layer[table.name]
        if table.foreign_keys:
            df = df.unionByName(
                layer[deletes.quarantine_table_name(table)].drop("cause")
            )
        assert collect_sorted_rows(df) == collect_sorted_rows(stored[table.name])


@pytest.mark.usefixtures("as_if_large")
def test_merge_rerun_duplicates_is_idempotent(stored, layer):
    duplicates.merge_rerun_duplicates(stored, layer)
    assert collect_sorted_rows(layer[duplicates.survivor_table_name(SNOW_MODELS)]) == [
        (3, 2),
        (5, 4),
    ]
    assert collect_sorted_rows(layer[duplicates.survivor_table_name(CUSTOMERS)]) == [
        (3, 1),
        (5, 4),
    ]
    repaired_sales = collect_sorted_rows(layer["snow_sales"])

    second_run_df = duplicates.merge_rerun_duplicates(layer.reopen(), layer)
    assert second_run_df.filter("changed").isEmpty()
    assert collect_sorted_rows(layer["snow_sales"]) == repaired_sales


def test_bridge_merge_deduplicates_cars_customers_and_car_colors(stored, layer):
    duplicates.merge_bridge_duplicates(stored, layer)
    repaired = layer.reopen()
    assert audits.find_duplicate_natural_keys(
        repaired, (BRIDGE_CARS, CUSTOMERS)
    ).isEmpty()
    violations_df = audits.find_primary_key_violations(repaired, (BRIDGE_CAR_COLORS,))
    assert violations_df.filter("row_count > 1").isEmpty()
    assert collect_sorted_rows(
        repaired["bridge_sales"].filter("sale_id = 1"), "car_id"
    ) == [(1,), (2,)]
