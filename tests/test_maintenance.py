"""Tests for warehouse maintenance jobs and the downstream queries that read their output."""

import pytest
from pyspark.sql import functions as F

from forecourt.catalog import QUERIES
from forecourt.errors import ConstraintViolation, UnbalancedLoad
from forecourt.functions.money import DiscountUnit
from forecourt.plans.integrity import audits, maintenance, restoration
from forecourt.plans.integrity.deletes import quarantine_table_name
from forecourt.plans.loads import corrections
from forecourt.plans.loads.designs import SNOWFLAKE
from forecourt.plans.reports import bridge, snowflake
from forecourt.plans.reports.flat import flat_sales
from forecourt.tables import (
    BRIDGE_CARS,
    BRIDGE_TABLES,
    SNOW_BRANDS,
    SNOW_SALES,
    SNOWFLAKE_TABLES,
)
from tests.support import (
    SAMPLE_SALES,
    collect_tables,
    create_csv_lines_df,
    collect_sorted_rows,
    get_shuffle_columns,
    staged,
    write_tables,
)

PERCENT = DiscountUnit.PERCENT


@pytest.mark.parametrize(
    ("name", "design", "reports"),
    [
        ("delete_cars_guarded", BRIDGE_TABLES, bridge),
        ("delete_colors_cascade", BRIDGE_TABLES, bridge),
        ("repair_bridge_duplicates", BRIDGE_TABLES, bridge),
        ("repair_rerun_duplicates", SNOWFLAKE_TABLES, snowflake),
    ],
)
def test_reports_and_audits_run_on_maintenance_output(
    spark, awkward_folder, layer, name, design, reports
):
    QUERIES[name](spark, awkward_folder, layer.path)
    output = layer.reopen()
    results = collect_tables(
        reports.standard_reports(output, PERCENT, 2022)
        | audits.build_audits(output, design)
    )
    assert (
        len(results) == 11
        and results["brand_year_price"]
        and results["audit_foreign_keys"]
    )


def test_maintenance_logs_changes_and_is_idempotent(
    spark, awkward_folder, stored, layer
):
    QUERIES["delete_and_report"](spark, awkward_folder, layer.path)
    first_run = layer.reopen()
    assert collect_sorted_rows(first_run["survivors_bridge_cars"]) == [(3, 2)]
    statuses = collect_sorted_rows(
        first_run[maintenance.deletion_log_name(BRIDGE_CARS)], "row_id", "status"
    )
    assert statuses == [(1, "blocked"), (2, "blocked"), (6, "blocked"), (8, "deleted")]

    QUERIES["delete_and_report"](spark, layer.path, layer.path)
    for name in [
        *(table.name for table in BRIDGE_TABLES),
        "audit_foreign_keys",
        "customer_cars",
    ]:
        assert collect_sorted_rows(layer.reopen()[name]) == collect_sorted_rows(
            first_run[name]
        )

    with pytest.raises(UnbalancedLoad):
        maintenance.validate_maintenance(
            stored, {**first_run, "bridge_sales": first_run["bridge_sales"].distinct()}
        )
    orphans_df = first_run["audit_foreign_keys"].withColumn("missing_id", F.lit(1))
    with pytest.raises(ConstraintViolation):
        maintenance.validate_maintenance(
            stored, {**first_run, "audit_foreign_keys": orphans_df}
        )


def test_maintenance_may_reduce_but_not_increase_orphans(spark, tmp_path, layer):
    tables = {
        "bridge_brands": [(1, "Alto Nova", "Germany")],
        "bridge_cars": [(1, 1, "7.5", "9000"), (2, 1, "7.5", "20000")],
        "bridge_car_colors": [(1, 14), (2, 14)],
    }
    summary_df = QUERIES["delete_and_report"](
        spark, write_tables(tmp_path, tables), layer.path
    )
    assert collect_sorted_rows(summary_df) == [
        ("Alto Nova", 1, 20000, 20000, 0, 0, 0, None)
    ]
    after = layer.reopen()
    assert collect_sorted_rows(after["audit_foreign_keys"]) == [
        ("bridge_car_colors", "color_id", 14, 1)
    ]

    extra_orphan_df = after["audit_foreign_keys"].withColumn("orphan_rows", F.lit(2))
    with pytest.raises(ConstraintViolation):
        maintenance.validate_maintenance(
            after, {**after, "audit_foreign_keys": extra_orphan_df}
        )


def test_restore_constraints_is_idempotent(spark, awkward_folder, stored, layer):
    QUERIES["restore_constraints"](spark, awkward_folder, layer.path)
    first_run = layer.reopen()
    assert collect_sorted_rows(first_run[quarantine_table_name(SNOW_BRANDS)]) == [
        (3, None, 3, "null_value"),
        (4, "Lost", 6, "orphan"),
    ]
    # The three Nova models only match after the two Germany rows, then the two Alto rows, are merged.
    model_survivors_df = first_run[restoration.SURVIVORS].filter(
        "table_name = 'snow_models'"
    )
    assert collect_sorted_rows(model_survivors_df, "row_id", "survivor_id") == [
        (2, 1),
        (3, 1),
        (5, 4),
    ]
    assert collect_sorted_rows(first_run["snow_sales"], *SNOW_SALES.columns[:4]) == [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (9, None, 1, 7),
        (10, 9, 1, 1),
    ]

    rerun_df = QUERIES["restore_constraints"](spark, layer.path, layer.path)
    assert set(collect_sorted_rows(rerun_df, "outcome")) == {("kept",)}
    with pytest.raises(UnbalancedLoad):
        restoration.validate_sales_totals(
            stored["snow_sales"].filter("sale_id > 1"), first_run
        )


def test_corrections_match_full_reload_and_preserve_keys(spark, layer):
    initial_lines = [
        *SAMPLE_SALES[:4],
        SAMPLE_SALES[4].replace("USA", "Peru"),
        SAMPLE_SALES[5],
    ]
    corrections.load_for_corrections(staged(spark, initial_lines), layer, PERCENT)
    before = collect_tables(layer)

    # Update a price, null another, resolve a conflict, change a brand's country and add a sale.
    corrected_lines = [
        SAMPLE_SALES[0].replace("8100.00", "9000"),
        SAMPLE_SALES[2].replace("20000.01", "null"),
        SAMPLE_SALES[4].replace("Bo Kim", "Abe Kim"),
        SAMPLE_SALES[5].replace("0,null", "0,Chile"),
        "7" + SAMPLE_SALES[1][1:],
    ]
    lines_df = create_csv_lines_df(spark, {"f": [*corrected_lines, "broken"]})
    corrections.apply_corrections(lines_df, layer, PERCENT)
    after = collect_tables(layer)
    reloaded = layer.child("fresh")
    corrections.load_for_corrections(
        staged(spark, [*corrected_lines, initial_lines[1], initial_lines[3]]),
        reloaded,
        PERCENT,
    )

    for name in snowflake.standard_reports(reloaded, PERCENT, 2022):
        assert after[name] == collect_sorted_rows(reloaded[name])
    assert collect_sorted_rows(flat_sales(layer)) == collect_sorted_rows(
        flat_sales(reloaded)
    )
    assert [len(after[t.name]) for t in SNOWFLAKE.tables] == [
        reloaded[t.name].count() for t in SNOWFLAKE.tables
    ]
    assert [row[:2] for row in after["shop_customers"]] == [
        (1, "Ann Lee"),
        (3, "Di Fox"),
        (4, "Abe Kim"),
        (5, "Cy Roy"),
    ]
    change_log_df = layer[corrections.SALE_CHANGES]
    assert collect_sorted_rows(
        change_log_df, "sale_id", "action", "old.price", "new.price"
    ) == [
        (1, "replaced", 8100, 9000),
        (3, "withdrawn", before["snow_sales"][2][4], None),
        (4, "added", None, 32000),
        (5, "added", None, 39900),
        (7, "added", None, 10000),
    ]
    assert collect_sorted_rows(layer[SNOWFLAKE.quarantine], "id", "reasons") == [
        (3, "null_price")
    ]
    assert collect_sorted_rows(layer["bad_lines"], "line_text") == [("broken",)]
    assert collect_tables(layer.as_of(1)) == before

    corrections.apply_corrections(lines_df, layer, PERCENT)
    assert collect_tables(layer.reopen()) == after


def test_corrections_do_not_shuffle_unaffected_sales(
    spark, layer, as_if_large, monkeypatch, capsys
):
    corrections.load_for_corrections(staged(spark, SAMPLE_SALES), layer, PERCENT)
    written, original_replace = {}, layer.replace

    def spy_on_replace(name, df):
        written[name] = df
        return original_replace(name, df)

    monkeypatch.setattr(layer, "replace", spy_on_replace)
    lines_df = create_csv_lines_df(
        spark, {"f": [SAMPLE_SALES[0].replace("8100.00", "9000")]}
    )
    corrections.apply_corrections(lines_df, layer, PERCENT)
    assert collect_sorted_rows(layer["snow_sales"], "sale_id", "price")[:2] == [
        (1, 9000),
        (2, 10000),
    ]
    assert get_shuffle_columns(written["snow_sales"], capsys) == []
    assert get_shuffle_columns(written["shop_customers"], capsys) == []
    assert (
        sum(
            "car" in columns
            for columns in get_shuffle_columns(written["customer_cars"], capsys)
        )
        == 1
    )
