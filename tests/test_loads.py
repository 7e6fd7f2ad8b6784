"""Tests for load outputs, idempotency and failure recovery. All customer data is synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.errors import ConstraintViolation, TableExists, UnbalancedLoad
from forecourt.plans.loads import (
    gate,
    migration,
    partial_loads,
    reconciliation,
    warehouse,
)
from forecourt.plans.loads.designs import BRIDGE, SNOWFLAKE
from forecourt.plans.loads.load import Load
from forecourt.plans.loads.typed_table import QUARANTINE, append_batch, create_table
from forecourt.plans.reports.flat import flat_sales
from forecourt.sources.layer import Layer
from forecourt.tables import FEED_COLUMNS, RAW_SALES, SNOW_SALES
from tests.support import (
    SAMPLE_SALES,
    Crash,
    collect_tables,
    crash,
    collect_sorted_rows,
    settings,
    get_shuffle_columns,
    staged,
)

# Each row shares a model name, phone, customer name or price with a row in SAMPLE_SALES.
NEAR_DUPLICATE_SALES = [
    '7,"Orbis Nova, red",8.0,15000,2022-03-01,Di Fox,+1-555-0104,0,null',
    '8,"Alto Nova, red",7.6,11000,2022-03-01,Ed Lee,+1-555-0101,null,Germany',
    '9,"Alto Nova, blue",7.5,10000,2022-03-01,Ann Lee,+7-555-0105,100,Germany',
    '10,"Orbis 900, white",12.0,10000,2022-03-01,Di Fox,+1-555-0104,0,null',
]
SALE_WITHOUT_PHONE = '11,"Alto Nova, green",7.5,11000,2022-03-01,Di Fox,null,0,Germany'


def test_quality_gate_loads_valid_feed_and_skips_invalid_feed(spark, layer):
    raw_df = staged(spark, SAMPLE_SALES + NEAR_DUPLICATE_SALES)
    gate.load_if_valid(raw_df, layer)
    flat_df = flat_sales(layer.child("snowflake")).drop("sale_year")
    assert collect_sorted_rows(flat_df) == collect_sorted_rows(raw_df, *FEED_COLUMNS)
    assert layer.child("bridge")["bridge_sales"].count() == 10
    assert layer.child("bridge")["bridge_car_colors"].count() == 9

    gate.load_if_valid(staged(spark, [SAMPLE_SALES[0], SALE_WITHOUT_PHONE]), layer)
    assert collect_sorted_rows(
        layer.reopen()[gate.VALIDATION_RESULTS].filter("bad_rows > 0 OR may_load")
    ) == [
        ("bridge", "null_phone", 1, False),
        ("snowflake", "null_phone", 1, False),
    ]
    assert layer.child("snowflake").version == layer.child("bridge").version == 1


@pytest.mark.parametrize("design", [SNOWFLAKE, BRIDGE], ids=lambda design: design.name)
def test_append_preserves_existing_rows_and_is_idempotent(spark, stored, layer, design):
    def append_and_collect(lines):
        warehouse.append(staged(spark, lines), design, layer.reopen(), seed=stored)
        return collect_tables(layer.reopen())

    first_run = append_and_collect([*SAMPLE_SALES, SALE_WITHOUT_PHONE])
    for table in design.tables:
        existing_df = stored[table.name]
        assert existing_df.exceptAll(layer.reopen()[table.name]).isEmpty()
    assert len(first_run[design.sales.name]) == stored[design.sales.name].count() + 6
    assert [(row[0], row[-1]) for row in first_run[design.quarantine]] == [
        (11, "null_phone")
    ]
    assert append_and_collect([*SAMPLE_SALES, SALE_WITHOUT_PHONE]) == first_run

    corrected_run = append_and_collect(
        [*SAMPLE_SALES, SALE_WITHOUT_PHONE.replace("Di Fox,null", "Di Fox,+1-555-0104")]
    )
    assert (
        len(corrected_run[design.sales.name]) == len(first_run[design.sales.name]) + 1
    )
    assert corrected_run["shop_customers"] == first_run["shop_customers"]
    assert corrected_run[design.quarantine] == []


def test_rebuild_distributes_skewed_sales_across_tasks(spark, as_if_large, layer):
    skewed_value = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    template_row = staged(spark, SAMPLE_SALES[:1]).drop("id").first().asDict()
    raw_df = (
        spark.range(30_000, numPartitions=16)
        .withColumns({column: F.lit(value) for column, value in template_row.items()})
        .withColumns({"price": skewed_value, "phone": skewed_value.cast("string")})
        .to(RAW_SALES.schema)
    )
    # With one task per scratch file, the output files reflect the partitioning of the last join.
    cluster_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with settings(spark, cluster_conf):
        warehouse.rebuild(raw_df, BRIDGE, layer)

    rows_per_task = collect_sorted_rows(
        layer["bridge_sales"].groupBy(F.input_file_name()).count(), "count"
    )
    assert sum(count for (count,) in rows_per_task) == 30_000
    assert max(rows_per_task) < (30_000 / 6,)


def test_append_skips_rows_loaded_by_rebuild(spark, layer):
    warehouse.rebuild(staged(spark, SAMPLE_SALES[1:3]), SNOWFLAKE, layer)
    # The first append assigns surrogate key 4 to staged ID 1. Staged ID 4 must still be loaded.
    for lines in (SAMPLE_SALES[:3], SAMPLE_SALES):
        warehouse.append(staged(spark, lines), SNOWFLAKE, layer.reopen())
    flat_df = flat_sales(layer.reopen())
    value_columns = FEED_COLUMNS[1:]
    assert collect_sorted_rows(flat_df, *value_columns) == collect_sorted_rows(
        staged(spark, SAMPLE_SALES), *value_columns
    )


@pytest.mark.parametrize(
    "ids", [[1, 3, 5], [-(2**62), 3, 2**62]], ids=["dense", "sparse"]
)
def test_append_assigns_consecutive_sale_ids(spark, stored, layer, ids):
    lines = [f"{staged_id}{SAMPLE_SALES[0][1:]}" for staged_id in ids]
    warehouse.append(staged(spark, lines), SNOWFLAKE, layer, seed=stored)
    assert collect_sorted_rows(layer[SNOWFLAKE.append_log], "id", "sale_id") == list(
        zip(ids, [12, 13, 14])
    )


def test_append_supports_both_designs_in_one_layer(spark, layer):
    for design in (SNOWFLAKE, BRIDGE):
        warehouse.append(staged(spark, SAMPLE_SALES), design, layer)
    expected_counts = {"snow_sales": 6, "bridge_sales": 6, "shop_customers": 4}
    assert {name: layer[name].count() for name in expected_counts} == expected_counts


def test_failed_append_publishes_nothing_and_can_be_retried(
    spark, stored, layer, monkeypatch
):
    raw_df = staged(
        spark, [SAMPLE_SALES[0].replace("Germany", "Spain"), SAMPLE_SALES[3]]
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Layer, "publish", crash)
        warehouse.append(raw_df, SNOWFLAKE, layer.reopen(), seed=stored)
    assert not layer.reopen()

    warehouse.append(raw_df, SNOWFLAKE, layer, seed=stored)
    assert layer["snow_sales"].count() == stored["snow_sales"].count() + 2
    # Alto keeps its country. Brand ID 6 and country ID 6 are skipped because orphans reference them.
    assert collect_sorted_rows(
        layer["snow_brands"].exceptAll(stored["snow_brands"])
    ) == [(7, "Volt", 8)]


def test_merge_customers_is_idempotent(spark, stored, layer):
    raw_df = staged(spark, [*SAMPLE_SALES, SALE_WITHOUT_PHONE])
    partial_loads.merge_customers(raw_df, layer, seed=stored)
    first_run = collect_tables(layer)
    assert first_run[partial_loads.REJECTED] == [("Di Fox", None, "null_phone", 1)]
    partial_loads.merge_customers(raw_df, layer, seed=stored)
    assert collect_tables(layer.reopen()) == first_run


def test_load_car_colors_writes_the_returned_pairs(stored, layer):
    pairs_df = partial_loads.load_car_colors(stored["raw_sales"], layer).drop("sales")
    written_df = (
        layer["bridge_car_colors"]
        .join(layer["shop_colors"], "color_id")
        .join(layer["bridge_cars"], "car_id")
        .join(layer["bridge_brands"], "brand_id")
    )
    assert collect_sorted_rows(written_df, *pairs_df.columns) == collect_sorted_rows(
        pairs_df
    )


def test_typed_table_appends_batches_atomically(spark, layer):
    def create_batch(*rows):
        columns = ["sale_id long", "price string", "discount string"][: len(rows[0])]
        sales_df = spark.createDataFrame(rows, ", ".join(columns))
        return sales_df.withColumn("sale_date", F.lit("2022-01-01"))

    create_table(SNOW_SALES, layer)
    assert layer.reopen()["snow_sales"].schema == SNOW_SALES.schema
    with pytest.raises(TableExists):
        create_table(SNOW_SALES, layer.reopen())

    append_batch(create_batch((1, "5"), (2, None)), SNOW_SALES, layer)
    with pytest.raises(ConstraintViolation, match="sale_id is repeated"):
        append_batch(create_batch((9, "5"), (1, "5")), SNOW_SALES, layer)
    append_batch(
        create_batch((3, "5", "0.125"), (4, "5", None), (5, "5", "1e9")),
        SNOW_SALES,
        layer,
    )

    published = layer.reopen()
    discounts = collect_sorted_rows(published["snow_sales"], "sale_id", "discount")
    assert discounts == [(1, 0), (3, Decimal("0.13")), (4, None)]
    assert collect_sorted_rows(published[QUARANTINE], "reasons") == [
        ("discount_overflow",),
        ("null_price",),
    ]


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.filter("sale_id <> 1"),
        lambda df: df.withColumn("price", F.col("price") + Decimal("0.0001")),
        lambda df: df.union(df.withColumn("sale_id", F.col("sale_id") + 100)),
    ],
    ids=["lost sale", "changed price", "invented sale"],
)
def test_control_totals_detect_corrupted_load(spark, damage):
    raw_df = staged(spark, SAMPLE_SALES)
    sales_df = raw_df.filter("id < 6").selectExpr("id AS sale_id", "price")
    rejected_df = raw_df.filter("id = 6")
    reconciliation.validate_control_totals(
        reconciliation.control_totals(raw_df, sales_df, rejected_df)
    )
    with pytest.raises(UnbalancedLoad):
        reconciliation.validate_control_totals(
            reconciliation.control_totals(raw_df, damage(sales_df), rejected_df)
        )


def test_migration_accounts_for_every_sale(stored, layer):
    migration.migrate_to_snowflake(stored, layer)
    assert collect_sorted_rows(
        layer[migration.QUARANTINE], "old_sale_id", "reasons"
    ) == [
        (2, "no_label"),
        (4, "null_price"),
        (5, "no_car"),
        (6, "no_car,null_sale_date"),
        (7, "null_sale_date"),
    ]
    assert layer["snow_sales"].count() + 5 == stored["bridge_sales"].distinct().count()
    split_brands = collect_sorted_rows(
        layer[migration.SPLIT_BRANDS], "brand_name", "country_name"
    )
    assert split_brands == [("Alto", "Germany"), ("Alto", "Spain")]
    for table_name in ("shop_colors", "shop_customers"):
        assert collect_sorted_rows(layer.reopen()[table_name]) == collect_sorted_rows(
            stored[table_name]
        )


def test_append_excludes_wide_columns_from_sales_shuffles(
    spark, stored, layer, as_if_large, capsys
):
    sales = BRIDGE.tally(staged(spark, SAMPLE_SALES))
    keyed_df = BRIDGE.add_dimensions(Load(layer, BRIDGE.tables, stored), sales)
    sales_shuffles = [
        columns
        for columns in get_shuffle_columns(keyed_df, capsys)
        if "sale_date" in columns
    ]
    wide_columns = {"person_name", "phone", "brand_name", "color_name", "stored_colors"}
    assert sales_shuffles and not wide_columns & set().union(*sales_shuffles)
