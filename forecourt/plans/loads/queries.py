"""Entry points that run loads on a directory of tables. Each reads back and returns its output."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.money import DiscountUnit
from forecourt.plans.loads import (
    corrections,
    gate,
    migration,
    partial_loads,
    preparation,
    reconciliation,
    warehouse,
)
from forecourt.plans.loads.designs import BRIDGE, SNOWFLAKE, WarehouseDesign
from forecourt.plans.loads.dimensions import CUSTOMER_KEY, MODEL_KEY
from forecourt.plans.loads.end_to_end import run_end_to_end
from forecourt.plans.parents import join_parent_tables
from forecourt.sources.layer import Layer
from forecourt.sources.stored import open_tables
from forecourt.tables import BRIDGE_CARS, BRIDGE_SALES, SNOW_MODELS, SNOW_SALES


def snowflake_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the snowflake warehouse and reports from CSV; return prices by brand and year."""
    lines = open_tables(spark, data_dir)["csv_lines"]
    return _brand_year_report(run_end_to_end(lines, SNOWFLAKE, Layer(spark, output)))


def bridge_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the bridge warehouse and reports from CSV; return prices by label and year."""
    lines = open_tables(spark, data_dir)["csv_lines"]
    return _brand_year_report(run_end_to_end(lines, BRIDGE, Layer(spark, output)))


def snowflake_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the snowflake warehouse from staging; return each sale with its keys and names."""
    layer = Layer(spark, output)
    warehouse.rebuild(_staged(spark, data_dir), SNOWFLAKE, layer)
    key_columns = [
        "sale_id",
        "country_id",
        "brand_id",
        "model_id",
        "color_id",
        "customer_id",
    ]
    dimension_columns = ["country_name", *MODEL_KEY, "color_name", *CUSTOMER_KEY]
    return join_parent_tables(layer, SNOW_SALES).select(
        *key_columns, *dimension_columns, "price", "sale_date", "discount"
    )


def bridge_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the bridge warehouse from staging; return each sale with its car and customer."""
    layer = Layer(spark, output)
    warehouse.rebuild(_staged(spark, data_dir), BRIDGE, layer)
    color_counts = (
        layer["bridge_car_colors"]
        .groupBy("car_id")
        .agg(F.count("*").alias("color_count"))
    )
    cars = layer["bridge_cars"].join(color_counts, "car_id")
    sales = join_parent_tables(ChainMap({"bridge_cars": cars}, layer), BRIDGE_SALES)
    key_columns = ["sale_id", "brand_id", "car_id", "customer_id"]
    car_columns = [
        "brand_name",
        "origin",
        "gasoline_consumption",
        "price",
        "color_count",
    ]
    return sales.select(
        *key_columns, *car_columns, *CUSTOMER_KEY, "sale_date", "discount"
    )


def snowflake_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append staged sales to a copy of the snowflake warehouse; return their assigned keys."""
    key_columns = ["id", "sale_id", "model_id", "color_id", "customer_id"]
    flag_columns = ["new_model", "new_color", "new_customer"]
    return _append(spark, data_dir, SNOWFLAKE, output).select(
        *key_columns, *flag_columns, "price", "sale_date"
    )


def bridge_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append staged sales to a copy of the bridge warehouse; return their assigned keys."""
    key_columns = ["id", "sale_id", "car_id", "color_id", "customer_id"]
    flag_columns = ["new_car", "new_color", "new_customer", "new_pair"]
    return _append(spark, data_dir, BRIDGE, output).select(
        *key_columns, *flag_columns, "sale_date"
    )


def restate_after_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    unit: DiscountUnit = DiscountUnit.FRACTION,
) -> DataFrame:
    """Apply CSV corrections to a loaded snowflake warehouse; compare prices before and after."""
    tables = open_tables(spark, data_dir)
    layer = Layer(spark, output)
    if corrections.LOADED_VERSION not in layer.marks:
        corrections.load_for_corrections(tables["raw_sales"], layer, unit)
    corrections.apply_corrections(tables["csv_lines"], layer, unit)
    return corrections.compare_brand_year_metrics(
        layer.as_of(layer.marks[corrections.LOADED_VERSION]), layer
    )


def strict_load_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the staged rows that violate each rule; load a warehouse only if there are none."""
    layer = Layer(spark, output)
    gate.load_if_valid(_staged(spark, data_dir), layer)
    return layer[gate.VALIDATION_RESULTS]


def load_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the snowflake warehouse and reconcile row counts and price totals per load date."""
    layer = Layer(spark, output)
    reconciliation.rebuild_and_reconcile(_staged(spark, data_dir), layer)
    return layer[reconciliation.CONTROL_TOTALS]


def staging_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate staged rows against the snowflake rules; return rejected ids and their reasons."""
    layer = Layer(spark, output)
    preparation.quarantine_invalid_rows(_staged(spark, data_dir), SNOWFLAKE, layer)
    return layer[SNOWFLAKE.quarantine].select("id", "reasons")


def parse_auto(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and store the brand, model, colour and label from each staged sale's car text."""
    layer = Layer(spark, output)
    preparation.store_parsed_cars(_staged(spark, data_dir), layer)
    return layer[preparation.PARSED_CARS]


def model_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only countries, brands and models; return each model with its brand and country."""
    layer = Layer(spark, output)
    partial_loads.load_models(_staged(spark, data_dir), layer)
    key_columns = ["model_id", "brand_id", "country_id"]
    return join_parent_tables(layer, SNOW_MODELS).select(
        *key_columns, *MODEL_KEY, "country_name"
    )


def car_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only the bridge labels and cars, with dense, deterministic surrogate keys."""
    layer = Layer(spark, output)
    partial_loads.load_cars(_staged(spark, data_dir), layer)
    car_columns = ["brand_name", "origin", "gasoline_consumption", "price"]
    return join_parent_tables(layer, BRIDGE_CARS).select(
        "car_id", "brand_id", *car_columns
    )


def customer_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only the customers, with dense, deterministic surrogate keys."""
    layer = Layer(spark, output)
    partial_loads.load_customers(_staged(spark, data_dir), layer)
    return layer["shop_customers"]


def car_color_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the colours that each car was sold in; return the pairs with their sale counts."""
    return partial_loads.load_car_colors(_staged(spark, data_dir), Layer(spark, output))


def merge_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new customers into a copy of the customer table, continuing its key sequence."""
    tables = open_tables(spark, data_dir)
    layer = Layer(spark, output)
    first_new_id = partial_loads.merge_customers(
        tables["raw_sales"], layer, seed=tables
    )
    return layer["shop_customers"].withColumn(
        "is_new", F.col("customer_id") >= first_new_id
    )


def migrate_bridge_to_snowflake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the bridge warehouse to a snowflake schema, moving price and colour to the sale."""
    layer = Layer(spark, output)
    migration.migrate_to_snowflake(open_tables(spark, data_dir), layer)
    sales = join_parent_tables(
        layer, SNOW_SALES, via=["model_id", "brand_id", "country_id"]
    )
    model_columns = ["brand_name", "model_name", "country_name", "gasoline_consumption"]
    sale_columns = ["color_id", "customer_id", "price", "sale_date", "discount"]
    return sales.select("sale_id", "old_sale_id", *model_columns, *sale_columns)


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["raw_sales"]


def _brand_year_report(reports: Layer) -> DataFrame:
    return reports["brand_year_price"].orderBy("brand_name", "year")


def _append(
    spark: SparkSession, data_dir: str, design: WarehouseDesign, output: str | None
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    layer = Layer(spark, output)
    seed = tables if design.sales.name in tables else None
    warehouse.append(tables["raw_sales"], design, layer, seed)
    return layer[design.append_log]
