"""Denormalise the warehouse tables into flat sales tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.car_text import format_car_text
from forecourt.functions.money import DiscountUnit, net_price
from forecourt.plans.parents import join_parent_tables
from forecourt.sources.layer import Layer
from forecourt.tables import BRIDGE_SALES, SNOW_SALES, Tables

FLAT_SALES = "flat_sales"


def flat_sales(tables: Tables) -> DataFrame:
    """Denormalise all snowflake sales to the feed layout; unresolved foreign keys yield nulls."""
    return join_parent_tables(tables, SNOW_SALES).select(
        "sale_id",
        format_car_text("brand_name", "model_name", "color_name").alias("auto"),
        "gasoline_consumption",
        "price",
        "sale_date",
        "person_name",
        "phone",
        "discount",
        F.col("country_name").alias("brand_origin"),
        F.year("sale_date").alias("sale_year"),
    )


def flatten_bridge_sales(tables: Tables, unit: DiscountUnit) -> DataFrame:
    """Denormalise all bridge sales, adding car and customer attributes and list and net prices."""
    net_price_col = net_price(F.col("price"), F.col("discount"), unit).cast(
        "decimal(28,2)"
    )
    return join_parent_tables(tables, BRIDGE_SALES).select(
        "sale_id",
        F.col("brand_name").alias("label"),
        "gasoline_consumption",
        "price",
        net_price_col.alias("net_price"),
        "sale_date",
        "person_name",
        "phone",
        "discount",
        F.col("origin").alias("brand_origin"),
        F.year("sale_date").alias("sale_year"),
    )


def export_by_year(sales: DataFrame, layer: Layer) -> DataFrame:
    """Overwrite ``flat_sales``, partitioned by sale year to allow partition pruning."""
    with layer.transaction():
        return layer.replace(FLAT_SALES, sales, partition_by=["sale_year"])
