"""Migrate a bridge warehouse to the snowflake design."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from forecourt.functions.car_text import brand_of
from forecourt.functions.money import DiscountUnit, net_price
from forecourt.operators.concurrency import run_concurrently
from forecourt.operators.constraints import violated_rule_names
from forecourt.operators.joins import lookup
from forecourt.operators.keys import assign_surrogate_keys
from forecourt.operators.sizes import coalesce_if_small
from forecourt.plans.loads.load import rebuilding
from forecourt.sources.layer import Layer
from forecourt.sources.scratch import checkpoint, materialize
from forecourt.tables import (
    COLORS,
    CUSTOMERS,
    ID,
    SNOW_BRANDS,
    SNOW_COUNTRIES,
    SNOW_MODELS,
    SNOW_SALES,
    ColumnSpec,
    Tables,
)

QUARANTINE = "migration_quarantine"
"""Table of rejected bridge sales, with their rejection ``reasons``."""

SPLIT_BRANDS = "split_brands"
"""Table of brands whose labels map to multiple countries, with one row per brand and country."""

_BRAND_KEY = ["brand_name", "country_name"]
_MODEL_KEY = [*_BRAND_KEY, "model_name", "gasoline_consumption"]
_SOURCE_SALE_COLUMNS = ["old_sale_id", "car_id", "customer_id", "sale_date", "discount"]

# The migration copies existing values unchanged and leaves data quality issues to the audits. So
# names have no length limit, a brand has one row per country, and copied foreign keys may dangle.
_COUNTRIES = SNOW_COUNTRIES.without_length_limits()
_BRANDS = replace(
    SNOW_BRANDS.without_length_limits(), natural_key=("brand_name", "country_id")
)
_MODELS = SNOW_MODELS.without_length_limits()
_SALES = SNOW_SALES.with_fields(
    ColumnSpec("price", DecimalType(28, 4), required=True),
    ColumnSpec("old_sale_id", ID),
)


def migrate_to_snowflake(bridge_tables: Tables, layer: Layer) -> None:
    """Migrate the bridge warehouse's sales to a snowflake schema and publish it.

    Exact duplicate sales are removed and sales get new keys, with the original in ``old_sale_id``.
    The discounted price moves to the sale, as does the colour if the car has only one. Colours
    and customers keep their keys. Sales without a car, label, price or date are quarantined.
    """
    with rebuilding(layer, (_COUNTRIES, _BRANDS, _MODELS, _SALES)) as load:
        prepared_sales = checkpoint(_prepare_sales(bridge_tables))
        is_valid = F.col("reasons") == ""
        valid_sales = prepared_sales.filter(is_valid)
        (countries, brands, models), sales = run_concurrently(
            lambda: _assign_dimension_keys(valid_sales),
            lambda: assign_surrogate_keys(valid_sales, "sale_id", _SOURCE_SALE_COLUMNS),
        )
        multi_country_brands = (
            brands.groupBy("brand_name").count().filter(F.col("count") > 1)
        )

        load.add(_COUNTRIES, countries)
        load.add(_BRANDS, lookup(brands, countries, "country_name", "left"))
        load.add(_MODELS, lookup(models, brands, _BRAND_KEY, nulls_equal=True))
        load.add(_SALES, lookup(sales, models, _MODEL_KEY, nulls_equal=True))
        load.attach(COLORS.name, bridge_tables[COLORS.name])
        load.attach(CUSTOMERS.name, bridge_tables[CUSTOMERS.name])
        load.attach(
            QUARANTINE,
            prepared_sales.filter(~is_valid).select(*_SOURCE_SALE_COLUMNS, "reasons"),
        )
        load.attach(
            SPLIT_BRANDS, brands.join(multi_country_brands, "brand_name", "left_semi")
        )


def _prepare_sales(bridge_tables: Tables) -> DataFrame:
    """Deduplicate sales and derive their snowflake columns and rejection ``reasons``."""
    source_sales = bridge_tables["bridge_sales"]
    sales = source_sales.distinct().withColumnRenamed("sale_id", "old_sale_id")
    cars = bridge_tables["bridge_cars"].withColumn("has_car", F.lit(True))
    labels = bridge_tables["bridge_brands"].withColumnRenamed("brand_name", "label")
    cars_with_color = cars.join(_get_single_color_cars(bridge_tables), "car_id", "left")
    sales = lookup(sales, cars_with_color, "car_id", "left", keys_like=source_sales)
    sales = lookup(sales, labels, "brand_id", "left")

    label = F.col("label")
    has_car = F.isnotnull("has_car")
    price = net_price(
        F.col("price"), F.zeroifnull("discount"), DiscountUnit.PERCENT, places=4
    )
    rules = {
        "no_car": ~has_car,
        "no_label": has_car & label.isNull(),
        "null_price": has_car & F.isnull("price"),
        "null_sale_date": F.isnull("sale_date"),
    }
    return sales.select(
        *_SOURCE_SALE_COLUMNS,
        brand_of(label).alias("brand_name"),
        F.substr(label, F.instr(label, " ") + 1).alias("model_name"),
        F.col("origin").alias("country_name"),
        "gasoline_consumption",
        "color_id",
        price.alias("price"),
        violated_rule_names(rules).alias("reasons"),
    )


def _get_single_color_cars(bridge_tables: Tables) -> DataFrame:
    """Return the ``color_id`` of each car that has exactly one colour."""
    min_max_aggs = F.min("color_id").alias("color_id"), F.max("color_id").alias(
        "highest"
    )
    by_car = bridge_tables["bridge_car_colors"].groupBy("car_id").agg(*min_max_aggs)
    return by_car.filter(F.col("color_id") == F.col("highest")).drop("highest")


def _assign_dimension_keys(sales: DataFrame) -> list[DataFrame]:
    models = coalesce_if_small(materialize(sales.select(_MODEL_KEY).distinct()))

    def build_dimension(id_column: str, natural_key: list[str]) -> DataFrame:
        return assign_surrogate_keys(
            models.select(natural_key).distinct(), id_column, natural_key
        )

    return run_concurrently(
        lambda: build_dimension("country_id", ["country_name"]),
        lambda: build_dimension("brand_id", _BRAND_KEY),
        lambda: build_dimension("model_id", _MODEL_KEY),
    )
