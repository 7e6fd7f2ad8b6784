"""Reports on the snowflake warehouse, where sale prices are stored net of discount.

Where possible, sales are pre-aggregated by model before any join, so the fact table is only
scanned and the join inputs are about the size of the model catalogue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.car_text import display_name
from forecourt.functions.money import (
    DiscountUnit,
    divide_to_cents,
    exact_mean,
    list_price,
)
from forecourt.operators.joins import ROW_COUNT
from forecourt.plans.parents import join_parent_tables
from forecourt.plans.reports import shared
from forecourt.plans.reports.shared import (
    REPORT_YEAR,
    sort_report,
    sale_month,
    sale_year,
    sold_in_year,
)
from forecourt.tables import SNOW_SALES, Tables

MEAN_PRICE = "decimal(18,2)"

_HIERARCHY = ["country_name", "brand_name", "model_name"]


def partial_price_aggs() -> list[Column]:
    """Return partial sales aggregates that ``final_price_aggs`` rolls up to any coarser grain."""
    return [
        F.count("*").alias("sales"),
        F.count("price").alias("priced_sales"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
    ]


def final_price_aggs() -> list[Column]:
    """Return aggregates over ``partial_price_aggs``: sale count and min, max and mean price."""
    mean_price = divide_to_cents(F.sum("price_sum"), F.sum("priced_sales"))
    return [
        F.zeroifnull(F.sum("sales")).alias("sales"),
        F.min("price_min").alias("price_min"),
        F.max("price_max").alias("price_max"),
        mean_price.cast(MEAN_PRICE).alias("price_avg"),
    ]


def model_year_totals(sales: DataFrame) -> DataFrame:
    """Compute ``partial_price_aggs`` per ``model_id`` and ``year``."""
    return sales.groupBy("model_id", sale_year()).agg(*partial_price_aggs())


def brand_year_metrics(totals: DataFrame, tables: Tables) -> DataFrame:
    """Roll up ``model_year_totals`` into ``final_price_aggs`` per ``brand_name`` and ``year``."""
    return (
        _with_brand(totals, tables)
        .groupBy("brand_name", "year")
        .agg(*final_price_aggs())
    )


def brand_year_price(tables: Tables) -> DataFrame:
    """Compute the mean sale price per brand and year."""
    metrics = brand_year_metrics(model_year_totals(tables["snow_sales"]), tables)
    return sort_report(
        metrics.select("brand_name", "year", "price_avg"), "brand_name", "year"
    )


def monthly_price(tables: Tables, year: int = REPORT_YEAR) -> DataFrame:
    """Compute the mean sale price for each month of ``year`` that has sales."""
    by_month = (
        tables["snow_sales"]
        .filter(sold_in_year(year))
        .groupBy(sale_month(), sale_year())
    )
    return by_month.agg(
        exact_mean("price").cast(MEAN_PRICE).alias("price_avg")
    ).orderBy("month")


def purchases(tables: Tables) -> DataFrame:
    """Return each sale's ``person`` and ``car`` (brand and model), dropping unmatched sales."""
    joined = join_parent_tables(
        tables, SNOW_SALES, ["model_id", "brand_id", "customer_id"], "inner"
    )
    car = display_name("brand_name", "model_name")
    return joined.select(F.col("person_name").alias("person"), car.alias("car"))


def customer_cars(tables: Tables) -> DataFrame:
    """List the cars each person bought, pre-aggregating by id before joining the long names."""
    by_customer_model = tables["snow_sales"].groupBy("customer_id", "model_id")
    purchase_counts = by_customer_model.agg(F.count("*").alias(ROW_COUNT))
    joined = _with_brand(
        purchase_counts.join(tables["shop_customers"], "customer_id"), tables
    )
    car = display_name("brand_name", "model_name").alias("car")
    return shared.list_cars_by_person(
        joined.select(F.col("person_name").alias("person"), car, ROW_COUNT)
    )


def origin_price_range(tables: Tables, unit: DiscountUnit) -> DataFrame:
    """Compute the max and min pre-discount price per country, excluding brands with no country.

    ``skipped_sales`` counts sales with a null price, a null discount, or a discount of 100% or
    more. Reversing a fixed discount preserves price order, so the list price is computed only
    for the max and min price of each model and discount.
    """
    totals = (
        tables["snow_sales"].groupBy("model_id", "discount").agg(*partial_price_aggs())
    )
    max_list_price, min_list_price = (
        list_price(F.col(price_column), F.col("discount"), unit)
        for price_column in ("price_max", "price_min")
    )
    included_sales = F.when(
        max_list_price.isNotNull(), F.col("priced_sales")
    ).otherwise(0)
    return (
        _with_brand(totals, tables)
        .join(tables["snow_countries"], "country_id")
        .groupBy(F.col("country_name").alias("brand_origin"))
        .agg(
            F.max(max_list_price).cast("double").alias("price_max"),
            F.min(min_list_price).cast("double").alias("price_min"),
            F.sum(F.col("sales") - included_sales).alias("skipped_sales"),
        )
    )


def summarize_hierarchy(tables: Tables) -> DataFrame:
    """Compute ``final_price_aggs`` overall (``depth`` 0) and per country (1), brand and model."""
    totals = tables["snow_sales"].groupBy("model_id").agg(*partial_price_aggs())
    joined = _with_brand(totals, tables, "left").join(
        tables["snow_countries"], "country_id", "left"
    )
    depth = len(_HIERARCHY) - F.bit_count(F.grouping_id())
    levels = [_HIERARCHY[:size] for size in range(1, len(_HIERARCHY) + 1)]
    subtotals = joined.groupingSets(levels, *_HIERARCHY).agg(
        depth.alias("depth"), *final_price_aggs()
    )
    # A rollup would omit the grand total row when there are no sales.
    grand_total = totals.agg(F.lit(0).alias("depth"), *final_price_aggs())
    summary = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return summary.select("depth", *summary.drop("depth").columns)


def summarize_purchases(tables: Tables) -> DataFrame:
    """Compute purchase count, total spend, first and last sale and top brand per customer row."""
    by_brand = (
        join_parent_tables(tables, SNOW_SALES, ["model_id", "brand_id"])
        .groupBy("customer_id", "brand_name")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("price").alias("spent"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
    )
    brand_sort_key = F.when(
        F.isnotnull("brand_name"), F.struct(-F.col("purchases"), "brand_name")
    )
    by_customer = by_brand.groupBy("customer_id").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("spent").alias("spent"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        F.min(brand_sort_key)["brand_name"].alias("top_brand"),
    )
    summary = tables["shop_customers"].join(by_customer, "customer_id", "left")
    return summary.select(
        "customer_id",
        "person_name",
        F.zeroifnull("purchases").alias("purchases"),
        F.zeroifnull("spent").cast("decimal(28,4)").alias("spent"),
        "first_sale",
        "last_sale",
        "top_brand",
    )


def standard_reports(
    tables: Tables, unit: DiscountUnit, year: int
) -> dict[str, DataFrame]:
    """Return the six reports generated after each load, keyed by name."""
    return {
        "missing_consumption": shared.missing_consumption(tables["snow_models"]),
        "brand_year_price": brand_year_price(tables),
        "monthly_price": monthly_price(tables, year),
        "customer_cars": customer_cars(tables),
        "origin_price_range": origin_price_range(tables, unit),
        "customers_by_prefix": shared.customers_by_prefix(tables["shop_customers"]),
    }


def _with_brand(totals: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    with_model = totals.join(tables["snow_models"], "model_id", how)
    return with_model.join(tables["snow_brands"], "brand_id", how)
