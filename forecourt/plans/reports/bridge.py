"""Reports on the bridge schema, where the cars table stores the pre-discount price.

In this schema, ``brand_name`` holds the car's label: its brand and model combined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import DiscountUnit, mean_net_price
from forecourt.operators.joins import lookup
from forecourt.plans.parents import join_parent_tables
from forecourt.plans.reports import shared
from forecourt.plans.reports.shared import (
    REPORT_YEAR,
    sort_report,
    sale_month,
    sale_year,
    sold_in_year,
)
from forecourt.sources.scratch import materialize
from forecourt.tables import BRIDGE_CAR_COLORS, BRIDGE_CARS, BRIDGE_SALES, Tables

MEAN_NET_PRICE = "decimal(24,2)"


def brand_year_price(tables: Tables, unit: DiscountUnit) -> DataFrame:
    """Return the mean discounted price per label and year."""
    sales = join_parent_tables(tables, BRIDGE_SALES, ["car_id", "brand_id"], "inner")
    report = sales.groupBy("brand_name", sale_year()).agg(_price_avg(unit))
    return sort_report(report, "brand_name", "year")


def monthly_price(
    tables: Tables, unit: DiscountUnit, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the mean discounted price per month of ``year``, omitting months without sales."""
    year_sales = tables["bridge_sales"].filter(sold_in_year(year))
    sales = join_parent_tables(
        tables, BRIDGE_SALES, ["car_id"], "inner", rows=year_sales
    )
    return (
        sales.groupBy(sale_month(), sale_year()).agg(_price_avg(unit)).orderBy("month")
    )


def purchases(tables: Tables) -> DataFrame:
    """Return the ``person`` and ``car`` label for each sale whose foreign keys resolve."""
    joined_df = join_parent_tables(tables, BRIDGE_SALES, how="inner")
    return joined_df.select("person_name", "brand_name").toDF("person", "car")


def origin_price_range(tables: Tables) -> DataFrame:
    """Return the max and min car price per origin, including unsold cars and null origins."""
    price_aggs = F.max("price").alias("price_max"), F.min("price").alias("price_min")
    label_prices = tables["bridge_cars"].groupBy("brand_id").agg(*price_aggs)
    return (
        label_prices.join(tables["bridge_brands"], "brand_id")
        .groupBy(F.col("origin").alias("brand_origin"))
        .agg(
            F.max("price_max").alias("price_max"), F.min("price_min").alias("price_min")
        )
    )


def label_color_range(tables: Tables) -> DataFrame:
    """Return the car count, colour count and colour list per label, ignoring null colour names."""
    pairs = join_parent_tables(tables, BRIDGE_CAR_COLORS, how="inner").dropna(
        subset="color_name"
    )
    colors = F.sort_array(F.collect_set("color_name"))
    return pairs.groupBy("brand_name").agg(
        F.count_distinct("car_id").alias("cars"),
        F.size(colors).cast("bigint").alias("color_count"),
        F.array_join(colors, ",").alias("colors"),
    )


def summarize_labels(tables: Tables, unit: DiscountUnit) -> DataFrame:
    """Summarise cars, prices, car-colour pairs, sales and customers for each label with cars.

    Colours and customers missing from their dimension tables are not counted.
    """
    # Wrap the join key in a struct so that joins are null-safe for cars without a name.
    label = F.struct("brand_name").alias("label")
    cars = join_parent_tables(tables, BRIDGE_CARS, how="inner")
    cars = materialize(cars.select("car_id", label, "price"))
    pairs = join_parent_tables(tables, BRIDGE_CAR_COLORS, ["color_id"], "inner")
    car_colors = lookup(pairs.select(*BRIDGE_CAR_COLORS.key).distinct(), cars, "car_id")
    sales = lookup(tables[BRIDGE_SALES.name], cars, "car_id")
    sales = materialize(sales.select("label", "customer_id", "price", "discount"))
    customer_ids = tables["shop_customers"].select("customer_id")
    customers = (
        sales.select("label", "customer_id")
        .distinct()
        .join(customer_ids, "customer_id")
    )

    price_aggs = F.min("price").alias("price_min"), F.max("price").alias("price_max")
    summary = cars.groupBy("label").agg(F.count("*").alias("cars"), *price_aggs)
    for df, *agg_exprs in (
        (car_colors, F.count("*").alias("color_pairs")),
        (sales, F.count("*").alias("sales"), _price_avg(unit)),
        (customers, F.count("*").alias("buyers")),
    ):
        summary = summary.join(df.groupBy("label").agg(*agg_exprs), "label", "left")
    count_cols = (
        F.zeroifnull(name).alias(name) for name in ("color_pairs", "sales", "buyers")
    )
    return summary.select(
        "label.brand_name", "cars", "price_min", "price_max", *count_cols, "price_avg"
    )


def standard_reports(
    tables: Tables, unit: DiscountUnit, year: int
) -> dict[str, DataFrame]:
    """Return the six post-load reports, keyed by name."""
    return {
        "missing_consumption": shared.missing_consumption(tables["bridge_cars"]),
        "brand_year_price": brand_year_price(tables, unit),
        "monthly_price": monthly_price(tables, unit, year),
        "customer_cars": shared.list_cars_by_person(purchases(tables)),
        "origin_price_range": origin_price_range(tables),
        "customers_by_prefix": shared.customers_by_prefix(tables["shop_customers"]),
    }


def _price_avg(unit: DiscountUnit) -> Column:
    mean_price = mean_net_price(F.col("price"), F.col("discount"), unit)
    return mean_price.cast(MEAN_NET_PRICE).alias("price_avg")
