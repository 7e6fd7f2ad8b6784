"""Profile staged discounts, which the two warehouse designs interpret differently."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.car_text import brand_of
from forecourt.functions.money import (
    DiscountUnit,
    divide_to_cents,
    exact_mean,
    list_price_in_cents,
    mean_net_price,
    net_price,
    percent,
)
from forecourt.plans.reports.shared import sale_year
from forecourt.plans.reports.snowflake import MEAN_PRICE


def profile_discount_units(raw: DataFrame) -> DataFrame:
    """Summarise sales by year and apparent discount unit: percent, fraction or neither."""
    discount = F.col("discount")
    discount_kind = (
        F.when(discount.isNull(), "missing")
        .when(discount < 0, "negative")
        .when(discount == 0, "zero")
        .when(discount < DiscountUnit.FRACTION.whole, "fraction")
        .when(discount < DiscountUnit.PERCENT.whole, "percent")
        .otherwise("excessive")
    )
    by_kind = raw.groupBy(sale_year(), discount_kind.alias("discount_kind")).agg(
        F.count("*").alias("sales"), F.sum("price").alias("price_sum")
    )
    share = percent(F.col("sales"), F.sum("sales").over(Window.partitionBy("year")))
    return by_kind.select(
        "year", "discount_kind", "sales", share.alias("share_percent"), "price_sum"
    )


def compare_price_interpretations(raw: DataFrame) -> DataFrame:
    """Compare revenue per brand and year under the two interpretations of the price.

    The snowflake design treats it as the net price and the bridge design as the list price. Only
    sales whose discount is a valid percentage are included.
    """
    price = F.col("price")
    discount = F.col("discount")
    unit = DiscountUnit.PERCENT
    complete_sales = raw.dropna(subset=["auto", "price", "sale_date"])
    valid_sales = complete_sales.filter(discount.between(0, unit.whole))
    revenue_gap = divide_to_cents(F.sum(price * discount), F.lit(unit.whole))
    return valid_sales.groupBy(brand_of("auto").alias("brand_name"), sale_year()).agg(
        F.count("*").alias("sales"),
        exact_mean(price).cast(MEAN_PRICE).alias("snowflake_avg"),
        mean_net_price(price, discount, unit).cast(MEAN_PRICE).alias("bridge_avg"),
        revenue_gap.cast("decimal(28,2)").alias("revenue_gap"),
    )


def net_and_list_prices(raw: DataFrame) -> DataFrame:
    """Return each price with its discount applied (``net_``) and reversed (``list_``), per unit."""
    price = F.col("price")
    discount = F.col("discount")
    return raw.select(
        "id",
        *(
            price_fn(price, discount, unit)
            .cast("decimal(38,2)")
            .alias(f"{prefix}_{unit.value}")
            for prefix, price_fn in (("net", net_price), ("list", list_price_in_cents))
            for unit in DiscountUnit
        ),
    )
