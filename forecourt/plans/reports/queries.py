"""Entry points that run the reports on a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.money import DiscountUnit
from forecourt.functions.people import USA_PREFIX
from forecourt.plans.reports import bridge, flat, refresh, shared, snowflake
from forecourt.sources.layer import Layer
from forecourt.sources.stored import open_tables


def snowflake_missing_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of models with null fuel consumption."""
    return shared.missing_consumption(open_tables(spark, data_dir)["snow_models"])


def bridge_missing_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of cars with null fuel consumption."""
    return shared.missing_consumption(open_tables(spark, data_dir)["bridge_cars"])


def snowflake_brand_year_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean sale price per brand and year."""
    return snowflake.brand_year_price(open_tables(spark, data_dir))


def bridge_brand_year_price(
    spark: SparkSession, data_dir: str, *, unit: DiscountUnit = DiscountUnit.PERCENT
) -> DataFrame:
    """Report the mean discounted price per label and year."""
    return bridge.brand_year_price(open_tables(spark, data_dir), unit)


def snowflake_monthly_price(
    spark: SparkSession, data_dir: str, *, year: int = shared.REPORT_YEAR
) -> DataFrame:
    """Report the mean sale price for each month of a year."""
    return snowflake.monthly_price(open_tables(spark, data_dir), year)


def bridge_monthly_price(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = shared.REPORT_YEAR,
    unit: DiscountUnit = DiscountUnit.PERCENT,
) -> DataFrame:
    """Report the mean discounted price for each month of a year."""
    return bridge.monthly_price(open_tables(spark, data_dir), unit, year)


def snowflake_customer_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the brand and model of every car purchased, grouped by customer name rather than id."""
    return snowflake.customer_cars(open_tables(spark, data_dir))


def bridge_customer_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the label of every car purchased, grouped by customer name rather than id."""
    return shared.list_cars_by_person(bridge.purchases(open_tables(spark, data_dir)))


def customer_car_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per person and model; unlike the car list, this scales to any fleet size."""
    return shared.count_cars_by_person(
        snowflake.purchases(open_tables(spark, data_dir))
    )


def snowflake_origin_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pre-discount price range per country, treating discounts as fractions."""
    report = snowflake.origin_price_range(
        open_tables(spark, data_dir), DiscountUnit.FRACTION
    )
    return report.drop("skipped_sales")


def snowflake_origin_price_range_percent(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Report the pre-discount price range per country, treating discounts as percentages."""
    return snowflake.origin_price_range(
        open_tables(spark, data_dir), DiscountUnit.PERCENT
    )


def bridge_origin_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the highest and lowest car price per country of origin."""
    return bridge.origin_price_range(open_tables(spark, data_dir))


def customers_by_prefix(
    spark: SparkSession, data_dir: str, *, prefix: str = USA_PREFIX
) -> DataFrame:
    """Count US customers, identified by a phone number that starts with ``prefix``."""
    return shared.customers_by_prefix(
        open_tables(spark, data_dir)["shop_customers"], prefix
    )


def customers_by_dial_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per normalised international dial code."""
    return shared.customers_by_dial_code(open_tables(spark, data_dir)["shop_customers"])


def hierarchy_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and prices by country, brand and model, including a grand total."""
    return snowflake.summarize_hierarchy(open_tables(spark, data_dir))


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise purchases per customer id, keeping customers with the same name separate."""
    return snowflake.summarize_purchases(open_tables(spark, data_dir))


def label_color_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available colours for each label."""
    return bridge.label_color_range(open_tables(spark, data_dir))


def flatten_snowflake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Denormalise the snowflake schema to the feed layout and write it partitioned by year."""
    sales = flat.flat_sales(open_tables(spark, data_dir))
    return flat.export_by_year(sales, Layer(spark, output))


def flatten_bridge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    unit: DiscountUnit = DiscountUnit.PERCENT,
) -> DataFrame:
    """Denormalise the bridge sales, add net prices and write them partitioned by year."""
    sales = flat.flatten_bridge_sales(open_tables(spark, data_dir), unit)
    return flat.export_by_year(sales, Layer(spark, output))


def refresh_brand_year_price(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored price report and return the rows each batch changed."""
    layer = Layer(spark, output)
    refresh.refresh_brand_year_price(open_tables(spark, data_dir)["raw_sales"], layer)
    return layer[refresh.REVISIONS]
