"""Entry points that run exact and approximate profiling on a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.profiling import discounts, feed, partial_matches, sketches
from forecourt.sources.stored import open_tables


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column's nulls, cardinality and length to guide types and constraints."""
    return feed.profile_columns(open_tables(spark, data_dir)["raw_sales"])


def dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the functional dependencies that the normalised schemas assume."""
    return feed.dependency_check(open_tables(spark, data_dir)["raw_sales"])


def origin_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands and labels that map to more than one country of origin."""
    return feed.origin_conflicts(open_tables(spark, data_dir)["raw_sales"])


def double_entered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales that differ only by id."""
    return feed.find_duplicate_sales(open_tables(spark, data_dir)["raw_sales"])


def discount_unit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile discounts by year and inferred unit (percentage or fraction)."""
    return discounts.profile_discount_units(open_tables(spark, data_dir)["raw_sales"])


def price_reading_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue when the price is interpreted as pre-discount versus post-discount."""
    return discounts.compare_price_interpretations(
        open_tables(spark, data_dir)["raw_sales"]
    )


def net_and_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net and list prices per sale, with the discount as a percentage and as a fraction."""
    return discounts.net_and_list_prices(open_tables(spark, data_dir)["raw_sales"])


def snowflake_partial_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each row's fan-out when joining only on model name and phone."""
    return partial_matches.snowflake_fan_out(open_tables(spark, data_dir)["raw_sales"])


def bridge_partial_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each row's fan-out when joining only on price and customer name."""
    return partial_matches.bridge_fan_out(open_tables(spark, data_dir)["raw_sales"])


def car_colors_partial_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how joining colours only on price would inflate each car's colour count."""
    return partial_matches.color_fan_out(open_tables(spark, data_dir)["raw_sales"])


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row count a load would produce for each dimension."""
    return sketches.estimate_dimension_sizes(open_tables(spark, data_dir)["raw_sales"])


def approx_buyers_by_brand_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per brand and year, and per brand across all years."""
    return sketches.estimate_customers_by_brand_year(open_tables(spark, data_dir))


def approx_origin_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per country of origin."""
    return sketches.estimate_origin_price_quantiles(
        open_tables(spark, data_dir)["raw_sales"]
    )


def approx_heavy_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: customer names, phones and labels in roughly 1% or more of feed rows."""
    return sketches.find_heavy_hitters(open_tables(spark, data_dir)["raw_sales"])
