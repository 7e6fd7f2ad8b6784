"""Single-pass approximate aggregations that shuffle only fixed-size sketches, regardless of skew.

Sketches are merged in two stages, first within salt buckets of input partitions, so that no single
task has to merge a sketch from every partition of a very large table.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.car_text import label_of
from forecourt.functions.text import fingerprint
from forecourt.plans.loads.screening import with_snowflake_names
from forecourt.plans.parents import join_parent_tables
from forecourt.plans.reports.shared import sale_year
from forecourt.tables import AMOUNT, SNOW_SALES, Tables

SALT_BUCKETS = 64

DISTINCT_SKETCH_BITS = 14
"""A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8%."""

QUANTILE_SKETCH_SIZE = 2048
"""A KLL sketch of this size has a rank error below 0.15% with 99% confidence."""

MAX_TRACKED_VALUES = 4096
"""A frequent-items sketch of this size has a maximum error of 0.05% of the row count."""

QUANTILES = {"price_p05": 0.05, "price_p50": 0.5, "price_p95": 0.95}

DIMENSIONS = {
    "countries": ["brand_origin"],
    "brands": ["brand_name", "brand_origin"],
    "models": ["brand_name", "model_name", "gasoline_consumption"],
    "colors": ["color_name"],
    "customers": ["person_name", "phone"],
    "labels": ["label", "brand_origin"],
    "cars": ["label", "gasoline_consumption", "price"],
    "car_colors": ["label", "gasoline_consumption", "price", "color_name"],
}


def estimate_dimension_sizes(raw_df: DataFrame) -> DataFrame:
    """Estimate the row count a load would produce for each dimension in both warehouse schemas."""
    sales = with_snowflake_names(raw_df.dropna(subset="auto")).withColumn(
        "label", label_of("auto")
    )
    sketches = sales.groupBy(_salt_column()).agg(
        *(
            _distinct_sketch(fingerprint(*grain)).alias(name)
            for name, grain in DIMENSIONS.items()
        )
    )
    estimates = sketches.agg(
        *(_distinct_estimate(name).alias(name) for name in DIMENSIONS)
    )
    return estimates.unpivot([], list(DIMENSIONS), "dimension", "estimated_rows")


def estimate_customers_by_brand_year(tables: Tables) -> DataFrame:
    """Count sales and estimate distinct customers per brand and year.

    Rows with a null year are brand totals across all years.
    """
    sketches = (
        join_parent_tables(tables, SNOW_SALES, ["model_id", "brand_id"], "inner")
        .dropna(subset=["brand_name", "customer_id", "sale_date"])
        .groupBy("brand_name", sale_year(), _salt_column())
        .agg(
            F.count("*").alias("sales"),
            _distinct_sketch(F.col("customer_id")).alias("buyers"),
        )
    )
    grouping_sets = [["brand_name", "year"], ["brand_name"]]
    return sketches.groupingSets(grouping_sets, "brand_name", "year").agg(
        F.sum("sales").alias("sales"), _distinct_estimate("buyers").alias("buyers")
    )


def estimate_origin_price_quantiles(raw_df: DataFrame) -> DataFrame:
    """Estimate the p5, p50 and p95 prices per origin, which are robust to outliers from typos."""
    # Sketch prices as integer ten-thousandths so each quantile is exactly an observed price.
    price_unit = Decimal(1).scaleb(-AMOUNT.scale)
    scaled_price = (F.col("price") * 10**AMOUNT.scale).cast("bigint")
    sketches = (
        raw_df.dropna(subset="price")
        .groupBy("brand_origin", _salt_column())
        .agg(
            F.count("*").alias("sales"),
            F.kll_sketch_agg_bigint(scaled_price, QUANTILE_SKETCH_SIZE).alias("prices"),
        )
    )
    merged_sketch = F.kll_merge_agg_bigint("prices", QUANTILE_SKETCH_SIZE)
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(rank)) * price_unit
        for name, rank in QUANTILES.items()
    }
    return sketches.groupBy("brand_origin").agg(
        F.sum("sales").alias("sales"),
        *(price.cast(AMOUNT).alias(name) for name, price in quantiles.items()),
    )


def find_heavy_hitters(raw_df: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find customer names, phones and labels estimated to cover at least ``min_share`` of rows."""
    key_cols = ["person_name", "phone", "label"]
    max_tracked = F.lit(MAX_TRACKED_VALUES)
    sketch_exprs = [
        F.call_function("approx_top_k_accumulate", F.col(column), max_tracked).alias(
            column
        )
        for column in key_cols
    ]
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    estimated_counts = F.call_function(
        "approx_top_k_estimate", merged_sketch, max_tracked
    )
    return (
        raw_df.withColumn("label", label_of("auto"))
        .groupBy(_salt_column())
        .agg(F.count("*").alias("total"), *sketch_exprs)
        .unpivot("total", key_cols, "field_name", "sketch")
        .groupBy("field_name")
        .agg(F.sum("total").alias("total"), estimated_counts.alias("counts"))
        .select(
            "total",
            "field_name",
            F.inline("counts").alias("field_value", "estimated_rows"),
        )
        .filter(
            F.isnotnull("field_value")
            & (F.col("estimated_rows") >= min_share * F.col("total"))
        )
        .drop("total")
    )


def _salt_column() -> Column:
    return (F.spark_partition_id() % SALT_BUCKETS).alias("lane")


def _distinct_sketch(value: Column) -> Column:
    return F.hll_sketch_agg(value, DISTINCT_SKETCH_BITS)


def _distinct_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
