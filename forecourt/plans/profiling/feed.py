"""Exact profiles of the staging table: column statistics, dependencies and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.car_text import brand_of, label_of, model_of
from forecourt.functions.money import percent
from forecourt.operators.constraints import find_duplicate_rows
from forecourt.operators.groups import stack
from forecourt.sources.scratch import materialize
from forecourt.tables import FEED_COLUMNS, FEED_FIELDS, TEXT, ColumnSpec


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return the row, null and exact distinct counts and max string length per feed column.

    Columns are aggregated separately, so each scan reads one column and shuffled rows stay small.
    """

    def profile_column(field: ColumnSpec) -> DataFrame:
        row_count = F.zeroifnull(F.sum("count"))
        null_count = F.zeroifnull(F.sum(F.when(F.isnull(field.name), F.col("count"))))
        length = F.length(field.name) if field.type == TEXT else F.lit(None).cast("int")
        value_counts = raw_df.groupBy(field.name).count()
        return value_counts.agg(
            row_count.alias("total_rows"),
            null_count.alias("null_rows"),
            percent(null_count, row_count).alias("null_percent"),
            F.count(field.name).alias("distinct_values"),
            F.max(length).alias("max_length"),
        )

    return stack(
        "column_name", {field.name: profile_column(field) for field in FEED_FIELDS}
    )


def dependency_check(raw_df: DataFrame) -> DataFrame:
    """Check the functional dependencies that normalisation and name-based lookups rely on."""
    brand = brand_of("auto")
    model = model_of("auto")
    label = label_of("auto")
    name, phone, origin = map(F.col, ("person_name", "phone", "brand_origin"))
    # Checks built on the same pre-aggregated counts reuse one scan and shuffle.
    car_counts = raw_df.groupBy("auto", "brand_origin", "gasoline_consumption").count()
    customer_counts = raw_df.groupBy(name, phone).count()
    results = {
        "brand_to_origin": dependency(car_counts, brand, origin),
        "label_to_origin": dependency(car_counts, label, origin),
        "label_to_consumption": dependency(
            car_counts, label, F.col("gasoline_consumption")
        ),
        "model_to_brand": dependency(car_counts, model, brand),
        "phone_to_name": dependency(customer_counts, phone, name),
        "name_to_phone": dependency(customer_counts, name, phone),
        "price_to_label": dependency(
            raw_df.withColumn("count", F.lit(1)), F.col("price"), label
        ),
    }
    return stack("dependency", results)


def dependency(
    counts_df: DataFrame, determinant: Column, dependent: Column
) -> DataFrame:
    """Count distinct non-null ``determinant`` values and those with multiple ``dependent`` values.

    ``counts_df`` is pre-aggregated: each row represents ``count`` rows of the feed.
    """
    grouped = counts_df.groupBy(determinant.alias("left"), dependent.alias("right"))
    is_violation = F.isnotnull("left") & (F.count("*") > 1)
    return (
        grouped.agg(F.sum("count").alias("count"))
        .groupBy("left")
        .agg(F.when(is_violation, F.sum("count")).alias("affected"))
        .agg(
            F.count("left").alias("left_values"),
            F.count("affected").alias("broken_values"),
            F.zeroifnull(F.sum("affected")).alias("affected_rows"),
        )
    )


def origin_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return sale counts and date ranges per origin for brands and labels with multiple origins."""
    name_cols = brand_of("auto").alias("snowflake"), label_of("auto").alias("bridge")
    metric_cols = ["sales", "first_sale", "last_sale"]
    origin_stats = materialize(
        raw_df.dropna(subset="auto")
        .groupBy(*name_cols, "brand_origin")
        .agg(
            F.count("*").alias("sales"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
        .unpivot(
            ["brand_origin", *metric_cols],
            ["snowflake", "bridge"],
            "variant",
            "brand_name",
        )
        .groupBy("variant", "brand_name", "brand_origin")
        .agg(
            F.sum("sales").alias("sales"),
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
        )
    )
    conflicts = (
        origin_stats.groupBy("variant", "brand_name").count().filter(F.col("count") > 1)
    )
    return origin_stats.join(conflicts, ["variant", "brand_name"], "left_semi")


def find_duplicate_sales(raw_df: DataFrame) -> DataFrame:
    """Return sales duplicated under a higher id, with ``first_id`` and the total ``entries``."""
    key_cols = [column for column in FEED_COLUMNS if column != "id"]
    return find_duplicate_rows(raw_df, key_cols, "id").withColumnRenamed(
        "row_count", "entries"
    )
