"""Measure the join fan-out caused by looking up dimension rows on a partial natural key.

Joining models on name, customers on phone or name, or cars on price duplicates sales. These jobs
count matches per join key instead of running the many-to-many join, whose output grows
quadratically with the number of rows that share a price or phone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.plans.loads.dimensions import CAR_KEY, CUSTOMER_KEY, MODEL_KEY
from forecourt.plans.loads.screening import with_bridge_names, with_snowflake_names
from forecourt.sources.scratch import checkpoint, materialize


def snowflake_fan_out(raw_df: DataFrame) -> DataFrame:
    """Count matches on model name and on phone per staged row; their product is the fan-out."""
    sales = with_snowflake_names(raw_df)
    models = sales.dropna(subset="auto").select(MODEL_KEY)
    model_matches = materialize(
        _count_distinct_by(models, "model_name", "model_matches")
    )
    customer_matches = _count_distinct_by(
        raw_df.select(CUSTOMER_KEY).dropna(), "phone", "customer_matches"
    )
    joined_df = lookup(sales, model_matches, "model_name", "left")
    joined_df = lookup(joined_df, customer_matches, "phone", "left", keys_like=raw_df)
    return _with_fan_out(joined_df, "model_matches", "customer_matches")


def bridge_fan_out(raw_df: DataFrame) -> DataFrame:
    """Count matches on car price and customer name per staged row; their product is the fan-out."""
    cars = with_bridge_names(raw_df).dropna(subset=["auto", "price"]).select(CAR_KEY)
    customers = raw_df.select(CUSTOMER_KEY).dropna()
    car_matches = _count_distinct_by(cars, "price", "car_matches")
    customer_matches = _count_distinct_by(customers, "person_name", "customer_matches")
    joined_df = lookup(raw_df, customer_matches, "person_name", "left")
    joined_df = lookup(joined_df, car_matches, "price", "left", keys_like=raw_df)
    return _with_fan_out(joined_df, "car_matches", "customer_matches")


def color_fan_out(raw_df: DataFrame) -> DataFrame:
    """Compare each car's colour count with the colours and rows a join on price would match."""
    sales = with_bridge_names(raw_df).dropna(subset=["auto", "price"])
    car_colors = checkpoint(sales.groupBy(*CAR_KEY, "color_name").count())
    colors_per_car = car_colors.groupBy(CAR_KEY).agg(F.count("*").alias("own_colors"))
    price_colors = car_colors.groupBy("price", "color_name").agg(
        F.sum("count").alias("count")
    )
    price_matches = price_colors.groupBy("price").agg(
        F.count("*").alias("matched_colors"), F.sum("count").alias("matched_rows")
    )
    return lookup(colors_per_car, price_matches, "price", keys_like=car_colors)


def _count_distinct_by(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    return df.distinct().groupBy(key_col).agg(F.count("*").alias(count_col))


def _with_fan_out(joined_df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    match_counts = joined_df.select("id", left_col, right_col).fillna(
        0, [left_col, right_col]
    )
    return match_counts.withColumn("sales_made", F.col(left_col) * F.col(right_col))
