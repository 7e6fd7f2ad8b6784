"""A robust regression model that predicts the median of the most specific group seen in training.

Medians are robust to values that are off by orders of magnitude. They are computed from histograms
of the target rounded to a few significant digits, which bounds the data per group and, unlike a
quantile sketch, is deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup

SIGNIFICANT_DIGITS = 3

OVERALL = "overall"
"""A constant feature shared by all rows, used as the final fallback and as the baseline."""

Features = Mapping[str, Column]
"""Grouping expressions by feature name, ordered from most to least specific."""


def fit(df: DataFrame, features: Features, target: Column) -> DataFrame:
    """Compute the ``median`` target and ``support`` (row count) per ``feature`` and ``value``."""
    groups = [
        F.struct(F.lit(name).alias("feature"), value.alias("value"))
        for name, value in _with_overall_feature(features).items()
    ]
    histogram = (
        df.withColumn("cell", _round_to_significant_digits(target))
        .select(F.inline(F.array(*groups)), "cell")
        .groupBy("feature", "value", "cell")
        .count()
    )
    window = Window.partitionBy("feature", "value")
    window_counts = {
        "support": F.sum("count").over(window),
        "up_to_cell": F.sum("count").over(window.orderBy("cell")),
    }
    return (
        histogram.withColumns(window_counts)
        .filter(2 * F.col("up_to_cell") >= F.col("support"))
        .groupBy("feature", "value")
        .agg(F.min("cell").alias("median"), F.max("support").alias("support"))
    )


def predict(df: DataFrame, features: Features, model: DataFrame) -> DataFrame:
    """Add the predicted ``median`` and the feature used (``basis``); null if the model is empty."""
    predicted = df.withColumns({"median": F.lit(None), "basis": F.lit(None)})
    for name, value in _with_overall_feature(features).items():
        feature_medians = model.filter(F.col("feature") == name).select(
            "value", "median"
        )
        predicted = lookup(
            predicted.withColumn("_value", value),
            feature_medians.toDF("_value", "_median"),
            "_value",
            "left",
            keys_like=df.select(value.alias("_value")),
        )
        coalesced_columns = {
            "median": F.coalesce("median", "_median"),
            "basis": F.coalesce("basis", F.when(F.isnotnull("_median"), name)),
        }
        predicted = predicted.withColumns(coalesced_columns).drop("_value", "_median")
    return predicted


def _with_overall_feature(features: Features) -> dict[str, Column]:
    return {
        name: value.cast("string")
        for name, value in {**features, OVERALL: F.lit("")}.items()
    }


def _round_to_significant_digits(number: Column) -> Column:
    number = number.cast("double")
    places = SIGNIFICANT_DIGITS - 1 - F.floor(F.log10(F.abs(number)))
    return F.coalesce(
        F.rint(number * F.pow(10.0, places)) / F.pow(10.0, places), number
    )
