"""Resolve conflicting brand origins by majority vote.

A load rejects every sale of a brand that has multiple origins, so one incorrect or missing value
can block thousands of sales. This job corrects such values. Conflicts without a clear majority
are left unchanged for manual review.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.car_text import brand_of
from forecourt.operators.joins import lookup
from forecourt.sources.layer import Layer
from forecourt.tables import RAW_SALES

RESOLVED_ORIGINS = "settled_origins"
"""Table of the majority origin for each brand with conflicting origins and a clear majority."""

ORIGIN_CHANGES = "origin_changes"
"""Change log with each corrected sale's ``id``, brand, ``stated_origin`` and ``settled_origin``."""

MAJORITY_THRESHOLD = Decimal("0.9")


def find_majority_origins(
    sales: DataFrame, threshold: Decimal = MAJORITY_THRESHOLD
) -> DataFrame:
    """Return the majority origin, if any, of each brand with conflicting origins.

    It must account for at least ``threshold`` of the brand's non-null origins. It must also cover
    over half of all the brand's sales, so that an isolated value cannot win when most are null.
    """
    if threshold <= Decimal("0.5"):
        raise ValueError("A majority must be more than half of the sales.")
    votes = F.col("stated_sales")
    has_majority = (F.max(votes) >= threshold * F.sum(votes)) & (
        2 * F.max(votes) > F.sum("sales")
    )
    return (
        sales.dropna(subset="brand_name")
        .groupBy("brand_name", "brand_origin")
        .agg(F.count("brand_origin").alias("stated_sales"), F.count("*").alias("sales"))
        .groupBy("brand_name")
        .agg(
            F.max_by("brand_origin", votes).alias("settled_origin"),
            ((F.count("*") > 1) & has_majority).alias("is_settled"),
        )
        .filter("is_settled")
        .drop("is_settled")
    )


def resolve_origins(
    raw: DataFrame, layer: Layer, threshold: Decimal = MAJORITY_THRESHOLD
) -> None:
    """Publish a copy of the feed with resolved origins, along with a change log."""
    sales = raw.withColumn("brand_name", brand_of("auto"))
    original = F.col("brand_origin")
    resolved = F.col("settled_origin")
    with layer.transaction():
        origins = layer.replace(
            RESOLVED_ORIGINS, find_majority_origins(sales, threshold)
        )
        joined = lookup(sales, origins, "brand_name", "left")
        corrected = joined.withColumn("brand_origin", F.coalesce(resolved, original))
        changes = joined.filter(
            resolved.isNotNull() & ~resolved.eqNullSafe(original)
        ).select("id", "brand_name", original.alias("stated_origin"), resolved)
        layer.replace_all(
            {RAW_SALES.name: corrected.select(raw.columns), ORIGIN_CHANGES: changes}
        )
