"""Incremental refresh of the price report by brand and year.

The report stores the count and sum for each mean, so a batch can be merged without rereading
earlier ones, and late-arriving sales update past years exactly as a full recomputation would.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.car_text import brand_of
from forecourt.functions.money import divide_to_cents
from forecourt.operators.concurrency import run_concurrently
from forecourt.operators.joins import prefilter_by_keys
from forecourt.operators.sizes import coalesce_if_small
from forecourt.plans.reports.shared import sale_year
from forecourt.plans.reports.snowflake import MEAN_PRICE
from forecourt.sources.layer import Layer
from forecourt.sources.scratch import materialize

REPORT = "brand_year_price"
REVISIONS = "revisions"
"""Change log of the report rows affected by each batch, with their post-merge values."""

PROCESSED_IDS = "counted_ids"
"""Ids of the staged sales already included in the report or in ``pending``."""

PENDING = "pending"
"""Totals for the batches that have been read but not yet merged."""


def refresh_brand_year_price(raw_df: DataFrame, layer: Layer) -> None:
    """Merge unprocessed staged sales into the layer's report, one batch per load year.

    Processed sales are tracked by id, so the refresh is idempotent: ``raw_df`` may be the whole
    staging table or any subset, in any order. New sales are first aggregated into pending batches.
    These are applied oldest first, each in its own transaction, so an interrupted run resumes at
    the first uncommitted batch.
    """
    with layer.transaction():
        pending_df = _queue_new_sales(raw_df, layer)
        layer.declare(REPORT, _as_report(_merge_batch_totals(pending_df, None)).schema)
        layer.declare(
            REVISIONS, _as_revisions(_merge_batch_totals(pending_df, None)).schema
        )
    for (load_year,) in (
        pending_df.select("load_year").distinct().orderBy("load_year").collect()
    ):
        with layer.transaction():
            _apply_batch(F.col("load_year").eqNullSafe(load_year), layer)


def _queue_new_sales(raw_df: DataFrame, layer: Layer) -> DataFrame:
    load_year = F.year("loaded_at").alias("load_year")
    brand = brand_of("auto").alias("brand_name")
    valid_df = raw_df.dropna(subset=["auto", "price", "sale_date"])
    new_df = valid_df.select("id", load_year, brand, sale_year(), "price")
    if PROCESSED_IDS in layer:
        processed_ids = prefilter_by_keys(layer[PROCESSED_IDS], raw_df.select("id"))
        new_df = materialize(new_df.join(processed_ids, "id", "left_anti"))
    totals = new_df.groupBy("load_year", "brand_name", "year").agg(
        F.count("*").alias("sales"), F.sum("price").alias("price_sum")
    )
    run_concurrently(
        lambda: layer.append(PROCESSED_IDS, new_df.select("id")),
        lambda: layer.append(PENDING, totals),
    )
    return layer[PENDING]


def _apply_batch(batch_filter: Column, layer: Layer) -> None:
    pending_df = layer[PENDING]
    merged_df = _merge_batch_totals(pending_df.filter(batch_filter), layer[REPORT])
    run_concurrently(
        lambda: layer.replace(REPORT, _as_report(merged_df)),
        lambda: layer.append(REVISIONS, _as_revisions(merged_df)),
        lambda: layer.replace(PENDING, pending_df.filter(~batch_filter)),
    )


def _merge_batch_totals(batch_df: DataFrame, report_df: DataFrame | None) -> DataFrame:
    totals = batch_df.withColumn("batch_sales", F.col("sales"))
    if report_df is not None:
        totals = totals.unionByName(report_df, allowMissingColumns=True)
    mean_price = divide_to_cents(F.sum("price_sum"), F.sum("sales"))
    return (
        coalesce_if_small(totals)
        .groupBy("brand_name", "year")
        .agg(
            F.max("load_year").alias("load_year"),
            *(
                F.sum(column).alias(column)
                for column in ("batch_sales", "sales", "price_sum")
            ),
            mean_price.cast(MEAN_PRICE).alias("price_avg"),
        )
    )


def _as_report(merged_df: DataFrame) -> DataFrame:
    return merged_df.drop("load_year", "batch_sales")


def _as_revisions(merged_df: DataFrame) -> DataFrame:
    changed_df = merged_df.filter(F.isnotnull("load_year"))
    return changed_df.select(
        "load_year", "brand_name", "year", "batch_sales", "sales", "price_avg"
    )
