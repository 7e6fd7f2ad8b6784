"""Entry points that run the streaming jobs on the data available in a layer or table folder.

When rerun with the same ``output``, each job processes only the files added since its last run.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.money import DiscountUnit
from forecourt.plans.loads.dimensions import CUSTOMER_KEY, MODEL_KEY
from forecourt.plans.parents import join_parent_tables
from forecourt.sources.layer import Layer
from forecourt.sources.stored import open_tables
from forecourt.streaming import loads, reports
from forecourt.streaming.runner import StreamJob
from forecourt.tables import FEED_COLUMNS, SNOW_SALES


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest a stream of CSV lines into the staging table, ignoring redelivered records."""
    staging = _run_stream_job(spark, data_dir, "csv_lines", loads.stage_lines, output)
    return staging["raw_sales"].select(*FEED_COLUMNS)


def stream_snowflake_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream sales into the snowflake schema and return them with dimension keys and names."""
    warehouse = _run_stream_job(
        spark, data_dir, "raw_sales", loads.load_snowflake, output
    )
    keys = ["model_id", "color_id", "customer_id"]
    sales = join_parent_tables(warehouse, SNOW_SALES, [*keys, "brand_id"])
    return sales.select(
        "sale_id", *keys, *MODEL_KEY, "color_name", *CUSTOMER_KEY, "price", "sale_date"
    )


def stream_car_colors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each distinct car/colour pair when it first appears in the sales stream."""
    return _run_stream_job(
        spark, data_dir, "raw_sales", loads.collect_car_colors, output
    )[loads.CAR_COLORS]


def stream_brand_year_price(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update price metrics per brand and year from the snowflake sales stream."""
    job_factory = partial(reports.brand_year_price, tables=open_tables(spark, data_dir))
    return _run_stream_job(spark, data_dir, "snow_sales", job_factory, output)[
        reports.REPORT
    ]


def stream_monthly_price(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    unit: DiscountUnit = DiscountUnit.PERCENT,
) -> DataFrame:
    """Update the mean discounted price per month from the bridge sales stream."""
    job_factory = partial(
        reports.monthly_price,
        cars=open_tables(spark, data_dir)["bridge_cars"],
        unit=unit,
    )
    report = _run_stream_job(spark, data_dir, "bridge_sales", job_factory, output)[
        reports.REPORT
    ]
    return report.select("year", "month", "sales", "price_avg")


def stream_customer_cars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each customer's purchase count and list of cars from the sales stream."""
    return _run_stream_job(spark, data_dir, "raw_sales", reports.customer_cars, output)[
        reports.REPORT
    ]


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the feed for missing values and late-arriving sales per load date."""
    return _run_stream_job(spark, data_dir, "raw_sales", reports.feed_health, output)[
        reports.REPORT
    ]


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job_on: Callable[[DataFrame], StreamJob],
    output: str | None,
) -> Layer:
    """Run a streaming job on the data available in ``table`` and return the output layer."""
    source = open_tables(spark, data_dir)
    layer = Layer(spark, output)
    if not isinstance(source, Layer):
        return job_on(source.stream(table)).catch_up(layer)
    stream_df = source.stream(table, after=layer.marks.get("source_revision"))
    if layer.marks.get("source_revision") != source.revision(table):
        layer.publish(source_revision=source.revision(table))
    return job_on(stream_df).catch_up(layer)
