"""Entry points that run the learning jobs on a directory of stored tables."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.learning import car_texts, estimates, origins
from forecourt.sources.layer import Layer
from forecourt.sources.stored import open_tables


def predict_sale_price(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    holdout_start: date = estimates.HOLDOUT_START,
) -> DataFrame:
    """Train on sales before ``holdout_start`` and predict prices for sales from that date on."""
    raw = open_tables(spark, data_dir)["raw_sales"]
    layer = Layer(spark, output)
    estimates.predict_prices(raw, layer, holdout_start)
    return layer[estimates.ESTIMATES].select("id", "price", "predicted_price")


def estimate_consumption(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    holdout_start: date = estimates.HOLDOUT_START,
) -> DataFrame:
    """Estimate fuel consumption where it is missing and, for evaluation, on the holdout set."""
    raw = open_tables(spark, data_dir)["raw_sales"]
    layer = Layer(spark, output)
    estimates.estimate_consumptions(raw, layer, holdout_start)
    return layer[estimates.ESTIMATES].drop("basis")


def repair_car_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn the canonical brands, models and colours, and return each sale's repaired car text."""
    raw = open_tables(spark, data_dir)["raw_sales"]
    layer = Layer(spark, output)
    car_texts.repair_car_texts(raw, layer)
    return car_texts.with_repairs(raw.select("id", "auto"), layer[car_texts.REPAIRS])


def settle_origins(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    majority: Decimal = origins.MAJORITY_THRESHOLD,
) -> DataFrame:
    """Set conflicting or missing origins to the brand's majority origin and return the changes."""
    layer = Layer(spark, output)
    origins.resolve_origins(open_tables(spark, data_dir)["raw_sales"], layer, majority)
    return layer[origins.ORIGIN_CHANGES]
