"""Price and fuel consumption estimates, trained on earlier sales and evaluated on later ones.

Each job publishes its ``model``, its ``estimates`` and the holdout ``errors`` of both the model
and the baseline, which always predicts the median of the training set. Estimates are stored in
their own table and never overwrite source values.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.car_text import brand_of, label_of
from forecourt.functions.text import normalize_separators
from forecourt.operators.concurrency import run_concurrently
from forecourt.plans.learning import medians
from forecourt.sources.layer import Layer

logger = logging.getLogger(__name__)

MODEL = "model"
ESTIMATES = "estimates"
ERRORS = "errors"

HOLDOUT_START = date(2024, 1, 1)

OUTLIER_FACTOR = 3
"""A price that differs from the prediction by more than this factor is probably a typo."""

_DAYS_PER_YEAR = 365.25
_MAX_LOG_INFLATION = 5.0
_PRICE_BANDS_PER_DOUBLING = 4
_ONE_CENT = 0.01


def predict_prices(
    raw: DataFrame, layer: Layer, holdout_start: date = HOLDOUT_START
) -> None:
    """Compute ``predicted_price`` for sales from ``holdout_start`` on and flag ``suspect`` prices.

    The prediction is the label's median inflation-adjusted price times an inflation factor shared
    by all labels. Unseen labels fall back to the median by fuel consumption, then by brand.
    """
    sales = _with_label(raw)
    training = sales.filter((F.col("sale_date") < holdout_start) & (F.col("price") > 0))
    years = F.datediff("sale_date", F.lit(holdout_start)) / _DAYS_PER_YEAR
    rate, baseline = run_concurrently(
        lambda: _yearly_log_inflation(training, years),
        lambda: _median(training, "price"),
    )
    bound = F.lit(_MAX_LOG_INFLATION)
    inflation = F.exp(F.greatest(-bound, F.least(bound, years * rate)))
    features = {
        "label": F.col("label"),
        "consumption": F.round("gasoline_consumption"),
        "brand": brand_of("label"),
    }
    price = F.col("price")
    expected = F.col("predicted_price")
    predicted = F.greatest(F.round(F.col("median") * inflation, 2), F.lit(_ONE_CENT))
    is_plausible = price.between(expected / OUTLIER_FACTOR, expected * OUTLIER_FACTOR)
    errors = [
        F.abs(prediction - price) / price for prediction in (expected, F.lit(baseline))
    ]

    with layer.transaction(yearly_log_inflation=rate):
        model = layer.replace(MODEL, medians.fit(training, features, price / inflation))
        estimates = layer.replace(
            ESTIMATES,
            medians.predict(
                sales.filter(F.col("sale_date") >= holdout_start), features, model
            )
            .select("id", "price", predicted.alias("predicted_price"), "basis")
            .withColumn("suspect", ~is_plausible),
        )
        _report_errors(layer, estimates.filter(price > 0), *errors)


def estimate_consumptions(
    raw: DataFrame, layer: Layer, holdout_start: date = HOLDOUT_START
) -> None:
    """Estimate fuel consumption for sales where it is ``missing`` and for the ``holdout`` set.

    The estimate is the label's median consumption. Labels without training data fall back to the
    median by price band, then by brand.
    """
    sales = _with_label(raw)
    actual = F.col("gasoline_consumption")
    training = sales.filter((F.col("sale_date") < holdout_start) & actual.isNotNull())
    features = {
        "label": F.col("label"),
        "price_band": F.floor(F.log2("price") * _PRICE_BANDS_PER_DOUBLING),
        "brand": brand_of("label"),
    }
    sales_to_score = sales.filter(
        actual.isNull() | (F.col("sale_date") >= holdout_start)
    )

    with layer.transaction():
        model, baseline = run_concurrently(
            lambda: layer.replace(MODEL, medians.fit(training, features, actual)),
            lambda: _median(training, "gasoline_consumption"),
        )
        estimates = layer.replace(
            ESTIMATES,
            medians.predict(sales_to_score, features, model).select(
                "id",
                F.when(actual.isNull(), "missing").otherwise("holdout").alias("role"),
                "gasoline_consumption",
                F.greatest("median", F.lit(0.0)).alias("estimate"),
                "basis",
            ),
        )
        errors = [
            F.abs(prediction - actual)
            for prediction in (F.col("estimate"), F.lit(baseline))
        ]
        _report_errors(layer, estimates.filter(actual.isNotNull()), *errors)


def _with_label(raw: DataFrame) -> DataFrame:
    """Drop sales with a null car text and add a lowercase, whitespace-normalised ``label``."""
    return raw.dropna(subset="auto").withColumn(
        "label", F.lower(normalize_separators(label_of("auto")))
    )


def _yearly_log_inflation(training: DataFrame, years: Column) -> float:
    """Estimate the yearly slope of log price, within labels to control for the sales mix."""
    by_label = training.groupBy("label").agg(
        F.regr_sxy(F.log("price"), years).alias("covariation"),
        F.regr_sxx(F.log("price"), years).alias("variation"),
    )
    # Adding 1 regularises the slope towards zero when all sales are close together in time.
    slope = F.sum("covariation") / (F.sum("variation") + 1)
    return by_label.agg(F.zeroifnull(F.round(slope, 4))).first()[0]


def _median(df: DataFrame, column: str) -> float | None:
    return df.agg(F.percentile_approx(F.col(column).cast("double"), 0.5)).first()[0]


def _report_errors(
    layer: Layer, holdout: DataFrame, model_error: Column, baseline_error: Column
) -> None:
    """Store and log the median holdout error of the model and the baseline."""
    errors = holdout.agg(
        F.count("*").alias("held_out_rows"),
        F.percentile_approx(model_error.cast("double"), 0.5).alias("model_error"),
        F.percentile_approx(baseline_error.cast("double"), 0.5).alias("baseline_error"),
    )
    metrics = layer.replace(ERRORS, errors).first()
    logger.info("Median error on %s held-out sales: model %s, baseline %s", *metrics)
