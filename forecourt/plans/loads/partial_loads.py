"""Standalone dimension loads. Each applies only the validation rules that its own tables need."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.concurrency import run_concurrently
from forecourt.operators.joins import lookup
from forecourt.plans.loads import dimensions
from forecourt.plans.loads.dimensions import CAR_KEY, COLOR_KEY, CUSTOMER_KEY
from forecourt.plans.loads.load import Load, loading, rebuilding
from forecourt.plans.loads.screening import (
    ValidationResult,
    screen,
    with_bridge_names,
    with_snowflake_names,
)
from forecourt.sources.layer import Layer
from forecourt.tables import (
    BRIDGE_BRANDS,
    BRIDGE_CAR_COLORS,
    BRIDGE_CARS,
    COLORS,
    CUSTOMERS,
    SNOW_BRANDS,
    SNOW_COUNTRIES,
    SNOW_MODELS,
    Tables,
)

REJECTED = "left_out"
"""Table of rejected dimension values, with their ``reasons`` and sale counts."""

PAIR_SALES = "pair_sales"
"""Table of car/colour pairs by natural key, with their ``sales`` counts."""

_MODEL_RULES = {
    "null_auto",
    "long_brand",
    "long_model",
    "long_origin",
    "origin_conflict",
}
_CAR_RULES = {"null_auto", "null_price", "long_brand", "long_origin", "origin_conflict"}
_CUSTOMER_RULES = {"null_person_name", "null_phone", "long_person_name", "long_phone"}


def load_models(raw: DataFrame, layer: Layer) -> None:
    """Rebuild the snowflake country, brand and model dimensions."""
    with rebuilding(layer, (SNOW_COUNTRIES, SNOW_BRANDS, SNOW_MODELS)) as load:
        validation = screen(with_snowflake_names(raw), _MODEL_RULES)
        car_summary = dimensions.summarize_cars(
            validation.accepted, "model_name", "gasoline_consumption"
        )
        dimensions.add_models(load, car_summary)
        load.attach(
            REJECTED,
            _summarize_rejects(
                validation, "auto", "gasoline_consumption", "brand_origin"
            ),
        )


def load_cars(raw: DataFrame, layer: Layer) -> None:
    """Rebuild the bridge labels and cars, with keys ordered by label, consumption and price."""
    with rebuilding(layer, (BRIDGE_BRANDS, BRIDGE_CARS)) as load:
        validation = screen(with_bridge_names(raw), _CAR_RULES)
        cars, labels = run_concurrently(
            lambda: dimensions.assign_car_keys(load, validation.accepted),
            lambda: dimensions.add_labels(
                load, dimensions.summarize_cars(validation.accepted)
            ),
        )
        dimensions.add_cars(load, cars, labels)
        reject_summary = _summarize_rejects(
            validation, "auto", "gasoline_consumption", "price", "brand_origin"
        )
        load.attach(REJECTED, reject_summary)


def load_customers(raw: DataFrame, layer: Layer) -> None:
    """Rebuild the customer dimension, assigning keys from 1 in name and phone order."""
    with rebuilding(layer, (CUSTOMERS,)) as load:
        _add_valid_customers(load, raw)


def merge_customers(raw: DataFrame, layer: Layer, seed: Tables | None = None) -> int:
    """Insert new customers, initialising the table from ``seed`` if it isn't in the layer.

    New keys continue from the existing ones without a gap. Returns the first new key.
    """
    with loading(layer, (CUSTOMERS,), seed) as load:
        _add_valid_customers(load, raw)
    return load.next_key(CUSTOMERS)


def load_car_colors(raw: DataFrame, layer: Layer) -> DataFrame:
    """Rebuild cars, colours and car/colour pairs from the feed, ignoring name length limits.

    Returns ``pair_sales``. A label with multiple origins takes the origin of its first sale.
    """
    design = (BRIDGE_BRANDS, BRIDGE_CARS, COLORS, BRIDGE_CAR_COLORS)
    sales = with_bridge_names(raw.dropna(subset=["auto", "price"]))
    pair_counts = sales.groupBy(*CAR_KEY, *COLOR_KEY).agg(F.count("*").alias("sales"))
    with rebuilding(layer, [table.without_length_limits() for table in design]) as load:
        cars, (labels, colors) = run_concurrently(
            lambda: dimensions.assign_car_keys(
                load, layer.replace(PAIR_SALES, pair_counts)
            ),
            lambda: dimensions.add_labels_and_colors(load, sales),
        )
        dimensions.add_cars(load, cars, labels)
        pairs = layer[PAIR_SALES]
        keyed_pairs = lookup(
            lookup(pairs, colors, COLOR_KEY),
            cars,
            CAR_KEY,
            nulls_equal=True,
            keys_like=pairs,
        )
        load.add(BRIDGE_CAR_COLORS, keyed_pairs)
    return pairs


def _add_valid_customers(load: Load, raw: DataFrame) -> None:
    validation = screen(raw.select(CUSTOMER_KEY), _CUSTOMER_RULES)
    dimensions.add_customers(load, validation.accepted)
    load.attach(REJECTED, _summarize_rejects(validation, *CUSTOMER_KEY))


def _summarize_rejects(validation: ValidationResult, *columns: str) -> DataFrame:
    return validation.rejected.groupBy(*columns, "reasons").agg(
        F.count("*").alias("sales")
    )
