"""Dimension loading for both warehouse designs.

Each ``add_`` function adds to a load the dimension members that its sales reference but that are
not yet in the warehouse. It returns all referenced members, existing or new, with their natural and
surrogate keys. Sales are joined on the full natural key, so each matches exactly one member.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.concurrency import run_concurrently
from forecourt.operators.joins import lookup, prefilter_by_keys
from forecourt.operators.keys import assign_dimension_keys
from forecourt.operators.sizes import coalesce_if_small
from forecourt.plans.loads.load import Load
from forecourt.sources.scratch import materialize
from forecourt.tables import (
    BRIDGE_BRANDS,
    BRIDGE_CARS,
    COLORS,
    CUSTOMERS,
    SNOW_BRANDS,
    SNOW_COUNTRIES,
    SNOW_MODELS,
    TableSpec,
)

# Natural keys of the dimensions. New members get surrogate keys in the order of these columns.
MODEL_KEY = ["brand_name", "model_name", "gasoline_consumption"]
CAR_KEY = ["brand_name", "gasoline_consumption", "price"]
COLOR_KEY = ["color_name"]
CUSTOMER_KEY = ["person_name", "phone"]


def summarize_cars(sales: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct combination of brand, origin and ``columns`` with its lowest ``id``.

    This lets all the small dimensions share a single scan of the sales.
    """
    grouped = sales.groupBy("brand_name", "brand_origin", *columns)
    return materialize(grouped.agg(F.min("id").alias("id")))


def add_colors(load: Load, sales: DataFrame) -> DataFrame:
    """Add new colours; return ``color_name``, ``color_id`` and ``new_color``."""
    colors = _resolve_dimension_keys(load, COLORS, sales.select(COLOR_KEY))
    load.add(COLORS, colors.filter("is_new"))
    return colors.withColumnRenamed("is_new", "new_color")


def add_customers(load: Load, sales: DataFrame) -> DataFrame:
    """Add new customers; return ``CUSTOMER_KEY``, ``customer_id`` and ``new_customer``."""
    customers = _resolve_dimension_keys(load, CUSTOMERS, sales.select(CUSTOMER_KEY))
    load.add(CUSTOMERS, customers.filter("is_new"))
    return customers.withColumnRenamed("is_new", "new_customer")


def add_models(load: Load, sales: DataFrame) -> DataFrame:
    """Add new countries, brands and models; return ``MODEL_KEY``, ``model_id`` and ``new_model``.

    A null origin is stored as a country with a null name, but its brands get a null ``country_id``.
    """
    origins = sales.select(F.col("brand_origin").alias("country_name"))
    countries, brands, models = run_concurrently(
        lambda: _resolve_dimension_keys(load, SNOW_COUNTRIES, origins),
        lambda: _resolve_dimension_keys(load, SNOW_BRANDS, sales.select("brand_name")),
        lambda: _resolve_dimension_keys(
            load, SNOW_MODELS, sales.select(MODEL_KEY), named_by=SNOW_BRANDS
        ),
    )
    new_brands = brands.filter("is_new").join(
        _get_first_origins(sales, "country_name"), "brand_name"
    )
    load.add(SNOW_COUNTRIES, countries.filter("is_new"))
    load.add(SNOW_BRANDS, lookup(new_brands, countries, "country_name", "left"))
    load.add(SNOW_MODELS, lookup(models.filter("is_new"), brands, "brand_name"))
    return models.withColumnRenamed("is_new", "new_model")


def add_labels(load: Load, sales: DataFrame) -> DataFrame:
    """Add new labels; return each label as ``brand_name``, with its ``brand_id``."""
    labels = _resolve_dimension_keys(load, BRIDGE_BRANDS, sales.select("brand_name"))
    origins = _get_first_origins(sales, "origin")
    load.add(BRIDGE_BRANDS, labels.filter("is_new").join(origins, "brand_name"))
    return labels.drop("is_new")


def add_models_and_colors(load: Load, sales: DataFrame) -> list[DataFrame]:
    """Return the results of ``add_models`` and ``add_colors``, scanning the sales once."""
    summary = summarize_cars(sales, "model_name", "gasoline_consumption", *COLOR_KEY)
    return run_concurrently(
        lambda: add_models(load, summary), lambda: add_colors(load, summary)
    )


def add_labels_and_colors(load: Load, sales: DataFrame) -> list[DataFrame]:
    """Return the results of ``add_labels`` and ``add_colors``, scanning the sales once."""
    summary = summarize_cars(sales, *COLOR_KEY)
    return run_concurrently(
        lambda: add_labels(load, summary), lambda: add_colors(load, summary)
    )


def assign_car_keys(load: Load, sales: DataFrame) -> DataFrame:
    """Return ``CAR_KEY``, ``car_id`` and ``new_car`` as input for ``add_cars``.

    There are nearly as many cars as sales, so this is a separate step that can run concurrently
    with loading the labels.
    """
    cars = _resolve_dimension_keys(
        load, BRIDGE_CARS, sales.select(CAR_KEY), named_by=BRIDGE_BRANDS
    )
    return cars.withColumnRenamed("is_new", "new_car")


def add_cars(load: Load, cars: DataFrame, labels: DataFrame) -> None:
    """Add the cars flagged as new, each with a foreign key to its label."""
    load.add(BRIDGE_CARS, lookup(cars.filter("new_car"), labels, "brand_name"))


def _resolve_dimension_keys(
    load: Load,
    table: TableSpec,
    natural_keys: DataFrame,
    named_by: TableSpec | None = None,
) -> DataFrame:
    """Look up or assign surrogate keys in ``table``, joining ``named_by`` for its brand names."""
    existing = load.stored.get(table.name)
    if existing is not None:
        existing = prefilter_by_keys(
            existing, natural_keys.drop("brand_name") if named_by else natural_keys
        )
        if named_by:
            existing = lookup(existing, load.stored[named_by.name], "brand_id")
    return assign_dimension_keys(
        natural_keys, table.id_column, existing, load.next_key(table)
    )


def _get_first_origins(sales: DataFrame, output_column: str) -> DataFrame:
    by_brand = coalesce_if_small(sales).groupBy("brand_name")
    return by_brand.agg(F.min_by("brand_origin", "id").alias(output_column))
