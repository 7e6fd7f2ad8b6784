"""Standalone parsing and validation jobs for inspecting a feed before it is loaded."""

from pyspark.sql import DataFrame

from forecourt.functions import car_text
from forecourt.plans.loads.designs import WarehouseDesign
from forecourt.sources.layer import Layer

PARSED_CARS = "parsed_cars"
ACCEPTED = "accepted"


def store_parsed_cars(raw: DataFrame, layer: Layer) -> None:
    """Parse each staged sale's car text and publish it to ``parsed_cars``, keyed by ``id``."""
    parsed = raw.select(
        "id",
        car_text.brand_of("auto").alias("brand"),
        car_text.model_of("auto").alias("model"),
        car_text.color_of("auto").alias("color"),
        car_text.label_of("auto").alias("label"),
        car_text.display_name("brand", "model").alias("display_name"),
        car_text.is_well_formed("auto").alias("well_formed"),
    )
    with layer.transaction():
        layer.replace(PARSED_CARS, parsed)


def quarantine_invalid_rows(
    raw: DataFrame, design: WarehouseDesign, layer: Layer
) -> None:
    """Publish valid rows unchanged to ``accepted`` and quarantine the rest with their reasons."""
    with layer.transaction():
        validation = design.screen(raw)
        accepted = validation.accepted.select(raw.columns)
        layer.replace_all({ACCEPTED: accepted, design.quarantine: validation.rejected})
