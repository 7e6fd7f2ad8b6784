"""Map staged sales to the tables of the snowflake and bridge warehouse designs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import tables
from forecourt.operators.concurrency import run_concurrently
from forecourt.operators.joins import Members, lookup_dimensions, prefilter_by_keys
from forecourt.plans.loads import dimensions, screening
from forecourt.plans.loads.dimensions import CAR_KEY, COLOR_KEY, CUSTOMER_KEY, MODEL_KEY
from forecourt.plans.loads.load import Load
from forecourt.plans.loads.screening import ValidationResult, ValidationSummary
from forecourt.sources.scratch import materialize
from forecourt.tables import BRIDGE_CAR_COLORS, TableSpec

# Sale columns common to both designs after the dimension key lookup.
_SALE_COLUMNS = [
    "id",
    "sale_date",
    "discount",
    "color_id",
    "new_color",
    "customer_id",
    "new_customer",
]


@dataclass(frozen=True)
class WarehouseDesign:
    """The tables, validation rules and load steps of a warehouse design.

    ``with_names`` parses the car text of staged rows, and ``rules`` lists the checks they must
    pass. ``car_columns`` are the car attributes stored in the dimensions besides brand and origin.
    ``add_dimensions`` adds the dimension rows that accepted rows reference, and returns the
    accepted rows with surrogate keys in place of natural keys, plus a flag per key indicating
    whether this load created it.

    Each warehouse has three auxiliary tables: ``quarantine`` holds rejected rows with their
    ``reasons``, ``append_log`` records each appended sale with its staged ``id``, and ``origins``
    records each brand's origin as given in its loaded sales.
    """

    name: str
    tables: tuple[TableSpec, ...]
    sales: TableSpec
    quarantine: str
    append_log: str
    origins: str
    car_columns: tuple[str, ...]
    rules: frozenset[str]
    with_names: Callable[[DataFrame], DataFrame]
    add_dimensions: Callable[[Load, ValidationSummary], DataFrame]

    def screen(self, raw: DataFrame) -> ValidationResult:
        """Split staged rows into accepted and rejected using this design's validation rules."""
        return screening.screen(self.with_names(raw), self.rules)

    def tally(
        self, raw: DataFrame, known_origins: DataFrame | None = None
    ) -> ValidationSummary:
        """Validate staged rows and summarise the cars and customers of the accepted rows."""
        return screening.tally(
            self.with_names(raw), self.rules, self.car_columns, known_origins
        )


def _add_snowflake_dimensions(load: Load, sales: ValidationSummary) -> DataFrame:
    models, colors, customers = run_concurrently(
        lambda: dimensions.add_models(load, sales.cars),
        lambda: dimensions.add_colors(load, sales.cars),
        lambda: dimensions.add_customers(load, sales.buyers),
    )
    keyed = lookup_dimensions(
        sales.accepted,
        Members.of(models, MODEL_KEY, sales.cars),
        Members.of(colors, COLOR_KEY, sales.cars),
        Members.of(customers, CUSTOMER_KEY, sales.buyers),
    )
    return keyed.select(*_SALE_COLUMNS, "price", "model_id", "new_model")


def _add_bridge_dimensions(load: Load, sales: ValidationSummary) -> DataFrame:
    (labels, colors), cars, customers = run_concurrently(
        lambda: dimensions.add_labels_and_colors(load, sales.cars),
        lambda: dimensions.assign_car_keys(load, sales.cars),
        lambda: dimensions.add_customers(load, sales.buyers),
    )
    dimensions.add_cars(load, cars, labels)

    is_new_pair = F.lit(True)
    if BRIDGE_CAR_COLORS.name in load.stored:
        cars = _with_stored_colors(cars, load.stored[BRIDGE_CAR_COLORS.name])
        is_new_pair = ~F.coalesce(
            F.array_contains("stored_colors", F.col("color_id")), F.lit(False)
        )
    color_dim = Members.of(colors, COLOR_KEY, sales.cars)
    car_dim = Members.of(cars, CAR_KEY, sales.cars)
    car_colors = lookup_dimensions(
        sales.cars.select("id", *CAR_KEY, *COLOR_KEY), color_dim, car_dim
    )
    load.add(BRIDGE_CAR_COLORS, car_colors.filter(is_new_pair))
    # Join the cars last to avoid shuffling their colour arrays with the sales.
    customer_dim = Members.of(customers, CUSTOMER_KEY, sales.buyers)
    keyed = lookup_dimensions(sales.accepted, color_dim, customer_dim, car_dim)
    return keyed.select(
        *_SALE_COLUMNS, "car_id", "new_car", is_new_pair.alias("new_pair")
    )


def _with_stored_colors(cars: DataFrame, car_colors: DataFrame) -> DataFrame:
    """Add each car's ``stored_colors``, if any. New cars have none, so they skip the join."""
    existing_cars = cars.filter(~F.col("new_car"))
    by_car = prefilter_by_keys(car_colors, existing_cars.select("car_id")).groupBy(
        "car_id"
    )
    colors = by_car.agg(F.collect_set("color_id").alias("stored_colors"))
    existing_cars = materialize(existing_cars.join(colors, "car_id", "left"))
    return existing_cars.unionByName(cars.filter("new_car"), allowMissingColumns=True)


SNOWFLAKE = WarehouseDesign(
    name="snowflake",
    tables=tables.SNOWFLAKE_TABLES,
    sales=tables.SNOW_SALES,
    quarantine="snow_quarantine",
    append_log="snow_append_log",
    origins="snow_origins",
    car_columns=("model_name", "gasoline_consumption", "color_name"),
    rules=screening.SNOWFLAKE_RULES,
    with_names=screening.with_snowflake_names,
    add_dimensions=_add_snowflake_dimensions,
)

BRIDGE = WarehouseDesign(
    name="bridge",
    tables=tables.BRIDGE_TABLES,
    sales=tables.BRIDGE_SALES,
    quarantine="bridge_quarantine",
    append_log="bridge_append_log",
    origins="bridge_origins",
    car_columns=("gasoline_consumption", "price", "color_name"),
    rules=screening.BRIDGE_RULES,
    with_names=screening.with_bridge_names,
    add_dimensions=_add_bridge_dimensions,
)

DESIGNS = {design.name: design for design in (SNOWFLAKE, BRIDGE)}
