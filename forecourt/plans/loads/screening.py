"""Validate staged sales against warehouse rules and record rejection reasons.

Each rule is identified by its name, which is also the reason recorded for rows that violate it.
Limits come from the target warehouse columns.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import car_text
from forecourt.functions.text import stored_length
from forecourt.operators.constraints import violates_any, violated_rule_names, overflows
from forecourt.operators.joins import ROW_COUNT, lookup
from forecourt.operators.sizes import fits_broadcast, coalesce_if_small
from forecourt.sources.scratch import materialize
from forecourt.tables import (
    COLORS,
    CUSTOMERS,
    DISCOUNT,
    SNOW_BRANDS,
    SNOW_COUNTRIES,
    SNOW_MODELS,
)


def _exceeds_length(column: str, limit: int, cut_from: str | None = None) -> Column:
    # Check the byte length first: it is cheap, and skips parsing and measuring for most values.
    return (F.octet_length(cut_from or column) > limit) & (
        stored_length(column) > limit
    )


_ROW_RULES: dict[str, Callable[[], Column]] = {
    "null_auto": partial(F.isnull, "auto"),
    "null_price": partial(F.isnull, "price"),
    "null_sale_date": partial(F.isnull, "sale_date"),
    "null_person_name": partial(F.isnull, "person_name"),
    "null_phone": partial(F.isnull, "phone"),
    "long_brand": partial(
        _exceeds_length, "brand_name", SNOW_BRANDS.max_lengths["brand_name"], "auto"
    ),
    "long_model": partial(
        _exceeds_length, "model_name", SNOW_MODELS.max_lengths["model_name"], "auto"
    ),
    "long_color": partial(
        _exceeds_length, "color_name", COLORS.max_lengths["color_name"], "auto"
    ),
    "long_person_name": partial(
        _exceeds_length, "person_name", CUSTOMERS.max_lengths["person_name"]
    ),
    "long_phone": partial(_exceeds_length, "phone", CUSTOMERS.max_lengths["phone"]),
    "long_origin": partial(
        _exceeds_length, "brand_origin", SNOW_COUNTRIES.max_lengths["country_name"]
    ),
    "discount_overflow": partial(overflows, "discount", DISCOUNT),
}

ORIGIN_CONFLICT = "origin_conflict"
"""Rule that rejects every sale of a brand with multiple origins; no origin takes precedence."""

SNOWFLAKE_RULES = frozenset({*_ROW_RULES, ORIGIN_CONFLICT})
BRIDGE_RULES = SNOWFLAKE_RULES - {"long_model"}

ORIGIN = ["brand_name", "brand_origin"]

MAX_LISTED_CONFLICTS = 1000
"""Maximum number of conflicting brands to match with ``isin`` before falling back to a join."""

_IS_REJECTED = "_is_rejected"
_NAMES = ("brand_name", "model_name", "color_name")
_BUYER = CUSTOMERS.natural_key


@dataclass(frozen=True)
class ValidationResult:
    """Staged rows split into ``accepted`` and ``rejected``.

    Rejected rows have the staged columns plus ``reasons``; accepted rows keep the parsed car names.
    """

    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class ValidationSummary(ValidationResult):
    """A validation result with the dimension inputs, so only the key lookup rescans the sales.

    ``cars`` and ``buyers`` come from the accepted rows and can replace them for hot key detection.
    Each car appears once, with its brand's origin and its lowest staged ``id``.
    """

    cars: DataFrame
    buyers: DataFrame


def with_snowflake_names(raw: DataFrame) -> DataFrame:
    """Add ``brand_name``, ``model_name`` and ``color_name``, parsed from the car text."""
    return raw.withColumns(
        {
            "brand_name": car_text.brand_of("auto"),
            "model_name": car_text.model_of("auto"),
            "color_name": car_text.color_of("auto"),
        }
    )


def with_bridge_names(raw: DataFrame) -> DataFrame:
    """Add ``brand_name`` (the car's label) and ``color_name``, parsed from the car text."""
    return raw.withColumns(
        {
            "brand_name": car_text.label_of("auto"),
            "color_name": car_text.color_of("auto"),
        }
    )


def get_violation_conditions(rules: Collection[str]) -> dict[str, Column]:
    """Return the violation condition for each row-level rule in ``rules``."""
    return {
        rule: _ROW_RULES[rule]() for rule in sorted(rules) if rule != ORIGIN_CONFLICT
    }


def find_conflicting_brands(sales: DataFrame) -> DataFrame:
    """Return each ``brand_name`` with multiple origins, counting null as a distinct origin."""
    origins = (
        sales.filter(F.isnotnull("brand_name"))
        .select("brand_name", "brand_origin")
        .distinct()
    )
    return (
        origins.groupBy("brand_name")
        .count()
        .filter(F.col("count") > 1)
        .select("brand_name")
    )


def screen(sales: DataFrame, rules: Collection[str]) -> ValidationResult:
    """Split sales by whether they pass all ``rules``. Car names must already be parsed."""
    return _split_by_validity(
        _with_rejection_reasons(_make_conflict_flagger(rules, sales)(sales), rules)
    )


def tally(
    sales: DataFrame,
    rules: Collection[str],
    car_columns: Sequence[str],
    known_origins: DataFrame | None = None,
) -> ValidationSummary:
    """Validate and aggregate sales in two passes: one for cars, one for customers and rejects.

    The origin conflict check also includes the brand origins in ``known_origins``.
    """
    has_violation = violates_any(get_violation_conditions(rules)).alias("has_fault")
    row_count = F.count("*").alias(ROW_COUNT)
    by_car = sales.groupBy(*ORIGIN, *car_columns, has_violation)
    cars = materialize(by_car.agg(F.min("id").alias("id"), row_count))
    origins = (
        cars
        if known_origins is None
        else cars.select(ORIGIN).unionByName(known_origins)
    )
    flag_conflicts = _make_conflict_flagger(rules, origins)
    is_invalid = violates_any(
        {name: F.col(name) for name in ("has_fault", ORIGIN_CONFLICT)}
    )
    valid_cars = (
        flag_conflicts(cars).filter(~is_invalid).drop("has_fault", ORIGIN_CONFLICT)
    )

    flagged_sales = _with_rejection_reasons(flag_conflicts(sales), rules)
    validation = _split_by_validity(flagged_sales)
    if fits_broadcast(sales.drop(*_NAMES)):
        # For small inputs, rescanning is faster than materialising an aggregate.
        return ValidationSummary(
            validation.accepted, validation.rejected, valid_cars, validation.accepted
        )

    # Null out everything but the customer key on accepted rows, so they aggregate per customer.
    group_columns = [
        (
            F.col(name)
            if name in _BUYER
            else F.when(F.col(_IS_REJECTED), F.col(name)).alias(name)
        )
        for name in validation.rejected.columns
    ]
    group_counts = materialize(flagged_sales.groupBy(group_columns).agg(row_count))
    duplicate_index = F.explode(F.sequence(F.lit(1), ROW_COUNT))
    rejected = (
        group_counts.dropna(subset="reasons")
        .withColumn(ROW_COUNT, duplicate_index)
        .drop(ROW_COUNT)
    )
    customers = group_counts.filter(F.isnull("reasons")).select(*_BUYER, ROW_COUNT)
    return ValidationSummary(validation.accepted, rejected, valid_cars, customers)


def _make_conflict_flagger(
    rules: Collection[str], origins: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that flags rows with a brand origin conflict, if that rule is enabled."""
    has_conflict = F.lit(False)
    if ORIGIN_CONFLICT in rules:
        conflicting_brands = find_conflicting_brands(coalesce_if_small(origins))
        brand_names = [
            row.brand_name for row in conflicting_brands.take(MAX_LISTED_CONFLICTS + 1)
        ]
        if len(brand_names) > MAX_LISTED_CONFLICTS:
            conflict_flags = materialize(conflicting_brands).withColumn(
                ORIGIN_CONFLICT, F.lit(True)
            )
            return lambda df: lookup(df, conflict_flags, "brand_name", "left")
        has_conflict = F.col("brand_name").isin(brand_names)
    return lambda df: df.withColumn(ORIGIN_CONFLICT, has_conflict)


def _with_rejection_reasons(
    flagged_sales: DataFrame, rules: Collection[str]
) -> DataFrame:
    conditions = get_violation_conditions(rules) | {
        ORIGIN_CONFLICT: F.col(ORIGIN_CONFLICT)
    }
    validation_columns = {
        "reasons": violated_rule_names(conditions),
        _IS_REJECTED: violates_any(conditions),
    }
    return flagged_sales.withColumns(validation_columns).drop(ORIGIN_CONFLICT)


def _split_by_validity(flagged_sales: DataFrame) -> ValidationResult:
    accepted = flagged_sales.filter(~F.col(_IS_REJECTED)).drop("reasons", _IS_REJECTED)
    return ValidationResult(
        accepted, flagged_sales.filter(_IS_REJECTED).drop(*_NAMES, _IS_REJECTED)
    )
