"""Repair a stored snowflake warehouse so that it satisfies all declared constraints.

Parent tables are processed first, so that merges and removals propagate to their children.
Each row gets the first ``outcome`` that applies:

* ``null_value``, ``too_long``, ``orphan`` or ``origin_conflict`` (brands with the same name but
  different countries), all of which quarantine the row;
* ``merged`` if it duplicates a row with a smaller id after foreign keys are remapped;
* ``repointed`` if one of its foreign keys changed, and otherwise ``kept``.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.errors import ConstraintViolation, UnbalancedLoad
from forecourt.functions.money import DiscountUnit
from forecourt.functions.text import stored_length
from forecourt.operators.groups import stack
from forecourt.operators.joins import lookup
from forecourt.plans.integrity import audits
from forecourt.plans.integrity.deletes import quarantine_table_name
from forecourt.plans.integrity.duplicates import build_survivor_map
from forecourt.plans.reports import snowflake
from forecourt.plans.reports.shared import REPORT_YEAR
from forecourt.sources.layer import Layer
from forecourt.sources.scratch import materialize
from forecourt.tables import (
    SNOW_BRANDS,
    SNOW_COUNTRIES,
    SNOW_SALES,
    SNOWFLAKE_TABLES,
    TableSpec,
    Tables,
)

ROW_OUTCOMES = "fates"
"""Every stored row by ``table_name`` and ``row_id``, with its ``outcome`` and ``survivor_id``."""

SURVIVORS = "survivors"
"""The rows of ``ROW_OUTCOMES`` whose outcome is ``merged``."""


def restore_snowflake(
    tables: Tables,
    layer: Layer,
    unit: DiscountUnit = DiscountUnit.FRACTION,
    year: int = REPORT_YEAR,
) -> None:
    """Publish the six tables with all constraints restored, plus their audits and reports.

    Also publishes ``ROW_OUTCOMES``, ``SURVIVORS`` and the removed rows with their original values
    (see ``quarantine_table_name``). Nothing is published if an audit finds a violation, or if the
    retained and quarantined sales don't reconcile with the source.
    """
    sources = {table.name: tables[table.name] for table in SNOWFLAKE_TABLES}
    with layer.transaction():
        classified, outputs = {}, {}
        for table in SNOWFLAKE_TABLES:
            df = classified[table.name] = _classify_rows(
                sources[table.name], table, classified
            )
            outputs[table.name] = df.filter("row_id = survivor_id").select(
                table.columns
            )
            quarantined = df.filter(F.isnull("survivor_id"))
            outputs[quarantine_table_name(table)] = quarantined.select(
                "stored.*", "outcome"
            )
        columns = "row_id", "outcome", "survivor_id"
        outcomes = stack(
            "table_name", {name: df.select(*columns) for name, df in classified.items()}
        )
        layer.replace_all(
            outputs
            | {ROW_OUTCOMES: outcomes, SURVIVORS: outcomes.filter("outcome = 'merged'")}
        )

        audit_results = audits.build_audits(layer, SNOWFLAKE_TABLES)
        layer.replace_all(audit_results | snowflake.standard_reports(layer, unit, year))
        if failed := [
            name for name in audit_results if audits.has_violations(layer[name])
        ]:
            raise ConstraintViolation(
                f"Nothing was published. Audits with findings: {failed}"
            )
        validate_sales_totals(sources[SNOW_SALES.name], layer)


def validate_sales_totals(source_sales: DataFrame, restored: Tables) -> None:
    """Reconcile retained plus quarantined sales against the source.

    Raises ``UnbalancedLoad`` if the row count or total price differs.
    """
    retained, quarantined = (
        restored[name] for name in (SNOW_SALES.name, quarantine_table_name(SNOW_SALES))
    )
    before, after = (
        tuple(sales.agg(F.count("*"), F.sum("price")).first())
        for sales in (source_sales, retained.unionByName(quarantined.drop("outcome")))
    )
    if after != before:
        raise UnbalancedLoad(
            f"The sales' count and price were {before} and would be {after}."
        )


def _classify_rows(
    source_df: DataFrame, table: TableSpec, classified: Tables
) -> DataFrame:
    """Remap foreign keys and add ``row_id``, ``outcome`` and ``survivor_id``.

    The original row is preserved in the ``stored`` struct column.
    """
    df = source_df.withColumns(
        {"stored": F.struct(*table.columns), "row_id": F.col(table.id_column)}
    )
    for field in table.foreign_keys:
        id_map = classified[field.parent].select(
            F.col("row_id").alias(field.name), "survivor_id"
        )
        joined = lookup(df, id_map, field.name, "left", keys_like=source_df)
        df = joined.withColumn(field.name, F.col("survivor_id")).drop("survivor_id")

    fk_pairs = [
        (F.col(f"stored.{key.name}"), F.col(key.name)) for key in table.foreign_keys
    ]
    too_long = [
        stored_length(column) > limit for column, limit in table.max_lengths.items()
    ]
    violation = (
        F.when(_any_of(*map(F.isnull, table.required_columns)), "null_value")
        .when(_any_of(*too_long), "too_long")
        .when(
            _any_of(*(old.isNotNull() & new.isNull() for old, new in fk_pairs)),
            "orphan",
        )
    )
    df = df.withColumn("fault", violation)
    if table is SNOW_BRANDS:
        df = _flag_origin_conflicts(df)

    outcome = (
        F.when(F.isnotnull("fault"), F.col("fault"))
        .when(F.isnotnull("survivor_id"), "merged")
        .when(_any_of(*(old != new for old, new in fk_pairs)), "repointed")
        .otherwise("kept")
    )
    survivor_id = F.when(F.isnull("fault"), F.coalesce("survivor_id", "row_id"))
    outcome_columns = {"outcome": outcome, "survivor_id": survivor_id}
    return materialize(_with_survivor_id(df, table).withColumns(outcome_columns))


def _flag_origin_conflicts(brands: DataFrame) -> DataFrame:
    origins = (
        brands.filter(F.isnull("fault")).select("brand_name", "country_id").distinct()
    )
    with_counts = brands.join(
        origins.groupBy("brand_name").count(), "brand_name", "left"
    )
    conflict = F.when(F.col("count") > 1, "origin_conflict")
    return with_counts.withColumn("fault", F.coalesce("fault", conflict)).drop("count")


def _with_survivor_id(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add ``survivor_id``: the smallest valid id that a valid row duplicates, or null if none."""
    if not table.natural_key:
        return df.withColumn("survivor_id", F.lit(None).cast("bigint"))
    valid_df = df.filter(F.isnull("fault"))
    if table is SNOW_COUNTRIES:
        # Countries with null names are not necessarily duplicates.
        valid_df = valid_df.dropna(subset=table.natural_key)
    return df.join(build_survivor_map(valid_df, table), table.id_column, "left")


def _any_of(*conditions: Column) -> Column:
    return reduce(or_, conditions, F.lit(False))
