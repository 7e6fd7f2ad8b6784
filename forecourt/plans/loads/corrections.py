"""Apply sale corrections to a loaded snowflake warehouse and its reports, preserving existing keys.

The staged rows, warehouse and reports share one layer, so each correction is committed as a single
version and the previous version stays readable.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import DiscountUnit
from forecourt.operators.bitmaps import IdBitmap
from forecourt.operators.joins import lookup
from forecourt.plans.ingest.staging import Delivery, find_changes
from forecourt.plans.integrity.validation import validate_constraints
from forecourt.plans.loads import warehouse
from forecourt.plans.loads.designs import SNOWFLAKE
from forecourt.plans.loads.load import loading
from forecourt.plans.loads.screening import ORIGIN, find_conflicting_brands
from forecourt.plans.reports import snowflake
from forecourt.plans.reports.shared import REPORT_YEAR
from forecourt.sources.layer import Layer
from forecourt.sources.scratch import materialize
from forecourt.tables import (
    COLORS,
    CUSTOMERS,
    RAW_SALES,
    SNOW_BRANDS,
    SNOW_COUNTRIES,
    SNOW_MODELS,
    SNOW_SALES,
    TableSpec,
    Tables,
)

SALE_CHANGES = "sale_changes"
"""Change log of the sales ``added``, ``replaced`` or ``withdrawn`` in each ``version``, with their
``old`` and ``new`` values."""

LOADED_VERSION = "loaded_version"
"""Key in ``Layer.marks`` that records the version of the initial load, before any correction."""


def load_for_corrections(
    raw: DataFrame, layer: Layer, unit: DiscountUnit, year: int = REPORT_YEAR
) -> None:
    """Publish a copy of the staged sales, the snowflake warehouse and its six reports."""
    with layer.transaction(**{LOADED_VERSION: layer.version + 1}):
        warehouse.rebuild(layer.replace(RAW_SALES.name, raw), SNOWFLAKE, layer)
        layer.replace_all(snowflake.standard_reports(layer, unit, year))


def apply_corrections(
    delivery: Delivery, layer: Layer, unit: DiscountUnit, year: int = REPORT_YEAR
) -> None:
    """Upsert the latest valid record for each id and refresh all downstream tables.

    Only changed rows are reloaded, plus the rows of brands that gain or lose an origin conflict.
    The warehouse, quarantine and reports then match a full rebuild, except for surrogate keys.
    No-op records, such as those already applied, leave all of them unchanged.
    """
    before = dict(layer)
    with layer.transaction():
        changes = materialize(
            find_changes(delivery, before[RAW_SALES.name], layer).drop("action")
        )
        if changes.isEmpty():
            return
        layer.upsert(RAW_SALES.name, changes, RAW_SALES.key)
        unchanged = IdBitmap(changes, "id").without(before[RAW_SALES.name], "id")
        staged = SNOWFLAKE.with_names(unchanged.unionByName(changes))
        origins = materialize(staged.select(ORIGIN).distinct())

        old_conflicts = find_conflicting_brands(
            SNOWFLAKE.with_names(before[SNOWFLAKE.quarantine])
        )
        conflict_counts = (
            old_conflicts.union(find_conflicting_brands(origins))
            .groupBy("brand_name")
            .count()
        )
        affected_brands = materialize(conflict_counts.filter("count = 1"))
        affected_rows = lookup(
            SNOWFLAKE.with_names(unchanged), affected_brands, "brand_name", "left_semi"
        )
        _reload_rows(
            changes.unionByName(materialize(affected_rows.select(RAW_SALES.columns))),
            origins,
            layer,
        )

        layer.replace_all(_get_referenced_dimensions(layer, origins))
        validate_constraints(
            SNOWFLAKE.tables, {t.name: layer[t.name] for t in SNOWFLAKE.tables}, {}
        )
        layer.replace_all(snowflake.standard_reports(layer, unit, year))


def compare_brand_year_metrics(before: Tables, after: Tables) -> DataFrame:
    """Compare the sale count and mean price per brand and year across two snowflake snapshots."""

    def compute_metrics(tables: Tables, suffix: str) -> DataFrame:
        totals = snowflake.model_year_totals(tables[SNOW_SALES.name])
        metrics = snowflake.brand_year_metrics(totals, tables)
        return metrics.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("sales", "price_avg")}
        )

    joined = compute_metrics(before, "before").join(
        compute_metrics(after, "after"), ["brand_name", "year"], "full"
    )
    counts = (
        F.zeroifnull(name).alias(name) for name in ("sales_before", "sales_after")
    )
    return joined.select(
        "brand_name", "year", *counts, "price_avg_before", "price_avg_after"
    )


def _reload_rows(staged: DataFrame, origins: DataFrame, layer: Layer) -> None:
    """Delete the given staged rows from the sales and quarantine tables, then reload them."""
    old_sales = layer[SNOW_SALES.name]
    ids = IdBitmap(staged, "id")
    layer.replace(SNOW_SALES.name, ids.without(old_sales, "sale_id"))
    base_revision = layer.revision(SNOW_SALES.name)
    with loading(layer, SNOWFLAKE.tables) as load:
        sales = SNOWFLAKE.tally(staged, origins)
        keyed = SNOWFLAKE.add_dimensions(load, sales)
        load.add(SNOW_SALES, keyed.withColumnRenamed("id", "sale_id"))
        still_quarantined = ids.without(layer[SNOWFLAKE.quarantine], "id")
        load.attach(SNOWFLAKE.quarantine, still_quarantined.unionByName(sales.rejected))
    new_sales = layer.appended_since(SNOW_SALES.name, base_revision)
    changes = _diff_rows(ids.only(old_sales, "sale_id"), new_sales)
    layer.append(SALE_CHANGES, changes.withColumn("version", F.lit(layer.version + 1)))


def _diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    values = F.struct(*SNOW_SALES.columns[1:])
    old = old.select("sale_id", values.alias("old"))
    new = new.select("sale_id", values.alias("new"))
    action = F.when(F.isnull("old"), "added").when(F.isnull("new"), "withdrawn")
    changes = old.join(new, "sale_id", "full").filter(~F.equal_null("old", "new"))
    return changes.withColumn("action", action.otherwise("replaced"))


def _get_referenced_dimensions(
    tables: Tables, origins: DataFrame
) -> dict[str, DataFrame]:
    """Return the dimension rows still referenced by a sale, with each brand's country updated."""

    def filter_referenced(table: TableSpec, referenced_by: DataFrame) -> DataFrame:
        foreign_keys = referenced_by.select(table.id_column).distinct()
        return tables[table.name].join(foreign_keys, table.id_column, "left_semi")

    sales = tables[SNOW_SALES.name]
    models = materialize(filter_referenced(SNOW_MODELS, sales))
    brands = (
        filter_referenced(SNOW_BRANDS, models)
        .drop("country_id")
        .join(origins, "brand_name")
    )
    brands = materialize(brands.withColumn("country_name", F.col("brand_origin")))
    countries = tables[SNOW_COUNTRIES.name]
    country_names = brands.select("country_name").distinct()
    countries = lookup(
        countries, country_names, "country_name", "left_semi", nulls_equal=True
    )
    brands = lookup(brands, countries, "country_name", "left")
    return {
        SNOW_COUNTRIES.name: countries,
        SNOW_BRANDS.name: brands.select(SNOW_BRANDS.columns),
        SNOW_MODELS.name: models,
        COLORS.name: filter_referenced(COLORS, sales),
        CUSTOMERS.name: IdBitmap(sales, "customer_id").only(
            tables[CUSTOMERS.name], "customer_id"
        ),
        SNOWFLAKE.origins: brands.select(ORIGIN),
    }
