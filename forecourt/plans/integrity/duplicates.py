"""Deduplicate dimension rows by natural key and remap the foreign keys that reference them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.constraints import find_duplicate_rows
from forecourt.operators.groups import stack
from forecourt.operators.joins import lookup
from forecourt.sources.layer import Layer
from forecourt.tables import (
    BRIDGE_CAR_COLORS,
    BRIDGE_CARS,
    BRIDGE_SALES,
    BRIDGE_TABLES,
    CUSTOMERS,
    SNOW_MODELS,
    SNOW_SALES,
    SNOWFLAKE_TABLES,
    TableSpec,
    Tables,
    merge_warehouse_tables,
)


def build_survivor_map(df: DataFrame, table: TableSpec) -> DataFrame:
    """Map each duplicate row's id to ``survivor_id``, the smallest id with the same natural key."""
    duplicates = find_duplicate_rows(df, table.natural_key, table.id_column)
    return duplicates.select(table.id_column, F.col("first_id").alias("survivor_id"))


def remap_foreign_keys(df: DataFrame, survivor_maps: Tables) -> DataFrame:
    """Replace removed ids with their survivor ids and flag the affected rows as ``changed``."""
    remapped = df.withColumn("changed", F.lit(False))
    for column, survivor_map in survivor_maps.items():
        joined = lookup(
            remapped,
            survivor_map.select(column, "survivor_id"),
            column,
            "left",
            keys_like=df,
        )
        new_values = {
            column: F.coalesce("survivor_id", column),
            "changed": F.col("changed") | F.isnotnull("survivor_id"),
        }
        remapped = joined.withColumns(new_values).drop("survivor_id")
    return remapped


def merge_rerun_duplicates(tables: Tables, layer: Layer) -> DataFrame:
    """Deduplicate models and customers after a repeated load, and remap the sales' foreign keys.

    Publishes the full snowflake warehouse and the maps from removed ids to survivors, named by
    ``survivor_table_name``. Returns the sales with a ``changed`` flag.
    """
    with layer.transaction():
        updated_tables, survivor_maps = _merge_dimensions(
            tables, layer, SNOW_MODELS, CUSTOMERS
        )
        sales = remap_foreign_keys(tables[SNOW_SALES.name], survivor_maps)
        updated_tables[SNOW_SALES.name] = sales.drop("changed")
        layer.replace_all(
            merge_warehouse_tables(SNOWFLAKE_TABLES, tables, updated_tables)
        )
    return sales


def merge_bridge_duplicates(tables: Tables, layer: Layer) -> DataFrame:
    """Deduplicate cars and customers, then the remapped sales and car-color pairs.

    Publishes the full bridge warehouse and the survivor maps. Distinct sales that share an id are
    all retained. Returns each table's ``rows_before`` and ``rows_after``.
    """
    with layer.transaction():
        updated_tables = merge_cars_and_customers(tables, layer)
        for child in (BRIDGE_SALES, BRIDGE_CAR_COLORS):
            updated_tables[child.name] = updated_tables[child.name].distinct()
        layer.replace_all(merge_warehouse_tables(BRIDGE_TABLES, tables, updated_tables))

    def count_rows(snapshot: Tables, column: str) -> DataFrame:
        counts = {
            name: snapshot[name].agg(F.count("*").alias(column))
            for name in updated_tables
        }
        return stack("table_name", counts)

    return count_rows(tables, "rows_before").join(
        count_rows(layer, "rows_after"), "table_name"
    )


def merge_cars_and_customers(tables: Tables, layer: Layer) -> dict[str, DataFrame]:
    """Write the bridge's survivor maps; return deduplicated dimensions and remapped child tables."""
    merged, survivor_maps = _merge_dimensions(tables, layer, BRIDGE_CARS, CUSTOMERS)
    for child in (BRIDGE_SALES, BRIDGE_CAR_COLORS):
        child_maps = {
            column: df
            for column, df in survivor_maps.items()
            if column in child.columns
        }
        merged[child.name] = remap_foreign_keys(tables[child.name], child_maps).drop(
            "changed"
        )
    return merged


def survivor_table_name(table: TableSpec) -> str:
    """Return the name of the table that maps ids removed from ``table`` to their survivors."""
    return f"survivors_{table.name}"


def _merge_dimensions(
    tables: Tables, layer: Layer, *dimensions: TableSpec
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Write the survivor maps; return deduplicated rows by table and the maps by key column."""
    layer.replace_all(
        {
            survivor_table_name(t): build_survivor_map(tables[t.name], t)
            for t in dimensions
        }
    )
    survivor_maps = {
        table.id_column: layer[survivor_table_name(table)] for table in dimensions
    }
    deduplicated = {
        t.name: tables[t.name].join(
            survivor_maps[t.id_column], t.id_column, "left_anti"
        )
        for t in dimensions
    }
    return deduplicated, survivor_maps
