"""Entry points that run the audits, deletes and repairs on a directory of stored tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.money import DiscountUnit
from forecourt.operators.groups import stack
from forecourt.plans.integrity import (
    audits,
    deletes,
    duplicates,
    maintenance,
    restoration,
)
from forecourt.plans.reports import bridge
from forecourt.sources.layer import Layer
from forecourt.sources.stored import open_tables
from forecourt.tables import (
    BRIDGE_CARS,
    BRIDGE_TABLES,
    COLORS,
    SNOWFLAKE_TABLES,
    TableSpec,
    Tables,
    get_stored_table_specs,
)


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the stored warehouses."""
    return audits.find_primary_key_violations(*_read_warehouses(spark, data_dir))


def audit_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate names and natural keys in the dimensions of the stored warehouses."""
    return audits.find_duplicate_natural_keys(*_read_warehouses(spark, data_dir))


def audit_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column of the stored warehouses."""
    return audits.count_missing_required_values(*_read_warehouses(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching parent row in the stored warehouses."""
    return audits.find_foreign_key_violations(*_read_warehouses(spark, data_dir))


def audit_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's length limit in the stored warehouses."""
    return audits.find_text_length_violations(*_read_warehouses(spark, data_dir))


def delete_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocking and cascading references for a delete of each dimension row."""
    return deletes.check_deletability(*_read_warehouses(spark, data_dir))


def delete_colors_cascade(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    color_name: str = " red",
) -> DataFrame:
    """Delete a colour from the bridge warehouse; return the car/colour rows that remain."""
    tables = open_tables(spark, data_dir)
    layer = Layer(spark, output)
    deletes.delete_rows(
        tables, BRIDGE_TABLES, COLORS, F.col("color_name") == color_name, layer
    )
    return layer["bridge_car_colors"]


def delete_cars_guarded(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    below_price: Decimal = Decimal(15000),
) -> DataFrame:
    """Delete unsold cars under ``below_price`` and their colour rows; return the deletion log."""
    tables = open_tables(spark, data_dir)
    layer = Layer(spark, output)
    deletes.delete_rows(
        tables, BRIDGE_TABLES, BRIDGE_CARS, F.col("price") < below_price, layer
    )
    cascade_count = F.when(
        F.col("status") == "deleted", F.col("cascading_rows")
    ).otherwise(0)
    return layer[deletes.DELETIONS].select(
        F.col("row_id").alias("car_id"),
        "status",
        F.col("blocking_rows").alias("blocking_sales"),
        cascade_count.alias("color_rows_deleted"),
    )


def purge_orphans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cascade-delete orphans from the snowflake warehouse; return the removed ids and causes."""
    layer = Layer(spark, output)
    deletes.purge_orphans(open_tables(spark, data_dir), SNOWFLAKE_TABLES, layer)
    quarantined = {
        table.name: layer[deletes.quarantine_table_name(table)].select(
            F.col(table.id_column).alias("row_id"), "cause"
        )
        for table in SNOWFLAKE_TABLES
        if table.foreign_keys
    }
    return stack("table_name", quarantined)


def purge_bridge_orphans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cascade-delete orphans from the bridge warehouse; count removed rows by table and cause."""
    layer = Layer(spark, output)
    deletes.purge_orphans(open_tables(spark, data_dir), BRIDGE_TABLES, layer)
    causes = {
        table.name: layer[deletes.quarantine_table_name(table)].select("cause")
        for table in BRIDGE_TABLES
        if table.foreign_keys
    }
    grouped = stack("table_name", causes).groupBy("table_name", "cause")
    return grouped.agg(F.count("*").alias("removed_rows"))


def repair_rerun_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate models and customers; return each sale's remapped foreign keys."""
    sales = duplicates.merge_rerun_duplicates(
        open_tables(spark, data_dir), Layer(spark, output)
    )
    return sales.select("sale_id", "model_id", "customer_id", "changed")


def repair_bridge_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the bridge's cars, customers, sales and colour rows; return the row counts."""
    return duplicates.merge_bridge_duplicates(
        open_tables(spark, data_dir), Layer(spark, output)
    )


def delete_and_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    below_price: Decimal = Decimal(15000),
    color_name: str = " red",
    unit: DiscountUnit = DiscountUnit.PERCENT,
) -> DataFrame:
    """Run bridge maintenance, retiring cheap cars and a colour; return a summary per label."""
    tables = open_tables(spark, data_dir)
    layer = Layer(spark, output)
    car_filter = F.col("price") < below_price
    color_filter = F.col("color_name") == color_name
    maintenance.maintain_bridge(tables, car_filter, color_filter, layer, unit)
    return bridge.summarize_labels(layer, unit)


def restore_constraints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge and remove snowflake rows to satisfy all constraints; return each row's outcome."""
    layer = Layer(spark, output)
    restoration.restore_snowflake(open_tables(spark, data_dir), layer)
    return layer[restoration.ROW_OUTCOMES]


def _read_warehouses(
    spark: SparkSession, data_dir: str
) -> tuple[Tables, list[TableSpec]]:
    tables = open_tables(spark, data_dir)
    return tables, get_stored_table_specs(tables)
