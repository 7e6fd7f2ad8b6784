"""Periodic maintenance job for the bridge warehouse: deduplicate, delete, audit and report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.errors import ConstraintViolation, UnbalancedLoad
from forecourt.functions.money import DiscountUnit
from forecourt.plans.integrity import audits, deletes, duplicates
from forecourt.plans.reports import bridge
from forecourt.plans.reports.shared import REPORT_YEAR
from forecourt.sources.layer import Layer
from forecourt.tables import (
    BRIDGE_CARS,
    BRIDGE_SALES,
    BRIDGE_TABLES,
    COLORS,
    TableSpec,
    Tables,
    merge_warehouse_tables,
)


def maintain_bridge(
    tables: Tables,
    is_retired_car: Column,
    is_retired_color: Column,
    layer: Layer,
    unit: DiscountUnit = DiscountUnit.PERCENT,
    year: int = REPORT_YEAR,
) -> None:
    """Deduplicate cars and customers, then delete retired colours and unsold retired cars.

    Deduplication runs first, so a car is retained if any of its duplicates was sold. Publishes the
    six tables, the survivor maps, the car and colour deletion logs (see ``deletion_log_name``), the
    five audits and the six reports. Nothing is published if a sale is lost or a row is newly
    orphaned. Pre-existing violations are left in place.
    """
    before = merge_warehouse_tables(BRIDGE_TABLES, tables, {})
    with layer.transaction():
        deduped = duplicates.merge_cars_and_customers(before, layer)
        # The deletes never modify sales, so write them now and reuse the written table.
        deduped[BRIDGE_SALES.name] = layer.replace(
            BRIDGE_SALES.name, deduped[BRIDGE_SALES.name]
        )
        current = merge_warehouse_tables(BRIDGE_TABLES, before, deduped)
        for parent, is_retired in (
            (BRIDGE_CARS, is_retired_car),
            (COLORS, is_retired_color),
        ):
            deletion_plan = deletes.plan_deletion(
                current, BRIDGE_TABLES, parent, is_retired
            )
            deletion_plan = layer.replace(deletion_log_name(parent), deletion_plan)
            current = deletes.apply_deletion(
                current, BRIDGE_TABLES, parent, deletion_plan
            )
        layer.replace_all(
            {name: current[name] for name in current if name != BRIDGE_SALES.name}
        )

        reports = bridge.standard_reports(layer, unit, year)
        layer.replace_all(audits.build_audits(layer, BRIDGE_TABLES) | reports)
        validate_maintenance(before, layer)


def validate_maintenance(before: Tables, after: Tables) -> None:
    """Raise if the audited warehouse ``after`` has a different sales count or new orphans.

    The orphan count for a missing id may drop, as a delete can cascade from the rows' other parent.
    """
    old_count, new_count = (
        tables[BRIDGE_SALES.name].count() for tables in (before, after)
    )
    if new_count != old_count:
        raise UnbalancedLoad(
            f"The warehouse had {old_count} sales and would have {new_count}."
        )
    existing_orphans = audits.find_foreign_key_violations(before, BRIDGE_TABLES)
    orphan_counts = after["audit_foreign_keys"].join(
        existing_orphans.withColumnRenamed("orphan_rows", "orphan_rows_before"),
        ["table_name", "column_name", "missing_id"],
        "left",
    )
    new_orphans = orphan_counts.filter(
        F.col("orphan_rows") > F.zeroifnull("orphan_rows_before")
    )
    if example := new_orphans.orderBy(F.desc("orphan_rows")).first():
        raise ConstraintViolation(
            f"Rows would lose their parent, such as {example.asDict()}."
        )


def deletion_log_name(table: TableSpec) -> str:
    """Return the name of the log of rows deleted from ``table`` and deletes blocked by sales."""
    return f"deletions_{table.name}"
