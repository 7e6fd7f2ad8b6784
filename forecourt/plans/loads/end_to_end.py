"""The end-to-end pipeline from CSV files to staging, warehouse and reports."""

from forecourt.functions.money import DiscountUnit
from forecourt.plans.ingest.staging import Delivery, stage_files
from forecourt.plans.loads import warehouse
from forecourt.plans.loads.designs import BRIDGE, SNOWFLAKE, WarehouseDesign
from forecourt.plans.reports import bridge, snowflake
from forecourt.plans.reports.shared import REPORT_YEAR
from forecourt.sources.layer import Layer
from forecourt.tables import RAW_SALES

STAGING_LAYER = "raw_data"
WAREHOUSE_LAYER = "car_shop"
REPORT_LAYER = "reports"
LAYERS = (STAGING_LAYER, WAREHOUSE_LAYER, REPORT_LAYER)

_REPORTS = {SNOWFLAKE: snowflake.standard_reports, BRIDGE: bridge.standard_reports}
_USUAL_UNITS = {SNOWFLAKE: DiscountUnit.FRACTION, BRIDGE: DiscountUnit.PERCENT}


def run_end_to_end(
    delivery: Delivery,
    design: WarehouseDesign,
    root: Layer,
    unit: DiscountUnit | None = None,
    year: int = REPORT_YEAR,
    incremental: bool = False,
) -> Layer:
    """Stage a delivery, load it into the warehouse, and write the six standard reports.

    Each step publishes to its own subdirectory of ``root`` and records its lineage, so a rerun
    after an interruption repeats only the steps whose output is missing or stale.

    By default the warehouse is rebuilt from all staged rows. An ``incremental`` run appends only
    the rows staged since the last load, which preserves existing keys.

    The discount ``unit`` defaults to fractions for the snowflake design and percentages for the
    bridge design. Returns the report layer.
    """
    staging_layer, warehouse_layer, report_layer = map(root.child, LAYERS)
    stage_files(delivery, staging_layer)

    lineage_key = f"{design.name}_built_from"
    staged_revision = staging_layer.revision(RAW_SALES.name)
    if warehouse_layer.marks.get(lineage_key) != staged_revision:
        with warehouse_layer.transaction():
            if incremental and design.sales.name in warehouse_layer:
                new_rows = staging_layer.appended_since(
                    RAW_SALES.name, warehouse_layer.marks.get(lineage_key)
                )
                warehouse.append(new_rows, design, warehouse_layer)
            else:
                warehouse.rebuild(
                    staging_layer[RAW_SALES.name], design, warehouse_layer
                )
            warehouse_layer.marks[lineage_key] = staged_revision

    unit = unit or _USUAL_UNITS[design]
    fingerprint = f"{design.name}:{warehouse_layer.version}:{unit.value}:{year}"
    if report_layer.marks.get("built_from") != fingerprint:
        with report_layer.transaction(built_from=fingerprint):
            report_layer.replace_all(_REPORTS[design](warehouse_layer, unit, year))
    return report_layer
