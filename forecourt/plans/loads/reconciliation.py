"""Control totals that reconcile a load's row counts and price totals against staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.errors import UnbalancedLoad
from forecourt.operators.groups import stack
from forecourt.plans.loads import warehouse
from forecourt.plans.loads.designs import SNOWFLAKE
from forecourt.sources.layer import Layer

CONTROL_TOTALS = "control_totals"


def control_totals(
    raw: DataFrame, sales: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return the staged, loaded and rejected row counts and price totals per load date.

    A sale that was never staged is grouped under a null date, which then fails reconciliation.
    """
    load_times = raw.select(F.col("id").alias("sale_id"), "loaded_at")
    dfs_by_side = {
        "staged": raw,
        "loaded": sales.join(load_times, "sale_id", "left"),
        "rejected": quarantine,
    }
    load_date = F.to_date("loaded_at").alias("load_date")
    entries = stack(
        "side",
        {side: df.select(load_date, "price") for side, df in dfs_by_side.items()},
    )
    side_filters = {side: F.col("side") == side for side in dfs_by_side}
    return entries.groupBy("load_date").agg(
        *(F.count_if(side_filters[side]).alias(f"{side}_rows") for side in dfs_by_side),
        *(
            F.zeroifnull(F.sum(F.when(side_filters[side], F.col("price")))).alias(
                f"{side}_price"
            )
            for side in dfs_by_side
        ),
    )


def validate_control_totals(totals: DataFrame) -> None:
    """Raise ``UnbalancedLoad`` unless staged equals loaded plus rejected for every load date."""
    row_count_mismatch, price_mismatch = (
        F.col(f"staged_{measure}")
        != F.col(f"loaded_{measure}") + F.col(f"rejected_{measure}")
        for measure in ("rows", "price")
    )
    first_mismatch = (
        totals.filter(row_count_mismatch | price_mismatch).orderBy("load_date").first()
    )
    if first_mismatch:
        raise UnbalancedLoad(
            f"The first day that doesn't balance is {first_mismatch.asDict()}."
        )


def rebuild_and_reconcile(raw: DataFrame, layer: Layer) -> None:
    """Rebuild the snowflake warehouse; publish it with ``control_totals`` only if they balance."""
    with layer.transaction():
        warehouse.rebuild(raw, SNOWFLAKE, layer)
        totals = control_totals(
            raw, layer[SNOWFLAKE.sales.name], layer[SNOWFLAKE.quarantine]
        )
        validate_control_totals(layer.replace(CONTROL_TOTALS, totals))
