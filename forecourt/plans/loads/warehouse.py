"""Full and incremental warehouse loads from the staging table."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.groups import union_all
from forecourt.operators.joins import prefilter_by_keys
from forecourt.operators.keys import assign_surrogate_keys
from forecourt.operators.sizes import coalesce_if_small
from forecourt.plans.loads.designs import WarehouseDesign
from forecourt.plans.loads.load import loading, rebuilding
from forecourt.plans.loads.screening import ORIGIN
from forecourt.sources.layer import Layer
from forecourt.sources.scratch import materialize
from forecourt.tables import Tables


def rebuild(raw: DataFrame, design: WarehouseDesign, layer: Layer) -> None:
    """Normalise ``raw`` into the design's six tables, replacing any already in the layer.

    Each accepted row becomes one sale keyed by its staged id, and rejected rows are quarantined.
    Dimension keys are assigned from 1 in name order, so the same input always produces the same
    keys.
    """
    with layer.transaction():
        with rebuilding(layer, design.tables) as load:
            validation = design.tally(raw)
            keyed_sales = design.add_dimensions(load, validation)
            load.add(design.sales, keyed_sales.withColumn("sale_id", F.col("id")))
            load.attach(design.quarantine, validation.rejected)
            load.attach(
                design.origins,
                coalesce_if_small(validation.cars.select(ORIGIN)).distinct(),
            )
        (max_sale_id,) = layer[design.sales.name].agg(F.max("sale_id")).first()
        layer.marks[_rebuild_watermark_name(design)] = max_sale_id
        layer.drop(design.append_log)


def append(
    raw: DataFrame, design: WarehouseDesign, layer: Layer, seed: Tables | None = None
) -> None:
    """Append the sales in ``raw`` to the warehouse, initialising missing tables from ``seed``.

    Existing rows and keys are unchanged. Sales reuse existing dimension rows, and new rows get
    keys above the existing ones. Staged ids already loaded into the layer are skipped, so reruns
    are idempotent. Corrected rows are removed from the quarantine.

    Origin conflicts are checked across the new rows and all rows this layer has loaded or holds
    in quarantine, so a sale gets the same result whether or not earlier rows are resubmitted.
    """
    with loading(layer, design.tables, seed) as load:
        loaded_origins = [layer[design.origins]] if design.origins in layer else []
        prior_rejects = []
        if design.quarantine in layer:
            prior_rejects.append(
                materialize(layer[design.quarantine].join(raw, "id", "left_anti"))
            )
        known_origins = loaded_origins + [
            design.with_names(df).select(ORIGIN) for df in prior_rejects
        ]

        validation = design.tally(
            _exclude_loaded_rows(raw, design, layer),
            union_all(known_origins) if known_origins else None,
        )
        keyed_sales = materialize(design.add_dimensions(load, validation))
        keyed_sales = assign_surrogate_keys(
            keyed_sales, "sale_id", ["id"], load.next_key(design.sales)
        )
        load.add(design.sales, keyed_sales)
        load.log(design.append_log, keyed_sales)

        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        load.attach(
            design.quarantine, reduce(union_by_name, prior_rejects, validation.rejected)
        )
        origins = union_all([validation.cars.select(ORIGIN), *loaded_origins])
        load.attach(design.origins, coalesce_if_small(origins).distinct())


def sales_with_staged_ids(tables: Tables, design: WarehouseDesign) -> DataFrame:
    """Return the sales loaded by rebuilds and appends, each with its staged ``id``."""
    sales = tables[design.sales.name]
    if design.append_log not in tables:
        return sales.withColumn("id", F.col("sale_id"))
    joined = sales.join(
        tables[design.append_log].select("sale_id", "id"), "sale_id", "left"
    )
    return joined.withColumn("id", F.coalesce("id", "sale_id"))


def _exclude_loaded_rows(
    raw: DataFrame, design: WarehouseDesign, layer: Layer
) -> DataFrame:
    """Filter out rows whose ids a rebuild or an append has already loaded into the layer."""
    loaded_id_dfs = (
        [layer[design.append_log].select("id")] if design.append_log in layer else []
    )
    if (watermark := layer.marks.get(_rebuild_watermark_name(design))) is not None:
        rebuilt_sales = layer[design.sales.name].filter(F.col("sale_id") <= watermark)
        loaded_id_dfs.append(rebuilt_sales.select(F.col("sale_id").alias("id")))
    if not loaded_id_dfs:
        return raw
    return materialize(
        raw.join(
            prefilter_by_keys(union_all(loaded_id_dfs), raw.select("id")),
            "id",
            "left_anti",
        )
    )


def _rebuild_watermark_name(design: WarehouseDesign) -> str:
    """Return the name of the watermark up to which ``sale_id`` equals the staged id."""
    return f"last_rebuilt_{design.name}_id"
