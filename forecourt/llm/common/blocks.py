"""Blocking strategies that assign rows to size-bounded groups for pairwise comparison."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.operators.keys import assign_surrogate_keys
from forecourt.sources.scratch import materialize

TILE_PAIR = ("cluster", "first_tile", "second_tile")


def sorted_blocks(
    entries: DataFrame,
    sort_columns: Sequence[str],
    payload: DataFrame,
    size: int,
    overlap: int,
) -> DataFrame:
    """Sort ``entries`` into blocks of ``size`` rows, each extended ``overlap`` rows into the next.

    Any two entries at most ``overlap`` positions apart share a ``block``, regardless of ties.
    Only the entries are sorted; ``payload`` is joined on ``key`` afterwards.
    ``rank`` is an entry's position in the global sort order.
    """
    if overlap > size:
        raise ValueError(f"Blocks of {size} rows can't overlap by {overlap}.")
    ranked = assign_surrogate_keys(entries, "rank", [*sort_columns, "key"], start=0)
    positions = ranked.groupBy("key").agg(
        F.collect_list(F.struct("rank", *sort_columns)).alias("places")
    )
    ranked_payload = payload.join(positions, "key").select(
        *payload.columns, F.inline("places")
    )
    primary_block = F.expr(f"rank div {size}")
    first_block = F.when(
        (F.col("rank") % size < overlap) & (primary_block > 0), primary_block - 1
    ).otherwise(primary_block)
    return ranked_payload.withColumn(
        "block", F.explode(F.sequence(first_block, primary_block))
    )


def tile_pairs(
    members: DataFrame, size: int, weight: Column | None = None
) -> DataFrame:
    """Hash-partition each ``cluster`` into tiles and generate all tile pairs except core-core.

    Members with ``is_core`` are already known to match, so an all-core cluster needs no comparisons
    and one with few non-core members has linear cost. Every other pair of members is compared in
    exactly one ``TILE_PAIR`` group. A tile holds about ``size`` units of ``weight``.
    """
    is_core = F.col("is_core")
    weight = F.lit(1) if weight is None else weight
    tile_counts = members.groupBy("cluster").agg(
        F.ceil(F.sum(F.when(is_core, 0).otherwise(weight)) / size).alias("rim_tiles"),
        F.ceil(F.sum(F.when(is_core, weight).otherwise(0)) / size).alias("core_tiles"),
    )
    non_core_tiles = F.col("rim_tiles")
    core_tiles = F.col("core_tiles")
    key_hash = F.xxhash64("key")
    tiled = lookup(
        members, materialize(tile_counts.filter(non_core_tiles > 0)), "cluster"
    ).select(
        *members.columns,
        F.when(is_core, non_core_tiles + F.pmod(key_hash, core_tiles))
        .otherwise(F.pmod(key_hash, non_core_tiles))
        .alias("tile"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_core, non_core_tiles).otherwise(non_core_tiles + core_tiles)
                - 1,
            )
        ).alias("to"),
    )
    pair_columns = {
        "first_tile": F.least("tile", "to"),
        "second_tile": F.greatest("tile", "to"),
    }
    return tiled.withColumns(pair_columns).drop("to")


def split_tile_pair(pair: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a ``tile_pairs`` group into its two tiles. A self-pair returns the same table twice."""
    in_first_tile = pc.equal(pair["tile"], pair["first_tile"])
    if pair["first_tile"][0] == pair["second_tile"][0]:
        return pair, pair
    return pair.filter(in_first_tile), pair.filter(pc.invert(in_first_tile))
