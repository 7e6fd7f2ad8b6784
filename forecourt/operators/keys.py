"""Deterministic surrogate keys, assigned without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.sizes import coalesce_if_small, fits_single_partition
from forecourt.sources.scratch import checkpoint, materialize

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_ROW_INDEX_BITS = 33


def assign_surrogate_keys(
    df: DataFrame, key: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Add a ``key`` column of consecutive ids from ``start``, ordered by ``order_by``, nulls last.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes
    are collected, to compute each partition's offset. If ``order_by`` uniquely identifies the
    rows, the keys don't depend on the input's order or partitioning.
    """
    order = list(map(F.asc_nulls_last, order_by))
    row_id = F.monotonically_increasing_id()
    if fits_single_partition(df):
        single_partition = coalesce_if_small(df).sortWithinPartitions(order)
        return checkpoint(single_partition.withColumn(key, row_id + start))

    # Range boundaries are sampled, so materialize to count and number the same partitions.
    indexed = materialize(df.orderBy(order).withColumn(key, row_id))
    partition_id = F.shiftright(key, _ROW_INDEX_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = F.lit(list(accumulate(preceding_sizes, initial=start)))
    return indexed.withColumn(
        key, offsets[partition_id] + F.col(key) % 2**_ROW_INDEX_BITS
    )


def assign_dimension_keys(
    incoming: DataFrame, key: str, stored: DataFrame | None = None, start: int = 1
) -> DataFrame:
    """Assign a surrogate key to each distinct row of ``incoming``. Nulls compare equal.

    Members already in ``stored`` reuse their smallest existing key. The others are flagged
    ``is_new`` and numbered from ``start``, sorted by their columns.
    """
    grain = incoming.columns
    if stored is None:
        new = assign_surrogate_keys(
            coalesce_if_small(incoming).distinct(), key, grain, start
        )
        return new.withColumn("is_new", F.lit(True))

    flagged = incoming.withColumn("_wanted", F.lit(True))
    matched = materialize(
        coalesce_if_small(
            flagged.unionByName(stored.select(*grain, key), allowMissingColumns=True)
        )
        .groupBy(grain)
        .agg(F.min(key).alias(key), F.bool_or("_wanted").alias("_wanted"))
        .filter("_wanted")
        .drop("_wanted")
    )
    existing = matched.filter(F.isnotnull(key)).withColumn("is_new", F.lit(False))
    new = assign_surrogate_keys(matched.filter(F.isnull(key)), key, grain, start)
    return existing.unionByName(new.withColumn("is_new", F.lit(True)))
