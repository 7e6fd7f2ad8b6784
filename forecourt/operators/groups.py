"""Per-group operations that pre-aggregate before the shuffle to avoid oversized groups."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import ROW_COUNT, lookup
from forecourt.operators.sizes import fits_broadcast
from forecourt.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def stack(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the rows with the lowest ``order_by`` per non-null ``key``. Reads ``df`` twice."""
    return _select_per_key(df, key, order_by, F.min(order_by))


def last_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the rows with the highest ``order_by`` per non-null ``key``. Reads ``df`` twice."""
    return _select_per_key(df, key, order_by, F.max(order_by))


def _select_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, agg_expr: Column
) -> DataFrame:
    """Keep the rows whose ``order_by`` equals ``agg_expr`` for their key.

    Duplicate keys are found without the other columns. If they are few, no full row is shuffled.
    """
    key_stats = df.groupBy(*key).agg(
        agg_expr.alias("_picked"), F.count("*").alias("_rows")
    )
    duplicate_keys = key_stats.filter(F.col("_rows") > 1).drop("_rows")
    if not fits_broadcast(duplicate_keys):
        duplicate_keys = materialize(duplicate_keys)
    joined = lookup(df, duplicate_keys, key, "left")
    return joined.filter(F.coalesce("_picked", order_by) == F.col(order_by)).drop(
        "_picked"
    )


def concat_sorted_values(
    df: DataFrame, group_by: str, column: str, separator: str
) -> DataFrame:
    """Concatenate each group's sorted non-null ``column`` values; null if there are none.

    Duplicates are run-length encoded and expanded only in the final string, so the collected list
    grows with a group's distinct values, not its rows. The result is sorted by group, nulls last.
    Groups are range-partitioned first, so the long strings are never shuffled. Input that is
    pre-aggregated, at this or a finer grain, must include a ``ROW_COUNT`` column.
    """

    def expand_run(run: Column) -> Column:
        all_but_last = F.repeat(
            F.concat(run[column], F.lit(separator)), run["count"] - 1
        )
        return F.concat(all_but_last, run[column])

    runs = F.collect_list(F.when(F.isnotnull(column), F.struct(column, "count")))
    text = F.array_join(F.transform(F.sort_array(runs), expand_run), separator)
    order = F.asc_nulls_last(group_by)
    if ROW_COUNT in df.columns:
        partitioned = df.repartitionByRange(order)
        counts = partitioned.groupBy(group_by, column).agg(
            F.sum(ROW_COUNT).alias("count")
        )
    else:
        counts = df.groupBy(group_by, column).count().repartitionByRange(order)
    return (
        counts.groupBy(group_by)
        .agg(F.when(F.size(runs) > 0, text).alias(column))
        .orderBy(order)
    )
