"""Size checks for choosing between a small-data fast path and the general path.

The checks use Spark's plan size estimate, which is based on input file sizes and is not reduced
by filters or aggregations. A result therefore counts as small only if its inputs are small.
Disabling broadcasts in the session disables all fast paths.
"""

import re

from pyspark.sql import DataFrame

_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

_BYTE_SIZE_PATTERN = re.compile(r"(-?\d+)([kmgtp]?)b?")
_UNIT_PREFIXES = ["", "k", "m", "g", "t", "p"]


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold."""
    return _fits_size_limit(df, _BROADCAST_THRESHOLD_SETTING)


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether an even shuffle keeps each partition within the broadcast threshold."""
    return _fits_size_limit(
        df, _BROADCAST_THRESHOLD_SETTING, shares=shuffle_partitions(df)
    )


def fits_single_partition(df: DataFrame) -> bool:
    """Return whether Spark would coalesce any shuffle of ``df`` into a single partition."""
    return _fits_size_limit(
        df, _BROADCAST_THRESHOLD_SETTING, _MIN_PARTITION_SIZE_SETTING
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition, so grouping and sorting take a single stage."""
    return df.coalesce(1) if fits_single_partition(df) else df


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasts are disabled."""
    return _to_bytes(df.sparkSession.conf.get(_BROADCAST_THRESHOLD_SETTING))


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df`` in bytes."""
    # PySpark exposes this estimate only as text, in explain("cost").
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _fits_size_limit(df: DataFrame, *config_keys: str, shares: int = 1) -> bool:
    limit = min(_to_bytes(df.sparkSession.conf.get(key)) for key in config_keys)
    return estimated_bytes(df) <= shares * limit


def _to_bytes(size: str) -> int:
    number, prefix = _BYTE_SIZE_PATTERN.fullmatch(size.strip().lower()).groups()
    return int(number) * 1024 ** _UNIT_PREFIXES.index(prefix)
