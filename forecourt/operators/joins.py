"""Many-to-one joins that handle skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import fingerprint
from forecourt.operators.sizes import (
    broadcast_limit,
    estimated_bytes,
    fits_broadcast,
    fits_hash_join,
    fits_single_partition,
    shuffle_partitions,
)

# Hot keys are detected by sampling. The sample affects only partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_HITS = 10

SALTS_PER_PARTITION = 4
"""Salts hash to random shuffle partitions, so using several per partition evens out the load."""

ROW_COUNT = "_row_count"
"""Column of a pre-aggregated DataFrame holding the number of source rows each row represents."""

_SALTED_HASH = "_salted_hash"
_BYTES_PER_FILTER_WORD = 16


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_equal: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per join key ``on``.

    A table within the session's broadcast threshold is broadcast to avoid shuffling ``rows``.
    Otherwise both sides are shuffled, and each hot key (e.g. a fleet buyer, a list price or null)
    is salted across many tasks, with its table row replicated to each.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The result has the columns of
    ``rows``, then any other columns of the table. Detecting hot keys takes an extra scan of
    ``rows``; if that is expensive, pass as ``keys_like`` a cheaper DataFrame with a similar key
    distribution, or pre-aggregated keys with a ``ROW_COUNT`` column.
    """
    keys = [on] if isinstance(on, str) else list(on)
    _require_same_types(rows, table, keys)
    if fits_broadcast(table):
        return _join(rows, F.broadcast(table), keys, how, nulls_equal)
    return _shuffled_join(rows, table, keys, how, nulls_equal, keys_like)


@dataclass(frozen=True)
class Members:
    """A dimension ``table`` with exactly one row for each value of ``on`` that will be looked up.

    If its keys have no hash collisions, it can be joined on the hash instead of the key columns.
    """

    table: DataFrame
    on: Sequence[str]
    keys_like: DataFrame
    by_hash: bool

    @classmethod
    def of(cls, table: DataFrame, on: Sequence[str], keys_like: DataFrame) -> "Members":
        """Create a dimension, joined by key hash if it can't be broadcast and has no collisions."""
        collisions = table.groupBy(fingerprint(*on)).count().filter("count > 1")
        return cls(
            table, on, keys_like, not fits_broadcast(table) and collisions.isEmpty()
        )


def lookup_dimensions(rows: DataFrame, *dimensions: Members) -> DataFrame:
    """Add each dimension's non-key columns to ``rows`` using null-safe joins.

    All key hashes are computed before the first join, so no shuffle carries the columns that
    they replace.
    """
    hashes = {
        f"_hash_{index}": fingerprint(*dim.on) for index, dim in enumerate(dimensions)
    }
    rows = rows.withColumns(hashes)
    for hash_column, dimension in zip(hashes, dimensions):
        table = dimension.table
        on = list(dimension.on)
        keys_like = dimension.keys_like
        if dimension.by_hash:
            _require_same_types(rows, table, on)
            table = table.withColumn(hash_column, hashes[hash_column]).drop(*on)
            keys_like = keys_like.withColumn(hash_column, hashes[hash_column])
            rows = _shuffled_join(rows, table, [hash_column], "inner", False, keys_like)
        else:
            rows = lookup(rows, table, on, nulls_equal=True, keys_like=keys_like)
    return rows.drop(*hashes)


def prefilter_by_keys(stored: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows of ``stored`` that have no match in ``keys_df``, where it is cheap to do so.

    This avoids shuffling a whole large table to compare it with a batch. If the first column of
    ``keys_df`` is an id, its range is pushed down to the scan, which then skips most older files.
    A small ``keys_df`` is broadcast for a semi join; otherwise a Bloom filter of it is broadcast.
    """
    if fits_broadcast(stored):
        return stored
    column, data_type = keys_df.dtypes[0]
    if data_type == "bigint":
        min_id, max_id = keys_df.agg(F.min(column), F.max(column)).first()
        stored = stored.filter(F.isnull(column) | F.col(column).between(min_id, max_id))
    if fits_broadcast(keys_df):
        return _join(
            stored, F.broadcast(keys_df.distinct()), keys_df.columns, "left_semi", True
        )
    num_words = broadcast_limit(stored) // _BYTES_PER_FILTER_WORD
    types_match = stored.select(keys_df.columns).dtypes == keys_df.dtypes
    if (
        num_words > 0
        and types_match
        and estimated_bytes(keys_df) <= estimated_bytes(stored)
    ):
        return _apply_bloom_filter(stored, keys_df, num_words)
    return stored


def hot_key_salts(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salts.

    A key is hot if it would fill over half a shuffle partition, so there are at most two per
    partition. Salt counts are proportional to row counts, rounded up to a power of two, which
    keeps the total to a few salts per partition.
    """
    num_partitions = shuffle_partitions(rows)
    hash_expr = F.xxhash64(*keys).alias("key")
    if ROW_COUNT in rows.columns:
        weight = F.col(ROW_COUNT) * SAMPLE_FRACTION
        sample = rows.filter(F.rand(0) < weight).select(
            hash_expr, F.ceil(weight).alias("hits")
        )
    elif fits_single_partition(rows):
        return {}
    else:
        sample = rows.select(hash_expr, F.lit(1).alias("hits")).sample(
            SAMPLE_FRACTION, seed=0
        )
    hit_counts = sample.rollup("key").agg(F.sum("hits").alias("hits"))
    top_counts = dict(
        hit_counts.orderBy(F.desc("hits"), "key").take(2 * num_partitions + 1)
    )
    sample_size = top_counts.pop(None, None) or 0
    return {
        key: 2
        ** math.ceil(
            math.log2(SALTS_PER_PARTITION * num_partitions * count / sample_size)
        )
        for key, count in top_counts.items()
        if count >= max(MIN_SAMPLE_HITS, sample_size / (2 * num_partitions))
    }


def _shuffled_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    nulls_equal: bool,
    keys_like: DataFrame | None,
) -> DataFrame:
    if fits_hash_join(table):
        table = table.hint("shuffle_hash")
    salts = (
        {}
        if fits_single_partition(rows)
        else hot_key_salts(rows if keys_like is None else keys_like, keys)
    )
    if not salts:
        return _join(rows, table, keys, how, nulls_equal)

    rows, table = _salt(rows, table, keys, salts)
    return _join(rows, table, [_SALTED_HASH, *keys], how, nulls_equal).drop(
        _SALTED_HASH
    )


def _apply_bloom_filter(
    stored: DataFrame, keys_df: DataFrame, num_words: int
) -> DataFrame:
    """Filter ``stored`` with a Bloom filter of ``keys_df``. A key sets three bits in one word."""
    word_index = F.pmod(F.xxhash64(*keys_df.columns), F.lit(num_words)).alias("_word")
    mask = F.lit(0).cast("long")
    for shift in (0, 6, 12):
        bit_index = F.shiftright(F.hash(*keys_df.columns), shift).bitwiseAND(63)
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    bloom_filter = keys_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed = stored.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return probed.filter(F.col("_bits").bitwiseAND(mask) == mask).select(stored.columns)


def _require_same_types(rows: DataFrame, table: DataFrame, keys: list[str]) -> None:
    """Raise ``TypeError`` if a join key's type differs between the two sides.

    Equal values of different types hash differently, so a salted join would miss them.
    """
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    for key in keys:
        if row_types[key] != table_types[key]:
            raise TypeError(
                f"Can't look up {key} as {row_types[key]} among {table_types[key]}."
            )


def _salt(
    rows: DataFrame, table: DataFrame, keys: list[str], salts: Mapping[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of each hot key and replicate its table row once per salt.

    The salt is derived from the row's first column, usually its id, and from its partition id,
    which spreads even identical rows. A retried task computes the same salts.
    """
    key_hash = F.col(_SALTED_HASH)
    num_salts = _salt_counts(salts)
    row_salt = F.pmod(F.xxhash64(rows.columns[0], F.spark_partition_id()), num_salts)
    rows, table = (
        side.withColumn(_SALTED_HASH, F.xxhash64(*keys)) for side in (rows, table)
    )
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # With the hash as the leading join key, the join sorts by a number and rarely has to compare
    # strings. For non-string keys the hash would only widen the rows.
    has_string_key = any(
        data_type == "string" for _, data_type in rows.select(keys).dtypes
    )
    sort_prefix = key_hash if has_string_key else F.lit(0).cast("long")
    return (
        rows.withColumn(_SALTED_HASH, sort_prefix.bitwiseXOR(row_salt)),
        replicated.withColumn(
            _SALTED_HASH, sort_prefix.bitwiseXOR(F.col("_salt"))
        ).drop("_salt"),
    )


def _salt_counts(salts: Mapping[int, int]) -> Column:
    """Build an expression for a key's salt count, using one set lookup per distinct count."""
    hashes_by_count = defaultdict(list)
    for key_hash, count in salts.items():
        hashes_by_count[count].append(f"{key_hash}L")
    cases = (
        f"WHEN {_SALTED_HASH} IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in hashes_by_count.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def _join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, nulls_equal: bool
) -> DataFrame:
    table_keys = {key: f"_table_{key}" for key in keys}
    conditions = [
        F.equal_null(key, table_key) if nulls_equal else F.col(key) == F.col(table_key)
        for key, table_key in table_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(table_keys), conditions, how).drop(
        *table_keys.values()
    )
