"""A sort-merge range join that matches each key to all of its prefixes.

The keys sharing a prefix form an interval, and these intervals are either nested or disjoint.
Interval endpoints are sorted together with the keys, and a single sweep tracks the stack of open
intervals. Rows are range-partitioned into blocks swept in parallel, so both sides can be large.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.operators.sizes import shuffle_partitions
from forecourt.sources.scratch import materialize

# Sentinel bytes that never occur in UTF-8 and sort after any continuation of a string.
_BEFORE_SALT, _PAST_ALL = b"\xfe", b"\xff"
_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 20
_MAX_BOUND_LENGTH = 512


def join_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each probe with a ``stack`` of the values of its matching prefixes, shortest first.

    ``probes`` has a non-null string ``key`` and a ``probe`` of any type; it is scanned three times.
    ``prefixes`` has a unique string ``prefix`` and a non-null ``value``. The result has ``probe``
    and ``stack``. Keys are salted with a hash of the probe to spread hot keys across blocks.
    """
    salt = F.unhex(F.hex(F.hash("probe")))
    position = F.concat(F.col("key").cast("binary"), F.lit(_BEFORE_SALT), salt)
    points = probes.select(position.alias("position"), "probe")
    starts = materialize(
        prefixes.select(F.col("prefix").cast("binary").alias("start"), "value")
    )
    bounds = _block_bounds(points.select("position").union(starts.select("start")))

    events = materialize(_interval_events(starts, bounds))
    max_depth = events.agg(F.max("depth")).first()[0] or 1
    partitioned_points = points.withColumn(
        "block", _block_index(F.col("position"), bounds)
    )
    # The nth stack entry holds the value of the last interval opened at depth n.
    stack_entries = [
        F.last(F.when(F.col("depth") == depth, F.col("value")), ignorenulls=True).over(
            _running_window()
        )
        for depth in range(1, max_depth + 1)
    ]
    stack_size = F.coalesce(
        F.last("depth", ignorenulls=True).over(_running_window()), F.lit(0)
    )
    merged = partitioned_points.unionByName(events, allowMissingColumns=True)
    with_stack = merged.withColumn(
        "stack", F.slice(F.array(*stack_entries), 1, stack_size)
    )
    return with_stack.filter(F.isnull("depth")).select("probe", "stack")


def _interval_events(starts: DataFrame, bounds: list[bytes]) -> DataFrame:
    """Emit open and close events in every block an interval overlaps, with the resulting depth."""
    start = F.col("start")
    end = F.concat("start", F.lit(_PAST_ALL))
    blocks = F.sequence(_block_index(start, bounds), _block_index(end, bounds))
    is_start = F.col("change") == 1
    return (
        starts.withColumn("block", F.explode(blocks))
        .withColumn("change", F.explode(F.lit([1, -1])))
        .withColumn("position", F.when(is_start, start).otherwise(end))
        .withColumn("depth", F.sum("change").over(_running_window()).cast("int"))
        .select(
            "block",
            "position",
            "depth",
            F.when(is_start, F.col("value")).alias("value"),
        )
    )


def _running_window() -> WindowSpec:
    """Return a window from the start of the block to the current row, ordered by position."""
    window = Window.partitionBy("block").orderBy("position")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _block_bounds(positions: DataFrame) -> list[bytes]:
    """Sample range boundaries for evenly sized blocks. The bounds don't affect the join result."""
    sample_size = (
        _SAMPLES_PER_BLOCK * _BLOCKS_PER_PARTITION * shuffle_partitions(positions)
    )
    sample = positions.sample(min(1.0, sample_size / max(positions.count(), 1)), seed=0)
    rows = sample.select(F.substring("position", 1, _MAX_BOUND_LENGTH)).collect()
    return sorted(bytes(row[0]) for row in rows)[::_SAMPLES_PER_BLOCK] or [b""]


def _block_index(position: Column, bounds: list[bytes]) -> Column:
    # Hex encoding preserves the sort order and lets all bounds be passed as a single literal.
    hex_bounds = F.split(F.lit(",".join(bound.hex().upper() for bound in bounds)), ",")
    return bisect_right(F.hex(position), hex_bounds, len(bounds))


def bisect_right(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements <= ``value`` in a sorted array of size ``length`` by binary search."""

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.try_element_at(sorted_array, index + stride) <= value
        return F.when(can_advance, index + stride).otherwise(index)

    strides = F.lit([2**power for power in reversed(range(length.bit_length()))])
    return F.aggregate(strides, F.lit(0), advance)
