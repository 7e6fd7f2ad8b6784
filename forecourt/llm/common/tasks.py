"""Helpers for running Python functions inside Spark tasks using Arrow."""

import ctypes
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_CACHED_WORD_LENGTH = 64


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB unless the session already sets a size.

    Several copies of each batch are held off-heap, which at Spark's default size adds up to
    hundreds of megabytes per task.
    """
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, "1m")


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a DDL string such as ``"key long, text string"`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def iter_tuples(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    """Yield rows as tuples, converting them in small chunks because they may hold long texts."""
    for start in range(0, len(rows), 256):
        yield from zip(
            *(column.to_pylist() for column in rows.slice(start, 256).columns)
        )


def release_unused_memory() -> None:
    """Release this worker's freed memory to the operating system.

    Arrow, NumPy and Python objects use separate allocators, each of which retains freed
    memory. A reused worker would otherwise hold the sum of their peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    columns: str,
    rows_per_batch: int = 512,
) -> DataFrame:
    """Stream each partition through ``transform``, which consumes and produces row tuples."""
    use_small_batches(rows.sparkSession)
    schema = arrow_schema(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_unused_memory()
        results = iter(
            transform(row for batch in batches for row in iter_tuples(batch))
        )
        while chunk := list(islice(results, rows_per_batch)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    return rows.mapInArrow(process_partition, columns)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table], Iterable],
    columns: str,
) -> DataFrame:
    """Map each group to output columns with ``transform``. The caller must bound group sizes."""
    schema = arrow_schema(columns)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(list(transform(group)), schema=schema)

    return rows.groupBy(*keys).applyInArrow(process_group, columns)


class WordCache(dict):
    """Memoizes ``compute(word)`` for up to ``capacity`` words.

    Frequent words tend to appear early, so the newest entries are evicted when the cache is full.
    """

    def __init__(self, compute: Callable, capacity: int = 300_000):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, word: Hashable):
        value = self._compute(word)
        if len(self) >= self._capacity:
            while len(self) > self._capacity * 3 // 4:
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = value
        return value
