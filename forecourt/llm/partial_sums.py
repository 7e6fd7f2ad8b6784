"""Aggregates each text's token count and surprisal from the partial sums of a model's shards.

With many shards, nearly every token of a text is scored by a different shard, so one row per text
and shard would scale with their product. Instead, each sender hash-partitions its sums by key into
a few packed rows, and each receiver merges the rows of a few senders and repartitions them into
finer buckets. The row count of each stage scales only with the number of senders, and no group
holds much more data than a single sender did.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common.tasks import map_groups, iter_tuples
from forecourt.llm.ngram_shards import (
    pack,
    pack_deltas,
    pack_signed,
    iter_shard_indices,
    run_starts,
    unpack,
    unpack_deltas,
    unpack_signed,
)

DEALT_SUMS = "model string, sender long, bucket long, keys binary, n_tokens binary, surprise binary"

PartialSums = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Parallel arrays of keys, token counts and surprisals."""

FAN_OUT = 32
"""Maximum number of rows a sender emits, and roughly the maximum a receiver merges."""

_TOTALS = "key long, n_tokens long, surprise long"


def partition_sums(
    model: str, sender_id: int, partials: Iterable[PartialSums], buckets: int
) -> Iterator[list]:
    """Sum and hash-partition by key into ``DEALT_SUMS`` columns, one row per non-empty bucket."""
    keys, n_tokens, surprisal = _add(partials)
    # Use the high bits of the hash, because the low bits select the replica of a hot shard.
    bucket_ids = (pd.util.hash_array(keys) >> 32) % buckets
    rows = []
    for bucket, indices in iter_shard_indices(bucket_ids):
        packed = (
            pack_deltas(keys[indices]),
            pack(n_tokens[indices]),
            pack_signed(surprisal[indices]),
        )
        rows.append((model, sender_id, bucket, *packed))
    return map(list, zip(*rows))


def aggregate_partial_sums(partials: DataFrame, num_senders: int) -> DataFrame:
    """Return the total ``n_tokens`` and ``surprise`` per ``key``. Each key belongs to one model.

    Each model has at most ``num_senders`` senders. Their ids must be evenly distributed, and
    their sums already partitioned into ``FAN_OUT`` buckets.
    """
    buckets = FAN_OUT
    while num_senders > FAN_OUT:
        num_senders = math.ceil(num_senders / FAN_OUT)
        buckets *= min(num_senders, FAN_OUT)
        merged = partials.withColumn("sender", F.pmod("sender", F.lit(num_senders)))
        repartition_fn = partial(_repartition_sums, buckets)
        partials = map_groups(
            merged, ["model", "sender", "bucket"], repartition_fn, DEALT_SUMS
        )
    return map_groups(
        partials, ["model", "bucket"], lambda rows: _add(_unpack_sums(rows)), _TOTALS
    )


def _repartition_sums(buckets: int, rows: pa.Table) -> Iterator[list]:
    return partition_sums(
        rows["model"][0].as_py(), rows["sender"][0].as_py(), _unpack_sums(rows), buckets
    )


def _unpack_sums(rows: pa.Table) -> Iterator[PartialSums]:
    for keys, n_tokens, surprisal in iter_tuples(
        rows.select(["keys", "n_tokens", "surprise"])
    ):
        keys_and_counts = unpack_deltas(keys).view(np.int64), unpack(n_tokens).view(
            np.int64
        )
        yield *keys_and_counts, unpack_signed(surprisal)


def _add(partials: Iterable[PartialSums]) -> PartialSums:
    """Return the distinct keys in ascending order, with their totals across all partial sums."""
    keys, *values = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], *(
        np.add.reduceat(column[order], starts) for column in values
    )
