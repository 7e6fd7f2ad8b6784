"""Packs tokenised documents into full sequences with balanced training cost.

With attention masked between documents, a piece of n tokens costs n + n^2/break_even: the
feed-forward layers are linear and attention is quadratic. A training step waits for its slowest
sequence, so pieces are placed longest first, each in the lowest-cost sequence that has room for it.

Pieces are hash-partitioned into pools of bounded size, which also mixes the sources. Each pool is
packed by one task into the minimum number of sequences.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common.keyed_rows import build_keyed_rows
from forecourt.llm.common.tasks import (
    map_groups,
    map_rows,
    release_unused_memory,
    iter_tuples,
)
from forecourt.llm.common.tokenizing import SharedTokenizer
from forecourt.operators.sizes import shuffle_partitions

TOKEN_ID_DTYPE = np.dtype("<u4")
"""Storage type of token ids in binary columns: little-endian unsigned 32-bit integers."""

_COPIES_PER_RUN = 1024
_CHUNK_SCHEMA = (
    "doc_id long, start long, doc_tokens long, length int, ids binary, copy long"
)
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)


class Placement(NamedTuple):
    """Assigns ``length`` tokens of ``item``, from ``start``, to ``offset`` in ``sequence``."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int
    cost: float


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    break_even: float = 4096.0,
    pool_bytes: int = 2**22,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and assign every token to exactly one piece.

    Returns one row per piece: ``doc_id``, ``start`` (in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence), ``cost`` and ``ids`` as ``TOKEN_ID_DTYPE``. Each
    pool holds about ``pool_bytes`` of text and needs less than one sequence of padding. The
    result is independent of input order and partitioning.

    A null or empty text yields only the end token, and long texts are split into multiple pieces.
    Every row is packed, including those with null or duplicate ids. Pieces of equal length are
    ordered by id. Other columns are ignored, and empty input produces an empty result.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_pools = math.ceil(text_bytes / pool_bytes)

    def tokenize_and_chunk(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = tokenizer.load().encode
        end_token = np.array([end_id], np.min_scalar_type(end_id))
        for doc_id, text, copy_index in rows:
            ids = np.concatenate([encode(text), end_token])
            for start in range(0, len(ids), capacity):
                chunk = ids[start : start + capacity]
                yield doc_id, start, len(ids), len(chunk), chunk.tobytes(), copy_index

    def pack_pool(pool: pa.Table) -> Iterator[tuple]:
        release_unused_memory()
        pool_id = pool["pool"][0].as_py()
        pool = pool.drop_columns("pool")
        chunks = list(
            iter_tuples(
                pool.sort_by([(name, "ascending") for name in pool.column_names])
            )
        )
        pieces = []
        for placement in pack_balanced(
            [chunk[3] for chunk in chunks], capacity, break_even
        ):
            doc_id, start, doc_tokens, length, packed = chunks[placement.item]
            # Token ids are shuffled in the narrowest dtype that holds them.
            ids = np.frombuffer(packed, f"u{len(packed) // length}")[placement.start :][
                : placement.length
            ]
            doc_fields = doc_id, start + placement.start, placement.length, doc_tokens
            sequence_fields = (
                placement.sequence * num_pools + pool_id,
                placement.offset,
                placement.cost,
            )
            pieces.append(
                (*doc_fields, *sequence_fields, ids.astype(TOKEN_ID_DTYPE).tobytes())
            )
        return zip(*pieces)

    chunks = map_rows(_number_duplicates(texts), tokenize_and_chunk, _CHUNK_SCHEMA)
    chunk_hash = F.xxhash64("doc_id", "start", "ids", "copy")
    pooled = chunks.withColumn("pool", F.pmod(chunk_hash, F.lit(num_pools))).drop(
        "copy"
    )
    return map_groups(pooled, ["pool"], pack_pool, _PIECE_SCHEMA)


def _number_duplicates(texts: DataFrame) -> DataFrame:
    """Salt duplicate rows with a ``copy`` index so that they don't all hash to the same pool."""
    if build_keyed_rows(texts, "doc_id").ids_are_keys:
        return texts.withColumn("copy", F.lit(0))
    run_start = F.col("first")
    last_index = F.col("count") - 1
    run_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_RUN)))
    runs = texts.groupBy(texts.columns).count().withColumn("first", run_starts)
    copy_index = F.explode(
        F.sequence(run_start, F.least(run_start + _COPIES_PER_RUN - 1, last_index))
    ).alias("copy")
    return runs.repartition(shuffle_partitions(runs), *runs.columns).select(
        *texts.columns, copy_index
    )


def pack_balanced(
    lengths: Sequence[int], capacity: int, break_even: float
) -> Iterator[Placement]:
    """Greedily pack items, longest first, each into the lowest-cost sequence that has room.

    Uses the minimum number of sequences. An item that fits in none is split: it fills the
    emptiest sequence and the remainder is requeued.
    """
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Item lengths never increase, so a sequence that fits this item stays eligible until chosen.
    fill_heap = [
        (0, 0.0, sequence) for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    cost_heap: list[tuple[float, int, int]] = []
    while pending:
        negated_length, item, start = heapq.heappop(pending)
        length = -negated_length
        while fill_heap and (fill_heap[0][0] + length <= capacity or not cost_heap):
            filled, cost, sequence = heapq.heappop(fill_heap)
            heapq.heappush(cost_heap, (cost, sequence, filled))

        cost, sequence, filled = heapq.heappop(cost_heap)
        piece_length = min(length, capacity - filled)
        added_cost = piece_length + piece_length**2 / break_even
        yield Placement(item, start, piece_length, sequence, filled, added_cost)
        heapq.heappush(fill_heap, (filled + piece_length, cost + added_cost, sequence))
        if piece_length < length:
            heapq.heappush(pending, (piece_length - length, item, start + piece_length))


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``cost``, ``starts``, ``ids``.

    ``starts`` are the offsets at which the attention mask and position ids reset. A sequence is
    padded to ``capacity`` unless its length is a power of two, which gets its own batch shape.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded = F.rpad(
        ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
    ).alias("ids")
    starts = F.col("pieces.offset").alias("starts")
    return sequences.select("sequence_id", "n_tokens", "cost", starts, padded)
