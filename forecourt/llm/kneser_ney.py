"""Interpolated modified Kneser-Ney language models with counts sharded across the cluster.

The highest order stores raw counts. Lower orders store continuation counts (the number of distinct
tokens preceding an n-gram), except at the start of a text, where there is no preceding token. No
tokens or counts are pruned. Out-of-vocabulary tokens form one extra outcome, which receives only a
uniform share of the discounted probability mass. Texts are scored by joining their n-grams to the
shard that holds their context. See Chen and Goodman, "An empirical study of smoothing techniques
for language modeling" (1998).

No shard needs the full vocabulary. Each holds unigrams for the tokens assigned to its group and
the tokens observed after them. For any other token, the unigram probability is just a factor of
the n-gram probability, so it is deferred to the text's next n-gram, which is sharded by that token.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common.tasks import arrow_schema, map_groups, map_rows, iter_tuples
from forecourt.llm.ngram_shards import (
    Sharding,
    sum_ngram_counts,
    assign_token_groups,
    hash_ngrams,
    pack,
    pack_deltas,
    pack_ngrams,
    iter_shard_indices,
    run_starts,
    unpack,
    unpack_deltas,
    unpack_grams,
)
from forecourt.llm.ngram_vocabulary import END, SHORT_IDS, START, token_encoder
from forecourt.llm.partial_sums import (
    DEALT_SUMS,
    FAN_OUT,
    PartialSums,
    partition_sums,
    aggregate_partial_sums,
)
from forecourt.operators.groups import stack
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
"""Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them."""

_COUNTS = "model string, shard long, grams binary, counts binary"
_TABLES = f"{_COUNTS}, totals array<long>"
_NO_TOTALS = [0] * 6
_TEXT_BYTES_PER_GROUP = 2**21
_TOKENS_PER_PART = 2**19
_QUESTIONS_PER_COPY = 2**21

# Sampling affects only how n-grams are partitioned and encoded, never which ones are counted.
_SAMPLED_BYTES = 2**22
_SAMPLED_TEXTS = 1000

_UNITS_PER_NAT = 2**16
"""Fixed-point scale for surprisal. Integer sums do not depend on aggregation order."""

# Use small batches because each packed row holds thousands of n-grams.
_map_to_packed = partial(map_rows, rows_per_batch=16)


@dataclass(frozen=True)
class KneserNey:
    """A set of Kneser-Ney models (e.g. one per language), each with an unpruned vocabulary."""

    sharding: Sharding
    counts: DataFrame
    """Rows of packed n-grams and counts for each ``model``, ``order`` and ``shard``."""

    @classmethod
    def fit(cls, texts: DataFrame, order: int = 3) -> "KneserNey":
        """Train one model per value of ``model`` on all rows of ``key``, ``model`` and ``text``."""
        if order < 2:
            raise ValueError("The order must be at least 2.")
        texts = texts.select("key", "model", "text")
        sharding = _plan_shards(texts, order)

        def count_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
            for model, shard, _, ngrams in sharding.read(rows):
                unique_ngrams, counts = sum_ngram_counts(
                    ngrams, np.ones(len(ngrams), np.uint64)
                )
                yield model, shard, pack_ngrams(unique_ngrams), pack(counts)

        tables = {
            order: _merge_partial_counts(_map_to_packed(texts, count_ngrams, _COUNTS))
        }
        for n in range(order - 1, 1, -1):
            tables[n] = _merge_partial_counts(
                _count_continuations(tables[n + 1], n, sharding.groups)
            )
        tables[1] = _count_unigrams(tables[2], sharding.groups)
        return cls(sharding, stack("order", tables))

    def cross_entropy(self, texts: DataFrame) -> DataFrame:
        """Return ``n_tokens`` and ``cross_entropy`` per unique ``key`` with a trained ``model``.

        Cross-entropy is the mean negative log-probability, in nats, of the tokens in ``text`` plus
        the end-of-text token. Hot shards are replicated to spread their lookups across tasks.
        """
        sharding = self.sharding
        texts = texts.select("key", "model", "text")
        hot_shards = self._busy_shards(texts)
        replica_counts = {
            (model, shard): replicas for model, shard, replicas in hot_shards.collect()
        }

        def build_queries(rows: Iterator[tuple]) -> Iterator[tuple]:
            for model, shard, keys, ngrams in sharding.read(rows):
                replicas = replica_counts.get((model, shard), 1)
                replica_ids = (
                    pd.util.hash_array(keys) % replicas
                    if replicas > 1
                    else np.zeros(len(keys))
                )
                for replica in pd.unique(replica_ids):
                    query_keys = keys[replica_ids == replica]
                    query_ngrams = ngrams[replica_ids == replica]
                    starts = run_starts(query_keys)
                    packed = (
                        pack_deltas(query_keys[starts]),
                        pack_deltas(starts),
                        pack_ngrams(query_ngrams),
                    )
                    yield model, shard, int(replica), *packed

        num_senders = int(sharding.parts.sum()) + sum(
            replicas - 1 for replicas in replica_counts.values()
        )
        sums_schema = arrow_schema(DEALT_SUMS)

        def score_queries(queries: pa.Table, tables: pa.Table) -> pa.Table:
            if not len(queries) or not len(tables):
                return sums_schema.empty_table()
            sorted_counts = tables.sort_by("order").select(
                ["order", "grams", "counts", "totals"]
            )
            num_unigram_rows = sorted_counts["order"].to_pylist().count(1)
            unigrams = _Unigrams(sorted_counts.slice(0, num_unigram_rows))
            order_shards = [
                _OrderShard(*row)
                for row in iter_tuples(sorted_counts.slice(num_unigram_rows))
            ]
            query_rows = iter_tuples(queries.select(["keys", "starts", "grams"]))
            sums = [_sum_surprisal(unigrams, order_shards, *row) for row in query_rows]
            model, shard, replica = (queries[name][0].as_py() for name in group_cols)
            partitioned_sums = partition_sums(
                model, hash((shard, replica)), sums, FAN_OUT
            )
            return pa.table(list(partitioned_sums), schema=sums_schema)

        group_cols = ("model", "shard", "copy")
        query_schema = "model string, shard long, copy int, keys binary, starts binary, grams binary"
        queries = _map_to_packed(texts, build_queries, query_schema)
        tables = self._tables_by_top_shard(hot_shards)
        cogrouped = queries.groupBy(*group_cols).cogroup(tables.groupBy(*group_cols))
        mean_surprisal = F.col("surprise") / F.col("n_tokens") / _UNITS_PER_NAT
        return aggregate_partial_sums(
            cogrouped.applyInArrow(score_queries, DEALT_SUMS), num_senders
        ).select(
            "key",
            (F.col("n_tokens") - 1).alias("n_tokens"),
            mean_surprisal.alias("cross_entropy"),
        )

    def _busy_shards(self, texts: DataFrame) -> DataFrame:
        """Find shards with too many lookups for one task, and their replica count (``copies``)."""
        sharding = self.sharding

        def count_lookups(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (model, shard, len(keys))
                for model, shard, keys, _ in sharding.read(rows)
            )

        fraction = min(1.0, _SAMPLED_TEXTS / max(texts.count(), 1))
        sample = texts.sample(fraction, seed=0)
        lookup_counts = map_rows(
            sample, count_lookups, "model string, shard long, grams long"
        )
        replicas = (
            F.ceil(F.sum("grams") / fraction / _QUESTIONS_PER_COPY)
            .cast("int")
            .alias("copies")
        )
        return materialize(
            lookup_counts.groupBy("model", "shard").agg(replicas).where("copies > 1")
        )

    def _tables_by_top_shard(self, hot_shards: DataFrame) -> DataFrame:
        """Attach per-order totals to each count row and copy it to every replica that needs it.

        Placeholder rows with no n-grams carry the unigram totals to groups that have no unigrams.
        """
        sums = (F.sum(F.col("totals")[i]) for i in range(len(_NO_TOTALS)))
        totals = self.counts.groupBy("model", "order").agg(
            F.array(*sums).alias("totals")
        )
        totals = materialize(totals)
        num_groups = self.sharding.groups
        counts_with_totals = lookup(
            self.counts.drop("totals"), totals, ["model", "order"]
        )
        group_ids = F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
        placeholders = totals.where(F.col("order") == 1).withColumn("shard", group_ids)
        num_parts = F.expr(
            f"array({', '.join(map(str, self.sharding.parts))})[int(shard)]"
        )
        last_part = F.when(F.col("order") <= 2, num_parts - 1).otherwise(0).cast("long")
        tables = (
            counts_with_totals.unionByName(placeholders, allowMissingColumns=True)
            .withColumn("part", F.explode(F.sequence(F.lit(0), last_part)))
            .withColumn("shard", F.col("shard") + num_groups * F.col("part"))
            .join(F.broadcast(hot_shards), ["model", "shard"], "left")
        )
        replica_ids = F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1)
        return tables.withColumn("copy", F.explode(replica_ids))


def discounts(count_freqs: Sequence[int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the frequencies of counts 1 to 4."""
    if not all(count_freqs):
        return FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    estimates = tuple(
        k - (k + 1) * scale * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


class _Unigrams:
    """Unigram probabilities for one group. Missing tokens are treated as out-of-vocabulary."""

    def __init__(self, rows: pa.Table):
        *count_freqs, vocab_size, total = rows["totals"][0].as_py()
        non_null = rows.drop_null().to_pydict()
        empty = np.empty(0, np.uint64)
        tokens = np.concatenate(
            [empty, *(unpack_grams(packed)[:, 0] for packed in non_null["grams"])]
        )
        counts = np.concatenate([empty, *map(unpack, non_null["counts"])]).astype(
            np.int64
        )
        discount = np.array(discounts(count_freqs))
        backoff = (
            discount
            * (
                count_freqs[0],
                count_freqs[1],
                vocab_size - count_freqs[0] - count_freqs[1],
            )
        ).sum() / total
        discounted_probs = np.append(
            (counts - discount[np.minimum(counts, 3) - 1]) / total, 0.0
        )
        self._tokens = pd.Index(tokens)
        self._probabilities = discounted_probs + backoff / (vocab_size + 1)

    def probability(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each token."""
        return self._probabilities[self._tokens.get_indexer(tokens)]


class _OrderShard:
    """Lookup table for one shard of one order. Each array ends with the default for a miss."""

    def __init__(
        self,
        order: int,
        packed_ngrams: bytes,
        packed_counts: bytes,
        order_stats: list[int],
    ):
        ngrams = unpack_grams(packed_ngrams)
        counts = unpack(packed_counts).astype(np.int64)
        context_ids, contexts = pd.factorize(hash_ngrams(ngrams[:, :-1]))
        discount = np.array(discounts(order_stats[:4]))[np.minimum(counts, 3) - 1]
        context_totals = np.bincount(context_ids, counts)
        self._order = order
        self._grams = pd.Index(hash_ngrams(ngrams))
        self._contexts = pd.Index(contexts)
        self._shares = np.append((counts - discount) / context_totals[context_ids], 0.0)
        self._backoffs = np.append(
            np.bincount(context_ids, discount) / context_totals, 1.0
        )

    def interpolate(
        self, ngrams: np.ndarray, lower_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each n-gram's last-token probability, interpolated with the next lower order."""
        ngrams = ngrams[:, -self._order :]
        backoffs = self._backoffs[
            self._contexts.get_indexer(hash_ngrams(ngrams[:, :-1]))
        ]
        return (
            self._shares[self._grams.get_indexer(hash_ngrams(ngrams))]
            + backoffs * lower_probs
        )


def _sum_surprisal(
    unigrams: _Unigrams,
    order_shards: list[_OrderShard],
    keys: bytes,
    starts: bytes,
    ngrams: bytes,
) -> PartialSums:
    """Return the keys of one packed query, with the n-gram count and total surprisal per key.

    Each n-gram contributes the unigram surprisal of its second-to-last token instead of its last.
    A text's first n-gram contributes that of the end-of-text token, so each token is counted once.
    """
    query_ngrams = unpack_grams(ngrams)
    offsets = unpack_deltas(starts).astype(np.int64)
    probs = unigram_probs = unigrams.probability(query_ngrams[:, -1])
    for order_shard in order_shards:
        probs = order_shard.interpolate(query_ngrams, probs)
    prev_probs = unigrams.probability(np.maximum(query_ngrams[:, -2], END))
    surprisal = (
        _quantize_surprisal(probs)
        - _quantize_surprisal(unigram_probs)
        + _quantize_surprisal(prev_probs)
    )
    lengths = np.diff(offsets, append=len(query_ngrams))
    return (
        unpack_deltas(keys).astype(np.int64),
        lengths,
        np.add.reduceat(surprisal, offsets),
    )


def _quantize_surprisal(probability: np.ndarray) -> np.ndarray:
    return np.rint(-np.log(probability) * _UNITS_PER_NAT).astype(np.int64)


def _plan_shards(texts: DataFrame, order: int) -> Sharding:
    """Scale the group count with corpus size and split groups skewed by frequent tokens."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_groups = math.ceil(text_bytes / _TEXT_BYTES_PER_GROUP)
    downsample_factor = math.ceil(text_bytes / _SAMPLED_BYTES)

    def count_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = token_encoder()
        tokens = np.frombuffer(b"".join(encode(text) for (text,) in rows), np.int64)
        return zip(*(values.tolist() for values in np.unique_counts(tokens)))

    sample = texts.where(F.xxhash64("key", "text") % downsample_factor == 0).select(
        "text"
    )
    counts_by_token = map_rows(sample, count_tokens, "token long, hits long").groupBy(
        "token"
    )
    repeated_tokens = counts_by_token.agg(F.sum("hits").alias("hits")).where("hits > 1")
    top_tokens = (
        repeated_tokens.orderBy(F.desc("hits"), "token").limit(len(SHORT_IDS)).toArrow()
    )
    num_parts = np.ones(num_groups, np.int64)
    if order > 2:
        group_ids = assign_token_groups(
            np.array(SHORT_IDS[: len(top_tokens)], np.uint64), num_groups
        )
        group_sizes = np.bincount(
            group_ids, top_tokens["hits"].to_numpy(), num_groups
        ).astype(np.int64)
        num_parts += group_sizes * downsample_factor // _TOKENS_PER_PART
    return Sharding(order, top_tokens["token"].to_numpy().view(np.uint64), num_parts)


def _count_statistics(counts: np.ndarray) -> list[int]:
    """Return the frequencies of counts 1 to 4, the number of n-grams and their total count."""
    return [
        *(int((counts == k).sum()) for k in (1, 2, 3, 4)),
        len(counts),
        int(counts.sum()),
    ]


def _sum_partial_counts(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate rows of partial counts into distinct n-grams and their total counts."""
    all_ngrams, all_counts = [], []
    for batch in partial_counts.to_batches(max_chunksize=256):
        ngrams, counts = sum_ngram_counts(
            np.concatenate(
                [*all_ngrams, *map(unpack_grams, batch["grams"].to_pylist())]
            ),
            np.concatenate([*all_counts, *map(unpack, batch["counts"].to_pylist())]),
        )
        all_ngrams, all_counts = [ngrams], [counts]
    return ngrams, counts


def _merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial counts into one row per model and shard, including its ``totals``."""

    def merge(shard_rows: pa.Table) -> Iterator[list]:
        ngrams, counts = _sum_partial_counts(shard_rows)
        packed = [pack_ngrams(ngrams)], [pack(counts)], [_count_statistics(counts)]
        return shard_rows["model"][:1], shard_rows["shard"][:1], *packed

    return materialize(map_groups(partial_counts, ["model", "shard"], merge, _TABLES))


def _drop_first_token(
    packed_ngrams: bytes, packed_counts: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one shard's contribution to the counts of the next lower order."""
    ngrams = unpack_grams(packed_ngrams)[:, 1:]
    return sum_ngram_counts(
        ngrams, np.where(ngrams[:, 0] == START, unpack(packed_counts), np.uint64(1))
    )


def _count_continuations(
    higher_order_df: DataFrame, order: int, num_groups: int
) -> DataFrame:
    """Derive partial continuation counts for ``order`` (at least 2) from the next higher order."""

    def count_suffixes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for model, shard, *packed in rows:
            ngrams, counts = _drop_first_token(*packed)
            yield model, shard if order > 2 else shard % num_groups, pack_ngrams(
                ngrams
            ), pack(counts)

    return _map_to_packed(higher_order_df.drop("totals"), count_suffixes, _COUNTS)


def _count_unigrams(bigrams: DataFrame, num_groups: int) -> DataFrame:
    """Compute unigram counts for each group's assigned tokens and the tokens ending its bigrams.

    Each token is aggregated in its assigned group, and the total is sent back to every group that
    observed the token.
    """

    def partition_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for model, sender, *packed in rows:
            ngrams, counts = _drop_first_token(*packed)
            for group, indices in iter_shard_indices(
                assign_token_groups(ngrams[:, 0], num_groups)
            ):
                yield model, group, pack_ngrams(ngrams[indices]), pack(
                    counts[indices]
                ), sender

    def merge_and_distribute(shard_rows: pa.Table) -> Iterator[list]:
        model = shard_rows["model"][0].as_py()
        group = shard_rows["shard"][0].as_py()
        ngrams, counts = _sum_partial_counts(shard_rows)
        tokens = pd.Index(ngrams[:, 0])
        rows = [
            (model, group, pack_ngrams(ngrams), pack(counts), _count_statistics(counts))
        ]
        for sender, packed_ngrams in iter_tuples(
            shard_rows.select(["sender", "grams"])
        ):
            if sender != group:
                total_counts = counts[
                    tokens.get_indexer(unpack_grams(packed_ngrams)[:, 0])
                ]
                rows.append(
                    (model, sender, packed_ngrams, pack(total_counts), _NO_TOTALS)
                )
        return map(list, zip(*rows))

    partial_counts = _map_to_packed(
        bigrams.drop("totals"), partition_counts, f"{_COUNTS}, sender long"
    )
    return materialize(
        map_groups(partial_counts, ["model", "shard"], merge_and_distribute, _TABLES)
    )
