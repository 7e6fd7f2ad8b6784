"""Exact similarity links within candidate near-duplicate clusters, avoiding all-pairs comparison.

Each member is first compared with the pivot, the most central member of its cluster. Members that
match the pivot are already connected, so only the rest need to be compared with every member. A
group of n near duplicates therefore takes n comparisons.

Documents that only share boilerplate don't match a pivot and use a separate optimisation. For a
threshold t, the smaller of two linked sets shares at least 2t/(1+t) of its shingles. Among members
that meet this bound and have identical shared shingles, the smallest matches everything the others
do, so only these *anchors* need to be compared with every member. Each cluster uses the cheaper of
the two strategies.

Large candidate groups are split into such clusters by prefix filtering on their rarest shingles,
which loses no links. See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection" (WWW 2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.common.blocks import TILE_PAIR, split_tile_pair, tile_pairs
from forecourt.llm.common.graph import find_local_components
from forecourt.llm.common.tasks import map_groups, map_rows
from forecourt.llm.shingles import intersection_sizes, is_similar, shingle_set
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize

_LINKS = "key long, partner long"
_MOST_PLAIN_TILES = 2
"""Up to this many tiles of non-core members, direct comparison is faster than finding anchors."""


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets meet a Jaccard similarity threshold."""

    threshold: float = 0.75
    shingle_words: int = 5
    tile_documents: int = 256
    """Approximate number of documents per tile. A task compares two tiles at a time."""


def find_candidate_links(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return candidate key pairs that connect all similar rows of ``key`` and ``text``.

    The pairs may also connect dissimilar rows. Consider the rarest shingle two similar sets share:
    all their other shared shingles are more frequent, which bounds their overlap. For both sets
    that bound is high enough to match a subset, and for the smaller one it is high enough to match
    a set of equal size. For each shingle, every document that passes the first check is paired
    with one that passes the second.
    """

    def with_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            shingles = shingle_set(text, config.shingle_words).view(np.int64)
            yield key, len(shingles), shingles

    schema = "key long, size long, shingles array<long>"
    shingle_sets = materialize(
        map_rows(texts.select("key", "text"), with_shingles, schema)
    )
    postings = shingle_sets.select(
        "key", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1")
    )

    frequency_window = Window.partitionBy("key").orderBy(F.desc("count"), "shingle")
    size = F.col("size")
    overlap = F.col("most_overlap")
    prefixes = materialize(
        lookup(postings, shared_shingles, "shingle")
        .select(
            *postings.columns,
            F.row_number().over(frequency_window).alias("most_overlap"),
        )
        .filter(is_similar(overlap, size, overlap, config.threshold))
    )
    index_prefixes = prefixes.filter(is_similar(overlap, size, size, config.threshold))
    partners = materialize(
        index_prefixes.groupBy("shingle").agg(F.min("key").alias("partner"))
    )
    return lookup(prefixes, partners, "shingle").select("key", "partner").distinct()


def verify_links(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return key pairs with the same connectivity as an all-pairs comparison per ``cluster``.

    ``members`` also needs a binary ``text`` column and a ``support`` column that is highest for
    the most central member.
    """
    members = materialize(members)
    pivot_links = materialize(_pivot_links(members, config))
    linked = members.select("key", "cluster").join(pivot_links, "key", "left")
    roles = materialize(
        linked.select("key", "cluster", F.isnotnull("partner").alias("is_core"))
    )

    non_core_counts = (
        roles.filter(~F.col("is_core"))
        .groupBy("cluster")
        .agg(F.count("*").alias("rim"))
    )
    large_clusters = materialize(
        non_core_counts.filter(F.col("rim") > _MOST_PLAIN_TILES * config.tile_documents)
    )
    if not large_clusters.isEmpty():
        anchors = materialize(
            _find_anchors(lookup(members, large_clusters, "cluster"), config)
        )
        roles = _reassign_roles_by_anchors(roles, anchors, large_clusters)
    # Weight documents by length so that tile size is bounded in bytes as well as rows.
    weight = (1 + F.octet_length("text") / 16_384).alias("weight")
    weighted_members = members.select("key", "text", weight).join(roles, "key")
    # Materialize the links: a downstream Python step in the same task would need a second worker
    # per core. Executors reuse workers, and each grows to the footprint of the largest later task.
    return pivot_links.union(materialize(_tile_links(weighted_members, config)))


def _pivot_links(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compare_to_pivot(rows: Iterator[tuple]) -> Iterator[tuple]:
        last_pivot = pivot_set = None
        for key, text, pivot, pivot_text in rows:
            if pivot != last_pivot:
                last_pivot = pivot
                pivot_set = shingle_set(pivot_text, config.shingle_words)
            member_set = shingle_set(text, config.shingle_words)
            overlap = len(np.intersect1d(member_set, pivot_set, assume_unique=True))
            if is_similar(overlap, len(member_set), len(pivot_set), config.threshold):
                yield key, pivot

    pivot_key = F.max_by("key", F.struct("support", "key")).alias("key")
    pivots = members.select("key", "text").join(
        members.groupBy("cluster").agg(pivot_key), "key"
    )
    with_pivot = lookup(
        members, pivots.toDF("pivot", "pivot_text", "cluster"), "cluster"
    )
    return map_rows(
        with_pivot.select("key", "text", "pivot", "pivot_text"),
        compare_to_pivot,
        _LINKS,
    )


def _find_anchors(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each anchor's ``key`` and ``cluster``. Shingle sets are fingerprinted by XOR."""

    def with_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, cluster, text in rows:
            shingles = shingle_set(text, config.shingle_words).view(np.int64)
            yield key, cluster, len(shingles), int(
                np.bitwise_xor.reduce(shingles)
            ), shingles

    schema = "key long, cluster long, size long, digest long, shingles array<long>"
    shingle_sets = map_rows(
        members.select("key", "cluster", "text"), with_shingles, schema
    )
    unshared_stats = (
        shingle_sets.select("key", "cluster", F.explode("shingles").alias("shingle"))
        .groupBy("cluster", "shingle")
        .agg(F.min("key").alias("key"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("key")
        .agg(F.count("*").alias("own"), F.bit_xor("shingle").alias("own_digest"))
    )
    size = F.col("size")
    n_shared = F.col("size") - F.col("own")
    return (
        shingle_sets.join(unshared_stats, "key", "left")
        .fillna(0)
        .filter(is_similar(n_shared, size, size, config.threshold))
        .groupBy("cluster", F.col("digest").bitwiseXOR(F.col("own_digest")))
        .agg(F.min_by("key", F.struct("size", "key")).alias("key"))
        .select("key", "cluster")
    )


def _reassign_roles_by_anchors(
    roles: DataFrame, anchors: DataFrame, large_clusters: DataFrame
) -> DataFrame:
    """Make the non-anchors the core in large clusters with fewer anchors than non-core members."""
    anchor_counts = large_clusters.join(
        anchors.groupBy("cluster").count(), "cluster", "left"
    )
    to_reassign = anchor_counts.filter(F.zeroifnull("count") < F.col("rim")).select(
        "cluster", "rim"
    )
    flagged = lookup(roles, materialize(to_reassign), "cluster", "left").join(
        anchors.select("key", F.lit(True).alias("is_anchor")), "key", "left"
    )
    is_core = F.when(F.isnull("rim"), F.col("is_core")).otherwise(F.isnull("is_anchor"))
    return materialize(flagged.select("key", "cluster", is_core.alias("is_core")))


def _tile_links(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    def build_shingle_sets(tile: pa.Table) -> list[np.ndarray]:
        return [
            shingle_set(text, config.shingle_words) for text in tile["text"].to_pylist()
        ]

    def compare_tiles(pair: pa.Table) -> tuple:
        first, second = split_tile_pair(pair)
        left = build_shingle_sets(first)
        right = left if second is first else build_shingle_sets(second)
        left_sizes, right_sizes = (
            np.array([len(s) for s in sets]) for sets in (left, right)
        )
        overlaps = intersection_sizes(left, right)
        similar = is_similar(
            overlaps, left_sizes[:, None], right_sizes, config.threshold
        )
        rows, columns = np.nonzero(similar)
        return find_local_components(
            first["key"].to_numpy()[rows], second["key"].to_numpy()[columns]
        )

    tiles = tile_pairs(members, config.tile_documents, F.col("weight"))
    return map_groups(tiles, TILE_PAIR, compare_tiles, _LINKS)
