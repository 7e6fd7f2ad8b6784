"""Near-duplicate detection for embeddings using multi-pass sorted random projections.

Each pass sorts the vectors by the sign bits of 64 random projections, which tends to place similar
vectors near each other, and compares each vector with a sliding window of its successors. Verified
pairs from all passes are merged into clusters. See Charikar, "Similarity estimation techniques from
rounding algorithms" (STOC 2002). Every pass shuffles every vector, so vectors are quantized to
int8, and window comparisons allow for the maximum angular quantization error.

A *run* is a bucket of vectors with the same hash prefix. A run larger than the window, as when
vectors share a common direction, is compared in full using tiles. Recall is therefore independent
of the vector distribution.

A large group of near duplicates has more links than the windows cover, so the links within each
cluster are then verified and counted at full precision. Members within half the threshold angle of
the cluster centroid are all linked to each other; only the rest are compared with every member.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common.blocks import (
    TILE_PAIR,
    split_tile_pair,
    sorted_blocks,
    tile_pairs,
)
from forecourt.llm.common.graph import (
    clusters_of,
    find_local_components,
    assign_component_ids,
)
from forecourt.llm.common.keyed_rows import build_keyed_rows, filter_by_keys
from forecourt.llm.common.tasks import arrow_schema, map_groups, use_small_batches
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize


@dataclass(frozen=True)
class VectorDedupConfig:
    """Similarity threshold and search settings for near-duplicate detection."""

    threshold: float = 0.93
    recall: float = 0.999
    """Probability of finding a pair exactly at the threshold; higher for more similar pairs."""
    window: int = 256
    block_rows: int = 2048
    tile_rows: int = 1024

    def signs_for(self, n_vectors: int) -> int:
        """Return the prefix bits needed to split uniform vectors into buckets of half a window."""
        return 1 + math.ceil(math.log2(max(n_vectors / self.window, 2)))

    def needed_for(self, n_vectors: int) -> int:
        """Return the passes needed to reach the target recall for ``n_vectors`` comparable vectors.

        A pair is compared whenever its hash prefixes collide, regardless of bucket size.
        """
        collision_prob = min(
            0.9, (1 - math.acos(self.threshold) / math.pi) ** self.signs_for(n_vectors)
        )
        return math.ceil(math.log(1 - self.recall) / math.log(1 - collision_prob))


def find_similar_vectors(
    embeddings: DataFrame,
    within: str | None = None,
    config: VectorDedupConfig = VectorDedupConfig(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row's ``embedding``.

    Two vectors are linked if their double-precision cosine similarity meets the threshold, they
    have the same dimension, and they share a non-null value in the ``within`` column, if given.
    ``component_id`` is the smallest id in the connected component, and that vector is kept.

    Vectors that are null, empty, zero or contain a null or non-finite element have no links.
    Duplicate rows count as separate vectors. Rows with a null id are linked as usual but never
    supply the component id. Other columns are ignored, and empty input returns an empty result.
    """
    vector = F.col("embedding")
    scope = F.col(within).cast("string") if within else F.lit("")
    space = F.concat(F.size(vector).cast("string"), F.lit(":"), scope)
    with_space = embeddings.select(
        "vec_id", space.alias("space"), vector.alias("vector")
    )
    keyed = build_keyed_rows(with_space, "vec_id", "space", "vector")

    # Collapse exact duplicates to the one with the smallest key, weighted by their row count.
    digest = F.unhex(F.sha2(F.to_json(F.struct("space", "vector")), 256)).alias(
        "digest"
    )
    valid_rows = keyed.rows.filter(
        F.isnotnull("space") & _is_finite_nonzero(F.col("vector"))
    )
    digests = materialize(valid_rows.select("key", digest))
    representatives = materialize(
        digests.groupBy("digest").agg(
            F.min("key").alias("key"), F.count("*").alias("weight")
        )
    )
    candidates = keyed.distinct.select("key", "space", "vector")
    vectors = materialize(filter_by_keys(candidates, representatives))

    clusters = _find_candidate_clusters(vectors, config)
    members = vectors.join(clusters, "key").join(
        representatives.select("key", "weight"), "key"
    )
    verified_links = materialize(
        _exact_links(materialize(members.drop("space")), config)
    )
    link_counts = verified_links.groupBy("key").agg(F.sum("links").alias("links"))
    linked = link_counts.join(
        clusters_of(verified_links.select("key", "partner")), "key"
    )
    by_digest = representatives.join(linked, "key", "left").select(
        "digest",
        F.coalesce("cluster", "key").alias("cluster"),
        (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    components = assign_component_ids(
        keyed, lookup(digests.distinct(), materialize(by_digest), "digest")
    )
    n_links = F.coalesce("n_links", F.lit(0)).alias("n_links")
    return components.select(
        F.col("id").alias("vec_id"), n_links, "component_id", "kept"
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _find_candidate_clusters(
    vectors: DataFrame, config: VectorDedupConfig
) -> DataFrame:
    """Return the ``cluster`` of each ``key`` that has a candidate match in at least one pass."""
    space_sizes = materialize(vectors.groupBy("space").count())
    max_space_size = space_sizes.agg(F.max("count")).first()[0] or 0
    projected = materialize(_project(vectors, config.needed_for(max_space_size)))
    clusters = clusters_of(_window_links(projected, config))

    prefix = F.shiftrightunsigned("hash", 64 - config.signs_for(max_space_size))
    hashed = projected.select("*", F.posexplode("hashes").alias("pass", "hash"))
    entries = hashed.withColumn("run", F.concat_ws(":", "pass", prefix, "space"))
    run_sizes = entries.groupBy("space", "run").count()
    count = F.col("count")
    oversized_runs = materialize(run_sizes.filter(count > config.window + 1))
    if oversized_runs.isEmpty():
        return clusters

    # Compare a space as one run if its oversized runs have at least as many pairs as the space.
    pair_counts = oversized_runs.groupBy("space").agg(F.sum(count**2).alias("pairs"))
    dense_spaces = materialize(
        pair_counts.join(space_sizes, "space").filter(F.col("pairs") >= count**2)
    )
    dense_rows = lookup(projected, dense_spaces, "space", "left_semi")
    dense_rows = dense_rows.select(
        "key", "code", F.concat(F.lit("all:"), "space").alias("run")
    )
    run_rows = lookup(
        lookup(entries, dense_spaces, "space", "left_anti"),
        oversized_runs,
        "run",
        "left_semi",
    )
    missed_links = materialize(
        _run_links(
            dense_rows.union(run_rows.select(dense_rows.columns)), clusters, config
        )
    )
    return (
        clusters
        if missed_links.isEmpty()
        else clusters_of(clusters.union(missed_links))
    )


def _run_links(
    entries: DataFrame, clusters: DataFrame, config: VectorDedupConfig
) -> DataFrame:
    """Return links that, together with ``clusters``, connect all candidate pairs in each ``run``.

    A run's largest cluster is treated as its core, which avoids comparing a large group of known
    near duplicates with itself.
    """
    known_cluster = F.coalesce("cluster", "key").alias("known")
    members = materialize(
        lookup(entries, clusters, "key", "left").select(*entries.columns, known_cluster)
    )
    largest_cluster = F.max_by("known", F.struct("count", "known")).alias("largest")
    cores = materialize(
        members.groupBy("run", "known").count().groupBy("run").agg(largest_cluster)
    )
    flagged = lookup(members, cores, "run").selectExpr(
        "key", "code", "known", "run AS cluster", "known = largest AS is_core"
    )

    def compare_tiles(pair: pa.Table) -> tuple:
        first, second = split_tile_pair(pair)
        if not len(first) or not len(second):
            return [], []
        left_factors, _ = _similarity_bound_factors(
            _extract_codes(first), config.threshold
        )
        _, right_factors = _similarity_bound_factors(
            _extract_codes(second), config.threshold
        )
        left = first["known"].to_numpy()
        right = second["known"].to_numpy()
        rows, columns = np.nonzero(
            (left_factors @ right_factors.T >= 0) & (left[:, None] != right)
        )
        return find_local_components(left[rows], right[columns])

    tiles = tile_pairs(flagged, config.tile_rows)
    return map_groups(tiles, TILE_PAIR, compare_tiles, "key long, partner long")


def _window_links(projected: DataFrame, config: VectorDedupConfig) -> DataFrame:
    """Return links connecting all pairs that share a sliding window and may meet the threshold."""

    def compare_windows(block: pa.Table) -> tuple:
        block = block.sort_by("rank")
        left, right = [], []
        for segment in _comparable_runs(block):
            keys = segment["key"].to_numpy()
            codes = _extract_codes(segment)
            left_factors, right_factors = _similarity_bound_factors(
                codes, config.threshold
            )
            for start in range(0, len(segment), config.window):
                lookahead = slice(start, start + 2 * config.window)
                margins = (
                    left_factors[start : start + config.window]
                    @ right_factors[lookahead].T
                )
                is_candidate = np.triu(np.tril(margins >= 0, config.window), 1)
                rows, columns = np.nonzero(is_candidate)
                left.append(keys[lookahead][rows])
                right.append(keys[lookahead][columns])
        return find_local_components(np.concatenate(left), np.concatenate(right))

    entries = projected.select(
        "key", "space", F.posexplode("hashes").alias("pass", "hash")
    )
    sort_columns = ["pass", "space", "hash"]
    payload = projected.select("key", "code")
    blocks = sorted_blocks(
        entries, sort_columns, payload, config.block_rows, config.window
    )
    return map_groups(
        blocks.drop("hash"), ["block"], compare_windows, "key long, partner long"
    )


def _project(vectors: DataFrame, n_passes: int) -> DataFrame:
    """Compute each vector's quantized ``code`` and ``hashes``, one 64-bit SimHash per pass."""
    schema_ddl = "key long, space string, code binary, hashes array<long>"
    schema = arrow_schema(schema_ddl)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hyperplanes = np.empty((0, 0))
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in pc.unique(dims).to_pylist():
                if len(hyperplanes) != dim:
                    hyperplanes = np.random.default_rng(0).standard_normal(
                        (dim, n_passes * 64)
                    )
                rows = batch.filter(pc.equal(dims, dim))
                unit_vectors = _extract_unit_vectors(rows)
                scale = 127 / np.abs(unit_vectors).max(axis=1, keepdims=True)
                codes = [
                    code.tobytes()
                    for code in np.rint(unit_vectors * scale).astype(np.int8)
                ]
                signs = [
                    np.packbits(unit_vectors @ planes > 0, axis=1)
                    for planes in np.hsplit(hyperplanes, n_passes)
                ]
                hashes = np.hstack(signs).view(">i8").tolist()
                yield pa.record_batch(
                    [rows["key"], rows["space"], codes, hashes], schema=schema
                )

    use_small_batches(vectors.sparkSession)
    return vectors.mapInArrow(project_batches, schema_ddl)


def _similarity_bound_factors(
    codes: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return left and right factors whose dot product is negative only for pairs that can't match.

    Each vector's angular radius is half the threshold angle plus its maximum quantization error.
    The dot product is the cosine similarity of two quantized vectors minus the cosine of the sum
    of their radii.
    """
    norms = np.linalg.norm(codes, axis=1, keepdims=True)
    max_angle_error = np.arcsin(np.minimum(math.sqrt(codes.shape[1]) / 2 / norms, 1))
    radius = np.minimum(math.acos(threshold) / 2 + max_angle_error, math.pi / 2)
    shared = np.hstack([codes / norms, np.sin(radius)])
    return np.hstack([shared, np.cos(radius)]), np.hstack([shared, -np.cos(radius)])


def _comparable_runs(block: pa.Table) -> Iterator[pa.Table]:
    """Yield the contiguous slices of a sorted block that have the same ``pass`` and ``space``."""
    passes = block["pass"].to_numpy()
    spaces = block["space"].to_numpy()
    boundaries = (
        np.flatnonzero((passes[1:] != passes[:-1]) | (spaces[1:] != spaces[:-1])) + 1
    )
    for start, end in zip([0, *boundaries], [*boundaries, len(block)]):
        yield block.slice(start, end - start)


def _exact_links(members: DataFrame, config: VectorDedupConfig) -> DataFrame:
    """Return key pairs with the same connectivity as an all-pairs comparison per ``cluster``.

    Each row has ``key``, ``partner`` and ``links``. Summing ``links`` over a key's rows gives the
    total weight of the members similar to it.
    """
    elements = members.select("cluster", F.posexplode("vector").alias("axis", "value"))
    sums = elements.groupBy("cluster", "axis").agg(
        F.sum(F.col("value").cast("double")).alias("sum")
    )
    centroid = F.sort_array(F.collect_list(F.struct("axis", "sum")))["sum"].alias(
        "centre"
    )
    with_centroid = lookup(
        members, materialize(sums.groupBy("cluster").agg(centroid)), "cluster"
    )
    min_core_cosine = math.cos(math.acos(config.threshold) / 2) + 1e-9
    norm_product = F.sqrt(_dot("vector", "vector")) * F.sqrt(_dot("centre", "centre"))
    is_core = F.try_divide(_dot("vector", "centre"), norm_product).between(
        min_core_cosine, 1 + 1e-9
    )
    flagged = materialize(
        with_centroid.select(
            *members.columns, F.coalesce(is_core, F.lit(False)).alias("is_core")
        )
    )

    def compare_tiles(pair: pa.Table) -> tuple:
        first, second = split_tile_pair(pair)
        if not len(first) or not len(second):
            return [], [], []
        similar = (
            _extract_unit_vectors(first) @ _extract_unit_vectors(second).T
            >= config.threshold
        )
        if first is second:
            similar = np.triu(similar, 1)
        links = (
            similar @ second["weight"].to_numpy(),
            first["weight"].to_numpy() @ similar,
        )
        left = first["key"].to_numpy()
        right = second["key"].to_numpy()
        rows, columns = np.nonzero(similar)
        linked_keys, partners = find_local_components(left[rows], right[columns])
        keys = np.concatenate([left, right])
        links = np.concatenate(links)
        return (
            keys[links > 0],
            partners[linked_keys.searchsorted(keys[links > 0])],
            links[links > 0],
        )

    tiles = tile_pairs(flagged, config.tile_rows)
    tile_links = map_groups(
        tiles, TILE_PAIR, compare_tiles, "key long, partner long, links long"
    )
    core = flagged.filter("is_core").select("key", "cluster", "weight")
    core_totals = core.groupBy("cluster").agg(
        F.min("key").alias("partner"), F.sum("weight").alias("core_weight")
    )
    n_core_links = (F.col("core_weight") - F.col("weight")).alias("links")
    core_links = lookup(core, materialize(core_totals), "cluster").select(
        "key", "partner", n_core_links
    )
    return tile_links.unionByName(core_links)


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _extract_codes(rows: pa.Table) -> np.ndarray:
    packed = np.frombuffer(b"".join(rows["code"].to_numpy()), np.int8)
    return packed.astype(float).reshape(len(rows), -1)


def _extract_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _l2_normalize(
        pc.list_flatten(rows["vector"]).to_numpy().astype(float).reshape(len(rows), -1)
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length, rescaling first to avoid overflow or underflow in squares."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
