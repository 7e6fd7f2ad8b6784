"""Detects near-duplicate documents with a MinHash LSH forest, verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated.
2. Each tree of the forest sorts the documents by a different band of their MinHash values. A
   document's candidates are its neighbours with the longest common prefix. Where many documents
   share a prefix, as with boilerplate, a longer prefix is used. See Bawa, Condie and Ganesan,
   "LSH Forest" (WWW 2005).
3. Dense buckets, where more documents share a prefix than the neighbour limit, are also searched
   exactly by their rarest shingles, so that near duplicates in them are not missed.
4. Those candidates, and the LSH candidates with roughly matching signatures, form clusters whose
   links ``text_links`` verifies exactly. The neighbour limit therefore loses no links.

Only the texts of cluster members and the shingles of documents in dense buckets are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from forecourt.llm.common.blocks import sorted_blocks
from forecourt.llm.common.graph import (
    clusters_of,
    find_local_components,
    assign_component_ids,
)
from forecourt.llm.common.keyed_rows import (
    KeyedRows,
    build_keyed_rows,
    filter_by_keys,
    exclude_keys,
)
from forecourt.llm.common.tasks import map_groups, map_rows
from forecourt.llm.shingles import hash_multipliers, min_hashes, shingle_set
from forecourt.llm.text_links import (
    SimilarityConfig,
    verify_links,
    find_candidate_links,
)
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize

_SKETCH_DEVIATIONS = 4.0
"""Signature test tolerance, in standard deviations below the expected matches at the threshold."""


@dataclass(frozen=True)
class LshForestConfig(SimilarityConfig):
    """Near-duplicate similarity criteria and LSH forest search parameters."""

    trees: int = 20
    min_depth: int = 3
    """With 20 trees, about 1 in 60,000 pairs at similarity 0.75 shares no prefix of this length."""
    max_depth: int = 12
    neighbours: int = 16
    block_rows: int = 8192

    @property
    def hashes(self) -> int:
        """The signature length: enough hashes for all trees, rounded up to fill 64-bit words."""
        return 16 * math.ceil(self.trees * self.max_depth / 16)

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching 4-bit signature values for a candidate pair."""
        match_prob = self.threshold + (1 - self.threshold) / 16
        stddev = math.sqrt(self.hashes * match_prob * (1 - match_prob))
        return self.hashes * match_prob - _SKETCH_DEVIATIONS * stddev


def find_near_duplicates(
    documents: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked if the Jaccard similarity of their shingle sets meets the threshold. Each
    connected component is identified by its smallest document id, and that document is kept.

    Texts that are null or have no words are never linked, and long texts are not truncated. Rows
    with duplicate ids are each evaluated on their own text. Null ids are linked normally but never
    used as a component id. Other columns are ignored, and empty input produces an empty result.
    """
    components = _find_components(build_keyed_rows(documents, "doc_id", "text"), config)
    return components.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return the distinct rows that ``find_near_duplicates`` keeps, with all their columns."""
    keyed = build_keyed_rows(documents, "doc_id", "text")
    dropped = _find_components(keyed, config).filter(~F.col("kept"))
    return exclude_keys(keyed.distinct, dropped).select("row.*")


def _find_components(keyed: KeyedRows, config: LshForestConfig) -> DataFrame:
    texts = keyed.distinct.select("key", F.col("text").cast("binary").alias("text"))
    signatures = materialize(_compute_signatures(texts, config))
    non_empty = signatures.filter(F.col("n_shingles") > 0)

    digest_groups = non_empty.groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("rows")
    )
    duplicates = lookup(
        non_empty, materialize(digest_groups.filter("rows > 1")), "digest"
    )
    exact_links = materialize(duplicates.filter("key != first").select("key", "first"))

    candidates = materialize(
        _find_candidates(exclude_keys(non_empty, exact_links), config)
    )
    links = candidates.select("key", "partner")
    dense_rows = candidates.filter("crowded")
    if not dense_rows.isEmpty():
        links = links.union(
            find_candidate_links(filter_by_keys(texts, dense_rows), config)
        )
    candidate_clusters = clusters_of(links)
    support = candidates.groupBy("key").agg(F.sum("support").alias("support"))
    members = (
        filter_by_keys(texts, candidate_clusters)
        .join(candidate_clusters, "key")
        .join(support, "key")
    )
    clusters = clusters_of(exact_links.union(verify_links(members, config)))
    return assign_component_ids(
        keyed, signatures.select("key", "n_shingles").join(clusters, "key", "left")
    )


def _compute_signatures(texts: DataFrame, config: LshForestConfig) -> DataFrame:
    """Compute each text's shingle set digest, signature (8 bits per MinHash) and sketch (4 more)."""

    def hash_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        multipliers = hash_multipliers(config.hashes)
        for key, text in rows:
            shingles = shingle_set(text, config.shingle_words)
            values = min_hashes(shingles, multipliers)
            signature = (values >> 8).astype(np.uint8)
            sketch = (values[::2] << 4 | values[1::2] & 15).astype(np.uint8)
            digest = xxh3_128_digest(shingles)
            yield key, len(shingles), digest, signature.tobytes(), sketch.tobytes()

    schema = "key long, n_shingles long, digest binary, signature binary, sketch binary"
    return map_rows(texts, hash_rows, schema)


def _find_candidates(signatures: DataFrame, config: LshForestConfig) -> DataFrame:
    """Link each ``key`` that has candidates to a ``partner`` representing its local component.

    ``support`` is the sum of a document's sketch match margins with its candidates. A document in
    a dense bucket, which its neighbours may not cover, gets an extra self-link marked ``crowded``.
    """
    depth = config.max_depth
    labels = [
        F.concat(
            F.lit(bytes([tree])), F.substring("signature", tree * depth + 1, depth)
        )
        for tree in range(config.trees)
    ]
    leaves = signatures.select("key", F.explode(F.array(*labels)).alias("label"))
    sketches = signatures.select("key", "sketch")
    blocks = sorted_blocks(
        leaves, ["label"], sketches, config.block_rows, config.neighbours
    )

    def search_block(block: pa.Table) -> tuple:
        block = block.sort_by("rank")
        keys = block["key"].to_numpy()
        sketch = _to_byte_matrix(block["sketch"]).view(np.uint64)
        labels = _to_byte_matrix(block["label"])
        left, right = prefix_neighbours(labels, config)
        margin = (
            _count_matching_nibbles(sketch[left], sketch[right])
            - config.least_agreement
        )
        left = keys[left[margin >= 0]]
        right = keys[right[margin >= 0]]
        margin = margin[margin >= 0]
        members, partners = find_local_components(left, right)
        endpoints = members.searchsorted(np.concatenate([left, right]))
        dense_keys = keys[_find_dense_rows(labels, config)]
        output_keys = np.concatenate([members, dense_keys])
        support = np.bincount(endpoints, np.tile(margin, 2), len(output_keys)).astype(
            np.int64
        )
        is_dense = np.arange(len(output_keys)) >= len(members)
        return output_keys, np.concatenate([partners, dense_keys]), support, is_dense

    schema = "key long, partner long, support long, crowded boolean"
    return map_groups(blocks, ["block"], search_block, schema)


def _find_dense_rows(labels: np.ndarray, config: LshForestConfig) -> np.ndarray:
    """Return indices of sorted rows that share a ``min_depth`` prefix with ``neighbours`` others."""
    prefixes = labels[:, : 1 + config.min_depth]
    radius = config.neighbours
    starts = np.flatnonzero((prefixes[radius:] == prefixes[:-radius]).all(axis=1))
    return np.unique(starts[:, None] + np.arange(radius + 1))


def prefix_neighbours(
    labels: np.ndarray, config: LshForestConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate pairs as row indices into sorted ``labels`` (tree number, then hash values).

    A row's bucket is its longest prefix shared by at least ``neighbours`` other rows, and no
    shorter than ``min_depth``. Its candidates are the nearest rows on either side in that bucket.
    """
    radius = config.neighbours
    adjacent_prefix_len = np.cumprod(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
    window_prefix_len = sliding_window_view(
        np.pad(adjacent_prefix_len, radius), radius
    ).min(axis=1)
    depth = (
        sliding_window_view(window_prefix_len, radius + 1)
        .max(axis=1)
        .clip(config.min_depth)
    )

    left = []
    right = []
    prefix_len = adjacent_prefix_len
    for distance in range(1, radius + 1):
        matches = np.flatnonzero(
            prefix_len >= np.minimum(depth[:-distance], depth[distance:])
        )
        left.append(matches)
        right.append(matches + distance)
        prefix_len = np.minimum(prefix_len[:-1], adjacent_prefix_len[distance:])
    return np.concatenate(left), np.concatenate(right)


def _to_byte_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), np.uint8).reshape(len(column), -1)


def _count_matching_nibbles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the equal 4-bit values in each pair of rows of 64-bit words."""
    diff_bits = left ^ right
    diff_bits |= diff_bits >> np.uint64(2)
    diff_bits |= diff_bits >> np.uint64(1)
    return np.bitwise_count(~diff_bits & np.uint64(0x1111111111111111)).sum(axis=1)
