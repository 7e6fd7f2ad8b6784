"""Cluster linked rows using connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common.keyed_rows import KeyedRows
from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000
"""Approximate number of edges (16 MB) that a task contracts at a time."""


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes and, for each, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def clusters_of(links: DataFrame) -> DataFrame:
    """Map each ``key`` in a two-column edge list to its ``cluster``, the smallest connected key."""
    links = links.toDF("left", "right").filter("left != right")
    contracted = links.mapInArrow(_merge_batches, "key long, partner long")
    return connected_components(contracted).toDF("key", "cluster")


def assign_component_ids(keyed: KeyedRows, results: DataFrame) -> DataFrame:
    """Join each row to its result and add ``component_id`` (its cluster's minimum id) and ``kept``.

    ``results`` has ``key`` and ``cluster`` columns. Unmatched rows form singleton components.
    """
    df = keyed.annotate(results).withColumn("cluster", F.coalesce("cluster", "key"))
    if keyed.ids_are_keys:
        df = df.withColumn("component_id", F.col("cluster"))
    else:
        df = materialize(df)
        component_ids = df.groupBy("cluster").agg(F.min("id").alias("component_id"))
        df = lookup(df, component_ids, "cluster")
    return df.withColumn("kept", F.equal_null("id", "component_id"))


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffer, links = [first_batch], len(first_batch)
        while links < LINKS_PER_TASK and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            links += len(batch)
        left, right = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        yield pa.record_batch(
            list(find_local_components(left, right)), names=["key", "partner"]
        )
