"""Assign integer keys to corpus rows and filter by key without shuffling the text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.bitmaps import MAX_BROADCAST_WORDS, IdBitmap
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize


@dataclass(frozen=True)
class KeyedRows:
    """A table projected to ``key``, ``id``, an operator's input columns and the original ``row``.

    All other columns are nested in the ``row`` struct to avoid name collisions with an operator's.
    """

    rows: DataFrame
    distinct: DataFrame
    """The rows deduplicated by key."""
    ids_are_keys: bool

    def annotate(self, results: DataFrame) -> DataFrame:
        """Left-join each row's ``id`` and ``key`` to ``results`` (at most one result per key)."""
        return self.rows.select("key", "id").join(results, "key", "left")


def build_keyed_rows(df: DataFrame, id_column: str, *columns: str) -> KeyedRows:
    """Key rows by id, or by a hash of the id and ``columns`` if the id is null or duplicated.

    Rows share a key only if their operator inputs are identical, and are then processed once.
    """
    row_id = F.col(id_column).cast("long").alias("id")
    rows = df.select(row_id, *columns, F.struct("*").alias("row"))
    invalid_ids = (
        rows.groupBy("id").count().filter((F.col("count") > 1) | F.isnull("id"))
    )
    if invalid_ids.isEmpty():
        keyed = rows.withColumn("key", F.col("id"))
        return KeyedRows(keyed, keyed, ids_are_keys=True)

    has_unique_id = F.isnull("count")
    content_hash = F.xxhash64(F.to_json(F.struct("id", *columns)))
    with_counts = lookup(rows, materialize(invalid_ids), "id", "left", nulls_equal=True)
    keyed = with_counts.withColumn(
        "key", F.when(has_unique_id, F.col("id")).otherwise(content_hash)
    )
    distinct = keyed.filter(has_unique_id).unionByName(
        keyed.filter(~has_unique_id).dropDuplicates(["key"])
    )
    return KeyedRows(keyed.drop("count"), distinct.drop("count"), ids_are_keys=False)


def flag_matching_keys(rows: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's ``key`` appears in ``keys``.

    The keys are packed into an exact bitmap with 64 keys per word. If it is small enough, the
    bitmap is broadcast to avoid shuffling the rows.
    """
    return IdBitmap(keys, "key", MAX_BROADCAST_WORDS).mark(rows, "key", flag_column)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys``."""
    return flag_matching_keys(rows, keys, "_listed").filter("_listed").drop("_listed")


def exclude_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in ``keys``."""
    return (
        flag_matching_keys(rows, keys, "_listed")
        .filter(~F.col("_listed"))
        .drop("_listed")
    )


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, as ``doc_id``, ``label`` and ``text``.

    Null ids and labels are skipped. If an id has several labels or texts, the maximum is used.
    """
    doc_labels = (
        labels.filter(F.isnotnull(label))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    matched = doc_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    text = F.coalesce(F.max("text"), F.lit(""))
    return materialize(texts.groupBy("doc_id", "label").agg(text.alias("text")))
