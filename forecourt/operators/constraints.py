"""Table constraints as row-level predicates and as checks that return the violations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from forecourt.functions.text import fingerprint, stored_length
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, map(F.isnull, columns))


def overflows(column: str, data_type: DataType) -> Column:
    """Return whether the column has a value that ``data_type`` can't hold, even after rounding."""
    return F.isnotnull(column) & F.col(column).try_cast(data_type).isNull()


def violates_any(rules: Mapping[str, Column]) -> Column:
    """Return whether any rule's violation condition is true. The result is never null."""
    return F.coalesce(reduce(or_, rules.values()), F.lit(False))


def violated_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the violated rules, in alphabetical order."""
    return F.concat_ws(",", *(F.when(rules[name], name) for name in sorted(rules)))


def find_duplicate_values(
    df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return duplicated values of ``columns`` with ``first_id``, ``last_id`` and ``row_count``.

    Nulls compare equal. To check a unique constraint, which allows nulls, drop them first.
    """
    counts = df.groupBy(*columns).agg(
        F.min(id_column).alias("first_id"),
        F.max(id_column).alias("last_id"),
        F.count("*").alias("row_count"),
    )
    return counts.filter(F.col("row_count") > 1)


def find_duplicate_rows(
    df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return the id of each row that duplicates a row with a smaller id on ``columns``.

    Nulls compare equal. The result includes the duplicate group's ``first_id`` and ``row_count``.
    Duplicates are usually rare, so rows are hashed first and compared only if they share a hash.
    """
    hashed = df.select(id_column, *columns, fingerprint(*columns).alias("_hash"))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash")
    )
    candidates = materialize(
        lookup(hashed, materialize(duplicate_hashes), "_hash", "left_semi")
    )
    groups = find_duplicate_values(candidates, columns, id_column)
    matched = lookup(candidates, groups, columns, nulls_equal=True)
    duplicates = matched.filter(F.col(id_column) != F.col("first_id"))
    return duplicates.select(id_column, "first_id", "row_count")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``null_rows`` and ``total_rows`` for each column, in one scan."""
    null_counts = [(F.count("*") - F.count(column)).alias(column) for column in columns]
    return (
        df.agg(F.count("*").alias("total_rows"), *null_counts)
        .unpivot("total_rows", list(columns), "column_name", "null_rows")
        .select("column_name", "null_rows", "total_rows")
    )


def find_orphans(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return ``missing_id`` and ``orphan_rows`` for each non-null foreign key not in ``parent``.

    The child is aggregated by key first, so hot keys can't skew the join.
    """
    key_counts = child.filter(F.isnotnull(column)).groupBy(column).count()
    missing_keys = key_counts.join(parent.select(column), column, "left_anti")
    return missing_keys.toDF("missing_id", "orphan_rows")


def find_length_violations(
    df: DataFrame, id_column: str, limits: Mapping[str, int]
) -> DataFrame:
    """Return ``column_name``, ``row_id`` and the actual and maximum length of overlong strings."""
    length_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(id_column).alias("row_id"),
            stored_length(column).alias("text_length"),
            F.lit(limit).alias("max_length"),
        )
        for column, limit in limits.items()
    ]
    lengths = df.select(F.inline(F.array(*length_structs)))
    return lengths.filter(F.col("text_length") > F.col("max_length"))
