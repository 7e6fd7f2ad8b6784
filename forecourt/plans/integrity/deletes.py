"""Deletes that preserve referential integrity. Each publishes a new snapshot; inputs are unchanged."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.groups import union_all
from forecourt.operators.joins import lookup
from forecourt.sources.layer import Layer
from forecourt.sources.scratch import checkpoint, materialize
from forecourt.tables import (
    TableSpec,
    Tables,
    get_child_references,
    merge_warehouse_tables,
)

DELETIONS = "deletions"


def count_references(
    tables: Tables, specs: Sequence[TableSpec], parents: Tables
) -> DataFrame:
    """Count the direct foreign key references to each row of ``parents``.

    Returns ``table_name``, ``row_id``, ``blocking_rows`` (references that prevent deletion) and
    ``cascading_rows`` (references deleted with the row). Rows and references are counted in a single
    aggregation, so heavily referenced rows don't cause skew.
    """
    tagged_ids = []
    for parent in (table for table in specs if table.name in parents):
        sources = [(parents[parent.name], "row")]
        for child, field in get_child_references(parent, specs):
            sources.append(
                (tables[child.name], "cascading" if field.cascade else "blocking")
            )
        tagged_ids += [
            df.select(F.lit(parent.name), parent.id_column, F.lit(kind))
            for df, kind in sources
        ]
    kind = F.col("kind")
    return (
        union_all(df.toDF("table_name", "row_id", "kind") for df in tagged_ids)
        .groupBy("table_name", "row_id")
        .agg(
            F.bool_or(kind == "row").alias("is_row"),
            F.count_if(kind == "blocking").alias("blocking_rows"),
            F.count_if(kind == "cascading").alias("cascading_rows"),
        )
        .filter("is_row")
        .drop("is_row")
    )


def check_deletability(tables: Tables, specs: Sequence[TableSpec]) -> DataFrame:
    """Run ``count_references`` on every parent table and add a ``deletable`` flag."""
    parents = {
        table.name: tables[table.name]
        for table in specs
        if get_child_references(table, specs)
    }
    counts = count_references(tables, specs, parents)
    return counts.withColumn("deletable", F.col("blocking_rows") == 0)


def delete_rows(
    tables: Tables,
    specs: Sequence[TableSpec],
    parent: TableSpec,
    condition: Column,
    layer: Layer,
) -> None:
    """Delete the rows of ``parent`` that match ``condition`` and have no blocking references.

    Publishes the full warehouse without those rows and their cascading children, along with
    ``deletions``: the ``count_references`` result and ``status`` for each requested row.
    """
    with layer.transaction():
        deletion_plan = layer.replace(
            DELETIONS, plan_deletion(tables, specs, parent, condition)
        )
        layer.replace_all(apply_deletion(tables, specs, parent, deletion_plan))


def plan_deletion(
    tables: Tables, specs: Sequence[TableSpec], parent: TableSpec, condition: Column
) -> DataFrame:
    """Return reference counts for rows matching ``condition``, marked ``deleted`` or ``blocked``."""
    requested = {parent.name: tables[parent.name].filter(condition)}
    status = F.when(F.col("blocking_rows") > 0, "blocked").otherwise("deleted")
    return count_references(tables, specs, requested).withColumn("status", status)


def apply_deletion(
    tables: Tables,
    specs: Sequence[TableSpec],
    parent: TableSpec,
    deletion_plan: DataFrame,
) -> Tables:
    """Return the full warehouse after applying and cascading the deletes from ``plan_deletion``."""
    key = parent.id_column
    deleted_ids = deletion_plan.filter(F.col("status") == "deleted").select(
        F.col("row_id").alias(key)
    )
    affected = [
        parent,
        *(
            child
            for child, field in get_child_references(parent, specs)
            if field.cascade
        ),
    ]
    remaining = {
        table.name: lookup(tables[table.name], deleted_ids, key, "left_anti")
        for table in affected
    }
    return merge_warehouse_tables(specs, tables, remaining)


def purge_orphans(tables: Tables, specs: Sequence[TableSpec], layer: Layer) -> None:
    """Publish the warehouse without the rows whose parent is missing or is itself removed.

    Removed rows are saved in full to the table named by ``quarantine_table_name``. Their ``cause`` is
    ``missing_parent`` if one of their own foreign keys has no match, otherwise ``removed_parent``.
    """
    flagged_tables: dict[str, DataFrame] = {}
    outputs: dict[str, DataFrame] = {}
    with layer.transaction():
        for table in specs:
            df = _with_removal_cause(tables[table.name], table, flagged_tables)
            if table.foreign_keys:
                # Materialize parent tables: their size determines the join strategy for children.
                df = (
                    materialize(df)
                    if get_child_references(table, specs)
                    else checkpoint(df)
                )
                outputs[quarantine_table_name(table)] = df.filter(F.isnotnull("cause"))
            outputs[table.name] = df.filter(F.isnull("cause")).drop("cause")
            flagged_tables[table.name] = df
        layer.replace_all(outputs)


def quarantine_table_name(table: TableSpec) -> str:
    """Return the name of the quarantine table for rows purged from ``table``."""
    return f"removed_{table.name}"


def _with_removal_cause(
    df: DataFrame, table: TableSpec, flagged_tables: Tables
) -> DataFrame:
    """Add a removal ``cause`` to ``df`` by looking up each row's parents in ``flagged_tables``."""
    if not table.foreign_keys:
        return df.withColumn("cause", F.lit(None).cast("string"))
    joined = df
    missing_conditions = []
    removed_conditions = []
    for field in table.foreign_keys:
        removed_flag = f"_removed_{field.name}"
        parent_flags = flagged_tables[field.parent].select(
            field.name, F.isnotnull("cause").alias(removed_flag)
        )
        joined = lookup(joined, parent_flags, field.name, "left", keys_like=df)
        missing_conditions.append(F.isnotnull(field.name) & F.isnull(removed_flag))
        removed_conditions.append(F.col(removed_flag))
    cause = F.when(reduce(or_, missing_conditions), "missing_parent")
    cause = cause.when(reduce(or_, removed_conditions), "removed_parent")
    return joined.select(*table.columns, cause.alias("cause"))
