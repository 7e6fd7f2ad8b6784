"""Audit stored warehouses for rows and values that violate declared constraints.

Each audit takes the tables and the specs to validate them against, such as ``SNOWFLAKE_TABLES``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators import constraints
from forecourt.operators.groups import stack, union_all
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize
from forecourt.tables import ID, TableSpec, Tables

_KEY_COLUMNS = ["key_1", "key_2"]


def find_primary_key_violations(
    tables: Tables, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return null or duplicate primary keys with their total and distinct row counts.

    The first pass shuffles only the keys. Full rows are compared only for the violating keys.
    """
    keyed_tables = {
        table.name: _with_key_columns(tables[table.name], table) for table in specs
    }
    keys = stack(
        "table_name",
        {
            name: df.select(*_KEY_COLUMNS, "is_null")
            for name, df in keyed_tables.items()
        },
    )
    invalid_keys = materialize(
        keys.groupBy(keys.columns)
        .count()
        .filter((F.col("count") > 1) | F.col("is_null"))
    )
    failed_tables = {
        row.table_name for row in invalid_keys.select("table_name").distinct().collect()
    }

    def count_identical_rows(name: str) -> DataFrame:
        table_keys = invalid_keys.filter(F.col("table_name") == name).select(
            _KEY_COLUMNS
        )
        violations = lookup(
            keyed_tables[name], table_keys, _KEY_COLUMNS, "left_semi", nulls_equal=True
        )
        return (
            violations.groupBy(violations.columns)
            .count()
            .select(*_KEY_COLUMNS, "is_null", "count")
        )

    row_counts = {name: count_identical_rows(name) for name in sorted(failed_tables)}
    violation_type = F.when(F.col("is_null"), "null_key").otherwise("repeated_key")
    return (
        (stack("table_name", row_counts) if row_counts else invalid_keys)
        .groupBy("table_name", *_KEY_COLUMNS, violation_type.alias("problem"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
    )


def _with_key_columns(df: DataFrame, table: TableSpec) -> DataFrame:
    key_parts = [*map(F.col, table.key), F.lit(None).cast(ID)]
    is_null = constraints.any_null(table.key)
    return df.withColumns({**dict(zip(_KEY_COLUMNS, key_parts)), "is_null": is_null})


def find_duplicate_natural_keys(
    tables: Tables, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return duplicate names and natural keys, ignoring keys that contain a null."""

    def find_duplicates(table: TableSpec) -> DataFrame:
        non_null_rows = tables[table.name].dropna(subset=table.natural_key)
        duplicates = constraints.find_duplicate_values(
            non_null_rows, table.natural_key, table.id_column
        )
        return duplicates.drop(*table.natural_key)

    return stack(
        "table_name", {t.name: find_duplicates(t) for t in specs if t.natural_key}
    )


def count_missing_required_values(
    tables: Tables, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return the null count and total row count for each required column."""
    null_counts = {
        table.name: constraints.count_nulls(tables[table.name], table.required_columns)
        for table in specs
        if table.required_columns
    }
    return stack("table_name", null_counts)


def find_foreign_key_violations(
    tables: Tables, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return each foreign key's values that are missing from the parent table, with row counts."""
    return union_all(
        constraints.find_orphans(
            tables[table.name], field.name, tables[field.parent]
        ).select(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            "*",
        )
        for table in specs
        for field in table.foreign_keys
    )


def find_text_length_violations(
    tables: Tables, specs: Sequence[TableSpec]
) -> DataFrame:
    """Find strings that exceed their column's declared maximum length."""
    violations = {
        table.name: constraints.find_length_violations(
            tables[table.name], table.id_column, table.max_lengths
        )
        for table in specs
        if table.max_lengths
    }
    return stack("table_name", violations)


def build_audits(tables: Tables, specs: Sequence[TableSpec]) -> dict[str, DataFrame]:
    """Return all five audits, keyed by output table name."""
    return {
        "audit_primary_keys": find_primary_key_violations(tables, specs),
        "audit_unique_values": find_duplicate_natural_keys(tables, specs),
        "audit_required_values": count_missing_required_values(tables, specs),
        "audit_text_lengths": find_text_length_violations(tables, specs),
        "audit_foreign_keys": find_foreign_key_violations(tables, specs),
    }


def has_violations(audit: DataFrame) -> bool:
    """Check an audit for violations, ignoring null-free columns in the required-values audit."""
    return not (
        audit.filter("null_rows > 0") if "null_rows" in audit.columns else audit
    ).isEmpty()
