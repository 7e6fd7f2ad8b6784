"""Constraint validation for a load's new rows before they are published.

Only new rows are validated, so existing violations in the warehouse don't block a load. Instead of
one join per constraint, one aggregation counts how often each key is stored, added and referenced
across all tables. A first pass checks ids using bitmaps and other keys using hashes. A key's exact
values are compared only if that pass finds a possible violation.
"""

from collections.abc import Iterator, Sequence
from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.errors import ConstraintViolation
from forecourt.functions.text import fingerprint, stored_length
from forecourt.operators.bitmaps import word_and_bit
from forecourt.operators.concurrency import run_concurrently
from forecourt.operators.constraints import any_null, violates_any
from forecourt.operators.groups import union_all
from forecourt.operators.joins import prefilter_by_keys
from forecourt.tables import TableSpec, Tables, get_child_references


class _KeyRole(IntEnum):
    """Where a key value occurs: as an existing row's key, a new row's key or a foreign key."""

    STORED = 0
    ADDED = 1
    REFERRED = 2


class _UniqueKey(NamedTuple):
    """A primary or natural key of a table."""

    table: TableSpec
    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.table.name}.{'+'.join(self.columns)}"

    @property
    def is_id(self) -> bool:
        return self.columns == self.table.key and len(self.columns) == 1

    def value(self, as_text: bool) -> Column:
        """Return an id unchanged and any other key as a hash or JSON; null if any part is null."""
        if self.is_id:
            return F.col(self.table.id_column)
        value = (
            F.to_json(F.struct(*self.columns))
            if as_text
            else fingerprint(*self.columns)
        )
        return F.when(~any_null(self.columns), value)


def validate_constraints(
    specs: Sequence[TableSpec], added: Tables, stored: Tables
) -> None:
    """Raise ``ConstraintViolation`` if the added rows violate any constraint."""
    violations = find_violations(specs, added, stored)
    if violations:
        summary = "; ".join(
            f"{rule} ({count})" for rule, count in sorted(violations.items())
        )
        raise ConstraintViolation(f"Nothing was published. Broken rules: {summary}")


def find_violations(
    specs: Sequence[TableSpec], added: Tables, stored: Tables
) -> dict[str, int]:
    """Count, per constraint, the violations that appending ``added`` to ``stored`` would cause."""
    keys = [
        _UniqueKey(table, columns)
        for table in specs
        for columns in (table.key, table.natural_key)
        if columns
    ]
    id_keys = [key for key in keys if key.is_id]
    other_keys = [key for key in keys if not key.is_id]
    row_violations, suspect_id_keys, hash_violations = run_concurrently(
        lambda: _count_row_violations(
            [table for table in specs if table.name in added], added
        ),
        lambda: _find_violated_id_keys(id_keys, specs, added, stored),
        lambda: _count_key_violations(other_keys, specs, added, stored, as_text=False),
    )
    suspect_other_keys = [key for key, _, _ in hash_violations]
    confirmed = _count_key_violations(
        suspect_id_keys, specs, added, stored, as_text=False
    )
    confirmed += _count_key_violations(
        suspect_other_keys, specs, added, stored, as_text=True
    )
    return row_violations | {
        f"{key.name} {reason}": count for key, reason, count in confirmed
    }


def _count_row_violations(tables: list[TableSpec], added: Tables) -> dict[str, int]:
    """Count not-null and length violations in the added rows, per constraint."""

    def find_invalid_rows(table: TableSpec) -> DataFrame:
        non_nullable = (*table.key, *table.required_columns)
        rules = {
            f"{table.name}.{column} is null": F.isnull(column)
            for column in non_nullable
        }
        for column, limit in table.max_lengths.items():
            rules[f"{table.name}.{column} is too long"] = stored_length(column) > limit
        failed_rules = F.array(
            *(F.when(condition, name) for name, condition in rules.items())
        )
        return (
            added[table.name]
            .filter(violates_any(rules))
            .select(failed_rules.alias("broken"))
        )

    violations = (
        union_all(map(find_invalid_rows, tables))
        .select(F.explode("broken").alias("rule"))
        .dropna()
    )
    return dict(violations.groupBy("rule").count().collect())


def _find_violated_id_keys(
    id_keys: list[_UniqueKey], specs: Sequence[TableSpec], added: Tables, stored: Tables
) -> list[_UniqueKey]:
    """Find id keys with duplicate or missing values, checking 64 adjacent ids per bitmap word."""
    occurrences = _get_key_occurrences(id_keys, specs, added, stored, as_text=False)
    if not occurrences:
        return []
    word, bit = word_and_bit("value")
    is_row_key = F.col("role") != _KeyRole.REFERRED.value
    id_bitmap = F.bit_or(F.when(is_row_key, bit).otherwise(0))
    has_violation = (F.count_if(is_row_key) > F.bit_count(id_bitmap)) | (
        F.bit_or(bit) != id_bitmap
    )
    words = (
        union_all(occurrences)
        .dropna()
        .groupBy("key", word)
        .agg(has_violation.alias("has_fault"))
    )
    return [
        id_keys[row.key]
        for row in words.filter("has_fault").select("key").distinct().collect()
    ]


def _count_key_violations(
    keys: list[_UniqueKey],
    specs: Sequence[TableSpec],
    added: Tables,
    stored: Tables,
    as_text: bool,
) -> list[tuple[_UniqueKey, str, int]]:
    """Return ``(key, reason, value count)`` tuples for keys with duplicate or missing values."""
    occurrences = _get_key_occurrences(keys, specs, added, stored, as_text)
    if not occurrences:
        return []
    row_count = F.count_if(F.col("role") != _KeyRole.REFERRED.value)
    is_added = F.bool_or(F.col("role") == _KeyRole.ADDED.value)
    reason = F.when(row_count == 0, "is referred to but missing")
    reason = reason.when((row_count > 1) & is_added, "is repeated")
    violations = (
        union_all(occurrences)
        .dropna()
        .groupBy("key", "value")
        .agg(reason.alias("problem"))
        .dropna()
    )
    counts = violations.groupBy("key", "problem").count().collect()
    return [(keys[index], reason, count) for index, reason, count in counts]


def _get_key_occurrences(
    keys: list[_UniqueKey],
    specs: Sequence[TableSpec],
    added: Tables,
    stored: Tables,
    as_text: bool,
) -> list[DataFrame]:
    """Return all key occurrences, with columns ``key`` (its index), ``value`` and ``role``."""
    return [
        df.select(
            F.lit(index).alias("key"),
            key.value(as_text).alias("value"),
            _role_column(role),
        )
        for index, key in enumerate(keys)
        for role, df in _iter_key_sources(key, specs, added, stored)
    ]


def _iter_key_sources(
    key: _UniqueKey, specs: Sequence[TableSpec], added: Tables, stored: Tables
) -> Iterator[tuple[_KeyRole, DataFrame]]:
    """Yield ``(role, DataFrame)`` for each source of the key's values."""
    tables = [(_KeyRole.ADDED, key.table)]
    if key.is_id:
        tables += [
            (_KeyRole.REFERRED, child)
            for child, _ in get_child_references(key.table, specs)
        ]
    added_sources = [
        (role, added[table.name]) for role, table in tables if table.name in added
    ]
    yield from added_sources
    if added_sources and key.table.name in stored:
        lookup_keys = union_all(df.select(*key.columns) for _, df in added_sources)
        yield _KeyRole.STORED, prefilter_by_keys(stored[key.table.name], lookup_keys)


def _role_column(role: _KeyRole) -> Column:
    return F.lit(role.value).alias("role")
