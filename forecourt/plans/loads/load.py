"""Write-audit-publish framework shared by all loads."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.errors import ConstraintViolation
from forecourt.operators.concurrency import run_concurrently
from forecourt.operators.groups import union_all
from forecourt.plans.integrity.validation import validate_constraints
from forecourt.sources.layer import Layer
from forecourt.tables import WAREHOUSE_TABLES, TableSpec, Tables, get_child_references


class Load:
    """Pending writes to the tables of a design, created by ``loading``.

    ``stored`` holds each table's state before the load and omits tables that didn't exist.
    """

    def __init__(self, layer: Layer, design: Sequence[TableSpec], seed: Tables | None):
        self.layer = layer
        self.design = design
        self.stored: dict[str, DataFrame] = {}
        self._added: dict[str, DataFrame] = {}
        self._other_writes: list[Callable[[], DataFrame]] = []
        for name in (table.name for table in design):
            if name in layer:
                self.stored[name] = layer[name]
            elif seed is not None:
                self.stored[name] = seed[name]
                self.log(name, self.stored[name])

    def next_key(self, table: TableSpec) -> int:
        """Return the next available surrogate key for a table.

        The key also exceeds all foreign key values in child tables, so an orphaned row can't match
        a new parent. Filtering the children for higher ids lets their scans skip nearly every file.
        """
        key = F.col(table.id_column)
        max_key = 0
        if table.name in self.stored:
            (max_key,) = self.stored[table.name].agg(F.zeroifnull(F.max(key))).first()
        higher_key_dfs = [
            self.stored[child.name].select(key).filter(key > max_key)
            for child, _ in get_child_references(table, self.design)
            if child.name in self.stored
        ]
        if higher_key_dfs:
            (max_key,) = (
                union_all(higher_key_dfs)
                .agg(F.coalesce(F.max(key), F.lit(max_key)))
                .first()
            )
        return max_key + 1

    def add(self, table: TableSpec, df: DataFrame) -> None:
        """Set the rows to insert into a table, dropping columns that aren't in its schema."""
        self._added[table.name] = conform_to_schema(df, table)

    def log(self, name: str, df: DataFrame) -> None:
        """Queue an append that is published with the load, without validation."""
        self._other_writes.append(partial(self.layer.append, name, df))

    def attach(self, name: str, df: DataFrame) -> None:
        """Queue a table overwrite that is published with the load, without validation."""
        self._other_writes.append(partial(self.layer.replace, name, df))

    def write(self) -> None:
        """Write all tables concurrently, then validate constraints on the newly written rows."""
        append_tasks = [
            partial(self.layer.append, name, df) for name, df in self._added.items()
        ]
        written_dfs = run_concurrently(*append_tasks, *self._other_writes)
        validate_constraints(
            self.design, dict(zip(self._added, written_dfs)), self.stored
        )


@contextmanager
def loading(
    layer: Layer, design: Sequence[TableSpec], seed: Tables | None = None
) -> Iterator[Load]:
    """Start an incremental load, initialising any tables missing from the layer from ``seed``.

    On exit, the new rows are written, validated and published atomically. If a row violates a
    constraint or the job fails, readers see none of the load.
    """
    with layer.transaction():
        load = Load(layer, design, seed)
        yield load
        load.write()


@contextmanager
def rebuilding(layer: Layer, design: Sequence[TableSpec]) -> Iterator[Load]:
    """Start a full refresh: like ``loading``, but replacing the existing tables.

    Surrogate keys are reassigned, so no other table in the layer may reference these tables.
    """
    child_tables = {
        child.name
        for table in design
        for child, _ in get_child_references(table, WAREHOUSE_TABLES)
    }
    if dependent_tables := child_tables.intersection(layer) - {
        table.name for table in design
    }:
        raise ConstraintViolation(
            f"New keys would break the references in {sorted(dependent_tables)}."
        )
    with layer.transaction():
        for table in design:
            layer.drop(table.name)
        with loading(layer, design) as load:
            yield load


def conform_to_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Select and cast the table's columns, filling any missing from ``df`` with their defaults."""
    input_columns = df.columns
    return df.select(
        [
            (F.col(field.name) if field.name in input_columns else F.lit(field.default))
            .cast(field.type)
            .alias(field.name)
            for field in table.fields
        ]
    )
