"""Join a table to its parent tables on their declared foreign keys."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from forecourt.operators.joins import lookup
from forecourt.operators.sizes import fits_broadcast
from forecourt.tables import TABLES_BY_NAME, ColumnSpec, TableSpec, Tables


def join_parent_tables(
    tables: Tables,
    table: TableSpec,
    via: Collection[str] | None = None,
    how: str = "left",
    rows: DataFrame | None = None,
) -> DataFrame:
    """Denormalise a table by joining every table it references, directly or transitively.

    ``via`` names the foreign keys to follow, by default all. With ``how="inner"``, rows with a null
    or orphaned foreign key are dropped. If given, ``rows`` is used instead of the stored table.
    """
    base_df = tables[table.name] if rows is None else rows

    def get_parent_references(child: TableSpec) -> list[tuple[ColumnSpec, DataFrame]]:
        foreign_keys = (
            field for field in child.foreign_keys if via is None or field.name in via
        )
        return [(field, tables[field.parent]) for field in foreign_keys]

    joined = base_df
    pending = get_parent_references(table)
    while pending:
        # Join parents that require a shuffle first, while the rows are still narrow.
        pending.sort(key=lambda reference: fits_broadcast(reference[1]))
        field, parent_df = pending.pop(0)
        keys_like = base_df if field in table.foreign_keys else joined
        joined = lookup(joined, parent_df, field.name, how, keys_like=keys_like)
        pending += get_parent_references(TABLES_BY_NAME[field.parent])
    return joined
