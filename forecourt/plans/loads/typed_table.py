"""Create a table from its spec and append batches with varying schemas to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.errors import MissingTable, TableExists
from forecourt.functions.text import stored_length
from forecourt.operators.constraints import violates_any, violated_rule_names, overflows
from forecourt.plans.loads.load import loading
from forecourt.sources.layer import Layer
from forecourt.tables import TableSpec

QUARANTINE = "quarantine"
"""Table holding each rejected ``row`` as JSON, with its ``table_name`` and ``reasons``."""


def create_table(table: TableSpec, layer: Layer) -> None:
    """Create an empty table. Raises ``TableExists`` if it is already in the layer."""
    if table.name in layer:
        raise TableExists(f"{layer.path} already has a table {table.name}.")
    with layer.transaction():
        layer.declare(table.name, table.schema)


def append_batch(batch: DataFrame, table: TableSpec, layer: Layer) -> None:
    """Append a batch, casting its values and filling missing columns with their defaults.

    Rows with a null required value, or a value that doesn't fit its column, are quarantined.
    The rest are appended atomically; a null or duplicate key fails the whole batch.
    """
    if table.name not in layer:
        raise MissingTable(f"{layer.path} has no table {table.name}; create it first.")
    if unknown_columns := set(batch.columns) - set(table.columns):
        raise ValueError(f"{table.name} has no columns {sorted(unknown_columns)}.")

    rules = _build_value_rules(table, batch.columns)
    rejected = batch.filter(violates_any(rules)).select(
        F.lit(table.name).alias("table_name"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"),
        violated_rule_names(rules).alias("reasons"),
    )
    with loading(layer, (table,)) as load:
        load.add(table, batch.filter(~violates_any(rules)))
        load.log(QUARANTINE, rejected)


def _build_value_rules(table: TableSpec, input_columns: list[str]) -> dict[str, Column]:
    rules = {}
    for field in (table.field(name) for name in input_columns):
        rules[f"{field.name}_overflow"] = overflows(field.name, field.type)
        if field.required:
            rules[f"null_{field.name}"] = F.isnull(field.name)
        if field.max_length:
            rules[f"long_{field.name}"] = stored_length(field.name) > field.max_length
    return rules
