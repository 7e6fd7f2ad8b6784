"""Expose a layer's tables as views in the Spark catalog so they can be queried with SQL."""

import re
from collections import Counter
from functools import reduce

from forecourt.sources.files import Folder, literal_path
from forecourt.sources.layer import Layer

_DESIGN_PREFIX = re.compile("^(raw|shop|snow|bridge)_")


def create_views(layer: Layer, schema: str) -> None:
    """Create the schema if needed, with a view of each table's current published version.

    Views use short names, such as ``sales`` for ``snow_sales``, unless two names would collide.
    Recreate the views to pick up a later version of the layer.
    """
    short_names = {name: _DESIGN_PREFIX.sub("", name) for name in layer}
    name_counts = Counter(short_names.values())
    layer.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)}")
    for name, short_name in short_names.items():
        view = f"{_quote_identifier(schema)}.{_quote_identifier(short_name if name_counts[short_name] == 1 else name)}"
        layer.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {_table_sql(layer, name)}")


def _table_sql(layer: Layer, name: str) -> str:
    manifest = layer.listing(name)
    fields = layer.schema(name).fields
    if not manifest.parts:
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
            for f in fields
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"

    columns = ", ".join(_quote_identifier(field.name) for field in fields)
    join_keys = ", ".join(map(_quote_identifier, manifest.key))
    table_path = literal_path(Folder(layer.spark, f"{layer.path}/{name}").full_path())

    def build_scan_sql(part: str) -> str:
        return (
            f"SELECT {columns} FROM parquet.{_quote_identifier(f'{table_path}/{part}')}"
        )

    def build_upsert_sql(target_sql: str, patch_sql: str) -> str:
        unmatched_sql = f"SELECT {columns} FROM ({target_sql}) ANTI JOIN ({patch_sql}) USING ({join_keys})"
        return f"{unmatched_sql} UNION ALL {patch_sql}"

    base_sql = " UNION ALL ".join(map(build_scan_sql, manifest.parts))
    return reduce(build_upsert_sql, map(build_scan_sql, manifest.patches), base_sql)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
