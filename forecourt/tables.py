"""The data model: a single definition of each table's columns, types and constraints.

The flat sales feed can be normalised into either of two warehouse schemas:

* **snowflake**: country -> brand -> model -> sale. The sale holds the colour and the price
  after discount.
* **bridge**: label ("brand model") -> car -> sale. The car holds the price before discount,
  and a many-to-many bridge table links it to its colours.

Parquet does not enforce constraints. Loads validate them before publishing, and the audits and
deletes in ``plans.integrity`` are derived from these specs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from forecourt.errors import MissingTable

Tables = Mapping[str, DataFrame]
"""Tables by name: a ``TableFolder``, a ``Layer`` or a plain dictionary."""

ID = LongType()
TEXT = StringType()
DATE = DateType()
AMOUNT = DecimalType(18, 4)
DISCOUNT = DecimalType(10, 2)


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and its constraints.

    ``parent`` makes the column a foreign key to the same-named key of that table. A referencing
    row blocks deletion of its parent row, unless ``cascade`` enables cascading deletes.
    ``default`` applies when a batch omits the column; it never replaces a null.
    """

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    parent: str | None = None
    cascade: bool = False
    default: int | str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and keys.

    ``key`` is the primary key, which is unique and non-null. ``natural_key`` is the business key
    of a dimension row; it is also unique, unless one of its columns is null.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[ColumnSpec, ...]
    natural_key: tuple[str, ...] = ()

    def field(self, name: str) -> ColumnSpec:
        return self.fields[self.columns.index(name)]

    def with_fields(self, *fields: ColumnSpec) -> TableSpec:
        """Return a copy with ``fields`` added, replacing existing fields of the same name."""
        fields_by_name = {field.name: field for field in (*self.fields, *fields)}
        return replace(self, fields=tuple(fields_by_name.values()))

    def without_length_limits(self) -> TableSpec:
        """Return a copy with all string length limits removed."""
        return self.with_fields(
            *(replace(field, max_length=None) for field in self.fields)
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        """The primary key column name. Requires a single-column key."""
        (column,) = self.key
        return column

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        return [field for field in self.fields if field.parent]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def max_lengths(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


CSV_LINES = TableSpec(
    "csv_lines",
    key=("line_id",),
    fields=(
        ColumnSpec("line_id", ID),
        ColumnSpec("file_name", TEXT, required=True),
        ColumnSpec("line_no", ID, required=True),
        ColumnSpec("line_text", TEXT, required=True),
    ),
)

FEED_FIELDS = (
    ColumnSpec("id", ID),
    ColumnSpec("auto", TEXT),
    ColumnSpec("gasoline_consumption", AMOUNT),
    ColumnSpec("price", AMOUNT),
    ColumnSpec("sale_date", DATE),
    ColumnSpec("person_name", TEXT),
    ColumnSpec("phone", TEXT),
    ColumnSpec("discount", AMOUNT),
    ColumnSpec("brand_origin", TEXT),
)
"""The fields of a CSV record, in file order."""

FEED_COLUMNS = tuple(field.name for field in FEED_FIELDS)

RAW_SALES = TableSpec(
    "raw_sales",
    key=("id",),
    fields=(*FEED_FIELDS, ColumnSpec("loaded_at", TimestampNTZType(), required=True)),
)

COLORS = TableSpec(
    "shop_colors",
    key=("color_id",),
    natural_key=("color_name",),
    fields=(
        ColumnSpec("color_id", ID),
        ColumnSpec("color_name", TEXT, required=True, max_length=30),
    ),
)

CUSTOMERS = TableSpec(
    "shop_customers",
    key=("customer_id",),
    natural_key=("person_name", "phone"),
    fields=(
        ColumnSpec("customer_id", ID),
        ColumnSpec("person_name", TEXT, required=True, max_length=100),
        ColumnSpec("phone", TEXT, required=True, max_length=50),
    ),
)

SNOW_COUNTRIES = TableSpec(
    "snow_countries",
    key=("country_id",),
    natural_key=("country_name",),
    fields=(
        ColumnSpec("country_id", ID),
        ColumnSpec("country_name", TEXT, max_length=50),
    ),
)

SNOW_BRANDS = TableSpec(
    "snow_brands",
    key=("brand_id",),
    natural_key=("brand_name",),
    fields=(
        ColumnSpec("brand_id", ID),
        ColumnSpec("brand_name", TEXT, required=True, max_length=50),
        ColumnSpec("country_id", ID, parent=SNOW_COUNTRIES.name),
    ),
)

SNOW_MODELS = TableSpec(
    "snow_models",
    key=("model_id",),
    natural_key=("model_name", "brand_id", "gasoline_consumption"),
    fields=(
        ColumnSpec("model_id", ID),
        ColumnSpec("model_name", TEXT, required=True, max_length=50),
        ColumnSpec("brand_id", ID, parent=SNOW_BRANDS.name),
        ColumnSpec("gasoline_consumption", AMOUNT),
    ),
)

SNOW_SALES = TableSpec(
    "snow_sales",
    key=("sale_id",),
    fields=(
        ColumnSpec("sale_id", ID),
        ColumnSpec("model_id", ID, parent=SNOW_MODELS.name),
        ColumnSpec("color_id", ID, parent=COLORS.name),
        ColumnSpec("customer_id", ID, parent=CUSTOMERS.name),
        ColumnSpec("price", AMOUNT, required=True),
        ColumnSpec("sale_date", DATE, required=True),
        ColumnSpec("discount", DISCOUNT, default=0),
    ),
)

BRIDGE_BRANDS = TableSpec(
    "bridge_brands",
    key=("brand_id",),
    natural_key=("brand_name",),
    fields=(
        ColumnSpec("brand_id", ID),
        ColumnSpec("brand_name", TEXT, required=True, max_length=50),
        ColumnSpec("origin", TEXT, max_length=50),
    ),
)

BRIDGE_CARS = TableSpec(
    "bridge_cars",
    key=("car_id",),
    natural_key=("brand_id", "gasoline_consumption", "price"),
    fields=(
        ColumnSpec("car_id", ID),
        ColumnSpec("brand_id", ID, parent=BRIDGE_BRANDS.name),
        ColumnSpec("gasoline_consumption", AMOUNT),
        ColumnSpec("price", AMOUNT, required=True),
    ),
)

BRIDGE_SALES = TableSpec(
    "bridge_sales",
    key=("sale_id",),
    fields=(
        ColumnSpec("sale_id", ID),
        ColumnSpec("car_id", ID, parent=BRIDGE_CARS.name),
        ColumnSpec("customer_id", ID, parent=CUSTOMERS.name),
        ColumnSpec("sale_date", DATE, required=True),
        ColumnSpec("discount", DISCOUNT, default=0),
    ),
)

BRIDGE_CAR_COLORS = TableSpec(
    "bridge_car_colors",
    key=("car_id", "color_id"),
    fields=(
        ColumnSpec("car_id", ID, parent=BRIDGE_CARS.name, cascade=True),
        ColumnSpec("color_id", ID, parent=COLORS.name, cascade=True),
    ),
)

# Tables are listed in dependency order, with parents before children.
SNOWFLAKE_TABLES = (
    SNOW_COUNTRIES,
    SNOW_BRANDS,
    SNOW_MODELS,
    COLORS,
    CUSTOMERS,
    SNOW_SALES,
)
BRIDGE_TABLES = (
    BRIDGE_BRANDS,
    BRIDGE_CARS,
    COLORS,
    CUSTOMERS,
    BRIDGE_SALES,
    BRIDGE_CAR_COLORS,
)
WAREHOUSE_TABLES = tuple(dict.fromkeys(SNOWFLAKE_TABLES + BRIDGE_TABLES))

TABLES_BY_NAME = {
    table.name: table for table in (CSV_LINES, RAW_SALES, *WAREHOUSE_TABLES)
}


def get_child_references(
    parent: TableSpec, specs: Iterable[TableSpec]
) -> list[tuple[TableSpec, ColumnSpec]]:
    """Return the (child table, foreign key) pairs in ``specs`` that reference ``parent``."""
    return [
        (child, field)
        for child in specs
        for field in child.foreign_keys
        if field.parent == parent.name
    ]


def merge_warehouse_tables(
    specs: Iterable[TableSpec], tables: Tables, changed: Tables
) -> Tables:
    """Return the ``changed`` tables plus any others in ``specs`` that exist in ``tables``."""
    unchanged_names = [table.name for table in specs if table.name not in changed]
    return {name: tables[name] for name in unchanged_names if name in tables} | dict(
        changed
    )


def get_stored_table_specs(tables: Tables) -> list[TableSpec]:
    """Return the table specs of each warehouse schema whose sales table is in ``tables``."""
    schemas = {SNOW_SALES.name: SNOWFLAKE_TABLES, BRIDGE_SALES.name: BRIDGE_TABLES}
    stored_specs = {
        table for name, specs in schemas.items() if name in tables for table in specs
    }
    if not stored_specs:
        raise MissingTable(
            f"A warehouse needs one of the tables {' and '.join(schemas)}."
        )
    return [table for table in WAREHOUSE_TABLES if table in stored_specs]
