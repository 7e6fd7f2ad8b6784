"""Test data builders and result comparison helpers. All names and phone numbers are fictional."""

import csv
import importlib.util
import os
import re
import time
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.tables import CSV_LINES, TABLES_BY_NAME, RAW_SALES

HEADER = (
    "id,auto,gasoline_consumption,price,date,person_name,phone,discount,brand_origin"
)

SAMPLE_SALES = [
    '1,"Alto Nova, red",7.5,8100.00,2021-12-31,Ann Lee,+1-555-0101,10,Germany',
    '2,"Alto Nova, blue",7.5,10000.00,2022-01-01,Ann Lee,+1-555-0101,0,Germany',
    '3,"Alto Grand Tour, red",9.1,20000.01,2022-01-31,Bo Kim,+49-555-0102,0,Germany',
    '4,"Volt Model Z, white",null,32000.00,2022-12-31,Cy Roy,001-555-0103,20,USA',
    '5,"Volt Model Z, red",null,39900.00,2023-01-01,Bo Kim,+49-555-0102,5,USA',
    '6,"Orbis 900, blue",12.0,50000.00,2022-06-15,Di Fox,+1-555-0104,0,null',
]

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}

_CONVERTERS = {
    LongType: int,
    StringType: str,
    DecimalType: lambda value: Decimal(str(value)),
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
}


class Crash(Exception):
    """Raised to simulate a process crash."""


def crash(*args, **kwargs):
    raise Crash


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def create_arrow_table(table, records):
    """Build an Arrow table, casting plain numbers and strings to the table's schema."""
    typed_rows = [
        {
            field.name: None if value is None else _CONVERTERS[type(field.type)](value)
            for field, value in zip(table.fields, record, strict=True)
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(table.schema))


def create_df(spark, table, records):
    return spark.createDataFrame(create_arrow_table(table, records), table.schema)


def make_staged_records(lines, loaded_at="2023-02-01"):
    return [
        [None if value == "null" else value for value in values] + [loaded_at]
        for values in csv.reader(lines)
    ]


def staged(spark, lines, loaded_at="2023-02-01"):
    """Create a sales staging DataFrame from CSV lines."""
    return create_df(spark, RAW_SALES, make_staged_records(lines, loaded_at))


def make_line_records(lines_by_file):
    numbered_lines = [
        (file_name, line_no, text)
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate([HEADER, *lines], start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines, start=1)]


def create_csv_lines_df(spark, lines_by_file):
    """Create a DataFrame with one row per CSV line, prepending a header to each file."""
    return create_df(spark, CSV_LINES, make_line_records(lines_by_file))


def write_tables(data_dir, records_by_table):
    """Write every declared table as Parquet; tables without records are written empty."""
    for name, table in TABLES_BY_NAME.items():
        arrow_table = create_arrow_table(table, records_by_table.get(name, []))
        pq.write_table(arrow_table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def backdate(path, years=1):
    """Backdate a file to simulate a backfill moved in with its timestamps preserved."""
    timestamp = time.time() - years * 366 * 86_400
    os.utime(path, (timestamp, timestamp))


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_tables(tables):
    return {name: collect_sorted_rows(df) for name, df in tables.items()}


def levenshtein(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            row.append(min(substitution_cost, previous_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_shuffle_columns(df, capsys):
    """Return the set of input column names for each shuffle in the physical plan."""
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", get_physical_plan(df, capsys))
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def expected_sql(query):
    """Look up a predefined query's reference SQL by name, returning None if it has none."""
    module_name = query.__module__.replace(".queries", ".expected_sql")
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(sql, data_dir):
    """Run SQL in DuckDB on the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES_BY_NAME:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, sql, data_dir, check_row_order=False):
    columns, expected = run_sql(sql, data_dir)
    to_comparable = list if check_row_order else Counter
    assert df.columns == columns
    assert to_comparable(map(_comparable, df.collect())) == to_comparable(
        map(_comparable, expected)
    )


def _comparable(row):
    return tuple(
        f"{value:.12g}" if isinstance(value, float) else value for value in row
    )
