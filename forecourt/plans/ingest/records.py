"""Parse CSV lines into typed sales records and report validation errors."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.csv_fields import (
    unquote_field,
    is_fully_split,
    split_fields,
    try_cast_text,
)
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import checkpoint, materialize
from forecourt.tables import CSV_LINES, FEED_COLUMNS, FEED_FIELDS

HEADER_LINE_NO = 1


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into nine typed values and a rejection ``reason``.

    The reason is null for a valid line, and otherwise the first failed check among ``quoting``,
    ``field_count``, ``bad_value`` and ``null_id``. A line with null text is a placeholder for a
    file that couldn't be read because its name marks it as hidden (``hidden_name``).
    """
    line, fields = F.col("line_text"), F.col("fields")
    text_columns = {}
    typed_columns = {}
    cast_failures = []
    for index, field in enumerate(FEED_FIELDS):
        text_column = f"{field.name}_text"
        text_columns[text_column] = unquote_field(F.get(fields, index))
        typed_columns[field.name] = try_cast_text(F.col(text_column), field.type)
        cast_failures.append(F.isnotnull(text_column) & F.isnull(field.name))
    reason = (
        F.when(line.isNull(), "hidden_name")
        .when(~is_fully_split(line, fields), "quoting")
        .when(F.size(fields) != len(FEED_FIELDS), "field_count")
        .when(reduce(or_, cast_failures), "bad_value")
        .when(F.isnull("id"), "null_id")
    )
    return (
        lines.filter((F.col("line_no") != HEADER_LINE_NO) | line.isNull())
        .withColumn("fields", split_fields(line))
        .withColumns(text_columns)
        .withColumns(typed_columns)
        .select(*CSV_LINES.columns, *FEED_COLUMNS, reason.alias("reason"))
    )


def split_valid_and_invalid(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and return the valid records and the invalid lines with their reasons."""
    is_invalid = F.isnotnull("reason")
    text_if_invalid = F.when(is_invalid, F.col("line_text"))
    parsed = checkpoint(parse_lines(lines).withColumn("line_text", text_if_invalid))
    records = parsed.filter(~is_invalid).select("line_id", "file_name", *FEED_COLUMNS)
    return records, parsed.filter(is_invalid).select(*CSV_LINES.columns, "reason")


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cause their file to be rejected, each with its ``reason``.

    Includes invalid lines and valid lines that duplicate an earlier id in the file (``repeated_id``).
    """
    parsed = checkpoint(parse_lines(lines).select(*CSV_LINES.columns, "id", "reason"))
    duplicate_ids = materialize(
        parsed.filter(F.isnull("reason"))
        .groupBy("file_name", "id")
        .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    is_duplicate = F.col("line_no") > F.col("first_line_no")
    return (
        lookup(parsed, duplicate_ids, ["file_name", "id"], "left")
        .withColumn("reason", F.coalesce("reason", F.when(is_duplicate, "repeated_id")))
        .filter(F.isnotnull("reason"))
        .select(*CSV_LINES.columns, "reason")
    )


def count_file_errors(records: DataFrame, invalid_lines: DataFrame) -> DataFrame:
    """Count the ``lines`` with errors per ``file_name`` and ``reason``."""
    duplicates = (
        records.groupBy("file_name", "id")
        .agg((F.count("*") - 1).alias("lines"))
        .filter(F.col("lines") > 0)
        .select("file_name", F.lit("repeated_id").alias("reason"), "lines")
    )
    errors = invalid_lines.select(
        "file_name", "reason", F.lit(1).alias("lines")
    ).unionByName(duplicates)
    return errors.groupBy("file_name", "reason").agg(F.sum("lines").alias("lines"))
