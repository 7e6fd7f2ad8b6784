"""Jobs that load CSV deliveries into the staging table, ``raw_sales``.

A delivery is a DataFrame with the ``csv_lines`` schema, or the path to a CSV file or directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.groups import first_per_key, last_per_key
from forecourt.operators.joins import lookup, prefilter_by_keys
from forecourt.plans.ingest.records import (
    HEADER_LINE_NO,
    faulty_lines,
    count_file_errors,
    split_valid_and_invalid,
)
from forecourt.sources.csv_files import read_csv_lines
from forecourt.sources.layer import Layer
from forecourt.sources.scratch import checkpoint, materialize
from forecourt.tables import FEED_COLUMNS, RAW_SALES, Tables

REJECTED_FILES = "rejected_files"
BAD_LINES = "bad_lines"
CHANGES = "changes"

Delivery = DataFrame | str


def stage_files(delivery: Delivery, layer: Layer) -> None:
    """Append the delivered files to the staging table, all-or-nothing per file.

    A file with an invalid line or a duplicate id is rejected. It is listed with its reasons in
    ``rejected_files``, and its invalid lines in ``bad_lines``, until it is redelivered. Only the
    first record delivered for each id is kept, so resending a file or rerunning adds no rows.
    """
    with layer.transaction():
        lines = _read_delivery_lines(delivery, layer.spark)
        records, invalid_lines = split_valid_and_invalid(lines)
        error_tables = {
            REJECTED_FILES: count_file_errors(records, invalid_lines),
            BAD_LINES: invalid_lines,
        }
        _overwrite_rows_for_files(
            layer, error_tables, lines.select("file_name").distinct()
        )

        rejected_files = layer[REJECTED_FILES].select("file_name").distinct()
        accepted = lookup(records, rejected_files, "file_name", "left_anti")
        new_rows = to_staging_rows(first_per_key(accepted, ["id"], "line_id"))
        is_first_run = RAW_SALES.name not in layer
        if not is_first_run:
            existing_ids = prefilter_by_keys(
                layer[RAW_SALES.name].select("id"), accepted.select("id")
            )
            new_rows = checkpoint(new_rows.join(existing_ids, "id", "left_anti"))
        if is_first_run or not new_rows.isEmpty():
            layer.append(RAW_SALES.name, new_rows)


def upsert_lines(delivery: Delivery, staging: DataFrame, layer: Layer) -> DataFrame:
    """Upsert the delivered lines into the layer's copy of ``staging``, created on the first run.

    The last valid line per id overwrites all stored values. Invalid lines don't block their file and
    stay in ``bad_lines`` until it is redelivered. ``changes`` lists the ids ``inserted`` or
    ``updated`` by this run. Returns the merged table with that ``action``, or ``unchanged``.
    """
    is_first_run = RAW_SALES.name not in layer
    existing = staging if is_first_run else layer[RAW_SALES.name]
    with layer.transaction():
        changes = layer.replace(CHANGES, find_changes(delivery, existing, layer))
        unchanged = existing.join(changes, "id", "left_anti")
        if is_first_run:
            unchanged = layer.replace(RAW_SALES.name, unchanged)
            layer.append(RAW_SALES.name, changes)
        else:
            layer.upsert(RAW_SALES.name, changes.drop("action"), RAW_SALES.key)
    return unchanged.withColumn("action", F.lit("unchanged")).unionByName(changes)


def find_changes(delivery: Delivery, existing: DataFrame, layer: Layer) -> DataFrame:
    """Return each id's latest valid record, with its ``action``, if it differs from ``existing``.

    Also writes the delivery's invalid lines to the layer, preserving those from other files.
    """
    lines = _read_delivery_lines(delivery, layer.spark)
    records, invalid_lines = split_valid_and_invalid(lines)
    _overwrite_rows_for_files(
        layer, {BAD_LINES: invalid_lines}, lines.select("file_name").distinct()
    )
    latest = materialize(to_staging_rows(last_per_key(records, ["id"], "line_id")))

    values = F.struct(*FEED_COLUMNS)
    previous = prefilter_by_keys(existing, latest.select("id")).select(
        "id", values.alias("before")
    )
    action = F.when(F.isnull("before"), "inserted").otherwise("updated")
    changes = latest.join(previous, "id", "left").filter(
        ~F.equal_null(values, "before")
    )
    return changes.select(*RAW_SALES.columns, action.alias("action"))


def report_invalid_lines(delivery: Delivery, layer: Layer) -> None:
    """Write every line that would cause its file to be rejected to ``bad_lines``, with its text."""
    with layer.transaction():
        layer.replace(
            BAD_LINES, faulty_lines(_read_delivery_lines(delivery, layer.spark))
        )


def summarize_files(delivery: DataFrame) -> DataFrame:
    """Summarize, per file, a dry run of loading the delivery into an empty staging table.

    Counts ``records``, ``faulty_lines``, ``new_records`` and ``corrections``. A correction repeats
    an earlier id with values not seen in any earlier file, and is only applied by an upsert. The
    ``status`` is the first match among ``rejected``, ``empty``, ``loaded`` (has new records),
    ``correcting`` and ``resent``.
    """
    records, invalid_lines = split_valid_and_invalid(delivery)
    file_errors = count_file_errors(records, invalid_lines).groupBy("file_name")
    file_errors = materialize(file_errors.agg(F.sum("lines").alias("faulty_lines")))
    row_hash = F.md5(F.to_json(F.struct(*FEED_COLUMNS))).alias("values")
    versions = records.select("id", row_hash, "line_id", "file_name")
    accepted = lookup(versions, file_errors, "file_name", "left_anti")
    new_id_counts, new_version_counts = (
        first_per_key(accepted, key, "line_id")
        .groupBy("file_name")
        .agg(F.count("*").alias(name))
        for name, key in (("new_records", ["id"]), ("corrections", ["id", "values"]))
    )
    status = (
        F.when(F.col("faulty_lines") > 0, "rejected")
        .when(F.col("records") == 0, "empty")
        .when(F.col("new_records") > 0, "loaded")
        .when(F.col("corrections") > 0, "correcting")
        .otherwise("resent")
    )
    return (
        delivery.groupBy("file_name")
        .agg(F.count_if(F.col("line_no") != HEADER_LINE_NO).alias("records"))
        .join(file_errors, "file_name", "left")
        .join(new_id_counts, "file_name", "left")
        .join(new_version_counts, "file_name", "left")
        .fillna(0)
        .withColumn("corrections", F.col("corrections") - F.col("new_records"))
        .withColumn("status", status)
    )


def to_staging_rows(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Project records to the staging schema, setting ``loaded_at`` to the current time."""
    return records.select(
        *FEED_COLUMNS, F.localtimestamp().alias("loaded_at"), *extra_columns
    )


def _overwrite_rows_for_files(layer: Layer, tables: Tables, files: DataFrame) -> None:
    """Overwrite each table's rows for ``files``, preserving existing rows for other files."""
    merged = dict(tables)
    for name in merged.keys() & layer.keys():
        merged[name] = lookup(layer[name], files, "file_name", "left_anti").union(
            tables[name]
        )
    layer.replace_all(merged)


def _read_delivery_lines(delivery: Delivery, spark: SparkSession) -> DataFrame:
    return (
        delivery if isinstance(delivery, DataFrame) else read_csv_lines(spark, delivery)
    )
