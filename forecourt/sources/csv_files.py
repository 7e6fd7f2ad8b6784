"""Read incoming CSV files as a table of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.operators.keys import assign_surrogate_keys
from forecourt.sources.arrivals import FILES_PER_BATCH, create_file_stream_reader
from forecourt.sources.files import find_hidden_paths
from forecourt.sources.scratch import checkpoint, materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_csv_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read lines from UTF-8 files, folder trees or glob patterns into the ``csv_lines`` schema.

    Path order is treated as delivery order and determines ``line_id``; ``file_name`` holds the
    path. Large files are read as parallel splits, and each split's line offset is computed from
    one summary row per split.

    Spark skips files and folders whose names start with ``_`` or ``.``. Each of these produces a
    single row with a null ``line_text``, so it is reported rather than silently ignored.
    """
    patterns = list(map(str, paths))
    lines = spark.read.text(patterns, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    if hidden_path_rows := [
        (path, 0, 0, None) for path in find_hidden_paths(spark, *patterns)
    ]:
        lines = lines.union(spark.createDataFrame(hidden_path_rows, lines.schema))
    lines = checkpoint(lines)
    cumulative_window = Window.partitionBy("file_name").orderBy("split")
    splits = materialize(
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .withColumn("last_line_no", F.sum("lines").over(cumulative_window))
    )
    files = assign_surrogate_keys(
        splits.select("file_name").distinct(), "file_no", ["file_name"], start=0
    )
    max_lines_per_file = splits.agg(F.max("last_line_no")).first()[0] or 0

    joined = lookup(
        lines, materialize(splits.join(files, "file_name")), ["file_name", "split"]
    )
    line_no = F.col("last_line_no") - (F.col("last_position") - F.col("position"))
    return joined.select(
        (F.col("file_no") * max_lines_per_file + line_no).alias("line_id"),
        "file_name",
        line_no.alias("line_no"),
        "line_text",
    )


def stream_file_paths(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of every existing and new file under ``folder`` without opening it."""
    reader = create_file_stream_reader(
        spark, _BINARY_FILE_SCHEMA, files_per_batch
    ).format("binaryFile")
    return reader.option("recursiveFileLookup", True).load(str(folder)).select("path")
