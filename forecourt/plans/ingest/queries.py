"""Entry points that run the ingest jobs on a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.ingest import staging
from forecourt.sources.layer import Layer
from forecourt.sources.stored import open_tables
from forecourt.tables import FEED_COLUMNS


def csv_to_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered files into a typed staging table, all-or-nothing per file."""
    layer = Layer(spark, output)
    staging.stage_files(open_tables(spark, data_dir)["csv_lines"], layer)
    return layer["raw_sales"].select(*FEED_COLUMNS)


def csv_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List every line that causes its file to be rejected, with the reason."""
    layer = Layer(spark, output)
    staging.report_invalid_lines(open_tables(spark, data_dir)["csv_lines"], layer)
    return layer[staging.BAD_LINES].drop("line_text")


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's load status and its counts of new and corrected records."""
    return staging.summarize_files(open_tables(spark, data_dir)["csv_lines"])


def staging_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new sales and corrections into the staging table and report the action per id."""
    tables = open_tables(spark, data_dir)
    layer = Layer(spark, output)
    merged = staging.upsert_lines(tables["csv_lines"], tables["raw_sales"], layer)
    return merged.select(*FEED_COLUMNS, "action")
