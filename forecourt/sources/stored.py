"""Open a folder of tables stored as either a versioned layer or plain Parquet."""

from pyspark.sql import SparkSession

from forecourt.sources.folder import TableFolder
from forecourt.sources.layer import Layer
from forecourt.tables import Tables


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open the layer published at ``path``, falling back to its ``<table>.parquet`` tables."""
    layer = Layer(spark, path)
    return layer if layer.version else TableFolder(spark, path)
