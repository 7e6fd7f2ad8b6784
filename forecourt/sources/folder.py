"""Stored input tables: one Parquet file or folder per table, named ``<table>.parquet``."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.arrivals import FILES_PER_BATCH, create_file_stream_reader
from forecourt.sources.files import Folder, literal_path
from forecourt.tables import TABLES_BY_NAME


class TableFolder(Mapping[str, DataFrame]):
    """A mapping of the declared tables in a folder, read lazily and without schema inference."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, str(path).rstrip("/"))

    def __getitem__(self, name: str) -> DataFrame:
        reader = self._spark.read.schema(TABLES_BY_NAME[name].schema)
        return reader.parquet(f"{literal_path(self._folder.path)}/{name}.parquet")

    def __contains__(self, name: object) -> bool:
        return name in TABLES_BY_NAME and self._folder.has(f"{name}.parquet")

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES_BY_NAME if name in self)

    def __len__(self) -> int:
        return sum(name in self for name in TABLES_BY_NAME)

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the table's existing and new files as a stream."""
        # A streaming source requires a plain path to be a folder; a glob can also match one file.
        pattern = f"{literal_path(self._folder.path)}/{{{name}.parquet}}"
        return create_file_stream_reader(
            self._spark, TABLES_BY_NAME[name].schema, files_per_batch
        ).parquet(pattern)
