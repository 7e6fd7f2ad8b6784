"""Streaming source for files that arrive in a folder."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

FILES_PER_BATCH = 1000

# By default Spark silently ignores files a week older than the newest one, such as a backfill
# moved in with its modification times preserved. This value effectively disables the age limit.
_MAX_FILE_AGE = "3650000d"


def create_file_stream_reader(
    spark: SparkSession,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamReader:
    """Create a reader that processes each file exactly once, regardless of modification time."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
    return spark.readStream.schema(schema).options(**options)
