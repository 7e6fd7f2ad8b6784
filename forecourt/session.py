"""SparkSession factory and default configuration for the project's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Prefer shuffled hash joins to sort-merge joins when AQE finds that all partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load has many short stages. These three settings reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession.

    The master, memory, shuffle partitions and ``spark.checkpoint.dir`` are cluster-specific
    and come from ``spark-submit`` or ``overrides``. The jobs also run on any other session.
    """
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("forecourt").config(map=settings).getOrCreate()
