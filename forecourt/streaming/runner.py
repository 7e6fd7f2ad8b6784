"""Write a stream to a layer, applying each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.sources.layer import Layer

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to a layer.

    Set ``large_state`` for jobs with per-customer or per-sale state, which is too large for the
    heap. These jobs use ``ROCKSDB_STATE_SETTINGS`` for any options not set on the session.
    """

    rows: DataFrame
    apply_batch: Callable[[DataFrame, Layer], None]
    output_mode: str = "append"
    large_state: bool = False

    def start(self, layer: Layer, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the query. Accepts trigger options such as ``processingTime``.

        Each batch ID is committed with the batch's changes, so a replay after a crash can be
        detected. The checkpoint is stored inside the layer to keep it with the output.
        """
        current_layer = layer

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal current_layer
            current_layer = current_layer.reopen()
            if batch_id > current_layer.marks.get("batch_id", -1):
                with current_layer.transaction(batch_id=batch_id):
                    self.apply_batch(batch_df, current_layer)
            else:
                # The batch is already committed, but must still run to update the state store.
                batch_df.write.format("noop").mode("append").save()

        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            commit_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        # A streaming query copies the session config when it starts.
        with _session_defaults(
            self.rows.sparkSession, ROCKSDB_STATE_SETTINGS if self.large_state else {}
        ):
            return writer.option("checkpointLocation", f"{layer.path}/_stream").start()

    def catch_up(self, layer: Layer) -> Layer:
        """Process all available data, then stop and return the updated layer.

        If no data has ever arrived, the job's output tables are created empty.
        """
        self.start(layer, availableNow=True).awaitTermination()
        current_layer = layer.reopen()
        if "batch_id" not in current_layer.marks:
            with current_layer.transaction(batch_id=-1):
                empty_df = layer.spark.createDataFrame([], self.rows.schema).limit(0)
                self.apply_batch(empty_df, current_layer)
        return current_layer


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if its min and max batch timestamps are equal.
    """
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(
        stream_df.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
