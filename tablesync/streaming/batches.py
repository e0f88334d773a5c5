"""Streaming file ingestion with exactly-once micro-batch commits."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablesync.errors import PublishConflictError
from tablesync.sources.folders import HadoopFolder
from tablesync.sources.table import Draft, Table

# Table version properties: the ID of the writing stream and its last committed batch ID.
STREAM_ID = "stream_id"
LAST_BATCH = "last_batch"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Override the session's state store with RocksDB for streams started in this context."""
    original_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY)
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, original_provider)


def create_triggered_writer(
    stream: DataFrame, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a writer triggered at an interval (e.g. ``10 minutes``), or ``availableNow`` if None."""
    if trigger_interval is None:
        return stream.writeStream.trigger(availableNow=True)
    return stream.writeStream.trigger(processingTime=trigger_interval)


def publish_batches(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[Draft, DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Write each micro-batch to a draft with ``write_batch`` and commit it with the batch ID.

    If the job stops between the table commit and Spark's own commit, Spark replays the batch, and
    the stored batch ID makes the replay idempotent. The checkpoint is stored under the table root.
    If it is lost, batch IDs restart and can no longer detect replays, so the new stream is rejected.
    """
    checkpoint = HadoopFolder(table.spark, f"{table.root}/stream")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = table.draft()
        stream_id = json.loads(checkpoint.read_text("metadata"))["id"]
        if draft.properties.setdefault(STREAM_ID, stream_id) != stream_id:
            raise PublishConflictError(
                f"{table.root} was fed by a stream whose checkpoint is gone"
            )
        if batch_id <= draft.properties.get(LAST_BATCH, -1):
            # Upstream stateful operators only commit their state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        write_batch(draft, batch_df)
        draft.properties[LAST_BATCH] = batch_id
        draft.commit()

    writer = create_triggered_writer(stream, trigger_interval).option(
        "checkpointLocation", checkpoint.uri
    )
    return writer.outputMode("update").foreachBatch(commit_batch).start()
