"""Append a stream, such as cleaned text records, to a plain Parquet directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablesync.streaming.batches import create_triggered_writer


def append_exactly_once(
    df: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each streamed row to ``path`` exactly once. Read it with ``spark.read.parquet``.

    Spark's file sink keeps its own log of committed files, so no versioned table is needed.
    """
    writer = create_triggered_writer(df, trigger_interval).option(
        "checkpointLocation", f"{path}/_stream"
    )
    return writer.format("parquet").start(path)
