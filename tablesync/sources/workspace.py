"""Materialize intermediate data on shared storage, where it survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tablesync.errors import TablesyncError
from tablesync.sources.files import PartitionedFiles, write_files, write_split
from tablesync.sources.folders import HadoopFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise TablesyncError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tablesync-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def generate_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory for persistent output."""
    return f"{get_checkpoint_dir(spark)}/tablesync/{label}-{uuid4().hex}"


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under the checkpoint directory that is deleted on application exit."""
    return HadoopFolder(
        spark, f"{get_checkpoint_dir(spark)}/tablesync"
    ).new_temporary_child(label)


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a temporary directory and read them back.

    Unlike a checkpoint, the result has accurate size statistics and supports column pruning.
    """
    spark = rows.sparkSession
    return write_files(rows, create_temp_dir(spark, "staged")).read(spark)


def materialize_compressed(rows: DataFrame) -> DataFrame:
    """Like ``staged``, but save disk space with zstd compression and eager shuffle file cleanup."""
    spark = rows.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP, "true"):
        return write_files(
            rows, create_temp_dir(spark, "staged"), compression="zstd"
        ).read(spark)


def materialize_partitioned(rows: DataFrame, column: str) -> PartitionedFiles:
    """Like ``staged``, but partition by a low-cardinality ``column`` to allow separate reads.

    Concurrent writers keep Spark from first sorting each task's rows by the partition column.
    """
    spark = rows.sparkSession
    with session_setting(spark, _OPEN_WRITERS, "8"):
        return write_split(rows, create_temp_dir(spark, "staged"), column)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value. Other threads sharing the session see it too."""
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving their partitions."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
