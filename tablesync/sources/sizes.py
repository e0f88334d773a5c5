"""Estimate input sizes from plan statistics without running a Spark job."""

from pyspark.sql import DataFrame

# Below this many bytes per core, a Parquet table has fewer row groups than there are cores.
_MIN_BYTES_PER_CORE = 32 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of a plan's input files. The result is huge if Spark has no statistics."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def repartition_if_small(
    df: DataFrame, min_bytes_per_core: int = _MIN_BYTES_PER_CORE
) -> DataFrame:
    """Repartition ahead of expensive per-row work if the scan is too small to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_input_bytes(df) < num_cores * min_bytes_per_core
        else df
    )
