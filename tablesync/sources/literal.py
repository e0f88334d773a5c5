"""DataFrames built from literals. Unlike ``createDataFrame``, they need no Python worker."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.functions.literals import array_literal


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).where(F.lit(False))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows and a DDL schema like ``id long, name string``."""
    schema = StructType.fromDDL(schema_ddl)
    records = array_literal(
        (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
