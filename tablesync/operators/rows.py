"""Row-level DML on DataFrames: update, delete and insert with defaults."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.conventions import WRITE_TIMESTAMP_EXPR
from tablesync.errors import SchemaError
from tablesync.functions.times import timestamp_ntz_literal
from tablesync.operators.schemas import require_columns


def update_rows(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Set columns where ``condition`` is true. All assignments read the pre-update values."""
    require_columns(df, assignments, "table")
    return df.withColumns(
        {
            name: F.when(condition, value.cast(df.schema[name].dataType)).otherwise(
                F.col(name)
            )
            for name, value in assignments.items()
        }
    )


def delete_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is true. Rows where it is null are kept."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def with_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column]
) -> DataFrame:
    """Conform ``df`` to ``schema``, filling missing columns with their default or null.

    Explicit nulls are preserved.
    """
    if unknown_columns := [name for name in df.columns if name not in schema.names]:
        raise SchemaError(f"the table has no columns {unknown_columns}")
    values = {**defaults, **{name: F.col(name) for name in df.columns}}
    return df.select(
        *[
            values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def parse_default_values(
    default_exprs: Mapping[str, str], as_of: datetime
) -> dict[str, Column]:
    """Parse a table's SQL default expressions, using ``as_of`` as the write timestamp."""
    return {
        name: (
            timestamp_ntz_literal(as_of) if sql == WRITE_TIMESTAMP_EXPR else F.expr(sql)
        )
        for name, sql in default_exprs.items()
    }
