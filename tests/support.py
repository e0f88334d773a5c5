"""Test helpers for building small DataFrames and comparing results."""

import re
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.people.tables import SCHEMAS

PERSON_SCHEMA = SCHEMAS["person_source"]
TARGET_SCHEMA = SCHEMAS["person_dim"]
HISTORY_SCHEMA = SCHEMAS["person_history"]


def day(offset: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=offset)


def create_arrow_table(rows, schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark, rows, schema_ddl: str):
    return spark.createDataFrame(create_arrow_table(rows, schema_ddl), schema_ddl)


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset, keeping duplicates and ignoring order."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


class QueryExecutionRecorder:
    """Capture Spark's SQL executions, including writes, that run inside a ``with`` block."""

    def __init__(self, spark):
        self._bus = spark.sparkContext._jsc.sc().listenerBus()
        self._store = spark._jsparkSession.sharedState().statusStore()

    def __enter__(self):
        self._after = max(self._ids(last=1), default=-1)
        return self

    def __exit__(self, *_):
        self._own = range(self._after + 1, max(self._ids(last=1), default=-1) + 1)

    def plans(self) -> list[str]:
        """Return the operator tree of each query's initial physical plan."""
        descriptions = [
            execution.physicalPlanDescription() for execution in self._records()
        ]
        return [
            text.split("\n\n")[0].split("== Initial Plan ==")[-1]
            for text in descriptions
        ]

    def rows_scanned(self) -> int:
        """Return the total number of rows the recorded queries read from Parquet files."""
        total = 0
        for execution in self._records():
            metrics = self._store.executionMetrics(execution.executionId())
            dot_graph = self._store.planGraph(execution.executionId()).makeDotFile(
                metrics
            )
            counts = re.findall(
                r"Scan parquet.*?number of output rows: ([\d,]+)", dot_graph
            )
            total += sum(int(count.replace(",", "")) for count in counts)
        return total

    def _records(self):
        executions = map(self._store.execution, self._own)
        return [execution.get() for execution in executions if execution.isDefined()]

    def _ids(self, last: int) -> list[int]:
        self._bus.waitUntilEmpty()
        executions = self._store.executionsList(
            max(self._store.executionsCount() - last, 0), last
        )
        return [executions.apply(i).executionId() for i in range(executions.size())]
