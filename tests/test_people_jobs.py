"""Run every people job and compare its output with the DuckDB reference query, if it has one."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tablesync.operators.skew import HOT_KEY_THRESHOLD_CONF
from tablesync.people.catalog import discover_jobs
from tests.odd_register import EdgeCaseDataGenerator
from tests.support import to_multiset, connect_duckdb, get_executed_plan

JOBS = discover_jobs()
SLOW_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def find_slow_operators(df) -> list[str]:
    plan = get_executed_plan(df)
    return [operator for operator in SLOW_OPERATORS if operator in plan]


def normalize_type_name(type_name: str) -> str:
    """Normalize a Spark or DuckDB type name. The engines use different integer widths for counts."""
    normalized = (
        type_name.lower()
        .replace("varchar", "string")
        .replace("timestamp_ntz", "timestamp")
    )
    return "integer" if normalized in ("int", "bigint", "hugeint") else normalized


def get_job_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


@pytest.fixture(scope="module", params=["sf0.01", "odd", "empty"])
def runs(request, spark, data_root, tmp_path_factory):
    """Run the selected jobs concurrently and yield the data directory and a future for each job.

    The edge-case ("odd") dataset lowers the hot-key threshold to six rows to exercise skew
    handling. The plan of every Parquet write is also checked for slow operators, since a job's
    result is often just a scan of what it wrote.
    """
    session = spark.newSession()
    if request.param == "sf0.01":
        data_dir = data_root / request.param
    else:
        data_dir = EdgeCaseDataGenerator(1).write(
            tmp_path_factory.mktemp("data"), request.param == "empty"
        )
    if request.param == "odd":
        session.conf.set(HOT_KEY_THRESHOLD_CONF, "6")

    write_parquet = DataFrameWriter.parquet

    def write_with_plan_check(writer, *args):
        assert not find_slow_operators(writer._df)
        write_parquet(writer, *args)

    def run_job(name: str):
        result_df = JOBS[name](session, str(data_dir))
        return result_df, to_multiset(result_df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    job_names = [
        params["name"] for params in selected_params if params["runs"] == request.param
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        pool = ThreadPoolExecutor(5)
        yield data_dir, {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(runs, name):
    data_dir, futures = runs
    result_df, rows = futures[name].result()
    assert not find_slow_operators(result_df)
    if reference_sql := get_job_sql(name):
        expected = connect_duckdb(data_dir).execute(reference_sql)
        assert result_df.columns == [column[0] for column in expected.description]
        expected_types = [
            normalize_type_name(str(column[1])) for column in expected.description
        ]
        assert [
            normalize_type_name(dtype) for _, dtype in result_df.dtypes
        ] == expected_types
        assert rows == to_multiset(expected.fetchall())
