"""Checks that verify, against the real tables, that loads are idempotent and restartable.

Each check uses fresh shallow clones in the shared directory, so it is safe to run alongside
production.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.conventions import ACTION, STATUS, Action
from tablesync.operators.dimension import DimensionLoad
from tablesync.operators.history import HistoryLoad
from tablesync.people import tables
from tablesync.people.merges import build_mirror_load
from tablesync.people.tables import (
    ATTRIBUTE_COLUMNS,
    NAME_COLUMNS,
    SOURCE_SNAPSHOT_AT,
    TARGET_COLUMNS,
)
from tablesync.plans.loads import create_target, run_load, run_loads, stage_load
from tablesync.sources.table import CHANGES


def build_mirror_from_snapshots(snapshots: Sequence[DataFrame]) -> DataFrame:
    """Load the snapshots in order into a new mirror, recording which load last wrote each row."""
    # The load number is stored on every written row but excluded from change detection.
    table = tables.target(snapshots[0].sparkSession)
    load = build_mirror_load(compare=ATTRIBUTE_COLUMNS)
    create_target(table, snapshots[0].withColumn("last_load", F.lit(0)), load)
    for load_no, snapshot_df in enumerate(snapshots, start=1):
        run_load(
            table,
            snapshot_df.withColumn("last_load", F.lit(load_no)),
            load,
            f"load-{load_no}",
        )
    return table.read().select(*TARGET_COLUMNS, "last_load")


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visible rows by status as a load stops before commit, is restarted, and is rerun."""
    table = tables.get_or_clone_target(spark, data_dir, "person_mirror")
    source_df = tables.read(spark, data_dir, "person_source")
    load = build_mirror_load(soft_deletes=True)
    load_id = SOURCE_SNAPSHOT_AT.isoformat()

    def read_statuses(stage: str) -> DataFrame:
        return table.read().select(F.lit(stage).alias("stage"), STATUS)

    statuses_df = read_statuses("before")
    # Simulate a crash: the first attempt writes all its files but never commits.
    stage_load(table, source_df, load)
    statuses_df = statuses_df.union(read_statuses("stopped"))
    for stage in ("resumed", "repeated"):
        run_load(table, source_df, load, load_id)
        statuses_df = statuses_df.union(read_statuses(stage))
    return statuses_df.groupBy("stage", STATUS).agg(F.count("*").alias("row_count"))


def rerun_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mirror, dimension and history tables twice, and count each run's changes."""
    source_df = tables.read(spark, data_dir, "person_source")
    target_names = ("person_mirror", "person_dim", "person_history")
    targets = [
        tables.get_or_clone_target(spark, data_dir, name) for name in target_names
    ]
    action_counts = [
        F.count_if(F.col(ACTION) == action).alias(f"{action.lower()}s")
        for action in Action
    ]

    report_dfs = []
    for run_no in (1, 2):
        as_of = SOURCE_SNAPSHOT_AT + timedelta(days=run_no - 1)
        loads = [
            build_mirror_load(),
            DimensionLoad(NAME_COLUMNS),
            HistoryLoad(NAME_COLUMNS, as_of=as_of),
        ]
        versions = run_loads(
            source_df, list(zip(targets, loads)), load_id=f"run-{run_no}"
        )
        for name, version in zip(target_names, versions):
            labels = F.lit(name).alias("target_name"), F.lit(run_no).alias("run_no")
            report_dfs.append(version.output(CHANGES).agg(*labels, *action_counts))
    return reduce(DataFrame.union, report_dfs)
