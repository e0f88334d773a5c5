"""Synchronize warehouse tables with full source snapshots using Spark."""

from tablesync.functions.cleansing import CleanRule, clean_text, register_sql_functions
from tablesync.operators.archive import Archive, SnapshotFeed
from tablesync.operators.changes import Comparison
from tablesync.operators.cleansing import clean_columns
from tablesync.operators.dimension import DimensionLoad
from tablesync.operators.edits import EditFeed
from tablesync.operators.history import HistoryLoad, SharedKeyHistoryLoad
from tablesync.operators.matching import Matching
from tablesync.operators.merge import MergeLoad
from tablesync.operators.outcome import LoadResult
from tablesync.plans.loads import run_load, run_loads
from tablesync.sources.table import Table

__all__ = [
    "Archive",
    "CleanRule",
    "Comparison",
    "DimensionLoad",
    "EditFeed",
    "HistoryLoad",
    "LoadResult",
    "Matching",
    "MergeLoad",
    "SharedKeyHistoryLoad",
    "SnapshotFeed",
    "Table",
    "clean_columns",
    "clean_text",
    "register_sql_functions",
    "run_load",
    "run_loads",
]
