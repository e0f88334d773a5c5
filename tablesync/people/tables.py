"""Schemas, keys and readers for the people tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.conventions import VALID_FROM, VALID_TO
from tablesync.functions.times import format_timestamp
from tablesync.operators.archive import Archive, SnapshotFeed
from tablesync.operators.edits import EditFeed
from tablesync.sources.extracts import ExtractLayout
from tablesync.sources.files import read_with_schema
from tablesync.sources.table import Table
from tablesync.sources.workspace import generate_unique_path

KEY_COLUMNS = ["sk"]
NAME_COLUMNS = ["first_name", "last_name"]
EMAIL_COLUMN = "email_address"
ATTRIBUTE_COLUMNS = [*NAME_COLUMNS, EMAIL_COLUMN]
TARGET_COLUMNS = [*KEY_COLUMNS, *ATTRIBUTE_COLUMNS, "status"]
ARRIVED_AT = "arrived_at"

# Snapshot timestamp of person_source.
SOURCE_SNAPSHOT_AT = datetime(2025, 1, 6, 2)

SNAPSHOT_FEED_BY_KEY = SnapshotFeed(KEY_COLUMNS, ATTRIBUTE_COLUMNS)
SNAPSHOT_FEED_BY_NAME = SnapshotFeed(NAME_COLUMNS, [EMAIL_COLUMN], source_id="sk")
EDIT_FEED = EditFeed(KEY_COLUMNS, ATTRIBUTE_COLUMNS)
CORRECTION_FEED = EditFeed(NAME_COLUMNS, [EMAIL_COLUMN])
COLUMN_WIDTHS = {"first_name": 20, "last_name": 30, EMAIL_COLUMN: 50}
EXPORT_LAYOUT = ExtractLayout("sk", COLUMN_WIDTHS)

_PERSON_FIELDS = "first_name string, last_name string, email_address string"
_VERSION_FIELDS = (
    "status string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current string"
)
_PROFILE_FIELDS = (
    "sk bigint, birth_date date, credit_limit decimal(12,2), risk_score double, opted_in boolean, "
    "last_seen_at timestamp_ntz, phones array<string>, "
    "address struct<street: string, town: string, postcode: string>"
)
SCHEMAS = {
    "person_source": f"sk bigint, {_PERSON_FIELDS}",
    "person_mirror": f"sk bigint, {_PERSON_FIELDS}, status string, stored_checksum bigint",
    "person_dim": f"sk bigint, {_PERSON_FIELDS}, status string",
    "person_history": f"sk bigint, {_PERSON_FIELDS}, {_VERSION_FIELDS}",
    "address_history": (
        "sk bigint, first_name string, last_name string, "
        f"street string, town string, postcode string, {_VERSION_FIELDS}"
    ),
    "person_snapshots": (
        f"sk bigint, snapshot_at timestamp_ntz, {_PERSON_FIELDS}, arrived_at timestamp_ntz"
    ),
    "person_edits": (
        f"edit_id bigint, edit_action string, sk bigint, {_PERSON_FIELDS}, "
        "edited_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "person_corrections": (
        f"edit_id bigint, edit_action string, {_PERSON_FIELDS}, "
        "edited_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "person_notes": (
        "note_id bigint, first_name string, last_name string, written_at timestamp_ntz, "
        "phone string, note_text string"
    ),
    "extract_lines": "line_id bigint, file_name string, line_text string",
    "clean_rules": "rule_id bigint, char_class string, rule_action string",
    "profile_source": f"{_PROFILE_FIELDS}, locale_code string",
    "profile_mirror": f"{_PROFILE_FIELDS}, fax string, status string",
    "reviewed_pairs": (
        "pair_id bigint, old_first_name string, old_last_name string, old_email_address string, "
        "new_first_name string, new_last_name string, new_email_address string, same_person int"
    ),
    "documents": "doc_id bigint, text string",
}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, rejecting files that lack a declared column."""
    return read_with_schema(spark, _path(data_dir, table_name), SCHEMAS[table_name])


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read(spark, data_dir, table_name) for table_name in table_names]


def read_archive(spark: SparkSession, data_dir: str, feed: SnapshotFeed) -> Archive:
    """Read the archive of nightly source snapshots."""
    return Archive.of(read(spark, data_dir, "person_snapshots"), feed)


def target(spark: SparkSession, target_dir: str | None = None) -> Table:
    """Return the table in ``target_dir``, or a new table in the shared directory if omitted."""
    return Table(spark, target_dir or generate_unique_path(spark, "people"))


def get_or_clone_target(
    spark: SparkSession, data_dir: str, table_name: str, target_dir: str | None = None
) -> Table:
    """Return the target table, creating it as a shallow clone of ``table_name`` if it is missing."""
    table = target(spark, target_dir)
    if not table.latest_number():
        table.adopt(
            _path(data_dir, table_name), StructType.fromDDL(SCHEMAS[table_name])
        )
    return table


def format_validity_timestamps(history: DataFrame) -> DataFrame:
    """Format the validity columns as strings, since the open-end timestamp overflows in pandas."""
    return history.withColumns(
        {name: format_timestamp(F.col(name)) for name in (VALID_FROM, VALID_TO)}
    )


def _path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"
