"""End-to-end tests for each CLI command, from argument parsing to the published table."""

import json
import shlex

import pytest

from tablesync import Table
from tablesync.cli import build_parser, main
from tablesync.people import (
    backfills_sql,
    cleansing_sql,
    corrections_sql,
    histories_sql,
    merges_sql,
    streams_sql,
    upkeep_sql,
)
from tablesync.people.tables import SCHEMAS, format_validity_timestamps
from tablesync.streaming.edits import read_replica
from tests.support import to_multiset, connect_duckdb

BY_KEY_ARGS = "--keys sk --values first_name last_name email_address"
BY_NAME_ARGS = "--keys first_name last_name"

# Each case is (initial target table, command, SQL query for the expected target rows).
CASES = [
    (
        "person_mirror",
        "load merge --source {data}/person_source.parquet --keys sk --soft-deletes --revive",
        merges_sql.MERGE_SOFT_REVIVE,
    ),
    (
        "person_history",
        "load history --source {data}/person_source.parquet --as-of 2025-01-06T02:00 "
        + BY_NAME_ARGS,
        histories_sql.SCD2_NULL_SAFE,
    ),
    (
        None,
        "backfill merge --source {data}/person_snapshots.parquet --max-delete-share 1 "
        + BY_KEY_ARGS,
        backfills_sql.MERGE_LOAD_SEQUENCE,
    ),
    (
        None,
        "absorb --source {data}/person_snapshots.parquet " + BY_KEY_ARGS,
        backfills_sql.SCD2_LATE_SNAPSHOT,
    ),
    (
        "person_mirror",
        "apply-edits --source {data}/person_edits.parquet --soft-deletes "
        + BY_KEY_ARGS,
        corrections_sql.APPLY_CHANGES_SOFT,
    ),
    (None, "clean --source {data}/person_notes.parquet", cleansing_sql.CLEAN_TABLE),
    ("person_history", "repair " + BY_NAME_ARGS, upkeep_sql.SCD2_REPAIR),
    (
        "person_history",
        "compact --values email_address " + BY_NAME_ARGS,
        upkeep_sql.SCD2_COMPACT,
    ),
    ("person_history", "roll-back --to 2024-02-26T02:00", upkeep_sql.SCD2_ROLLBACK),
    (
        "person_history",
        "purge --gone-before 2024-07-01 " + BY_NAME_ARGS,
        upkeep_sql.SCD2_PURGE_DEPARTED,
    ),
]


@pytest.fixture
def data(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def run(spark, table, data):
    def run_on_table(command: str) -> int:
        return main(
            [*shlex.split(command.format(data=data)), "--target", table.root], spark
        )

    return run_on_table


@pytest.fixture
def expected(data):
    return lambda statement: to_multiset(
        connect_duckdb(data).execute(statement).fetchall()
    )


@pytest.mark.parametrize(
    ("start", "command", "statement"), CASES, ids=[c[1][:12] for c in CASES]
)
def test_batch_commands(run, table, expected, start, command, statement):
    if start:
        assert run(f"adopt --files {{data}}/{start}.parquet") == 0
    assert run(command) == 0
    df = table.read().drop("stored_checksum")
    assert to_multiset(
        format_validity_timestamps(df) if "valid_to" in df.columns else df
    ) == expected(statement)


@pytest.mark.parametrize(
    ("start", "landing", "command", "statement"),
    [
        (
            "mirror",
            "snapshots",
            "follow-snapshots merge --settle",
            streams_sql.STREAM_SNAPSHOT_MERGE,
        ),
        ("source", "edits", "follow-edits", streams_sql.STREAM_APPLY_EDITS),
        (None, "edits", "follow-edit-counts", streams_sql.STREAM_EDIT_COUNTS),
    ],
    ids=["snapshots", "edits", "counts"],
)
def test_streaming_commands(run, table, expected, start, landing, command, statement):
    if start:
        run(f"adopt --files {{data}}/person_{start}.parquet")
    schema = SCHEMAS[f"person_{landing}"]
    assert (
        run(
            f"{command} --inbox {{data}}/person_{landing}.* --schema '{schema}' {BY_KEY_ARGS}"
        )
        == 0
    )
    df = read_replica(table.latest()) if command == "follow-edits" else table.read()
    assert to_multiset(df) == expected(statement)


def test_follow_text_command(spark, run, table, expected):
    assert (
        run(
            f"follow-text --inbox {{data}}/*_notes.* --schema '{SCHEMAS['person_notes']}'"
        )
        == 0
    )
    assert to_multiset(spark.read.parquet(table.root)) == expected(
        cleansing_sql.CLEAN_TABLE
    )


def test_load_extract_and_dml_commands(run, table, tmp_path, capsys):
    (tmp_path / "export.tsv").write_text("1\tAnn\n2\tBob\n3\tCyrus\n")
    (tmp_path / "more.csv").write_text("name\nDee\n")
    run(f"load-extract --folder {tmp_path}/export.tsv --fields name=3 --load-id first")
    run("show --output quarantine")
    assert "too_long" in capsys.readouterr().out

    run(
        f"""append --source {tmp_path}/more.csv --format csv --defaults "status='I'" """
    )
    run("""update --where 'sk = 1' --set 'name=upper(name)' "status='U'" """)
    run("delete --where 'sk = 2'")
    assert to_multiset(table.read()) == to_multiset([(1, "ANN", "U"), (3, "Dee", "I")])

    capsys.readouterr()
    run("status")
    status = json.loads(capsys.readouterr().out)
    assert (status["version"], status["loads"]) == (4, ["first"])


def test_load_all_runs_each_configured_load(spark, data, tmp_path):
    loads = [
        {"target": str(tmp_path / "mirror"), "kind": "merge", "keys": ["sk"]},
        {
            "target": str(tmp_path / "dim"),
            "kind": "dimension",
            "keys": ["email_address"],
        },
    ]
    (tmp_path / "loads.json").write_text(json.dumps(loads))
    command = (
        f"load-all --source {data}/person_source.parquet --loads {tmp_path}/loads.json"
    )
    assert main([*command.split(), "--load-id", "a"], spark) == 0
    assert [Table(spark, load["target"]).latest().load_ids for load in loads] == [
        ("a",),
        ("a",),
    ]


@pytest.mark.parametrize(
    ("options", "reason"),
    [
        ("dimension --refuse-repeated-keys", "rows with"),
        ("history --no-source-id", "rows with"),
        ("history --revive", "no options"),
    ],
)
def test_rejected_load_writes_nothing(run, tmp_path, capsys, options, reason):
    assert (
        run(f"load {options} --source {{data}}/person_source.parquet {BY_NAME_ARGS}")
        == 1
    )
    assert reason in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_people_command_lists_and_runs_jobs(spark, table, data, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["people", "--help"])
    assert "approx_hot_keys" in capsys.readouterr().out
    main(
        ["people", "clean_table", "--data-dir", str(data), "--target-dir", table.root],
        spark,
    )
    assert table.latest_number() == 1
