"""Tests for loading folders of delimited text files. The malformed lines are synthetic."""

from tablesync.plans.extracts import load_extract, validate_extract
from tablesync.sources.extracts import ExtractLayout, read_extract_folder
from tests.support import to_multiset, create_df

LAYOUT = ExtractLayout("sk", {"name": 3}, separator="|")


def write_and_read_extract(spark, folder, **files):
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return read_extract_folder(spark, str(folder))


def test_malformed_lines_are_quarantined_without_deleting_their_rows(
    spark, table, tmp_path
):
    existing_rows = [(key, "old", "I") for key in (1, 2, 3, 4)]
    table.replace(
        create_df(spark, existing_rows, "sk long, name string, status string")
    )
    lines_df = write_and_read_extract(
        spark,
        tmp_path / "in",
        a="sk|name\r\n1|one\r\n2|four\r\n\r\n5|",
        b="01|äöü\n3|x|y\n1|late\n",
    )
    version = load_extract(table, lines_df, LAYOUT, "export-1")
    assert sorted(version.rows().collect()) == [
        (1, "äöü", "U"),
        *existing_rows[1:3],
        (5, None, "I"),
    ]
    assert sorted(version.output("quarantine").collect()) == [
        (1, "a", "sk|name", "bad_key"),
        (2, "a", "1|one", "superseded"),
        (3, "a", "2|four", "too_long"),
        (4, "a", "", "field_count"),
        (7, "b", "3|x|y", "field_count"),
        (8, "b", "1|late", "too_long"),
    ]
    assert version.output("changes").count() == 3
    assert load_extract(table, lines_df, LAYOUT, "export-1").number == version.number


def test_keeps_last_line_per_key_when_file_spans_partitions(
    spark, table, tmp_path, configure, each_route
):
    configure("spark.sql.files.maxPartitionBytes", 300)
    lines_df = write_and_read_extract(
        spark, tmp_path / "in", a="".join(f"{n % 2}|{n}\n" for n in range(400))
    )
    assert all(
        row.line_text.endswith(f"|{row.line_id - 1}") for row in lines_df.collect()
    )
    assert to_multiset(validate_extract(table, lines_df, LAYOUT).rows()) == to_multiset(
        [(0, "398"), (1, "399")]
    )
