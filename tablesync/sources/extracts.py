"""Read delimited text extracts and validate each line against a declared layout."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.numbering import with_running_total
from tablesync.sources.workspace import staged

LINE_ID = "line_id"
FILE_NAME = "file_name"
LINE_TEXT = "line_text"
ERROR_COLUMN = "fault"

# Any number of up to 18 digits fits in a 64-bit key.
_KEY_PATTERN = r"\A[0-9]{1,18}\z"


@dataclass(frozen=True)
class ExtractLayout:
    """Record layout: a numeric key, then unquoted, untrimmed strings. Empty fields are null.

    Attributes:
        key: The name of the first field.
        widths: The remaining field names, in order, mapped to their maximum length in code points.
        separator: The field delimiter.
    """

    key: str
    widths: Mapping[str, int]
    separator: str = "\t"

    @property
    def columns(self) -> list[str]:
        """The names of all fields."""
        return [self.key, *self.widths]


def read_extract_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all text files in a directory as ``line_id``, ``file_name`` and ``line_text``.

    Lines are numbered from 1, ordered by file path and then by position in the file. Large files
    are split into blocks whose boundaries can change between reads, so the lines are materialized
    once with their position. Per-block line counts then give each block's offset, which avoids
    sorting the lines.
    """
    block_keys = ["file_path", "file_block_start"]
    raw_df = spark.read.text(path).select(
        *[f"_metadata.{name}" for name in (*block_keys, FILE_NAME)],
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias(LINE_TEXT),
    )
    lines = staged(raw_df)
    blocks = lines.groupBy(*block_keys).agg(
        F.count("*").alias("_lines"), F.max("_id").alias("_last_id")
    )
    # Materialize the blocks so Spark has accurate size statistics and can broadcast them.
    blocks = staged(
        with_running_total(blocks, block_keys, F.col("_lines"), "_last_line")
    )
    line_id = F.col("_last_line") - (F.col("_last_id") - F.col("_id"))
    return lines.join(blocks, block_keys).select(
        line_id.alias(LINE_ID), FILE_NAME, LINE_TEXT
    )


def parse_lines(lines: DataFrame, layout: ExtractLayout) -> DataFrame:
    """Parse each line into columns and record its first validation error in ``fault``.

    The error is field_count, bad_key or too_long, or null for a valid line. An invalid line
    keeps its key if the first field can be parsed.
    """
    fields = F.col("_fields")
    first_field = F.substring_index(LINE_TEXT, layout.separator, 1)
    key = F.when(first_field.rlike(_KEY_PATTERN), first_field.try_cast("long"))
    string_cols = {
        name: F.nullif(F.get(fields, index), F.lit(""))
        for index, name in enumerate(layout.widths, start=1)
    }
    is_too_long = reduce(
        or_,
        (F.length(c) > max_len for c, max_len in layout.widths.items()),
        F.lit(False),
    )
    error_code = (
        F.when(F.size(fields) != len(layout.columns), "field_count")
        .when(F.col(layout.key).isNull(), "bad_key")
        .when(is_too_long, "too_long")
    )
    return (
        lines.withColumn("_fields", F.split(LINE_TEXT, re.escape(layout.separator)))
        .withColumns({layout.key: key, **string_cols})
        .withColumn(ERROR_COLUMN, error_code)
        .drop("_fields")
    )
