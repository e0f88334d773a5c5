"""Data quality checks for keys, checksums and consistency across targets."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import STORED_CHECKSUM
from tablesync.functions.checksums import portable_checksum
from tablesync.operators.grouping import any_null
from tablesync.operators.skew import find_hot_keys, with_group_aggregates


def find_duplicate_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the keys duplicated in the source or the target, ignoring keys with a null field.

    ``pair_count`` is the number of rows an inner join would produce for the key.
    ``source_variants`` is the number of distinct ``values`` in the source; if it is above 1, an
    update would be ambiguous.
    """
    source_variants = source.select(*keys, F.struct(*values).alias("_variant"))
    combined_df = source_variants.unionByName(
        target.select(*keys), allowMissingColumns=True
    )
    is_source_row = F.col("_variant").isNotNull()
    return (
        combined_df.where(~any_null(keys))
        .groupBy(*keys)
        .agg(
            F.count_if(is_source_row).alias("source_rows"),
            F.count_if(~is_source_row).alias("target_rows"),
            F.count_distinct("_variant").alias("source_variants"),
        )
        .where(F.greatest("source_rows", "target_rows") > 1)
        .select(
            *keys,
            "source_rows",
            "target_rows",
            F.try_multiply("source_rows", "target_rows").alias("pair_count"),
            "source_variants",
        )
    )


def find_key_collisions(
    df: DataFrame, keys: Sequence[str], cleaned_keys: Mapping[str, Column], row_id: str
) -> DataFrame:
    """Return the cleaned keys shared by multiple distinct raw keys that have no null field."""
    return (
        df.where(~any_null(keys))
        .groupBy(*[expr.alias(name) for name, expr in cleaned_keys.items()])
        .agg(
            F.count_distinct(*keys).alias("spellings"),
            F.count("*").alias("row_count"),
            F.min(row_id).alias(f"lowest_{row_id}"),
        )
        .where(F.col("spellings") > 1)
    )


def find_checksum_collisions(
    df: DataFrame, columns: Sequence[str], checksum: Column
) -> DataFrame:
    """Return the distinct values of ``columns`` that share a ``checksum``, with a count for each."""
    distinct_df = df.select(*columns).distinct().withColumn("checksum", checksum)
    hot_keys = find_hot_keys(df.select(checksum.alias("checksum")), ["checksum"])
    counts_df = with_group_aggregates(
        distinct_df, ["checksum"], {"value_count": F.count("*")}, hot=hot_keys
    )
    return counts_df.where(F.col("value_count") > 1)


def find_invalid_checksums(
    target: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return rows whose stored checksum is ``missing``, or ``stale`` because the row has changed."""
    stored = F.col(STORED_CHECKSUM)
    expected = F.col("expected_checksum")
    checksum = portable_checksum(map(F.col, [*keys, *values]))
    return (
        target.select(*keys, stored, checksum.alias("expected_checksum"))
        .where(~stored.eqNullSafe(expected))
        .withColumn("fault", F.when(stored.isNull(), "missing").otherwise("stale"))
    )


def find_content_mismatches(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return the values of ``columns`` whose row counts differ between tables.

    Each table's count is in a column named after that table.
    """
    tagged_dfs = [
        df.select(*columns, F.lit(i).alias("_at"))
        for i, df in enumerate(tables.values())
    ]
    counts = [
        F.count_if(F.col("_at") == i).alias(name) for i, name in enumerate(tables)
    ]
    counts_df = reduce(DataFrame.union, tagged_dfs).groupBy(*columns).agg(*counts)
    return counts_df.where(F.least(*tables) != F.greatest(*tables))
