"""Key utilities: find unmatched keys, look up surrogate keys and validate uniqueness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.conventions import SURROGATE_KEY
from tablesync.errors import DuplicateKeyError
from tablesync.operators.grouping import any_null
from tablesync.operators.matching import Matching
from tablesync.operators.skew import lookup


def find_unmatched_rows(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``. Keys with a null field never match."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "left_anti").select(
        *df.columns
    )


def get_max_surrogate_key(target: DataFrame, high_water_mark: int | None = None) -> int:
    """Return the greater of the target's max surrogate key and ``high_water_mark``, or 0."""
    current_max = target.agg(F.max(SURROGATE_KEY)).first()[0]
    return max(
        (key for key in (current_max, high_water_mark) if key is not None), default=0
    )


def find_new_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null keys in ``df`` but not ``existing_df``, in one aggregation."""
    candidates_df = df.select(*keys, F.lit(False).alias("_known")).where(
        ~any_null(keys)
    )
    combined_df = candidates_df.union(existing_df.select(*keys, F.lit(True)))
    flagged_df = combined_df.groupBy(*keys).agg(F.bool_or("_known").alias("_known"))
    return flagged_df.where(~F.col("_known")).drop("_known")


def lookup_dimension_keys(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the matching dimension surrogate key to each fact: null if none, the highest if many."""
    surrogate_keys_df = dimension.groupBy(*keys).agg(
        F.max(SURROGATE_KEY).alias(output_col)
    )
    return lookup(facts, surrogate_keys_df, keys).select(*facts.columns, output_col)


def require_unique_keys(df: DataFrame, matching: Matching, table_label: str) -> None:
    """Raise ``DuplicateKeyError`` if any two rows have the same join key under ``matching``."""
    key_exprs = matching.key_values(df)
    keys_df = df.select(*[expr.alias(name) for name, expr in key_exprs.items()])
    if not matching.null_safe_keys:
        keys_df = keys_df.where(~any_null(list(key_exprs)))
    duplicate = keys_df.groupBy(*key_exprs).count().where(F.col("count") > 1).first()
    if duplicate is not None:
        *key, count = duplicate
        raise DuplicateKeyError(
            f"the {table_label} has {count} rows with {dict(zip(matching.keys, key))}"
        )
