"""Width validation for text columns, in code points. Nulls pass, and values are never truncated."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.errors import ColumnWidthError
from tablesync.operators.schemas import require_columns


def first_oversized_column(max_widths: Mapping[str, int]) -> Column:
    """Return the name of the first column in each row that exceeds its declared width, or null."""
    oversized_names = [
        F.when(F.length(name) > width, name) for name, width in max_widths.items()
    ]
    return F.coalesce(*oversized_names, F.lit(None).cast("string"))


def require_max_widths(df: DataFrame, max_widths: Mapping[str, int]) -> None:
    """Raise ``ColumnWidthError`` if any value exceeds its column's declared width."""
    require_columns(df, max_widths, "source")
    if max_widths and (
        violation := df.select(first_oversized_column(max_widths).alias("name"))
        .dropna()
        .first()
    ):
        raise ColumnWidthError(
            f"the source has a {violation.name} of over {max_widths[violation.name]} characters"
        )
