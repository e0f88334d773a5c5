"""Normalization of values of any type so that Spark can compare, sort and hash them."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively replace every map in ``value`` with a sorted array of its entries."""
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, MapType):
        normalized_map = F.transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return F.sort_array(F.map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: to_comparable(item, data_type.elementType)
        )
    fields = [to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type]
    return F.when(value.isNotNull(), F.struct(*fields))


def row_comparison_key(fields: Iterable[StructField]) -> Column:
    """Build a non-null key that is equal for two rows if and only if the given columns are equal."""
    return F.struct(
        *[to_comparable(F.col(f.name), f.dataType).alias(f.name) for f in fields]
    )


def normalize_case_and_padding(value: Column, data_type: DataType) -> Column:
    """Lowercase strings and trim trailing spaces to emulate a case-insensitive collation."""
    return F.lower(F.rtrim(value)) if isinstance(data_type, StringType) else value


def _contains_map(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_map(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_contains_map(field.dataType) for field in data_type)
    return isinstance(data_type, MapType)
