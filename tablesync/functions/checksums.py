"""Row checksums."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

# Portable checksum input format: values joined by the separator, with a sentinel for nulls.
SEPARATOR = "|"
NULL_SENTINEL = "<null>"


def portable_checksum(values: Iterable[Column]) -> Column:
    """Return the unsigned CRC-32 of the values as UTF-8 text, which other systems can reproduce.

    With only 32 bits, a collision becomes likely at around 77,000 distinct inputs.
    """
    string_values = [
        F.coalesce(value.cast("string"), F.lit(NULL_SENTINEL)) for value in values
    ]
    return F.crc32(F.concat_ws(SEPARATOR, *string_values).cast("binary"))


def fingerprint(row: Column, fields: Iterable[StructField]) -> Column:
    """Return a non-null 64-bit hash of the given fields of the struct ``row``.

    Spark's hash skips nulls, so ``('a', null)`` and ``(null, 'a')`` would collide. To prevent this,
    every value is prefixed with a null flag, at every nesting level.
    """
    hash_inputs = [
        part for f in fields for part in _hash_input(row[f.name], f.dataType)
    ]
    return F.xxhash64(*hash_inputs or [F.lit(None)])


def row_fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Hash the given columns of ``df``. The hash is sensitive to nulls, case and column boundaries."""
    return fingerprint(F.struct(*columns), [df.schema[name] for name in columns])


def _hash_input(value: Column, data_type: DataType) -> list[Column]:
    if isinstance(data_type, StructType):
        content = fingerprint(value, data_type)
    elif isinstance(data_type, ArrayType):
        content = F.xxhash64(_hash_elements(value, data_type.elementType))
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        content = F.xxhash64(
            F.sort_array(_hash_elements(F.map_entries(value), entry_type))
        )
    else:
        content = value
    return [value.isNull(), content]


def _hash_elements(items: Column, item_type: DataType) -> Column:
    return F.transform(items, lambda item: F.xxhash64(*_hash_input(item, item_type)))
