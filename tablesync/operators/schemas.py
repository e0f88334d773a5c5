"""Validate source and target schema compatibility before any data is read."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
)

from tablesync.errors import SchemaError

# Bits of integer precision that each type can represent exactly.
_PRECISION_BITS = {
    "byte": 7,
    "short": 15,
    "float": 24,
    "integer": 31,
    "double": 53,
    "long": 63,
}


@dataclass(frozen=True)
class SchemaDrift:
    """Data columns present only in the source (``added``) or only in the target (``missing``)."""

    added: tuple[str, ...] = ()
    missing: tuple[str, ...] = ()


def require_columns(df: DataFrame, columns: Iterable[str], table_label: str) -> None:
    """Raise ``SchemaError`` if any column is missing, using ``table_label`` in the message."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise SchemaError(
            f"the {table_label} lacks the columns {missing_columns}; it has {df.columns}"
        )


def align_types(
    source: DataFrame, target: DataFrame, shared_columns: Iterable[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast shared columns to the wider type, or raise ``SchemaError`` if neither cast is lossless.

    Otherwise Spark would implicitly cast strings to compare them with numbers, round longs to
    doubles, and hash equal numbers of different widths differently.
    """
    casts = {}
    for name in shared_columns:
        source_type = source.schema[name].dataType
        target_type = target.schema[name].dataType
        if source_type.simpleString() == target_type.simpleString():
            continue
        if not (
            _can_cast_losslessly(source_type, target_type)
            or _can_cast_losslessly(target_type, source_type)
        ):
            raise SchemaError(
                f"column {name} is {source_type.simpleString()} in the source "
                f"but {target_type.simpleString()} in the target, and neither holds the other exactly"
            )
        wider_df = source if _can_cast_losslessly(source_type, target_type) else target
        casts[name] = F.col(name).cast(wider_df.schema.toNullable()[name].dataType)
    return (
        (source.withColumns(casts), target.withColumns(casts))
        if casts
        else (source, target)
    )


def _can_cast_losslessly(to_type: DataType, from_type: DataType) -> bool:
    match to_type, from_type:
        case ArrayType(), ArrayType():
            return _can_cast_losslessly(to_type.elementType, from_type.elementType)
        case MapType(), MapType():
            keys_castable = _can_cast_losslessly(to_type.keyType, from_type.keyType)
            return keys_castable and _can_cast_losslessly(
                to_type.valueType, from_type.valueType
            )
        case StructType(), StructType():
            fields_castable = (
                _can_cast_losslessly(a.dataType, b.dataType)
                for a, b in zip(to_type, from_type)
            )
            return to_type.names == from_type.names and all(fields_castable)
        case DecimalType(), DecimalType():
            return (
                0
                <= to_type.scale - from_type.scale
                <= to_type.precision - from_type.precision
            )
        case DecimalType(), IntegralType():
            return (
                10 ** (to_type.precision - to_type.scale)
                > 2 ** _PRECISION_BITS[from_type.typeName()]
            )
        case (NumericType(), IntegralType()) | (DoubleType(), FloatType()):
            return (
                _PRECISION_BITS[to_type.typeName()]
                >= _PRECISION_BITS[from_type.typeName()]
            )
    return to_type == from_type
