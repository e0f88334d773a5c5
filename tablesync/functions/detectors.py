"""Change detection strategies for comparing a source row with its target row.

The detectors differ only in which changes they miss:

==============  =============================================================
``null_safe``   none
``checksum``    none, barring a 64-bit hash collision
``not_equal``   a change to or from null, unless another column changed too
``concat``      null vs. ``''``, and text that shifts between adjacent columns
==============  =============================================================
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tablesync.functions.checksums import fingerprint
from tablesync.functions.comparable import normalize_case_and_padding, to_comparable


def _differs_null_safe(new: list[Column], old: list[Column]) -> Column:
    return reduce(or_, (~a.eqNullSafe(b) for a, b in zip(new, old)))


def _differs_not_equal(new: list[Column], old: list[Column]) -> Column:
    return F.coalesce(reduce(or_, (a != b for a, b in zip(new, old))), F.lit(False))


def _differs_concat(new: list[Column], old: list[Column]) -> Column:
    new_text, old_text = (
        F.concat_ws("", *[v.cast("string") for v in row]) for row in (new, old)
    )
    return new_text != old_text


_VALUE_DETECTORS = {
    "null_safe": _differs_null_safe,
    "not_equal": _differs_not_equal,
    "concat": _differs_concat,
}
DETECTORS = (*_VALUE_DETECTORS, "checksum")


def has_changed(
    new: Column,
    old: Column,
    fields: Sequence[StructField],
    detector: str = "null_safe",
    ignore_case: bool = False,
) -> Column:
    """Return whether two structs differ in ``fields``. Never null; a null struct counts as all nulls.

    ``ignore_case`` also ignores trailing spaces. It has no effect on the ``checksum`` detector.
    """
    if not fields:
        return F.lit(False)
    if detector == "checksum":
        return fingerprint(new, fields) != fingerprint(old, fields)

    def normalize_field(row: Column, field: StructField) -> Column:
        value = to_comparable(row[field.name], field.dataType)
        return (
            normalize_case_and_padding(value, field.dataType) if ignore_case else value
        )

    new_values, old_values = (
        [normalize_field(row, field) for field in fields] for row in (new, old)
    )
    return _VALUE_DETECTORS[detector](new_values, old_values)
