"""Column expressions whose cost scales near-linearly with text length."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablesync.functions.literals import array_literal

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across conditional branches or lambda
    invocations, so an expression used inside either must be bound to a variable first.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct from named columns."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # ``lower`` is several times faster, so use it unless it could change a non-ASCII character.
    may_differ = text.rlike(r"[^\x00-\x7F\p{Ll}\p{Lo}\p{P}]")
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(may_differ, translated).otherwise(F.lower(text))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(powers, array, scan_step)

    return let(values, scan)


def bisect_right(value: Column, sorted_values: Sequence[int]) -> Column:
    """Count the elements of ``sorted_values`` that are at most ``value``, using binary search."""
    sorted_array = array_literal(sorted_values, LongType())
    steps = [
        1 << power for power in reversed(range(len(sorted_values).bit_length() + 1))
    ]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(sorted_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
