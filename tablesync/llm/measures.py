"""Counts over a whole text, as built-in expressions. The text must not be null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.llm.expressions import WHITESPACE_CHARS, let, words

_WINDOW_WORDS = 3
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _char_counter(char_class: str) -> Callable[[Column], Column]:
    return lambda text: F.length(text) - F.length(
        F.regexp_replace(text, f"{char_class}+", "")
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def _filter_duplicated(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values whose key occurs twice or more. Sorting must bring equal keys together."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, at: (key(value) == key(F.get(ordered, at + 1)))
            | (key(value) == key(F.get(ordered, at - 1))),
        )

    return let(F.sort_array(values), beside_an_equal)


def _count_repeated_ngram_words(all_words: Column) -> Column:
    """Windows are sorted as one number each, hash and place; only those that tie are spelled."""

    def window(at: Column) -> list[Column]:
        return [F.get(all_words, at + step) for step in range(_WINDOW_WORDS)]

    def spelled(at: Column) -> Column:
        return F.struct(F.concat_ws(" ", *window(at)).alias("window"), at.alias("at"))

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(all_words) - _WINDOW_WORDS),
        lambda at: F.xxhash64(*window(at)).bitwiseAND(~_POSITION_MASK).bitwiseOR(at),
    )
    tied = _filter_duplicated(
        hashed, lambda number: F.shiftright(number, _POSITION_BITS)
    )
    suspects = F.transform(
        tied, lambda number: spelled(number.bitwiseAND(_POSITION_MASK).cast("int"))
    )
    covered = F.transform(
        _filter_duplicated(suspects, lambda suspect: suspect["window"]),
        lambda found: F.sequence(found["at"], found["at"] + (_WINDOW_WORDS - 1)),
    )
    count = F.size(F.array_distinct(F.flatten(covered)))
    return F.when(F.size(all_words) > _WINDOW_WORDS, count).otherwise(0)


TEXT_METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(words(text)),
    "word_chars": lambda text: F.length(
        F.regexp_replace(text, f"[{WHITESPACE_CHARS}]+", "")
    ),
    "n_symbols": _char_counter("[#*$%&|<>]"),
    "n_capitals": _char_counter(r"\p{Lu}"),
    "n_digits": _char_counter("[0-9]"),
    # Lines that hold a word, and those of them that equal an earlier line.
    "n_lines": lambda text: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: _count_duplicates(_non_blank_lines(text)),
    # Words inside a three-word window that the text holds twice or more, the first included.
    "n_repeat_words": lambda text: let(words(text), _count_repeated_ngram_words),
}


def compute_metric(name: str, text: Column) -> Column:
    """One of ``MEASURES``, as a long under its own name."""
    return TEXT_METRICS[name](text).cast("long").alias(name)
