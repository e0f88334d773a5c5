"""Character-count sketches that prune candidate pairs without reading their texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.edit_distance import characters
from tablesync.llm.expressions import make_struct
from tablesync.llm.segment_cells import floor_div

_NUM_CHAR_CLASSES = 32
_COUNTER_BITS = 16
_COUNTERS_PER_WORD = 64 // _COUNTER_BITS
_SKETCH_FIELDS = [f"word{i}" for i in range(_NUM_CHAR_CLASSES // _COUNTERS_PER_WORD)]


def build_count_sketches(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``card``, a sketch of id, length and code point counts per class.

    Counts are stored as Johnson (twisted-ring) counters, so a change of one flips a single bit.
    """
    char_class = F.col("kind")
    other_cols = texts.drop("text").columns
    counts = (
        texts.select(
            *other_cols, F.explode_outer(characters(F.col("text"))).alias("symbol")
        )
        .groupBy(
            *other_cols,
            F.coalesce(F.ascii("symbol") % _NUM_CHAR_CLASSES, F.lit(0)).alias("kind"),
        )
        .agg(F.count("symbol").alias("count"))
    )
    mask = F.lit((1 << _COUNTER_BITS) - 1).cast("long")
    shifted_mask = F.call_function(
        "shiftleft", mask, (F.col("count") % (2 * _COUNTER_BITS)).cast("int")
    )
    counter = F.shiftright(shifted_mask, _COUNTER_BITS).bitwiseAND(mask)
    aligned_counter = F.call_function(
        "shiftleft", counter, char_class % _COUNTERS_PER_WORD * _COUNTER_BITS
    )
    words = {
        name: F.bit_or(
            F.when(
                floor_div(char_class, _COUNTERS_PER_WORD) == i, aligned_counter
            ).otherwise(0)
        )
        for i, name in enumerate(_SKETCH_FIELDS)
    }
    sketch = make_struct(id=F.col("id"), length=F.sum("count"), **words)
    return counts.groupBy(*other_cols).agg(sketch.alias("card"))


def summarize_sketches(sketch: Column) -> Column:
    """Aggregate a group's sketches into their minimum id, length range, and bitwise AND and OR."""
    return make_struct(
        id=F.min(sketch["id"]),
        shortest=F.min(sketch["length"]),
        longest=F.max(sketch["length"]),
        all=make_struct(**{word: F.bit_and(sketch[word]) for word in _SKETCH_FIELDS}),
        any=make_struct(**{word: F.bit_or(sketch[word]) for word in _SKETCH_FIELDS}),
    )


def sketches_may_match(left: Column, right: Column, chars_per_edit: int) -> Column:
    """Return whether two strings may be within the edit budget, based on their sketches."""
    max_edits = floor_div(F.least(left["length"], right["length"]), chars_per_edit)
    length_diff = F.abs(left["length"] - right["length"])
    return _within_edit_budget(
        max_edits,
        length_diff,
        [left[word].bitwiseXOR(right[word]) for word in _SKETCH_FIELDS],
    )


def may_match_summary(sketch: Column, summary: Column, chars_per_edit: int) -> Column:
    """Return whether a string may match any member of a summarized group.

    For a group of one, this is equivalent to ``sketches_may_match``.
    """
    length = sketch["length"]
    max_edits = floor_div(F.least(length, summary["longest"]), chars_per_edit)
    length_diff = F.greatest(
        summary["shortest"] - length, length - summary["longest"], F.lit(0)
    )

    def mismatched_bits(word: str) -> Column:
        nearest = (
            sketch[word]
            .bitwiseAND(summary["any"][word])
            .bitwiseOR(summary["all"][word])
        )
        return sketch[word].bitwiseXOR(nearest)

    return _within_edit_budget(
        max_edits, length_diff, [mismatched_bits(word) for word in _SKETCH_FIELDS]
    )


def _within_edit_budget(
    max_edits: Column, length_diff: Column, bit_diffs: list[Column]
) -> Column:
    # An edit changes either two counts, or one count and the length, by one each.
    return (length_diff <= max_edits) & (
        sum(map(F.bit_count, bit_diffs), length_diff) <= 2 * max_edits
    )
