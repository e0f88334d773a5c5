"""Bounded edit-distance checks implemented with built-in Spark expressions."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.llm.expressions import let, make_struct

MAX_EDITS = 30

_LONG_CORE_CHARS = 8192
_NARROW_BAND_EDITS = 2
_ANCHOR_CHARS = 16
_BLOCK_CHARS = 32


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two strings, using binary search."""

    def binary_search(max_length: Column) -> Column:
        def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
            candidate = prefix_length + F.call_function("shiftleft", F.lit(1), exponent)
            is_common = (candidate <= max_length) & left.startswith(
                F.left(right, candidate)
            )
            return F.when(is_common, candidate).otherwise(prefix_length)

        return F.aggregate(
            F.sequence(F.log2(max_length + 1).cast("int"), F.lit(0)),
            F.lit(0),
            extend_prefix,
        )

    return let(F.least(F.length(left), F.length(right)), binary_search)


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    The common prefix and suffix are stripped first, as they do not affect the distance.
    """
    char_arrays = F.transform(
        _strip_common_affixes(left, right), lambda text: characters(text)
    )
    is_match = let(
        char_arrays,
        lambda pair: _banded_distance(pair[0], pair[1], max_edits) <= max_edits,
    )
    return F.when(
        F.abs(F.length(left) - F.length(right)) <= max_edits, is_match
    ).otherwise(False)


def within_variable_edits(left: Column, right: Column, max_edits: Column) -> Column:
    """Like ``within_edits``, but with a per-row limit whose band need not fit in a 64-bit word.

    Spark's banded ``levenshtein`` takes quadratic time, so a narrow band is tried first for very
    long strings.
    """

    def is_match(pair: Column) -> Column:
        try_narrow_band = (F.length(pair[0]) > _LONG_CORE_CHARS) & (
            max_edits >= _NARROW_BAND_EDITS
        )
        in_narrow_band = try_narrow_band & within_edits(
            pair[0], pair[1], _NARROW_BAND_EDITS
        )
        return in_narrow_band | (
            F.call_function("levenshtein", pair[0], pair[1], max_edits) >= 0
        )

    return F.when(F.abs(F.length(left) - F.length(right)) > max_edits, False).otherwise(
        let(_strip_common_affixes(left, right), is_match)
    )


def within_edits_by_blocks(left: Column, right: Column, max_edits: Column) -> Column:
    """Check a fast sufficient condition for ``within_variable_edits``. False negatives are possible.

    Both strings are split at short shared anchors, and the block distances are summed to give an
    upper bound on the edit distance.
    """

    def fits_budget(budget: Column) -> Column:
        def locate_anchor(position: Column) -> Column:
            anchor = F.substring(left, position, _ANCHOR_CHARS)
            return F.array(
                position,
                F.position(anchor, right, F.greatest(position - budget, F.lit(1))),
            )

        def deduct_block_cost(remaining: Column, start: Column, stop: Column) -> Column:
            def block_distance(pair: Column) -> Column:
                distance = F.call_function("levenshtein", pair[0], pair[1], remaining)
                return F.when(pair[0] == pair[1], 0).otherwise(distance)

            blocks = [
                F.substring(text, start[side], stop[side] - start[side])
                for side, text in enumerate((left, right))
            ]
            new_remaining = let(
                let(F.array(*blocks), block_distance),
                lambda cost: F.when(cost >= 0, remaining - cost),
            )
            return F.when((remaining >= 0) & (start[1] <= stop[1]), new_remaining)

        def remaining_budget(splits: Column) -> Column:
            block_indices = F.sequence(F.lit(1), F.size(splits) - 1)
            return F.aggregate(
                block_indices,
                budget,
                lambda acc, i: deduct_block_cost(acc, splits[i - 1], splits[i]),
            )

        step = F.greatest((2 * F.sqrt(F.length(left))).cast("int"), F.lit(_BLOCK_CHARS))
        anchor_positions = F.transform(
            F.sequence(F.lit(0), F.length(left), step), locate_anchor
        )
        splits = F.concat(
            F.array(F.lit([1, 1])),
            F.filter(anchor_positions, lambda positions: F.array_min(positions) > 0),
            F.array(F.array(F.length(left) + 1, F.length(right) + 1)),
        )
        return let(splits, remaining_budget).isNotNull()

    return F.when(F.abs(F.length(left) - F.length(right)) > max_edits, False).otherwise(
        let(max_edits, fits_budget)
    )


def characters(text: Column) -> Column:
    """Split a text into an array with one string per code point."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(text, "")
    )


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Return an array of both strings with their common prefix and suffix removed."""

    def strip_prefix_and_reverse(pair: Column) -> Column:
        return let(
            common_prefix_length(pair[0], pair[1]),
            lambda prefix_length: F.transform(
                pair, lambda text: F.reverse(F.substr(text, prefix_length + 1))
            ),
        )

    return let(
        let(F.array(left, right), strip_prefix_and_reverse), strip_prefix_and_reverse
    )


def _banded_distance(row_chars: Column, column_chars: Column, max_edits: int) -> Column:
    """Return the edit distance of two arrays if it is within ``max_edits``, else a larger number.

    This is Myers' bit-vector recurrence on a diagonal band (Hyyrö, 2003). One word holds a column
    of the band: bit ``b`` of ``up`` or ``down`` marks a vertical delta of +1 or -1 in the row at
    offset ``b - max_edits`` from the main diagonal. The distance is tracked along the diagonal that
    ends in the final cell.
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    above_diagonal = (1 << max_edits) - 1
    length_diff = F.size(row_chars) - F.size(column_chars)

    def bitwise_or(*words: Column) -> Column:
        return reduce(lambda a, b: a.bitwiseOR(b), words)

    def bitwise_nor(*words: Column) -> Column:
        return F.bitwise_not(bitwise_or(*words)).bitwiseAND(band_mask)

    def build_match_mask(char: Column, index: Column) -> Column:
        matches = [
            F.get(row_chars, index + (bit - max_edits)) == char for bit in range(width)
        ]
        bits = [
            F.when(is_match, 1 << bit).otherwise(0)
            for bit, is_match in enumerate(matches)
        ]
        return bitwise_or(*bits).cast("long")

    def advance(state: Column, match_mask: Column) -> Column:
        up, down = state["up"], state["down"]

        def next_state(diagonal_zero: Column) -> Column:
            horizontal_up = bitwise_or(down, bitwise_nor(diagonal_zero, up))
            horizontal_down = diagonal_zero.bitwiseAND(up)
            shifted_zero = F.shiftright(diagonal_zero, 1)
            return make_struct(
                up=bitwise_or(
                    horizontal_down, bitwise_nor(shifted_zero, horizontal_up)
                ),
                down=shifted_zero.bitwiseAND(horizontal_up),
                distance=state["distance"]
                + 1
                - F.getbit(diagonal_zero, length_diff + max_edits),
            )

        carry = (match_mask.bitwiseAND(up) + up).bitwiseXOR(up)
        return let(
            bitwise_or(carry, match_mask, down).bitwiseAND(band_mask), next_state
        )

    up, down = (
        F.lit(bits).cast("long")
        for bits in (band_mask - above_diagonal, above_diagonal)
    )
    initial_state = make_struct(up=up, down=down, distance=F.abs(length_diff))
    return F.aggregate(
        F.transform(column_chars, build_match_mask), initial_state, advance
    )["distance"]
