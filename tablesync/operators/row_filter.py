"""A distributed split-block Bloom filter, stored as a DataFrame so it can scale to any size.

Each row sets one bit in each of the eight words of one block. A membership test is an evenly
distributed equi-join on the block number, so the filter never has to fit on a single node.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.checksums import row_fingerprint

_WORD_COLUMNS = [f"word{index}" for index in range(8)]

# About 13 bits per row, for a false positive rate of roughly 0.3%.
_ROWS_PER_BLOCK = 40


@dataclass(frozen=True)
class RowFilter:
    """A Bloom filter's non-empty blocks, total block count and hashed columns."""

    blocks: DataFrame
    block_count: int
    columns: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "RowFilter":
        """Build a Bloom filter over the given ``columns`` of ``df``."""
        block_count = max(1, math.ceil(df.count() / _ROWS_PER_BLOCK))
        words = [F.bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
        blocks = (
            _with_hash_and_block(df, columns, block_count).groupBy("_block").agg(*words)
        )
        return cls(blocks, block_count, columns)

    def surely_absent(self, df: DataFrame) -> DataFrame:
        """Return the rows that are definitely not in the filter.

        Column types must match those used to build the filter.
        """
        words_df = self.blocks.select(
            "_block", F.struct(*_WORD_COLUMNS).alias("_words")
        )
        joined_df = _with_hash_and_block(df, self.columns, self.block_count).join(
            words_df, "_block", "left"
        )
        bits_set = [
            F.col("_words")[word].bitwiseAND(mask) != 0
            for word, mask in _bit_masks().items()
        ]
        return joined_df.where(~reduce(and_, bits_set).eqNullSafe(True)).select(
            *df.columns
        )


def _with_hash_and_block(
    df: DataFrame, columns: Sequence[str], block_count: int
) -> DataFrame:
    hashed_df = df.withColumn("_hash", row_fingerprint(df, columns))
    return hashed_df.withColumn(
        "_block", F.pmod(F.xxhash64("_hash"), F.lit(block_count))
    )


def _bit_masks() -> dict[str, Column]:
    """Return a single-bit mask per word, derived from successive six-bit fields of the row hash."""
    one = F.lit(1).cast("long")
    return {
        word: F.call_function(
            "shiftleft", one, F.shiftright("_hash", 6 * index).bitwiseAND(63)
        )
        for index, word in enumerate(_WORD_COLUMNS)
    }
