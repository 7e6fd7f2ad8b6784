"""Exact bitmaps of integer ids, used to filter a large table without shuffling it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize

MAX_BROADCAST_WORDS = 2**21
"""Maximum bitmap size to broadcast: 32 MB, enough for 134 million consecutive ids."""


def word_and_bit(column: str) -> tuple[Column, Column]:
    """Return the index of the 64-bit word that holds an id, and the id's bit mask in that word."""
    value = F.col(column).cast("long")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
    return F.shiftright(value, 6), bit_mask


class IdBitmap:
    """A bitmap of the non-null ids in a column, materialized once for repeated membership tests.

    A bitmap of at most ``max_words`` words is broadcast, so the tested rows are not shuffled.
    A larger one falls back to a shuffle join.
    """

    def __init__(
        self, rows: DataFrame, column: str, max_words: int = MAX_BROADCAST_WORDS
    ):
        word_index, bit_mask = word_and_bit(column)
        words = rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        self._bitmap = materialize(words)
        self._is_small = self._bitmap.count() <= max_words

    def mark(self, rows: DataFrame, column: str, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` indicating whether ``column`` is in the bitmap."""
        word_index, bit_mask = word_and_bit(column)
        indexed = rows.withColumn("_word", word_index)
        if self._is_small:
            joined = indexed.join(F.broadcast(self._bitmap), "_word", "left")
        else:
            joined = lookup(indexed, self._bitmap, "_word", "left")
        is_set = F.coalesce(F.col("_bits").bitwiseAND(bit_mask) != 0, F.lit(False))
        return joined.select(*rows.columns, is_set.alias(flag_column))

    def only(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is in the bitmap."""
        return self.mark(rows, column, "_listed").filter("_listed").drop("_listed")

    def without(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is not in the bitmap."""
        return (
            self.mark(rows, column, "_listed").filter(~F.col("_listed")).drop("_listed")
        )
