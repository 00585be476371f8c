"""A Bloom filter that separates out, without a shuffle, rows that a join or aggregation would leave unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from orderloom.sources.scratch import materialise_to_parquet

NUM_WORDS = 1 << 20


class BloomFilter:
    """A Bloom filter over one column of 64-bit hashes, stored as a table of at most `num_words` 64-bit words.

    Its size is bounded, so it can be broadcast for any number of hashes. More hashes only raise the false
    positive rate: at the default size, about 1% for five million hashes and 20% for twenty million.
    """

    def __init__(self, hashes: DataFrame, num_words: int = NUM_WORDS):
        self._words = num_words
        by_word = hashes.toDF("_sifted").dropna().groupBy(self._word().alias("_word"))
        self._filter = materialise_to_parquet(
            by_word.agg(bit_or(self._bits()).alias("_bits"))
        )

    def split(self, df: DataFrame, *hashes: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows where any hash may be in the filter and rows that definitely have no match.

        Equal hashes always get the same result.
        """
        might_contain = col("_bits").bitwiseAND(self._bits()) == self._bits()
        flagged = df.withColumn("_caught", lit(False))
        for hash_col in hashes:
            hashed = flagged.withColumn("_sifted", hash_col)
            probed = hashed.join(
                broadcast(self._filter), self._word() == col("_word"), "left"
            )
            flagged = probed.select(
                *df.columns,
                (col("_caught") | might_contain.eqNullSafe(True)).alias("_caught")
            )
        return flagged.where("_caught").drop("_caught"), flagged.where(
            ~col("_caught")
        ).drop("_caught")

    def _word(self) -> Column:
        return shiftrightunsigned("_sifted", 18) % self._words

    @staticmethod
    def _bits() -> Column:
        """Build a mask from three bit positions given by the low 18 hash bits, which the word index does not use."""
        positions = [
            shiftright("_sifted", shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        ]
        first, second, third = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        )
        return first.bitwiseOR(second).bitwiseOR(third)
