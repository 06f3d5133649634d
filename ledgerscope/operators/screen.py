"""Tell rows whose key may be in a long list from all others, without moving any row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the screen, as a power of two. At most half a million rows of 64 bits
# each are broadcast, however long the list is; a longer one lets more rows pass.
SCREEN_BITS = 25


def _place(key: str) -> tuple[Column, Column]:
    """The row of the screen that a key belongs to, and its bit there."""
    place = F.shiftrightunsigned(F.xxhash64(key), 64 - SCREEN_BITS)
    return F.shiftright(place, 6), place.bitwiseAND(63).cast("int")


def screened(rows: DataFrame, listed: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Part ``rows`` into those whose ``key`` may be in ``listed`` and those whose key surely is not.

    A join of the first part with ``listed`` then gives what a join of all rows
    would, and the second part never has to be shuffled.  ``key`` has the same
    name and type in both tables.  Both parts read ``rows``, which must be the
    same each time.
    """
    word, bit = _place(key)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    screen = F.broadcast(listed.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits")))
    met = (word == F.col("_word")) & (F.getbit("_bits", bit) == 1)
    return rows.join(screen, met, "left_semi"), rows.join(screen, met, "left_anti")
