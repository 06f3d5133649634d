"""Ranking and averaging operators shared by the analyses."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sums of long amounts are kept as multiples of this and a rest.
LOW_DIGITS = Decimal(10**20)


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``keys`` ascending.

    Sorting then limiting plans as ``TakeOrderedAndProject``: every partition
    keeps only its own best ``k`` rows, so no full sort or shuffle of the
    input happens.
    """
    order = [F.col(measure).desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in keys)]
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], measure: str, keys: Sequence[str], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` best rows of every group, numbered from 1 in ``rank_col``.

    Spark plans the filter on ``row_number`` as a group limit that runs before
    the shuffle, so each partition forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(
        F.col(measure).desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in keys)
    )
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def total_as_double(amount: str) -> Column:
    """An exact sum of ``decimal(38,0)`` amounts as double, also where the sum has more than 38 digits.

    Beyond 38 digits, high and low digits are summed apart and joined as doubles.
    """
    high = F.sum(F.expr(f"CAST({amount} DIV {10**20}BD AS DECIMAL(38,0))")).cast("double")
    low = F.sum(F.expr(f"CAST({amount} % {10**20}BD AS DECIMAL(20,0))")).cast("double")
    return F.coalesce(F.try_sum(amount).cast("double"), high * 1e20 + low)


def sum_in_parts(amount: Column | str, name: str) -> list[Column]:
    """Sums of an amount's high and low digits, as ``<name>_high`` and ``<name>_low``.

    Partial sums kept this way stay exact however many rows are added, where a
    single ``decimal(38,0)`` sum would stop the job at 39 digits.  Add them up
    again with :func:`add_parts`.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    low = (amount % F.lit(LOW_DIGITS)).cast("decimal(20,0)")
    # without the low digits the division leaves no remainder, so it is exact
    high = F.try_divide(amount - low, F.lit(LOW_DIGITS)).cast("decimal(18,0)")
    return [F.sum(high).alias(f"{name}_high"), F.sum(low).alias(f"{name}_low")]


def add_parts(name: str, weight: str | None = None) -> list[Column]:
    """Sums of earlier partial sums of ``name``, each row multiplied by ``weight`` if given."""
    times = F.lit(1) if weight is None else F.col(weight)
    return [F.sum((F.col(f"{name}_{part}") * times).cast("decimal(38,0)")).alias(f"{name}_{part}") for part in ("high", "low")]


def total_of_parts(name: str) -> Column:
    """The exact total as ``decimal(38,0)``; NULL where it needs more digits."""
    return F.try_add(F.try_multiply(F.col(f"{name}_high"), F.lit(LOW_DIGITS)), F.col(f"{name}_low")).cast("decimal(38,0)")


def parts_as_double(name: str) -> Column:
    """The total as double, whatever its size."""
    apart = F.col(f"{name}_high").cast("double") * float(LOW_DIGITS) + F.col(f"{name}_low").cast("double")
    return F.coalesce(total_of_parts(name).cast("double"), apart)


def exact_mean(total: str | Column, count: str | Column) -> Column:
    """An exact integer sum, converted to double, divided by a count.

    ``avg`` on ``decimal(38,0)`` keeps only four decimals and overflows at 35
    digits; averaging doubles depends on the order of addition.  Summing
    exactly and dividing once gives the same answer on every run.
    """
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    return total.cast("double") / count


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    denominator = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(denominator != 0, numerator.cast("double") / denominator)
