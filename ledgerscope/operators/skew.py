"""Joins whose hot keys are dealt over several tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 8


def share_of(spread: str, salts: int = SALTS) -> Column:
    """The share, from 0, that a row of a key belongs to, by a hash of ``spread``."""
    return F.pmod(F.hash(spread), F.lit(salts))


def every_share(salts: int = SALTS) -> Column:
    """One row for each share."""
    return F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))


def salted_join(rows: DataFrame, lookup: DataFrame, on: str, spread: str, how: str = "inner", salts: int = SALTS) -> DataFrame:
    """Join many ``rows`` with at most one ``lookup`` row per key, splitting every key's rows over ``salts`` tasks.

    The rows of a key are dealt by a hash of ``spread``, and the lookup row is
    copied to each share.  Adaptive execution cannot split a hot key when the
    other side is an aggregate; this does not depend on it.  ``how`` is
    ``inner``, ``left`` or ``left_semi``.
    """
    dealt = rows.withColumn("_share", share_of(spread, salts))
    return dealt.join(lookup.withColumn("_share", every_share(salts)), [on, "_share"], how).drop("_share")
