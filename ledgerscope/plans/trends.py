"""Trends on monthly series: growth fit, forecast and anomalous months.

A monthly series has one row per month, so these work on a few hundred rows
whatever the size of the ledger; the heavy part is the aggregation that
builds the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.time import months_between_starts
from ledgerscope.plans.activity import monthly_tx_count
from ledgerscope.plans.gas import monthly_avg_gas_price


def _log_points(tx: DataFrame) -> DataFrame:
    counts = monthly_tx_count(tx)
    first = counts.select(F.min("month")).scalar()
    return counts.select(
        "month",
        months_between_starts(F.col("month"), first).cast("double").alias("x"),
        F.ln("tx_count").alias("y"),
    )


def _fit(points: DataFrame) -> DataFrame:
    """Ordinary least squares of y on x: months, intercept, slope, r2 (NULL where undefined)."""
    s = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    n, sx, sy, sxx, sxy, syy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy", "syy"))
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    cov = n * sxy - sx * sy
    slope = F.when((n >= 2) & (vx > 0), cov / vx)
    intercept = F.when(slope.isNotNull(), (sy - slope * sx) / n)
    r2 = F.when(slope.isNotNull() & (vy > 1e-12 * F.greatest(F.abs(syy), F.lit(1.0))), (cov * cov) / (vx * vy))
    return s.select(
        n.cast("bigint").alias("months"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        (F.exp(slope) - 1).alias("monthly_growth"),
        r2.alias("r2"),
    )


def monthly_activity_trend_fit(tx: DataFrame) -> DataFrame:
    """Exponential growth fit of monthly transaction counts: ln(count) = intercept + slope * months."""
    return _fit(_log_points(tx))


def monthly_volume_forecast(tx: DataFrame, horizon: int = 6) -> DataFrame:
    """Transaction counts forecast for the ``horizon`` months after the last month.

    The exponential trend fitted by :func:`monthly_activity_trend_fit` is
    re-anchored at the last observed month (so the forecast continues from
    the latest level rather than the long-run average) and extended by its
    fitted monthly growth.  Columns: month, months_ahead, forecast_count.
    """
    points = _log_points(tx)
    slope = F.coalesce(_fit(points).select("slope").scalar(), F.lit(0.0))
    last = points.orderBy(F.col("x").desc()).limit(1)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead")
    return (
        last.select("month", "y", slope.alias("slope"), ahead)
        .select(
            F.add_months("month", F.col("months_ahead")).alias("month"),
            F.col("months_ahead").cast("int").alias("months_ahead"),
            F.exp(F.col("y") + F.col("slope") * F.col("months_ahead")).alias("forecast_count"),
        )
        .orderBy("month")
    )


def gas_price_anomaly_months(tx: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Months whose mean gas price is more than ``threshold`` median absolute deviations from the median."""
    series = monthly_avg_gas_price(tx)
    m = series.select(F.median("avg_gas_price")).scalar()
    mad = series.select(F.median(F.abs(F.col("avg_gas_price") - m))).scalar()
    deviation = F.when(mad != 0, F.abs(F.col("avg_gas_price") - m) / mad)
    return series.select(
        "month",
        "avg_gas_price",
        deviation.alias("deviation"),
        F.coalesce(deviation > threshold, F.lit(False)).alias("is_anomaly"),
    ).orderBy("month")
