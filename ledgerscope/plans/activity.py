"""Activity over time: monthly and daily transaction series.

All series are keyed by UTC calendar periods computed from epoch seconds by
day arithmetic, so they do not depend on the session time zone.  Months are
a tiny key space, so every aggregation here combines map-side and shuffles
only one partial row per month and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.time import utc_day, utc_month
from ledgerscope.operators.ranking import exact_mean, safe_ratio, total_as_double
from ledgerscope.operators.validity import valid, valid_for


def monthly_tx_count(tx: DataFrame) -> DataFrame:
    """Transactions per UTC month; a row counts when its block_timestamp is valid.

    Columns: month date, tx_count bigint; in month order.
    """
    rows = valid_for(tx, "monthly_count").select(utc_month("block_timestamp").alias("month"))
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("tx_count")).orderBy("month")


def monthly_avg_value(tx: DataFrame) -> DataFrame:
    """Mean value per UTC month, zero amounts included: exact sum as double over the count."""
    rows = valid_for(tx, "monthly_value").select(utc_month("block_timestamp").alias("month"), "value")
    return (
        rows.groupBy("month")
        .agg(total_as_double("value").alias("s"), F.count(F.lit(1)).alias("n"))
        .select("month", exact_mean("s", "n").alias("avg_value"))
        .orderBy("month")
    )


def daily_tx_count(tx: DataFrame) -> DataFrame:
    """Transactions per UTC calendar day (valid block_timestamp)."""
    rows = valid_for(tx, "monthly_count").select(utc_day("block_timestamp").alias("day"))
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("tx_count")).orderBy("day")


def address_first_seen(tx: DataFrame) -> DataFrame:
    """Earliest valid block time at which each address sent or received anything."""
    rows = valid_for(tx, "monthly_count").select("block_timestamp", F.explode(F.array("from_address", "to_address")).alias("address"))
    first = rows.where(F.col("address").isNotNull()).groupBy("address").agg(F.min("block_timestamp").alias("first"))
    return first.select("address", F.timestamp_seconds("first").alias("first_seen"))


def monthly_cohort_retention(tx: DataFrame) -> DataFrame:
    """How many addresses of each cohort are active per UTC month; a cohort is a first active month.

    Transactions are read once and reduced to the distinct months of every
    address, which then also tell its first one.
    """
    rows = valid_for(tx, "monthly_count").select(
        utc_month("block_timestamp").alias("month"), F.explode(F.array("from_address", "to_address")).alias("address")
    )
    active = rows.where("address IS NOT NULL").distinct()
    cohort = F.min("month").over(Window.partitionBy("address")).alias("cohort_month")
    counts = active.select(cohort, "month").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_addresses"))
    # everyone is active in the first month
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_addresses"))).over(Window.partitionBy("cohort_month"))
    return (
        counts.withColumn("cohort_size", size)
        .withColumn("retention", F.col("active_addresses") / F.col("cohort_size"))
        .orderBy("cohort_month", "month")
    )


def monthly_active_addresses(tx: DataFrame) -> DataFrame:
    """Distinct non-null senders and recipients per UTC month."""
    rows = valid_for(tx, "monthly_count").select(
        utc_month("block_timestamp").alias("month"), "from_address", "to_address"
    )
    return (
        rows.groupBy("month")
        .agg(
            F.count_distinct("from_address").alias("active_senders"),
            F.count_distinct("to_address").alias("active_recipients"),
        )
        .orderBy("month")
    )


def monthly_contract_creations(tx: DataFrame) -> DataFrame:
    """Contract-creating transactions (no recipient) per UTC month and their distinct creators."""
    rows = valid_for(tx, "monthly_count").where(
        F.col("to_address").isNull() | (F.col("to_address") == "")
    )
    return (
        rows.groupBy(utc_month("block_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("creations"), F.count_distinct("from_address").alias("creators"))
        .orderBy("month")
    )


def monthly_self_transfer_summary(tx: DataFrame) -> DataFrame:
    """Self-transfers per UTC month: count, exact value and share of the month's valid rows."""
    rows = valid_for(tx, "scam_value")
    is_self = (
        F.col("from_address").isNotNull()
        & F.col("to_address").isNotNull()
        & (F.col("from_address") == F.col("to_address"))
    )
    return (
        rows.groupBy(utc_month("block_timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(is_self).alias("self_transfers"),
            F.coalesce(
                F.sum(F.when(is_self, F.col("value"))), F.lit(0).cast("decimal(38,0)")
            ).alias("self_value"),
        )
        .select(
            "month",
            "self_transfers",
            F.col("self_value").cast("decimal(38,0)").alias("self_value"),
            safe_ratio("self_transfers", "n").alias("share"),
        )
        .orderBy("month")
    )


def monthly_value_running_total(tx: DataFrame) -> DataFrame:
    """Exact value per UTC month and the running total since the first month.

    The running sum is a window over the monthly series, which has one row per
    month; a window without partitioning is fine on a series that small.
    """
    monthly = (
        valid_for(tx, "monthly_value")
        .groupBy(utc_month("block_timestamp").alias("month"))
        .agg(F.sum("value").alias("month_value"))
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month",
        F.col("month_value").cast("decimal(38,0)").alias("month_value"),
        F.sum("month_value").over(w).cast("decimal(38,0)").alias("cumulative_value"),
    ).orderBy("month")


def monthly_tx_growth(tx: DataFrame) -> DataFrame:
    """Month-over-month change in transaction counts.

    prev_tx_count is the count of the calendar month immediately before; a
    self-join on ``month - 1`` keeps a gap month from borrowing an older count.
    """
    counts = monthly_tx_count(tx)
    prev = counts.select(
        F.add_months("month", 1).alias("month"), F.col("tx_count").alias("prev_tx_count")
    )
    return (
        counts.join(prev, "month", "left")
        .select(
            "month",
            "tx_count",
            "prev_tx_count",
            ((F.col("tx_count") - F.col("prev_tx_count")) / F.col("prev_tx_count")).alias("growth"),
        )
        .orderBy("month")
    )


def monthly_zero_value_share(tx: DataFrame) -> DataFrame:
    """Share of valid transactions per UTC month that moved no value."""
    rows = valid_for(tx, "monthly_value")
    return (
        rows.groupBy(utc_month("block_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("tx_count"), F.count_if(F.col("value") == 0).alias("zero_value_count"))
        .select("month", "tx_count", "zero_value_count", safe_ratio("zero_value_count", "tx_count").alias("share"))
        .orderBy("month")
    )


def value_magnitude_histogram(tx: DataFrame) -> DataFrame:
    """Counts and exact totals of non-negative amounts by order of magnitude in wei.

    magnitude is the digit count without leading zeros minus one; zero is -1.
    """
    rows = valid(tx, ["value"]).where(F.col("value") >= 0)
    digits = F.length(F.col("value").cast("string"))
    magnitude = F.when(F.col("value") == 0, F.lit(-1)).otherwise(digits - 1).cast("int")
    return (
        rows.groupBy(magnitude.alias("magnitude"))
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("value").cast("decimal(38,0)").alias("total_value"))
        .orderBy("magnitude")
    )
