"""Approximate analyses for dashboards: cheap distinct counts, quantiles and frequent senders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.time import utc_month
from ledgerscope.operators.lookups import distinct_addresses
from ledgerscope.operators.validity import valid, valid_for


def monthly_active_senders_approx(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per UTC month (relative error ``rsd``)."""
    rows = valid_for(tx, "monthly_count")
    return (
        rows.groupBy(utc_month("block_timestamp").alias("month"))
        .agg(F.approx_count_distinct("from_address", rsd).alias("approx_senders"))
        .orderBy("month")
    )


def monthly_gas_price_quantiles_approx(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile gas price per UTC month.

    ``percentile_approx`` gives observed values whose rank is within
    n / accuracy of the exact position, but as doubles.  The smallest price of
    the month that rounds to the same double is reported, so it is a real one.
    """
    rows = valid_for(tx, "gas_price").select(utc_month("block_timestamp").alias("month"), "gas_price")
    rounded = F.percentile_approx(F.col("gas_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    found = rows.groupBy("month").agg(rounded.alias("q"))  # one row per month
    named = {name: F.min(F.when(F.col("gas_price").cast("double") == F.get("q", F.lit(i)), F.col("gas_price"))).alias(name)
             for i, name in enumerate(("p50", "p90", "p99"))}
    return rows.join(F.broadcast(found), "month").groupBy("month").agg(*named.values()).orderBy("month")


def top_senders_heavy_hitters_approx(tx: DataFrame, k: int = 10, capacity: int = 20_000) -> DataFrame:
    """The ``k`` most frequent senders, from a summary that tracks at most ``capacity`` of them.

    Estimates are off by no more than 3.5 / ``capacity`` of all rows.
    """
    rows = valid(tx, ["block_number"]).where(F.col("from_address").isNotNull())
    # this aggregate has no Python function yet
    top = rows.agg(F.expr(f"approx_top_k(from_address, {int(k)}, {int(capacity)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("from_address"), F.col("count").alias("est_count")).orderBy(
        F.col("est_count").desc(), "from_address"
    )


def distinct_counterparties_per_contract_approx(tx: DataFrame, contracts: DataFrame, log2_cells: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct callers for every called contract address.

    Callers are summarised per recipient before contracts are looked up, so
    no busy recipient's transactions meet in one task.  The standard error at
    the default size is under 1%.
    """
    rows = valid(tx, ["block_number"]).where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull())
    callers = rows.groupBy("to_address").agg(F.hll_sketch_agg("from_address", F.lit(log2_cells)).alias("sketch"))
    called = callers.join(distinct_addresses(contracts, "address", "to_address"), "to_address", "left_semi")
    return called.select(
        F.col("to_address").alias("address"), F.hll_sketch_estimate("sketch").alias("approx_callers")
    ).orderBy("address")
