"""The monthly series and rankings computed straight from CSV exports, reading each export once.

Splitting text is the costly part, so every export is parsed a single time
and reduced to a summary from which all analyses follow: transactions to one
row per recipient and month, blocks to one row per miner, contracts to one row
per address.  Each summary also counts the lines that could not be used.

Every analysis keeps its own rule for a valid row, so a summary holds one
count and one sum for each rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.text import parse_integer
from ledgerscope.functions.time import utc_month
from ledgerscope.operators.ranking import add_parts, exact_mean, parts_as_double, sum_in_parts, total_of_parts
from ledgerscope.operators.validity import RULES, all_present, typed

TOP = 10


def summarise_transactions(rows: DataFrame) -> DataFrame:
    """Counts and exact sums per (outcome, recipient, UTC month) of parsed export lines.

    ``month`` is NULL where the time is not valid; such rows still count in
    the rankings, which need no time.
    """
    tx = typed(rows, ("block_number", "block_timestamp", "value", "gas", "gas_price"))
    valued, priced, used, moved = (
        all_present(RULES[rule]) for rule in ("monthly_value", "gas_price", "contract_gas", "contract_value")
    )
    to_itself = moved & (F.col("from_address") == F.col("to_address"))
    return tx.groupBy("outcome", "to_address", utc_month("block_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valued).alias("valued"),
        *sum_in_parts(F.when(valued, F.col("value")), "value"),
        F.count_if(priced).alias("priced"),
        *sum_in_parts(F.when(priced, F.col("gas_price")), "price"),
        F.count_if(used).alias("used"),
        F.sum(F.when(used, F.col("gas").cast("decimal(20,0)"))).alias("gas"),
        F.count_if(moved).alias("moved"),
        *sum_in_parts(F.when(moved, F.col("value")), "received"),
        F.count_if(to_itself).alias("to_itself"),
        *sum_in_parts(F.when(to_itself, F.col("value")), "returned"),
    )


def summarise_blocks(rows: DataFrame) -> DataFrame:
    """Lines, valid sizes and their sum per (outcome, miner)."""
    size = parse_integer("size")
    return rows.groupBy("outcome", "miner").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(size).alias("sized"),
        F.sum(size.cast("decimal(20,0)")).cast("decimal(38,0)").alias("total_size"),
    )


def summarise_contracts(rows: DataFrame) -> DataFrame:
    """Lines per (outcome, contract address)."""
    return rows.groupBy("outcome", "address").agg(F.count(F.lit(1)).alias("lines"))


def line_outcomes(summaries: dict[str, DataFrame]) -> DataFrame:
    """How many lines of each export were loaded, and how many were not and why."""
    parts = [
        s.groupBy("outcome").agg(F.sum("lines").alias("lines")).select(F.lit(kind).alias("export"), "outcome", "lines")
        for kind, s in summaries.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("export", "outcome")


def _series(per_month: DataFrame, name: str, total: Column | None = None, average: Column | None = None) -> DataFrame:
    return per_month.where("month IS NOT NULL").select(
        F.lit(name).alias("analysis"),
        "month",
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("address"),
        (F.lit(None) if total is None else total).cast("decimal(38,0)").alias("total"),
        (F.lit(None) if average is None else average).cast("double").alias("average"),
    )


def _ranking(totals: DataFrame, name: str, copies: Column | None = None) -> DataFrame:
    """The largest totals (address, about, total), ranked from 1, ties by address; ``copies`` repeats a row."""
    # a row can fill no more places than there are
    repeats = F.sequence(F.lit(1), F.least(F.lit(1) if copies is None else copies, F.lit(TOP)).cast("int"))
    # a total of more than 38 digits is NULL, so its rounded size comes first
    order = [F.col("about").desc(), F.col("total").desc_nulls_first(), F.col("address")]
    best = totals.withColumn("copy", F.explode(repeats)).orderBy(*order).limit(TOP)
    return best.select(
        F.lit(name).alias("analysis"),
        F.lit(None).cast("date").alias("month"),
        F.row_number().over(Window.orderBy(*order)).alias("rank"),  # over the few best rows
        "address",
        F.col("total").cast("decimal(38,0)").alias("total"),
        F.lit(None).cast("double").alias("average"),
    )


def _totals(summary: DataFrame, counted: str, name: str) -> DataFrame:
    """Total of ``name`` per recipient with at least one counted row."""
    known = summary.where((F.col(counted) > 0) & (F.col("to_address") != ""))
    added = known.groupBy(F.col("to_address").alias("address")).agg(*add_parts(name))
    return added.select("address", parts_as_double(name).alias("about"), total_of_parts(name).alias("total"))


def analyses(transactions: DataFrame, blocks: DataFrame, contracts: DataFrame) -> dict[str, DataFrame]:
    """Four monthly series and three rankings by name, from the summaries of the three exports.

    All have the columns analysis, month, rank, address, total and average,
    NULL where they do not apply.  A contract listed several times weighs its
    transactions as often in the gas series, and is ranked as often.
    """
    loaded = {name: s.where("outcome = 'loaded'") for name, s in (("tx", transactions), ("blocks", blocks), ("contracts", contracts))}
    tx = loaded["tx"]
    # every listing of the summary stands for as many lines as it counts
    listed = loaded["contracts"].where("address != ''").select(F.col("address").alias("to_address"), F.col("lines").alias("listings"))
    monthly = tx.groupBy("month").agg(
        F.sum("lines").alias("lines"), F.sum("valued").alias("valued"), *add_parts("value"),
        F.sum("priced").alias("priced"), *add_parts("price"),
    )
    called = tx.where("used > 0").join(listed, "to_address").groupBy("month").agg(
        F.sum(F.col("gas") * F.col("listings")).alias("gas"), F.sum(F.col("used") * F.col("listings")).alias("used")
    )
    contract_totals = _totals(tx, "moved", "received").join(listed.withColumnRenamed("to_address", "address"), "address")
    miners = loaded["blocks"].where("sized > 0").select(
        F.col("miner").alias("address"), F.col("total_size").cast("double").alias("about"), F.col("total_size").alias("total")
    )
    return {
        "tx_count": _series(monthly, "tx_count", total=F.col("lines")),
        "avg_value": _series(monthly.where("valued > 0"), "avg_value", average=exact_mean(parts_as_double("value"), "valued")),
        "avg_gas_price": _series(monthly.where("priced > 0"), "avg_gas_price", average=exact_mean(parts_as_double("price"), "priced")),
        "avg_contract_gas": _series(called, "avg_contract_gas", average=exact_mean("gas", "used")),
        "top_contracts": _ranking(contract_totals, "top_contracts", F.col("listings")),
        "top_miners": _ranking(miners, "top_miners"),
        "top_self_transfers": _ranking(_totals(tx, "to_itself", "returned"), "top_self_transfers"),
    }
