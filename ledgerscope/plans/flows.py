"""Who pays whom: value between kinds of addresses, and addresses that share payers with reported scams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.text import empty_as_null
from ledgerscope.functions.time import utc_month
from ledgerscope.operators.ranking import add_parts, sum_in_parts, total_of_parts
from ledgerscope.operators.skew import salted_join
from ledgerscope.operators.validity import valid_for

# An address has the first of these roles that fits.
ROLES = ("scam", "contract", "miner")
ACCOUNT, CREATION = "account", "creation"


def address_roles(contracts: DataFrame, blocks: DataFrame, reports: DataFrame) -> DataFrame:
    """(address, role) of every listed contract, miner and reported scam; all others are ordinary accounts."""
    holders = (reports.select(F.explode("addresses").alias("address")), contracts.select("address"), blocks.select(F.col("miner").alias("address")))
    listed = reduce(DataFrame.unionByName, (rows.withColumn("rank", F.lit(i)) for i, rows in enumerate(holders)))
    first = listed.where("address IS NOT NULL").groupBy("address").agg(F.min("rank").alias("rank"))
    return first.select("address", F.get(F.array(*map(F.lit, ROLES)), "rank").alias("role"))


def monthly_value_flow_by_role(tx: DataFrame, contracts: DataFrame, blocks: DataFrame, reports: DataFrame) -> DataFrame:
    """Transactions and value per UTC month and roles of sender and recipient.

    Transactions are summed per pair of addresses before roles are looked up.
    Those without a recipient create a contract.  A total that needs more than
    38 digits is NULL.
    """
    pairs = (
        valid_for(tx, "scam_value")
        .groupBy(utc_month("block_timestamp").alias("month"), "from_address", empty_as_null("to_address").alias("to_address"))
        .agg(F.count(F.lit(1)).alias("n"), *sum_in_parts("value", "value"))
    )
    roles = address_roles(contracts, blocks, reports)
    known = salted_join(pairs, roles.toDF("from_address", "sender"), "from_address", "to_address", "left")
    known = salted_join(known, roles.toDF("to_address", "recipient"), "to_address", "from_address", "left")
    recipient = F.when(F.col("to_address").isNull(), CREATION).otherwise(F.coalesce("recipient", F.lit(ACCOUNT)))
    return (
        known.groupBy("month", F.coalesce("sender", F.lit(ACCOUNT)).alias("sender_role"), recipient.alias("recipient_role"))
        .agg(F.sum("n").alias("tx_count"), *add_parts("value"))
        .select("month", "sender_role", "recipient_role", "tx_count", total_of_parts("value").alias("total_value"))
        .orderBy("month", "sender_role", "recipient_role")
    )


def _normalised(address: str) -> Column:
    """Without surrounding spaces and in lower case; NULL if nothing is left."""
    return empty_as_null(F.lower(F.trim(F.col(address))))


def scam_suspects_by_shared_payers(tx: DataFrame, reports: DataFrame) -> DataFrame:
    """Unreported addresses that are paid by the payers of reported scams.

    A payer's scam share is the part of all addresses it pays that are
    reported; ``risk`` is the mean share of an address's payers.
    """
    payments = valid_for(tx, "scam_value").select(_normalised("from_address").alias("payer"), _normalised("to_address").alias("address"))
    links = payments.where("payer != address").distinct()
    reported = reports.select(F.explode("addresses").alias("address")).select(_normalised("address").alias("address"))
    reported = reported.where("address IS NOT NULL").distinct().withColumn("reported", F.lit(True))
    judged = links.join(reported, "address", "left")
    shares = judged.groupBy("payer").agg((F.count_if("reported") / F.count(F.lit(1))).alias("share"))
    paid = salted_join(judged.where("reported IS NULL").select("payer", "address"), shares, "payer", "address")
    return (
        paid.groupBy("address")
        .agg(F.count(F.lit(1)).alias("payers"), F.count_if(F.col("share") > 0).alias("scam_payers"), F.avg("share").alias("risk"))
        .where("scam_payers > 0")
        .orderBy(F.col("risk").desc(), "address")
    )
