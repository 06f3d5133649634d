"""Learned views of addresses: scam-likeness scores and behaviour clusters.

Features are per-address aggregates over the transaction table, computed in
one shuffle; training uses Spark ML (logistic regression, k-means), which
runs distributed over the feature rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.time import utc_hour_of_day
from ledgerscope.operators.graph import cut_lineage
from ledgerscope.operators.validity import valid

FEATURES = (
    "in_count",
    "in_value",
    "senders",
    "out_count",
    "out_value",
    "recipients",
    "avg_gas_price",
    "active_days",
    "zero_value_share",
    "hour_spread",
)


def address_features(tx: DataFrame) -> DataFrame:
    """Per-address activity: incoming and outgoing counts and log values, counterparties,
    mean gas price paid, active span in days, share of zero-value receipts and the spread
    of active hours.  Valid rows have an integer block_number, an amount and a valid time."""
    rows = valid(tx, ["block_number", "value", "block_timestamp", "gas_price"])
    common = [F.col("value").cast("double").alias("v"), F.col("block_timestamp").alias("ts"), "gas_price"]
    incoming = rows.where(F.col("to_address").isNotNull()).select(
        F.col("to_address").alias("address"), F.col("from_address").alias("other"), F.lit(1).alias("inbound"), *common
    )
    outgoing = rows.where(F.col("from_address").isNotNull()).select(
        F.col("from_address").alias("address"), F.col("to_address").alias("other"), F.lit(0).alias("inbound"), *common
    )
    both = incoming.unionByName(outgoing)
    is_in = F.col("inbound") == 1
    agg = both.groupBy("address").agg(
        F.count_if(is_in).alias("in_count"),
        F.sum(F.when(is_in, F.col("v"))).alias("in_v"),
        F.count_distinct(F.when(is_in, F.col("other"))).alias("senders"),
        F.count_if(~is_in).alias("out_count"),
        F.sum(F.when(~is_in, F.col("v"))).alias("out_v"),
        F.count_distinct(F.when(~is_in, F.col("other"))).alias("recipients"),
        F.avg(F.when(~is_in, F.col("gas_price").cast("double"))).alias("gp"),
        ((F.max("ts") - F.min("ts")) / 86400.0).alias("active_days"),
        F.avg(F.when(is_in, (F.col("v") == 0).cast("double"))).alias("zero_value_share"),
        F.stddev_pop(utc_hour_of_day("ts")).alias("hour_spread"),
    )
    return agg.select(
        "address",
        F.log1p("in_count").alias("in_count"),
        F.log1p(F.coalesce("in_v", F.lit(0.0))).alias("in_value"),
        F.log1p("senders").alias("senders"),
        F.log1p("out_count").alias("out_count"),
        F.log1p(F.coalesce("out_v", F.lit(0.0))).alias("out_value"),
        F.log1p("recipients").alias("recipients"),
        F.log1p(F.coalesce("gp", F.lit(0.0))).alias("avg_gas_price"),
        F.log1p("active_days").alias("active_days"),
        F.coalesce("zero_value_share", F.lit(0.0)).alias("zero_value_share"),
        F.coalesce("hour_spread", F.lit(0.0)).alias("hour_spread"),
    )


def _holdout(address_col: str = "address", every: int = 5) -> F.Column:
    """A stable one-in-``every`` split by address fingerprint."""
    return F.pmod(F.xxhash64(address_col), F.lit(every)) == 0


def scam_address_classifier(tx: DataFrame, reports: DataFrame, every: int = 5) -> DataFrame:
    """Score every recipient address for scam-likeness with logistic regression.

    Labels: a recipient is positive when it equals a registry address after
    trimming and lower-casing (ledger addresses are lower-case).  One address
    in ``every`` (by fingerprint) is held out of training; classes are
    weighted by their inverse frequency.  Output: address, is_listed,
    held_out, score (probability of the positive class).
    """
    listed = (
        reports.select(F.explode("addresses").alias("a"))
        .select(F.lower(F.regexp_replace("a", r"^\s+|\s+$", "")).alias("address"))
        .distinct()
        .withColumn("is_listed", F.lit(True))
    )
    feats = address_features(tx).where(F.col("in_count") > 0)
    data = cut_lineage(  # training reads the rows many times
        feats.join(listed, "address", "left")
        .withColumn("is_listed", F.coalesce("is_listed", F.lit(False)))
        .withColumn("label", F.col("is_listed").cast("double"))
        .withColumn("held_out", _holdout())
    )
    train = data.where(~F.col("held_out"))
    positive_share = train.agg(F.avg("label")).first()[0] or 0.0
    w_pos = 0.5 / positive_share if positive_share > 0 else 1.0
    w_neg = 0.5 / (1.0 - positive_share) if positive_share < 1 else 1.0
    weighted = train.withColumn("w", F.when(F.col("label") == 1, w_pos).otherwise(w_neg))
    weighted = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(weighted)
    model = LogisticRegression(weightCol="w", regParam=0.01, maxIter=100).fit(weighted)
    return data.select("address", "is_listed", "held_out", logistic_score(model, FEATURES).alias("score"))


def logistic_score(model: LogisticRegressionModel, features: Sequence[str]) -> Column:
    """Probability of the positive class as an expression of the feature columns.

    ``model.transform`` sends the fitted model to the executors, and with it the
    session it came from, which fails once that session holds an ``Observation``.
    """
    margin = reduce(add, (F.col(c) * float(w) for c, w in zip(features, model.coefficients)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-margin))


def address_behaviour_clusters(tx: DataFrame, blocks: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster addresses by activity profile with k-means on standardised features.

    Features are those of :func:`address_features` plus the log of blocks
    mined, so exchanges (many counterparties both ways), miners (mined blocks,
    payouts), contracts and bots (regular hours, uniform gas) separate.
    Output: address, cluster and the unscaled-log features.
    """
    mined = (
        blocks.where(F.col("miner").isNotNull())
        .dropDuplicates(["hash"])
        .groupBy(F.col("miner").alias("address"))
        .agg(F.log1p(F.count(F.lit(1))).alias("mined_blocks"))
    )
    feats = address_features(tx).join(mined, "address", "left").withColumn(
        "mined_blocks", F.coalesce("mined_blocks", F.lit(0.0))
    )
    feats = cut_lineage(feats)  # training reads the rows many times
    cols = [*FEATURES, "mined_blocks"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select("address", F.col("cluster").cast("int").alias("cluster"), *cols)
