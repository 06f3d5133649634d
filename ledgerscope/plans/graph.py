"""The transfer graph: PageRank, connected components and taint propagation from scam addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.graph import bounded_reach, connected_components, cut_lineage, pagerank
from ledgerscope.operators.validity import valid
from ledgerscope.session import kept


def _both_ends(df: DataFrame) -> DataFrame:
    return df.where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull())


def address_pagerank(tx: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every address over distinct sender-to-recipient links of valid rows.

    Nodes are all non-null senders and recipients of valid rows (integer
    block_number, amount value); links are distinct pairs of different
    addresses, unweighted.  Addresses with no outgoing link spread their rank
    evenly over all nodes.
    """
    rows = valid(tx, ["block_number", "value"]).select("from_address", "to_address")
    linked = F.coalesce(F.col("from_address") != F.col("to_address"), F.lit(False))
    links = rows.where(linked).select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
    # the ends of self-transfers and one-sided rows take part as nodes, linked elsewhere or not
    loops = rows.where(~linked).select(F.explode(F.array("from_address", "to_address")).alias("node")).where("node IS NOT NULL")
    ranks = pagerank(links, damping, isolated=loops)
    return ranks.select(F.col("node").alias("address"), "rank")


def address_connected_components(tx: DataFrame) -> DataFrame:
    """Each address with the smallest address of its component and the component size.

    Links join the sender and recipient of rows with an integer block_number
    and both addresses present, direction ignored.
    """
    rows = _both_ends(valid(tx, ["block_number"]))
    edges = rows.select(F.col("from_address").alias("u"), F.col("to_address").alias("v"))
    labels = kept(connected_components(edges))
    sizes = kept(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return labels.join(sizes, "component").select(F.col("node").alias("address"), "component", "size")


def scam_taint_hops(tx: DataFrame, reports: DataFrame, max_hops: int = 3) -> DataFrame:
    """Hop distance from any listed scam address along value-carrying links, up to ``max_hops``.

    Links go from sender to recipient of rows with an integer block_number
    and a positive amount.  Seeds (hops 0) are reported only when they take
    part in some link.
    """
    rows = _both_ends(valid(tx, ["block_number", "value"])).where(F.col("value") > 0)
    links = cut_lineage(rows.select(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).distinct())
    linked = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))).distinct()
    seeds = cut_lineage(reports.select(F.explode("addresses").alias("node")).distinct().join(linked, "node", "left_semi"))
    reached = bounded_reach(seeds, links, max_hops)
    return reached.select(F.col("node").alias("address"), F.col("hops").cast("int").alias("hops"))
