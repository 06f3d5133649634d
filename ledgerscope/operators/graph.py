"""Iterative graph algorithms on edge DataFrames: components, PageRank, bounded reachability.

Each round is a handful of joins and aggregations.  Rounds that repeat until
convergence cut their lineage with ``checkpoint()`` (written to the shared
``spark.checkpoint.dir``), so a lost executor recomputes one round, not the
whole history, and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.skew import SALTS
from ledgerscope.session import checkpoint_root, kept

# Links from which a sender's are dealt over several tasks.
BUSY = 1000


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _numbered(links: DataFrame, alone: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Number the nodes of ``links`` (u, v): (node, id) of every node, and the links between their numbers.

    Rounds then move numbers in place of long names.  ``alone`` adds nodes
    (column ``node``).  Both ends of a link must be non-null.
    """
    nodes = links.select(F.col("u").alias("node")).unionByName(links.select(F.col("v").alias("node")))
    if alone is not None:
        nodes = nodes.unionByName(alone.select("node"))
    names = kept(nodes.distinct().withColumn("id", F.monotonically_increasing_id()))
    # a written table on one side lets adaptive execution split the links of a hub
    for end in ("u", "v"):
        links = links.join(names.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id")), end).drop(end)
    return names, links.select(F.col("u_id").alias("u"), F.col("v_id").alias("v"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = kept(both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m")))
    larger = both.where(F.col("v") > F.col("u"))
    return larger.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = kept(down.groupBy("u").agg(F.min("v").alias("m")))
    linked = down.join(low, "u").select(F.col("v").alias("u"), "m")
    return linked.unionByName(low).where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    ``edges`` has columns (u, v); self-loops and repeats are allowed.  The
    alternating large-star / small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), converge in
    a logarithmic number of rounds; the node with the smallest label is kept
    as each star's centre.  They run on numbers that stand for the nodes, and
    adaptive execution splits the rows of a hub.  Output: (node, component).
    """
    names, e = _numbered(edges.select("u", "v").where("u IS NOT NULL AND v IS NOT NULL"))
    e = kept(e.where("u != v").distinct())
    before = None
    for _ in range(max_rounds):
        e = kept(_small_star(kept(_large_star(e))))
        # order-free fingerprint of a distinct edge set: equal before and after only at the fixed point
        print_ = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        now = e.agg(F.count(F.lit(1)), print_, F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # now every edge points from a node to its component's centre; centres and lone nodes have none
    stars = e.select(F.col("u").alias("id"), F.col("v").alias("centre"))
    placed = kept(names.join(stars, "id", "left").select("node", F.coalesce("centre", "id").alias("centre")))
    first = kept(placed.groupBy("centre").agg(F.min("node").alias("component")))
    return placed.join(first, "centre").select("node", "component")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 400,
    isolated: DataFrame | None = None,
    steps_per_round: int = 5,
) -> DataFrame:
    """PageRank over a directed, unweighted edge set (src, dst) with dangling mass spread evenly.

    The ranks solve rank(v) = (1 - d)/N + d * (sum over u->v of
    rank(u)/out(u) + sum over dangling u of rank(u)/N).  Because dangling
    mass goes to all nodes evenly, exactly like the teleport term, the
    solution is the linear system x = (1 - d)/N + d * M x (dangling nodes
    simply have no out-links), rescaled to sum to 1.  Each step of that
    iteration reads the previous vector once, so ``steps_per_round`` steps
    make a round: all but the last are chained lazily into one plan, and the
    L1 change of the last decides whether to stop.  Only numbers that stand for
    the nodes move.  ``isolated`` adds nodes (column
    ``node``), with or without edges.  Output: (node, rank).
    """
    spark = edges.sparkSession
    links = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    names, links = _numbered(links, isolated)
    n = names.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    links = kept(links.distinct().select(F.col("u").alias("node"), F.col("v").alias("dst")))
    # The links stay where they are, a busy sender's dealt over several tasks;
    # a step moves only the rank vector and the per-destination partial sums.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    degrees = kept(links.groupBy("node").agg(F.count(F.lit(1)).alias("out")))
    busy = F.col("out") > BUSY
    senders = degrees.select("node", (F.lit(1.0) / F.col("out")).alias("w"), F.when(busy, SALTS).otherwise(1).alias("shares"))
    senders = cut_lineage(senders.repartition(parts, "node"))
    weights = links.join(kept(senders), "node").select("node", "dst", "w", F.pmod(F.hash("dst"), "shares").alias("share"))
    # ranks of addresses that send nothing feed no other, so they are computed once at the end
    inner = weights.join(degrees.select(F.col("node").alias("dst")), "dst", "left_semi").select("node", "share", "dst", "w")
    inner = cut_lineage(inner.repartition(parts, "node", "share"))
    teleport = F.lit((1.0 - damping) / n)

    def inflow(x: DataFrame, over: DataFrame) -> DataFrame:
        shares = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
        flows = over.join(x.select("node", "x", shares), ["node", "share"])
        return flows.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("x") * F.col("w")).alias("inflow"))

    rank = (teleport + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("x")
    x = cut_lineage(senders.select("node", "shares", teleport.alias("x")))
    for _ in range(-(-max_iter // steps_per_round)):
        for _ in range(steps_per_round - 1):
            x = senders.join(inflow(x, inner), "node", "left").select("node", "shares", rank)
        last = cut_lineage(x)
        x = senders.join(inflow(last, inner), "node", "left").select("node", "shares", rank)
        x = cut_lineage(x.join(last.select("node", F.col("x").alias("prev")), "node"))
        delta = x.agg(F.sum(F.abs(F.col("x") - F.col("prev")))).first()[0] or 0.0
        x = x.select("node", "shares", "x")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} steps")
    last = inflow(x, weights).withColumnRenamed("node", "id")
    x = kept(names.join(last, "id", "left").select("node", rank))
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))


def bounded_reach(seeds: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """Shortest hop count (0 for seeds) from any seed along directed edges (src, dst), up to ``max_hops``.

    ``seeds`` has a ``node`` column.  Each hop joins the newly reached
    frontier with the edges and drops nodes already reached, so every node
    is expanded once.  Output: (node, hops).
    """
    reached = seeds.select("node").distinct().withColumn("hops", F.lit(0))
    frontier = reached.select("node")
    for hop in range(1, max_hops + 1):
        step = (
            frontier.join(edges.withColumnRenamed("src", "node"), "node")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
        )
        step = cut_lineage(step)
        reached = reached.unionByName(step.withColumn("hops", F.lit(hop)))
        frontier = step
    return reached
