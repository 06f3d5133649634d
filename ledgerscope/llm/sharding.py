"""Shards of equal document counts that keep linked documents together, by balanced label propagation.

Linked documents move, round by round, to the shard that holds most of their
neighbours, as far as that shard's quota allows.  The first copy of a text
starts in a shard that has room for all copies; other documents start anywhere.
Documents without links then fill the shards to exactly equal counts.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.session import kept

# Rounds until documents have settled; a run that needs more says so.
MAX_ROUNDS = 60
# While documents move, a shard may hold this share above its quota, not
# counting those that want to leave it.  Their final number is exact.
SLACK = 1.05
# Movers into a shard are admitted in this many lots, as long as they fit.
LOTS = 1024
# Documents numbered by one task at a time.
ROWS_PER_BUCKET = 20_000


def pack(sizes: dict[int, int], quotas: list[int]) -> list[tuple[int, int, int, int, int, int]]:
    """Room for groups of equal texts, as (size, groups from, to, copies from, to, shard).

    ``sizes`` gives the number of groups of each size.  From the largest on,
    each group goes whole to the fullest shard that can hold it.  A group that
    fits into none is cut, and fills the emptiest shards.
    """
    free, plan = list(quotas), []
    for size, count in sorted(sizes.items(), reverse=True):
        done = 0
        for s in sorted(range(len(free)), key=free.__getitem__):
            if whole := min(count - done, free[s] // size):
                plan.append((size, done, done + whole, 0, size, s))
                done += whole
                free[s] -= whole * size
        for group in range(done, count):
            at = 0
            while at < size:
                s = max(range(len(free)), key=free.__getitem__)
                part = min(size - at, free[s])
                plan.append((size, group, group + 1, at, at + part, s))
                at += part
                free[s] -= part
    return plan


def equal_text_links(facts: DataFrame, quotas: list[int]) -> tuple[DataFrame, DataFrame]:
    """Links (u, v) from each copy of a text to the first one, and the shard (node, start) where that one starts.

    A text with more copies than fit into a shard has a first copy in each shard that it needs.
    """
    n = sum(quotas)
    groups = facts.groupBy("content").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("node")).where("size > 1")
    groups = kept(_numbered(kept(groups), "size", "group", n).drop("node"))
    sizes = {r["size"]: r["n"] for r in groups.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = ("size", "group_from", "group_to", "copy_from", "copy_to", "start")
    plan = facts.sparkSession.createDataFrame(pack(sizes, quotas), ", ".join(f"{c} bigint" for c in names))
    copies = kept(_numbered(kept(facts.select("content", "node").join(groups, "content")), "content", "copy", n))
    inside = "group >= group_from AND group < group_to AND copy >= copy_from AND copy < copy_to"
    copies = kept(copies.join(F.broadcast(plan), "size").where(inside).select("content", "node", F.col("start").cast("int").alias("start")))
    first = kept(copies.groupBy("content", "start").agg(F.min("node").alias("v")))
    links = copies.join(first, ["content", "start"]).where("node != v").select(F.col("node").alias("u"), "v")
    return links, first.select(F.col("v").alias("node"), "start")


def _propagate(links: DataFrame, quotas: list[int], starts: DataFrame | None = None) -> DataFrame:
    """(node, shard) of every linked node once no more move; ``starts`` (node, start) places some at first."""
    both = kept(links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))))
    # Two linked nodes must not swap places for ever: nodes take turns, by the side on which most neighbours lie.
    turns = both.groupBy("u").agg((F.sum(F.signum(F.col("u") - F.col("v"))) > 0).cast("int").alias("turn"))
    # Each side starts evenly spread, so that where one follows the other, shards stay even.
    spread = _numbered(turns.withColumnRenamed("u", "node"), "turn", "place", sum(quotas))
    anywhere = (F.col("place") % len(quotas)).cast("int")
    if starts is not None:
        spread, anywhere = spread.join(starts, "node", "left"), F.coalesce("start", anywhere)
    labels = kept(spread.select("node", "turn", anywhere.alias("shard")))
    idle = 0
    for round_ in range(1, MAX_ROUNDS + 1):
        votes = both.join(labels.select(F.col("node").alias("v"), "shard"), "v").groupBy("u", "shard").agg(F.count(F.lit(1)).alias("n"))
        best = votes.groupBy(F.col("u").alias("node")).agg(
            F.max(F.struct("n", F.negative("shard").alias("s"))).alias("best"),
            F.map_from_entries(F.collect_list(F.struct("shard", "n"))).alias("votes"),
        )
        wishes = labels.where(F.col("turn") == round_ % 2).join(best, "node")
        wishes = wishes.where(F.col("best.n") > F.coalesce(F.try_element_at("votes", "shard"), F.lit(0)))
        lot = F.pmod(F.xxhash64("node", F.lit(round_)), F.lit(LOTS))
        wishes = kept(wishes.select("node", "shard", F.negative("best.s").alias("to"), lot.alias("lot")))
        held = {r["shard"]: r["n"] for r in labels.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
        leaving = {r["shard"]: r["n"] for r in wishes.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
        room = [int(q * SLACK) - held.get(s, 0) + leaving.get(s, 0) for s, q in enumerate(quotas)]
        upto = Window.partitionBy("to").orderBy("lot").rowsBetween(Window.unboundedPreceding, 0)
        lots = wishes.groupBy("to", "lot").agg(F.count(F.lit(1)).alias("n")).withColumn("total", F.sum("n").over(upto))
        fits = F.col("total") <= F.get(F.array(*map(F.lit, room)), F.col("to"))
        moves = kept(wishes.join(lots.where(fits).select("to", "lot"), ["to", "lot"]).select("node", "to"))
        idle = idle + 1 if moves.isEmpty() else 0
        if idle == 2:
            break
        if idle == 0:
            moved = labels.join(moves, "node", "left")
            labels = kept(moved.select("node", "turn", F.coalesce("to", "shard").alias("shard")))
    else:
        warnings.warn(f"documents still moved between shards after {MAX_ROUNDS} rounds; more links are cut than need be")
    return labels.select("node", "shard")


def _numbered(rows: DataFrame, group: str, name: str, n: int) -> DataFrame:
    """Number the rows of every group from 0 without gaps, many tasks per group."""
    buckets = n // ROWS_PER_BUCKET + 1
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("node"), F.lit(buckets)))
    sizes = rows.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy("node"))
    numbered = rows.withColumn("_row", within).join(starts, [group, "_bucket"])
    return numbered.withColumn(name, F.col("_start") + F.col("_row") - 1).drop("_bucket", "_row", "_start")


def _pick(values: list[int], index: str | Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("bigint") for v in values]), index)


def shard_documents(
    docs: DataFrame, shards: int = 16, links: DataFrame | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Assign every document to a shard: (key, size, text_crc32, shard, slot), one row per input row.

    Shards differ by at most one document, and ``slot`` numbers a shard's
    documents from 0 without gaps.  ``links`` (u, v) names pairs of keys to
    keep together; without it, documents of equal text are linked, and parted
    only where no shard has room for all of them.  ``size``
    is the text's UTF-8 length plus one; a null text counts as empty.  Null
    keys and repeated rows are placed like any other row; links reach every
    row that has the key.  Other columns of ``docs`` do not matter.
    """
    content = F.coalesce(docs[text], F.lit(""))
    facts = docs.select(
        F.monotonically_increasing_id().alias("node"),
        docs[key].alias("key"),
        (F.octet_length(content) + 1).cast("bigint").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(content, 256)).alias("content"),
    )
    facts = kept(facts)
    n = facts.count()
    quotas = [n // shards + (s < n % shards) for s in range(shards)]
    starts = None
    if links is None:
        pairs, starts = equal_text_links(facts, quotas)
    else:
        first = kept(facts.groupBy("key").agg(F.min("node").alias("node")))
        ends = links.join(first.toDF("u", "a"), "u").join(first.toDF("v", "b"), "v").select(F.col("a").alias("u"), F.col("b").alias("v"))
        same = facts.join(first.withColumnRenamed("node", "v"), "key").select(F.col("node").alias("u"), "v")
        pairs = ends.unionByName(same).where("u != v").distinct()
    labels = _propagate(kept(pairs), quotas, starts)

    settled = kept(_numbered(labels, "shard", "slot", n).where(F.col("slot") < _pick(quotas, "shard")).select("node", "shard", "slot"))
    held = {r["shard"]: r["n"] for r in settled.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    free = [q - held.get(s, 0) for s, q in enumerate(quotas)]
    starts = [sum(free[:s]) for s in range(shards)]
    rest = facts.select("node").join(settled, "node", "left_anti").withColumn("all", F.lit(0))
    rest = _numbered(rest, "all", "place", n)
    # the shard whose free places hold this number: the last that starts at or before it and is not full
    open_ = [s for s in range(shards) if free[s]] or [0]
    passed = F.size(F.filter(F.array(*[F.lit(starts[s]) for s in open_]), lambda start: start <= F.col("place")))
    shard = F.get(F.array(*map(F.lit, open_)), passed - 1)
    slot = F.col("place") - _pick(starts, shard) + _pick([held.get(s, 0) for s in range(shards)], shard)
    placed = kept(settled.unionByName(rest.select("node", shard.alias("shard"), slot.alias("slot"))))
    return facts.join(placed, "node").select(
        F.col("key").alias(key), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("bigint").alias("slot")
    )
