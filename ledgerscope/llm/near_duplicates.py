"""Near-duplicate documents by min-max hashing, confirmed on their full sets of word windows.

Each permutation gives two signature values, its minimum and its maximum over
the document's windows, so half the hash evaluations fill the same signature.
Documents that agree on all values of a band become candidates.  Equal sets
are one node from the start, and nodes of a bucket are compared with the
bucket's first node, never all with all.  Links that this star of comparisons
can miss are then searched among the nodes that could still have one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import lists, text_slices
from ledgerscope.llm.hashing import LOWER, mix, text_bytes, window_hashes, word_hashes
from ledgerscope.operators.graph import connected_components
from ledgerscope.operators.skew import salted_join
from ledgerscope.session import kept

WINDOW_WORDS = 5
# Linked if 100 * common windows >= SIMILARITY_PERCENT * windows of either.
SIMILARITY_PERCENT = 75
# 64 permutations give 128 values in 32 bands of four; a pair exactly at the
# similarity misses every band with a probability of about 5 in a million.
PERMUTATIONS = 64
PERMUTATIONS_PER_BAND = 2

_FACTORS = np.random.default_rng(5).integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
_SHORT = np.uint64(0x5851F42D4C957F2D)


def windows(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's word windows; a text of fewer words is one window."""
    words = word_hashes(LOWER[text_bytes(text)])
    if 0 < len(words) < WINDOW_WORDS:
        return mix(window_hashes(words, len(words)) ^ _SHORT)
    return np.unique(window_hashes(words, WINDOW_WORDS))


def fingerprint(found: np.ndarray) -> bytes:
    """128 bits that name a set of windows."""
    return np.array([mix(found).sum(dtype=np.uint64), mix(found ^ _SHORT).sum(dtype=np.uint64)], dtype=">u8").tobytes()


def band_keys(found: np.ndarray) -> bytes:
    """One packed 64-bit key per band of min and max values."""
    low, high = np.full(PERMUTATIONS, 2**64 - 1, dtype=np.uint64), np.zeros(PERMUTATIONS, dtype=np.uint64)
    for i in range(0, len(found), 2048):
        permuted = _FACTORS[:, None] * found[i : i + 2048]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    values = np.stack([low, high], axis=1).reshape(-1, 2 * PERMUTATIONS_PER_BAND)
    return (window_hashes_by_row(values) ^ mix(np.arange(len(values), dtype=np.uint64) + _SHORT)).tobytes()


def window_hashes_by_row(values: np.ndarray) -> np.ndarray:
    """One order-sensitive hash per row of a matrix."""
    total = np.zeros(len(values), dtype=np.uint64)
    for column in values.T:
        total = mix(total + column)
    return total


def _sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, n_shingles, node, bands); documents without words have no node."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = [windows(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([fingerprint(s) if len(s) else None for s in sets], pa.binary()),
                    lists([band_keys(s) if len(s) else b"" for s in sets], np.int64, pa.int64()),
                ],
                names=["key", "n_shingles", "node", "bands"],
            )

    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {source.schema['key'].dataType.simpleString()}, n_shingles bigint, node binary, bands array<bigint>"
    return source.mapInArrow(run, schema)


def _window_sets(docs: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """(node, windows) of the documents named in ``wanted``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = [windows(t) for t in part.column("text").to_pylist()]
            names = pa.array([fingerprint(s) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([names, lists([s.tobytes() for s in sets], np.int64, pa.int64())], names=["node", "windows"])

    source = docs.select(docs[key].alias("key"), docs[text].alias("text")).join(wanted, "key", "left_semi")
    return source.select("text").mapInArrow(run, "node binary, windows array<bigint>")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (u, v) whose full window sets are similar enough."""
    pairs = kept(pairs)
    both = pairs.join(sets.select(F.col("node").alias("u"), F.col("windows").alias("a")), "u")
    both = both.join(sets.select(F.col("node").alias("v"), F.col("windows").alias("b")), "v")
    common = F.size(F.array_intersect("a", "b"))
    sizes = both.select("u", "v", common.alias("common"), (F.size("a") + F.size("b")).alias("sizes"))
    return kept(sizes.where(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * SIMILARITY_PERCENT).select("u", "v"))


def _missed(crowded: DataFrame, sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of nodes from different components that could still be linked, among the nodes of mixed buckets.

    Every set is ordered from its rarest window to its most common one.  The
    first window that two sets share, in that order, has all their common
    windows behind it in both, so its place bounds the overlap.  Linked sets
    therefore share a window near the start of both, where those of edited
    copies differ, and no link is lost.
    """
    placed = crowded.join(labels, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_nodes = kept(placed.join(mixed.where("low != high"), "bucket").select("node", "component").distinct())
    each = kept(sets.join(open_nodes, "node").select("node", "component", F.explode("windows").alias("w")))
    common = kept(each.groupBy("w").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"))
    ranked = F.sort_array(F.collect_list(F.struct(F.coalesce("holders", F.lit(1)).alias("holders"), "w")))
    ordered = each.join(common, "w", "left").groupBy("node", "component").agg(ranked.alias("ranked"))
    starts = ordered.select("node", "component", F.size("ranked").alias("n"), F.posexplode("ranked").alias("at", "x"))
    starts = starts.where((F.col("n") - F.col("at")) * 100 >= F.col("n") * SIMILARITY_PERCENT).where("x.holders > 1")
    starts = kept(starts.select("node", "component", "n", (F.col("n") - F.col("at")).alias("rest"), "x.w"))

    # The largest component at a window is never compared with itself.
    largest = starts.groupBy("w", "component").agg(F.count(F.lit(1)).alias("nodes")).groupBy("w")
    largest = largest.agg(F.max(F.struct("nodes", "component")).alias("top"), F.count(F.lit(1)).alias("components"))
    largest = largest.where("components > 1").select("w", F.col("top.component").alias("largest"))
    left = kept(salted_join(starts, largest, "w", "node").where("component != largest"))
    right = starts.select("w", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "n", "rest")])
    once = (F.col("other_component") == F.col("largest")) | (F.col("node") < F.col("other_node"))
    # common * 100 >= (n + other_n - common) * SIMILARITY_PERCENT, for the most that can be common
    enough = F.least("rest", "other_rest") * (100 + SIMILARITY_PERCENT) >= (F.col("n") + F.col("other_n")) * SIMILARITY_PERCENT
    pairs = left.join(right, "w").where((F.col("component") != F.col("other_component")) & once & enough)
    return pairs.select(F.least("node", "other_node").alias("u"), F.greatest("node", "other_node").alias("v")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's near-duplicate group: (key, n_shingles, component_id, kept), one row per input row.

    Words are parted by white space and lower-cased in A-Z; a document is its
    set of distinct runs of five words.  ``component_id`` is the smallest key
    reachable over links, and ``kept`` marks the document that has it.  A null
    or wordless text is linked with nothing and kept.  A row with a null key
    is in its text's group but never names it or is kept for it; repeated rows
    get equal results.  Other columns of ``docs`` do not matter.
    """
    sketches = kept(_sketches(docs, key, text))
    nodes = sketches.where(F.col("node").isNotNull()).groupBy("node")
    nodes = kept(nodes.agg(F.min("key").alias("first"), F.any_value("bands").alias("bands")))

    buckets = nodes.where(F.col("first").isNotNull()).select("node", "first", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min(F.struct("first", "node")).alias("head"), F.count(F.lit(1)).alias("n"))
    heads = kept(heads.where("n > 1").select("bucket", F.col("head.node").alias("v")))
    crowded = kept(buckets.join(heads, "bucket"))
    sets = kept(_window_sets(docs, kept(crowded.select(F.col("first").alias("key")).distinct()), key, text).dropDuplicates(["node"]))

    links = _confirmed(crowded.where("node != v").select(F.col("node").alias("u"), "v").distinct(), sets)
    labels = kept(connected_components(links))
    missed = _confirmed(_missed(crowded.select("bucket", "node"), sets, labels), sets)
    if not missed.isEmpty():
        labels = kept(connected_components(links.unionByName(missed)))

    named = labels.join(nodes.select("node", "first"), "node")
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = nodes.select("node", "first").join(kept(labels.join(names, "component").select("node", "component_id")), "node", "left")
    groups = kept(groups.select("node", F.coalesce("component_id", "first").alias("component_id")))
    result = sketches.select("key", "n_shingles", "node").join(groups, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id"))
    result = result.select("key", "n_shingles", component.alias("component_id"))
    alone = F.col("component_id").isNull() | F.coalesce(F.col("key") == F.col("component_id"), F.lit(False))
    return result.select(F.col("key").alias(key), "n_shingles", "component_id", alone.alias("kept"))
