"""Benchmark items that leaked into training documents, word for word or edited.

Every run of three words that a document shares with a test item makes the
passage around it a candidate; a Smith-Waterman alignment of the item with
that passage then scores the copy.  Passages that share the rarest runs are
aligned first, and later ones only where they could score higher.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import text_slices
from ledgerscope.llm.hashing import text_bytes, window_hashes, word_hashes
from ledgerscope.operators.screen import screened
from ledgerscope.session import kept

SEED_WORDS = 3
# Share of the best possible alignment score from which a passage counts as a copy.
THRESHOLD = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
# Words read beyond the item's expected place, for inserted words.
MARGIN = 12
# Bits of the filter that documents are screened with; its size does not depend on the benchmark's.
FILTER_BITS = 23

# Letters, digits and all non-ASCII characters form words; marks, symbols and white space part them.
NO_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def words(text: str | None) -> np.ndarray:
    """Hashes of a text's words, without regard to case and punctuation."""
    return word_hashes(text_bytes((text or "").lower()), NO_WORD)


def align(item: np.ndarray, passage: np.ndarray, least: float = THRESHOLD) -> float:
    """Best local alignment of two word sequences, as a share of the item's score against itself; 0 if under ``least``."""
    if not len(item) or np.isin(item, passage).sum() < least * len(item):
        return 0.0  # too few common words for any alignment to score that much
    steps = np.arange(len(passage) + 1) * GAP
    row, best = np.zeros(len(passage) + 1, dtype=np.int64), 0
    for word in item:
        reached = np.maximum(row + GAP, 0)
        reached[1:] = np.maximum(reached[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(reached - steps) + steps  # gaps along the passage
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


def _seeds(texts: DataFrame, buckets: np.ndarray | None = None) -> DataFrame:
    """(key, seed, at): runs of words of every text; with ``buckets``, only those the filter lets pass."""
    screen = None
    if buckets is not None:
        screen = np.zeros(1 << FILTER_BITS, dtype=bool)
        screen[buckets] = True
        screen = np.packbits(screen)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = None if screen is None else np.unpackbits(screen).view(bool)
        for part in text_slices(batches, "text"):
            owners, seeds, places = [], [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                found = window_hashes(words(text), SEED_WORDS)
                at = np.arange(len(found)) if passes is None else np.flatnonzero(passes[found >> np.uint64(64 - FILTER_BITS)])
                owners.append(np.full(len(at), i))
                seeds.append(found[at].view(np.int64))
                places.append(at)
            keys = part.column("key").take(pa.array(np.concatenate(owners)))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(np.concatenate(seeds)), pa.array(np.concatenate(places), pa.int64())], names=["key", "seed", "at"]
            )

    return texts.mapInArrow(run, f"key {texts.schema['key'].dataType.simpleString()}, seed bigint, at bigint")


def _score(candidates: DataFrame) -> DataFrame:
    """Align each listed item with its passage; keep the copies."""
    kind, item_kind = (candidates.schema[c].dataType for c in ("key", "tries"))
    item_type = item_kind.elementType["item"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows, items, scores = [], [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                own, best = words(text), {}
                for t in part.column("tries")[i].as_py():  # passages with the rarest seeds first
                    item = words(t["item_text"])
                    least = max(THRESHOLD, best.get(t["item"], 0.0))
                    score = align(item, own[max(0, t["low"] - MARGIN) : t["high"] + len(item) + MARGIN], least)
                    if score >= least:
                        best[t["item"]] = score
                rows += [i] * len(best)
                items += best.keys()
                scores += best.values()
            keys = part.column("key").take(pa.array(rows, pa.int64()))
            item_column = pa.array(items, part.schema.field("tries").type.value_type.field("item").type)
            yield pa.RecordBatch.from_arrays([keys, item_column, pa.array(scores, pa.float64())], names=["key", "item", "score"])

    return candidates.mapInArrow(run, f"key {kind.simpleString()}, item {item_type}, score double")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Documents that hold a copy of a benchmark item: (key, item, score), one row per pair.

    ``score`` is the alignment's share of a perfect copy.  A copy that keeps no
    three words in a row, such as one with every third word replaced, has no
    seed and is not found.  Items of fewer than
    three words have no seed and are never found.  Null texts and rows with a
    null key match nothing; repeated rows give one result.  Other columns of
    both tables do not matter.
    """
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text")).where("key IS NOT NULL")
    items = benchmark.select(benchmark[item].alias("key"), benchmark[item_text].alias("text"))
    items = items.where("key IS NOT NULL AND text IS NOT NULL")
    planted = kept(_seeds(items).select(F.col("key").alias("item"), "seed", F.col("at").alias("item_at")))
    bucket = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    buckets = planted.select(bucket.alias("b")).distinct().toPandas()["b"].to_numpy(dtype=np.int64)
    hits = kept(_seeds(texts, buckets))

    # matches of one copy lie on nearly one diagonal, so they make one candidate
    start = F.col("at") - F.col("item_at")
    planted = kept(planted.join(hits.groupBy("seed").agg(F.count(F.lit(1)).alias("uses")), "seed"))
    places = hits.join(planted, "seed").groupBy("key", "item", F.floor(start / MARGIN).alias("place"))
    places = places.agg(F.min("uses").alias("uses"), F.min(start).alias("low"), F.max(start).alias("high"))
    texts_of = items.groupBy(F.col("key").alias("item")).agg(F.min("text").alias("item_text"))
    one = F.struct("uses", "item", "item_text", "low", "high")
    tries = kept(places.join(texts_of, "item").groupBy("key").agg(F.sort_array(F.collect_list(one)).alias("tries")))
    # nearly all texts without a candidate are left out before any of them moves
    likely, _ = screened(texts, tries, "key")
    found = _score(likely.join(tries, "key"))
    found = found.groupBy("key", "item").agg(F.max("score").alias("score"))
    return found.select(F.col("key").alias(key), F.col("item").alias(item), "score")
