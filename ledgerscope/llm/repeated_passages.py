"""Removal of passages that occur earlier in the corpus, with a sparse, distributed suffix array.

Only suffixes at anchors are sorted.  An anchor is the smallest 32-byte block
hash in some 100-byte window, so equal windows always share one.  Splitters
that Spark samples range-partition the suffixes by their leading block, then
by the rest of what their windows cover; each partition sorts locally, key by
key, and compares neighbours.  That settles every anchor whose whole
surroundings repeat.  Where only part of them can repeat, at the ends of a
shared passage and at partition boundaries, the windows are compared one by
one across all partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import lists, text_slices
from ledgerscope.llm.hashing import mix, prefix_sums, span_hashes, text_bytes
from ledgerscope.session import kept

WINDOW = 100
BLOCK = 32
# Windows of one anchor, and bits that hold a position within a chunk.
REACH = WINDOW - BLOCK + 1
PLACE_BITS = 20
CHUNK = (1 << PLACE_BITS) - WINDOW


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor's leading block hash, hash of its surroundings, first window and number of windows."""
    parts = [_anchors(raw[i : i + CHUNK + WINDOW - 1], i) for i in range(0, max(1, len(raw) - WINDOW + 1), CHUNK)]
    return tuple(np.concatenate(column) for column in zip(*parts))


def _anchors(raw: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    if len(raw) < WINDOW:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    sums = prefix_sums(raw)
    at = np.arange(len(raw) - BLOCK + 1)
    blocks = span_hashes(sums, at, at + BLOCK)
    low = (blocks >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | at.astype(np.uint64)
    span = 1
    while 2 * span <= REACH:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[: len(raw) - WINDOW + 1], low[REACH - span :])
    place = (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    count = np.diff(np.append(first, len(place)))
    place = place[first]
    around = mix(span_hashes(sums, first, first + count + WINDOW - 1) + (place - first).astype(np.uint64))
    return blocks[place], around, first + offset, count


def _suffixes(docs: DataFrame) -> DataFrame:
    """(lead, rest, key, first, n): one row per anchor of every text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 2 << 20):
            found = [anchors(text_bytes(t)) for t in part.column("text").to_pylist()]
            lead, rest, first, n = (np.concatenate(c) for c in zip(*found))
            owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(lead.view(np.int64)),
                    pa.array(rest.view(np.int64)),
                    part.column("key").take(pa.array(owner)),
                    pa.array(first << 8 | n),
                ],
                names=["lead", "rest", "key", "windows"],
            )

    return docs.where("key IS NOT NULL").mapInArrow(run, f"lead bigint, rest bigint, key {_type(docs)}, windows bigint")


def _type(docs: DataFrame) -> str:
    return docs.schema["key"].dataType.simpleString()


def _compare_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep sorted suffixes whose windows repeat (``whole``) or may repeat.

    Rows of one leading block stay together while batches arrive, but the
    rows of a repeated (lead, rest) leave at once, so only distinct
    surroundings are held.  The first and last block of a partition may go on
    in its neighbours and always leave as unsettled.
    """
    previous = None  # last row's lead and rest, and the earliest key and windows of that pair
    waiting: list[pa.RecordBatch] = []  # distinct surroundings of the current leading block
    at_edge = True

    def release(settled: bool) -> Iterator[pa.RecordBatch]:
        if waiting and not (settled and sum(w.num_rows for w in waiting) == 1):
            yield from waiting
        waiting.clear()

    for batch in batches:
        if batch.num_rows == 0:
            continue
        lead, rest, windows = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("lead", "rest", "windows"))
        key = batch.column("key").to_numpy(zero_copy_only=False)
        new_lead = np.concatenate([[previous is None or lead[0] != previous[0]], lead[1:] != lead[:-1]])
        new_pair = new_lead | np.concatenate([[previous is None or rest[0] != previous[1]], rest[1:] != rest[:-1]])
        # the earliest occurrence of each row's pair; a repeated input row is no earlier than itself
        start = np.maximum.accumulate(np.where(new_pair, np.arange(len(lead)), -1))
        first_key = np.where(start >= 0, key[start], key[0] if previous is None else previous[2])
        first_windows = np.where(start >= 0, windows[start], windows[0] if previous is None else previous[3])
        whole = ~new_pair & ((key != first_key) | (windows != first_windows))
        out = pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("windows"), batch.column("lead"), pa.array(whole)],
            names=["key", "windows", "lead", "whole"],
        )
        group = np.cumsum(new_lead)
        distinct = np.bincount(group, weights=~whole, minlength=group[-1] + 1)
        inner = (group > (0 if not new_lead[0] else 1)) & (group < group[-1])
        keep = whole | (inner & (distinct[group] > 1))
        if keep.any():
            yield out.filter(pa.array(keep))
        # blocks that touch this batch's ends
        head = ~whole & ~inner & (group < group[-1])
        tail = ~whole & (group == group[-1])
        if new_lead[0]:
            yield from release(settled=not at_edge)
            at_edge = previous is None
        if head.any():
            waiting.append(out.filter(pa.array(head)))
        if group[-1] > (1 if new_lead[0] else 0):
            yield from release(settled=not at_edge)
            at_edge = False
        waiting.append(out.filter(pa.array(tail)))
        previous = (lead[-1], rest[-1], first_key[-1], first_windows[-1])
    yield from release(settled=False)


def _windows(marked: DataFrame) -> DataFrame:
    """(lead, window, key, at): a hash of every window of the unsettled anchors of each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 2 << 20):
            for i, text in enumerate(part.column("text").to_pylist()):
                packed = part.column("windows")[i].values.to_numpy(zero_copy_only=False)
                leads = part.column("leads")[i].values.to_numpy(zero_copy_only=False)
                first, n = packed >> 8, packed & 255
                at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                hashes = span_hashes(prefix_sums(text_bytes(text)), at, at + WINDOW)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(leads, n)),
                        pa.array(hashes.view(np.int64)),
                        part.column("key").take(pa.array(np.full(len(at), i))),
                        pa.array(at),
                    ],
                    names=["lead", "window", "key", "at"],
                )

    return marked.mapInArrow(run, f"lead bigint, window bigint, key {_type(marked)}, at bigint")


def _mark_later(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted windows, keep those equal to the one before; also a partition's first and last, as ``edge`` 0 and 1."""
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lead, window = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("lead", "window"))
        same = np.zeros(batch.num_rows, dtype=bool)
        same[1:] = (lead[1:] == lead[:-1]) & (window[1:] == window[:-1])
        if last is None:
            yield _with_edge(batch.slice(0, 1), 0)
        else:
            same[0] = (lead[0], window[0]) == tuple(last.column(c)[0].as_py() for c in ("lead", "window"))
        yield _with_edge(batch.filter(pa.array(same)), None)
        last = batch.slice(batch.num_rows - 1, 1)
    if last is not None:
        yield _with_edge(last, 1)


def _with_edge(batch: pa.RecordBatch, edge: int | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.array([edge] * batch.num_rows, pa.int32())], names=[*batch.schema.names, "edge"]
    )


def _later_windows(windows: DataFrame, parts: int) -> DataFrame:
    """(key, windows) of every window that equals an earlier one, found by sorting and comparing neighbours.

    A run of equal windows may go on in the next partition.  Each partition's
    first and last window, two rows per partition, tell where it does.
    """
    order = ["lead", "window", "key", "at"]
    ranges = windows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    marked = kept(ranges.mapInArrow(_mark_later, f"{_columns(windows)}, edge int"))
    edges = marked.where("edge IS NOT NULL").orderBy(*order, "edge").toArrow().to_pylist()
    carried = [b for a, b in zip(edges, edges[1:]) if (a["edge"], b["edge"]) == (1, 0) and all(a[c] == b[c] for c in ("lead", "window"))]
    joined = windows.sparkSession.createDataFrame([tuple(r[c] for c in order) for r in carried], windows.select(order).schema)
    later = marked.where("edge IS NULL").select(order).unionByName(joined)
    return later.select("key", (F.shiftleft("at", 8) + 1).alias("windows"))


def _columns(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def _cut(texts: DataFrame) -> DataFrame:
    """(key, n_bytes, removed, kept): each text without the bytes that its repeated windows cover."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sizes, spans, rest = [], [], []
            for text, repeats in zip(part.column("text").to_pylist(), part.column("repeats")):
                raw = text_bytes(text)
                edges = np.zeros(len(raw) + 1, dtype=np.int32)
                if repeats.is_valid:
                    packed = repeats.values.to_numpy(zero_copy_only=False)
                    np.add.at(edges, packed >> 8, 1)
                    np.add.at(edges, (packed >> 8) + (packed & 255) + WINDOW - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                sizes.append(len(raw))
                spans.append(np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tobytes())
                rest.append(raw[~gone].tobytes())
            columns = [part.column("key"), pa.array(sizes, pa.int64()), lists(spans, np.int64, pa.int64()), pa.array(rest, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n_bytes", "removed", "kept"])

    return texts.mapInArrow(run, f"key {_type(texts)}, n_bytes bigint, removed array<bigint>, kept binary")


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte covered by a 100-byte string that also starts earlier in the corpus.

    Earlier means in a text with a smaller key, or before it in the same text;
    strings are judged on the input and never cross texts.  Output: (key,
    n_bytes, removed, kept), one row per input row, where ``removed`` lists the
    first byte of each removed run and the byte after it in turn, and ``kept``
    holds the remaining bytes.  A null text counts as empty.  A row with a null
    key is returned whole and not compared.  Keys should be unique; exact
    repeats of a row do not remove each other.  Other columns do not matter.
    """
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    order = ["lead", "rest", "key", "windows"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = _suffixes(texts).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    found = kept(ranges.mapInArrow(_compare_neighbours, f"key {_type(texts)}, windows bigint, lead bigint, whole boolean"))

    unsettled = found.where("NOT whole").groupBy("key")
    unsettled = kept(unsettled.agg(F.collect_list("windows").alias("windows"), F.collect_list("lead").alias("leads")))
    later = _later_windows(kept(_windows(texts.join(unsettled, "key"))), parts)
    repeats = found.where("whole").select("key", "windows").unionByName(later)
    repeats = kept(repeats.groupBy("key").agg(F.collect_list("windows").alias("repeats")))
    return _cut(texts.join(repeats, "key", "left").select("key", "text", "repeats")).withColumnRenamed("key", key)
