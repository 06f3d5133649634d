"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every row stores its angle to the nearest of a few reference directions.  By
the triangle inequality the angles of two rows to one direction bound the angle
between them, and with their norms their score.  Rows are sorted by angle, so
for each anchor the rows whose bounds reach the scores it needs form one window;
only windows are scored, in exact integers.  Anchors meet all rows in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.batches import widened
from ledgerscope.operators.skew import salted_join
from ledgerscope.session import kept

# Components become integers of this many steps a unit.
STEPS = 256
# Reference directions: this many rows, chosen by a hash of their id.  They change the time, not the result.
REFERENCES = 16
POSITIVES, NEGATIVES = 5, 3
# A negative scores at least this and at most that percentage of its positive.
LOWEST, HIGHEST = 50, 95
BLOCK_ROWS = 4096
# Angles are off by less than this, and doubles hold integers exactly up to there.
ANGLE_SLACK = 1e-6
EXACT = 2.0**53


def integers(vectors: pa.Array, dims: int) -> np.ndarray:
    """A list column as rows of whole numbers, kept as doubles; short rows are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), dims))
    rows[np.arange(dims) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(rows * STEPS)


def angles(rows: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of every row to every direction; a zero row gets a right angle."""
    return np.arccos(np.clip(rows @ directions.T / np.maximum(norms, 1)[:, None], -1, 1))


def _measured(rows: DataFrame, directions: np.ndarray, dims: int) -> DataFrame:
    """Add norm, nearest direction and the angle to it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            x = integers(part.column("vector"), dims)
            norms = np.linalg.norm(x, axis=1)
            found = angles(x, norms, directions)
            near = found.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(norms), pa.array(near), pa.array(found[np.arange(len(x)), near])],
                names=[*part.schema.names, "norm", "near", "angle"],
            )

    return rows.mapInArrow(run, widened(rows, "norm double, near bigint, angle double"))


def _in_blocks(rows: DataFrame, name: str) -> DataFrame:
    """One row per partition: its number and its rows as a list, in their order."""
    fields = rows.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        for part in pa.Table.from_batches(parts).combine_chunks().to_batches() if parts else ():
            packed = pa.StructArray.from_arrays([part.column(c) for c in fields], fields=[part.schema.field(c) for c in fields])
            block = pa.ListArray.from_arrays(pa.array([0, len(packed)], pa.int32()), packed)
            yield pa.RecordBatch.from_arrays([part.column("number").slice(0, 1), block], names=["number", name])

    numbered = rows.withColumn("number", F.spark_partition_id())
    packed = f"array<{rows.schema.simpleString()}>"
    return numbered.mapInArrow(run, f"number int, {name} {packed}")


def windows(floors: np.ndarray, tops: np.ndarray, norms: np.ndarray, own: np.ndarray, angle: np.ndarray, low: float, high: float):
    """First and last place, by sorted ``angle``, of the rows whose score with each anchor can lie between floor and top.

    ``own`` and ``norms`` are the anchors' angles to the same direction and
    their norms; the rows' norms lie between ``low`` and ``high``.
    """

    def widest(scores: np.ndarray, positive: float, negative: float) -> np.ndarray:
        """Angle at which that score is reached, with the row norm that suits each sign."""
        largest = norms * np.where(scores > 0, positive, negative)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(largest > 0, scores / largest, np.sign(scores) * np.inf)
        return np.arccos(np.clip(np.nan_to_num(cosine, nan=0.0, posinf=2, neginf=-2), -1, 1)), cosine > 1 + ANGLE_SLACK

    reach, never = widest(floors, high, low)
    least, _ = widest(tops, low, high)
    # the angle between the two is at least the difference and at most the sum of their angles
    first = np.searchsorted(angle, np.maximum(own - reach, least - own) - ANGLE_SLACK)
    last = np.searchsorted(angle, own + reach + ANGLE_SLACK, side="right")
    return first, np.where(never, first, last)


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores, equal ones by smaller id."""
    order = np.lexsort((ids, -scores))[:most]
    return scores[order], ids[order]


class Positives:
    """The highest-scoring rows of an anchor's own label."""

    def __init__(self, anchor: dict):
        self.id, self.label = anchor["id"], anchor["label"]
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)
        self.floor, self.top = -np.inf, np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        at = np.flatnonzero((labels == self.label) & (scores >= self.floor) & (ids != self.id))
        self.scores, self.ids = best(np.append(self.scores, scores[at]), np.append(self.ids, ids[at]), POSITIVES)
        if len(self.ids) == POSITIVES:
            self.floor = self.scores[-1]

    def rows(self) -> Iterator[tuple]:
        return ((self.id, int(i), int(s)) for i, s in zip(self.ids, self.scores))


class Negatives:
    """For each positive of an anchor, the highest-scoring rows of other labels within its range of scores."""

    def __init__(self, anchor: dict):
        self.id, self.label = anchor["id"], anchor["label"]
        # 100 * negative between LOWEST and HIGHEST times the positive; no score lies there if that is negative
        self.ranges = [
            (p["id"], p["score"], -(-LOWEST * p["score"] // 100), HIGHEST * p["score"] // 100) for p in anchor["positives"] if p["score"] >= 0
        ]
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in self.ranges]
        self.floors = [low for _, _, low, _ in self.ranges]
        self._limit()

    def _limit(self) -> None:
        self.floor = min(self.floors, default=np.inf)
        self.top = max((high for *_, high in self.ranges), default=-np.inf)

    def add(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        at = np.flatnonzero((labels != self.label) & (scores >= self.floor) & (scores <= self.top))
        scores, ids = scores[at], ids[at]
        for i, (_, _, _, high) in enumerate(self.ranges):
            fits = (scores >= self.floors[i]) & (scores <= high)
            if fits.any():
                self.found[i] = best(np.append(self.found[i][0], scores[fits]), np.append(self.found[i][1], ids[fits]), NEGATIVES)
                if len(self.found[i][0]) == NEGATIVES:
                    self.floors[i] = self.found[i][0][-1]
        self._limit()

    def rows(self) -> Iterator[tuple]:
        for (positive, score, _, _), (scores, ids) in zip(self.ranges, self.found):
            yield from ((self.id, positive, score, int(i), int(s)) for i, s in zip(ids, scores))


def _search(anchors: DataFrame, rows: DataFrame, search: Callable, schema: str, directions: np.ndarray, dims: int) -> DataFrame:
    """Let every anchor meet every block of rows; each task returns what its ``search`` objects found."""
    blocks = kept(_in_blocks(anchors, "anchors"))
    most = blocks.agg(F.max("number")).first()[0]
    if most is None:
        return anchors.sparkSession.createDataFrame([], schema)
    each = rows.withColumnRenamed("number", "row_block").withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(most))))
    pairs = salted_join(each, blocks, "number", "row_block").select("number", "anchors", "rows")
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple] = {}
        for part in batches:
            for i in range(part.num_rows):
                number = part.column("number")[i].as_py()
                if number not in known:
                    listed = part.column("anchors")[i].values
                    x = integers(listed.field("vector"), dims)
                    norms = np.linalg.norm(x, axis=1)
                    fields = [n for n in ("id", "label", "positives") if n in listed.type.names]
                    facts = [listed.field(n).to_pylist() for n in fields]
                    known[number] = (x, norms, angles(x, norms, directions), [search(dict(zip(fields, f))) for f in zip(*facts)])
                _meet(*known[number], part.column("rows")[i].values, dims)
        found = [row for *_, searches in known.values() for one in searches for row in one.rows()]
        columns = list(zip(*found)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return pairs.mapInArrow(run, schema)


def _meet(x: np.ndarray, norms: np.ndarray, own: np.ndarray, searches: list, block: pa.StructArray, dims: int) -> None:
    """Score the windows of one block of rows for all anchors of one block."""
    y = integers(block.field("vector"), dims)
    ids, labels, near, angle, sizes = (block.field(n).to_numpy(zero_copy_only=False) for n in ("id", "label", "near", "angle", "norm"))
    exact = np.float64 if norms.max() * sizes.max() < EXACT else np.int64
    x = x.astype(exact)
    edges = np.flatnonzero(np.diff(near, prepend=-1, append=-1))
    for start, end in zip(edges, edges[1:]):
        floors, tops = (np.array([getattr(s, name) for s in searches], dtype=float) for name in ("floor", "top"))
        first, last = windows(floors, tops, norms, own[:, near[start]], angle[start:end], sizes[start:end].min(), sizes[start:end].max())
        wanted = np.flatnonzero(last > first)
        if not len(wanted):
            continue
        low, high = start + first[wanted].min(), start + last[wanted].max()
        scores = (x[wanted] @ y[low:high].astype(exact).T).astype(np.int64)
        for row, i in enumerate(wanted):
            part = slice(start + first[i], start + last[i])
            searches[i].add(scores[row, part.start - low : part.stop - low], ids[part], labels[part])


def _first(found: DataFrame, group: list[str], score: str, row_id: str, most: int) -> DataFrame:
    """The highest scores of each group, ranked from 1, equal ones by smaller id."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.col(score).desc(), row_id))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def mine_hard_negatives(
    embeddings: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row that ``anchors`` selects.

    A score is the inner product of two vectors of whole numbers.  Each anchor's
    POSITIVES best rows of its own label are its positives; each of these gets
    the NEGATIVES best rows of other labels that score between LOWEST and
    HIGHEST percent of it.  Ties go to the smaller id, an anchor is no positive
    of its own.  Rows with a null key, label, vector or component, or one that
    is not finite, take no part, nor do vectors too long for a 64-bit score.
    Shorter vectors are filled up with zeros.  Rows repeated with their key count
    once.  Further columns do not matter.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = embeddings.select(
        embeddings[key].alias("id"), embeddings[label].alias("label"), embeddings[vector].cast("array<double>").alias("vector"), anchors.alias("is_anchor")
    )
    chosen = chosen.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & sound)
    chosen = kept(chosen.dropDuplicates(["id"]))
    count, dims = chosen.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sample = chosen.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).select("vector").toArrow().column("vector").combine_chunks()
    directions = integers(sample, dims)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1)
    if not count:
        directions = np.zeros((1, dims))

    measured = _measured(chosen, directions, dims).where(f"norm < {2.0**31}")
    order = ["near", "angle", "id"]
    rows = measured.drop("is_anchor").repartitionByRange(-(-count // BLOCK_ROWS) or 1, *order).sortWithinPartitions(*order)
    rows = kept(_in_blocks(rows, "rows"))
    asked = kept(measured.where("is_anchor").select("id", "label", "vector"))
    parts = -(-asked.count() // BLOCK_ROWS) or 1

    found = _search(asked.repartition(parts, "id"), rows, Positives, "anchor_id bigint, positive_id bigint, score bigint", directions, dims)
    positives = kept(_first(found, ["anchor_id"], "score", "positive_id", POSITIVES))
    listed = positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives")
    )
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    found = _search(asked.join(listed, "id").repartition(parts, "id"), rows, Negatives, schema, directions, dims)
    ranked = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
