"""Document quality: fixed rules, then a calibrated classifier trained on labelled documents.

The classifier is a logistic regression on hashed word and character n-grams.
It is fitted with Spark ML on a bounded sample, calibrated on held-out rows,
and scores all documents in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import lists, text_slices
from ledgerscope.llm.hashing import mix, prefix_sums, span_hashes, text_bytes, window_hashes, word_bounds
from ledgerscope.session import kept

# Labelled documents that are used to fit and calibrate, at most.
TRAINING_ROWS = 6_000
HELD_OUT_SHARE = 0.25
WORD_BUCKETS = 512
CHARACTER_BUCKETS = 1024
# Keep a document whose calibrated probability of being good is at least this.
THRESHOLD = 0.5

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated five-word runs of a text."""
    raw = text_bytes(text)
    starts, ends = word_bounds(raw)
    if not len(starts):
        return 0, 0, int(SYMBOLS[raw].sum()), 0, 0
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    runs = window_hashes(span_hashes(prefix_sums(raw), starts, ends), REPEAT_WINDOW)
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    edges = np.zeros(len(starts) + 1, dtype=np.int64)
    repeated = np.flatnonzero(counts[which] > 1) if len(runs) else np.empty(0, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + REPEAT_WINDOW, -1)
    return (
        len(starts),
        int((characters[ends] - characters[starts]).sum()),
        int(SYMBOLS[raw].sum()),
        len(lines) - len(set(lines)),
        int((np.cumsum(edges[:-1]) > 0).sum()),
    )


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed words, word pairs and character triples."""
    raw = text_bytes(text)
    starts, ends = word_bounds(raw)
    found = span_hashes(prefix_sums(raw), starts, ends)
    grams = np.concatenate([found, window_hashes(found, 2)])
    by_word = np.bincount((grams % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS)
    wide = raw.astype(np.int64)
    triples = np.bincount((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * 0x9E3779B1 >> 13 & (CHARACTER_BUCKETS - 1), minlength=CHARACTER_BUCKETS)
    return np.sqrt(np.concatenate([by_word / max(1, by_word.sum()), triples / max(1, triples.sum())])).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> tuple[np.ndarray, float]:
    """Weights and intercept whose logistic value is the calibrated probability of a good document.

    At most TRAINING_ROWS labelled documents take part, chosen by a hash of
    their key.  Null labels are left out.  With labels of one class only, or
    none, every document gets the probability 1 (or 0 if all are bad).
    """
    chosen = labels.select(labels[key].alias("key"), labels[label].cast("double").alias("label")).dropna().dropDuplicates(["key"])
    chosen = kept(chosen.orderBy(F.xxhash64("key"), "key").limit(TRAINING_ROWS))
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text")).join(chosen, "key")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows = lists([features(t).tobytes() for t in part.column("text").to_pylist()], np.float32, pa.float32())
            yield pa.RecordBatch.from_arrays([part.column("part"), part.column("label"), rows], names=["part", "label", "x"])

    part = (F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1000)) / 1000).alias("part")
    rows = kept(texts.select(part, "label", "text").mapInArrow(run, "part double, label double, x array<float>"))
    classes = [r[0] for r in rows.select("label").distinct().collect()]
    if len(classes) < 2:
        return np.zeros(WORD_BUCKETS + CHARACTER_BUCKETS), -50.0 if classes == [0.0] else 50.0
    rows = rows.select("part", "label", array_to_vector("x").alias("features"))
    fit = LogisticRegression(regParam=1e-4, maxIter=60).fit(rows.where(F.col("part") >= HELD_OUT_SHARE))
    weights, intercept = fit.coefficients.toArray(), fit.intercept
    held_out = rows.where(F.col("part") < HELD_OUT_SHARE)
    if held_out.select("label").distinct().count() == 2:
        # Platt scaling: the margin's own logistic regression on rows the weights have not seen
        # The weights are applied by hand: a fitted model drags its session along to the executors.
        each = F.zip_with(vector_to_array("features"), F.lit(weights.tolist()), lambda x, w: x * w)
        margin = F.aggregate(each, F.lit(float(intercept)), lambda a, x: a + x)
        scaled = held_out.select("label", array_to_vector(F.array(margin)).alias("features"))
        scale = LogisticRegression(regParam=1e-3).fit(scaled)
        slope = max(scale.coefficients[0], 1e-3)
        weights, intercept = weights * slope, intercept * slope + scale.intercept
    return weights, intercept


def judge(docs: DataFrame, model: tuple[np.ndarray, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures, score and verdict of every whole text, one row per input row.

    Output: (key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, probability, kept).  A null or wordless text has no words and
    fails the base rules.  Null keys, repeated rows and other columns of
    ``docs`` do not matter.
    """
    weights, intercept = model
    weights = weights.astype(np.float32)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = part.column("text").to_pylist()
            counts = np.array([measure(t) for t in texts], dtype=np.int64).reshape(-1, len(names))
            margins = np.array([float(features(t) @ weights) + intercept for t in texts])
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), *map(pa.array, counts.T.copy()), pa.array(1 / (1 + np.exp(-margins)))], names=["key", *names, "probability"]
            )

    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {source.schema['key'].dataType.simpleString()}, " + ", ".join(f"{n} bigint" for n in names) + ", probability double"
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    judged = source.mapInArrow(run, schema).withColumn("base_failed", failed)
    return judged.select(
        F.col("key").alias(key), *names, "base_failed", "probability", (~failed & (F.col("probability") >= THRESHOLD)).alias("kept")
    )
