"""From raw documents to token ids, in five stages that each read what the one before has written.

``run(spark, root)`` applies them to the ``documents`` table of an input root.
A stage takes (spark, docs, root).  All but the last return the columns of
``documents``; null texts and empty tables pass through every stage that does
not reject them, and further columns are carried along.  Stages reject single
rows, so document ids may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import byte_bpe, decontamination, language, near_duplicates, secrets
from ledgerscope.llm.queries import ROW_ID, numbered_rows, vocabulary, without
from ledgerscope.operators.screen import screened
from ledgerscope.operators.skew import salted_join
from ledgerscope.session import kept
from ledgerscope.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    rows = numbered_rows(docs)
    return without(rows, language.identify_language(rows, language.train(rows), key=ROW_ID).where("NOT kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    rows = numbered_rows(docs)
    found = near_duplicates.near_duplicates(rows, key=ROW_ID).select(ROW_ID, "component_id")
    found = kept(found.join(rows.select(ROW_ID, "doc_id"), ROW_ID))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_ID)
    groups = found.groupBy("component_id").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = kept(groups.select("component_id", F.col(f"first.{ROW_ID}").alias("first")))
    return without(rows, salted_join(found, first, "component_id", ROW_ID).where(F.col(ROW_ID) != F.col("first")))


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    rows = numbered_rows(docs)
    return without(rows, decontamination.find_leaks(rows, read_table(spark, root, "benchmark"), key=ROW_ID))


def secrets_redacted(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets in the documents that hold any; ``n_chars`` follows the new text."""
    ledger = secrets.scan(docs)
    found = kept(ledger.where(F.size("findings") > 0).select("blob").distinct()).withColumnRenamed("blob", "_blob")
    likely, others = screened(docs.withColumn("_blob", secrets.blob_of("text")), found, "_blob")
    joined = likely.join(found.withColumn("_found", F.lit(True)), "_blob", "left")
    text = F.when(F.col("_found"), secrets.redact(F.col("text"))).otherwise(F.col("text"))
    masked = others.select(*docs.columns).unionByName(joined.withColumn("text", text).select(*docs.columns))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every remaining document, and a digest of what they decode to: (doc_id, ids, decoded_sha256)."""
    decoded = byte_bpe.encode(docs, vocabulary("byte_bpe_50k.tiktoken"), decoded=True)
    return decoded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language ID", known_languages),
    ("MinHash near-dedup", one_of_each),
    ("benchmark decontamination", no_benchmark_leaks),
    ("secret scans", secrets_redacted),
    ("byte-level BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; each stage's result is written and read again."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
