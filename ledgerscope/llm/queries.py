"""The corpus operators applied to the tables of an input root, each over all of its documents.

Results carry digests of long outputs (token ids, remaining texts, span
lists), so that runs can be compared without storing the outputs themselves.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm import (
    byte_bpe,
    decontamination,
    fill_in_middle,
    language,
    near_duplicates,
    personal_data,
    quality,
    repeated_passages,
    secrets,
    sharding,
    token_counts,
)
from ledgerscope.operators.screen import screened
from ledgerscope.session import checkpoint_root, kept
from ledgerscope.sources.tables import read_table

SHARDS = 16
TOKEN_LIMIT = 2048
# Column that tells rows apart where document ids are missing or repeated.
ROW_ID = "_row_id"


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, item_id, score) of every document that holds a copy of a benchmark item."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    decoded = byte_bpe.encode(read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken"), decoded=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of what remains."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, root, "documents"))
    edge = F.transform("removed", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return cut.select(
        "doc_id",
        "n_bytes",
        F.aggregate(edge, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n_removed"),
        (F.size("removed") / 2).cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, by fixed rules and a classifier trained on the labels."""
    docs = read_table(spark, root, "documents")
    return quality.judge(docs, quality.train(docs, read_table(spark, root, "labels")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Likeliest language of every document and whether it is certain enough to keep."""
    docs = read_table(spark, root, "documents")
    return language.identify_language(docs, language.train(docs))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), vocabulary("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def _written(spans: Column, name: str) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s[name], s["start"], s["end"])), ",")


def _count(spans: Column, name: str, kind: str) -> Column:
    """Number of spans of one kind, as n_<kind>."""
    return F.size(F.filter(spans, lambda s: s[name] == kind)).cast("bigint").alias(f"n_{kind}")


def secret_findings(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document, each distinct text scanned once.

    ``ledger`` is a folder that remembers scanned texts from run to run; without
    one the run starts a ledger of its own.
    """
    docs = read_table(spark, root, "documents")
    ledger = ledger or f"{checkpoint_root(spark)}/secret-ledgers/{uuid.uuid4()}"
    found = secrets.find_secrets(docs, secrets.update_ledger(docs, ledger))
    base = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *[_count(F.col("findings"), "name", kind) for kind in base],
        F.sha2(_written(F.filter("findings", lambda s: s["name"].isin(*base)), "name"), 256).alias("base_sha256"),
        _written(F.col("findings"), "name").alias("spans"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard and a place in it for every document; counts differ by one at most, equal texts stay together."""
    placed = sharding.shard_documents(read_table(spark, root, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    base = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id",
        *[_count(F.col("spans"), "kind", kind) for kind in base],
        F.sha2(_written(F.filter("spans", lambda s: s["kind"].isin(*base)), "kind"), 256).alias("base_sha256"),
        _written(F.col("spans"), "kind").alias("spans"),
    )


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle.to_fill_in_middle(read_table(spark, root, "documents"))
    back = fill_in_middle.from_fill_in_middle(made)
    return back.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ROW_ID for every row that is the same whenever the rows are read.

    Rows of Parquet files are named by their file's number and their place in
    it.  Other rows have no lasting place, so they are written once.
    """
    try:
        places = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:
        return kept(docs.withColumn(ROW_ID, F.monotonically_increasing_id()))
    files = places.select("_file").distinct()  # one row per file, so one task can rank them
    files = kept(files.select("_file", (F.row_number().over(Window.orderBy("_file")) - 1).alias("_number")))
    number = F.shiftleft(F.col("_number").cast("bigint"), 40) + F.col("_place")
    return places.join(F.broadcast(files), "_file").select(*[places[c] for c in docs.columns], number.alias(ROW_ID))


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered ``rows`` that ``rejected`` does not list by ROW_ID, without their numbers."""
    rejected = kept(rejected.select(ROW_ID).distinct())
    likely, others = screened(rows, rejected, ROW_ID)
    return others.unionByName(likely.join(rejected, ROW_ID, "left_anti")).drop(ROW_ID)
