"""Reading the scam registry: the nested JSON document and the flat CSV form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.text import parse_integer
from ledgerscope.sinks.registry_csv import READ_OPTIONS

REPORT_STRUCT = (
    "struct<id: bigint, name: string, url: string, coin: string, category: string, "
    "subcategory: string, addresses: array<string>, reporter: string, status: string>"
)
DOCUMENT_SCHEMA = f"result map<string, {REPORT_STRUCT}>"

# Ids are parsed after reading; MALFORMED holds the text of a row with too few or too many fields.
MALFORMED = "malformed"
FLAT_SCHEMA = (
    "id string, name string, url string, coin string, category string, "
    f"subcategory string, address string, reporter string, status string, {MALFORMED} string"
)


def read_registry_document(spark: SparkSession, path: str) -> DataFrame:
    """Registry documents (each one JSON object with a ``result`` map) with a declared schema.

    A multi-line document is parsed by one task per file, so large registries
    should be split over several files; the registry is small in practice.
    """
    return spark.read.schema(DOCUMENT_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").json(path)


def read_registry_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a flat registry: headerless nine-field CSV, one row per listed address.

    Quote-aware and multi-line, so a field holding a comma, quote or line
    break comes back as written.  ``id`` is NULL in rows to reject: those
    whose id is no integer or that do not have nine fields.
    """
    options = {**READ_OPTIONS, "columnNameOfCorruptRecord": MALFORMED}
    found = spark.read.schema(FLAT_SCHEMA).options(**options).csv(path)
    return found.withColumn("id", F.when(F.col(MALFORMED).isNull(), parse_integer("id"))).drop(MALFORMED)


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """The usable rows of a flat registry, see :func:`read_registry_rows`."""
    return read_registry_rows(spark, path).where("id IS NOT NULL")
