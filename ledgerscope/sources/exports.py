"""Readers for raw CSV export lines, with a quarantine for the lines they reject.

The exports were written by a tool that splits on every comma and ignores
quotes, so these readers do the same: the field count is the layout check.
Spark's CSV ``DROPMALFORMED`` mode is not used because what it drops depends
on which columns a query selects.  Lines are read as text, cleaned of one
trailing carriage return and a leading byte-order mark, and split with
``split(line, ',', -1)``, which keeps empty trailing fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.text import empty_as_null, parse_amount, parse_epoch_seconds, parse_integer
from ledgerscope.sources.tables import BLOCK_COLUMNS, CONTRACT_COLUMNS, TRANSACTION_COLUMNS

KIND_COLUMNS = {"transactions": TRANSACTION_COLUMNS, "blocks": BLOCK_COLUMNS, "contracts": CONTRACT_COLUMNS}
KIND_FIELDS = {kind: len(columns) for kind, columns in KIND_COLUMNS.items()}

TRANSACTION_FIELDS = KIND_FIELDS["transactions"]
BLOCK_FIELDS = KIND_FIELDS["blocks"]
CONTRACT_FIELDS = KIND_FIELDS["contracts"]


def clean_line(line: str | Column = "line") -> Column:
    """The line without one trailing carriage return and a leading byte-order mark."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "\r\\z", ""), "\\A\ufeff", "")


def split_fields(line: str | Column = "line") -> Column:
    """Fields of a cleaned line: every comma splits, quotes are not special."""
    return F.split(clean_line(line), ",", -1)


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Export lines whose file lies under ``<kind>/``, with their split fields."""
    return lines.where(F.col("file").startswith(f"{kind}/")).withColumn("fields", split_fields())


def _field(i: int) -> Column:
    return empty_as_null(F.get(F.col("fields"), i))


# Where a header line repeats its column's own name, and what that name is.
HEADER_FIELD = {"transactions": (0, "hash"), "blocks": (1, "hash"), "contracts": (0, "address")}
LOADED = "loaded"


def line_outcome(kind: str, fields: str = "fields") -> Column:
    """What becomes of a line of one export: ``loaded``, or why not.

    ``blank`` if nothing is left of it, ``field_count`` for a wrong number of
    fields, ``header`` for a line of column names.
    """
    at, name = HEADER_FIELD[kind]
    f = F.col(fields)
    return (
        F.when((F.size(f) == 1) & (F.get(f, 0) == ""), "blank")
        .when(F.size(f) != KIND_FIELDS[kind], "field_count")
        .when(F.get(f, at) == name, "header")
        .otherwise(LOADED)
    )


def read_export_rows(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Every line of one export's CSV files: its ``outcome`` and its fields as text.

    ``kind`` is ``transactions``, ``blocks`` or ``contracts``.  Empty fields
    are NULL, and so are all fields of a line that is not loaded.  Large
    uncompressed files are read by many tasks.
    """
    lines = spark.read.text(path, lineSep="\n").select(split_fields("value").alias("fields"))
    judged = lines.withColumn("outcome", line_outcome(kind))
    values = {c: F.when(F.col("outcome") == LOADED, _field(i)) for i, c in enumerate(KIND_COLUMNS[kind])}
    return judged.select("outcome", *[value.alias(c) for c, value in values.items()])


def export_fields(rows: DataFrame, kind: str, *more: str) -> DataFrame:
    """The columns ``more`` and one text column per field of split lines; empty fields become NULL."""
    return rows.select(*more, *[_field(i).alias(c) for i, c in enumerate(KIND_COLUMNS[kind])])


def read_export_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The loaded lines of one export's CSV files, every field as text, as the analyses take it."""
    return read_export_rows(spark, path, kind).where(F.col("outcome") == LOADED).drop("outcome")


def read_transaction_lines(lines: DataFrame) -> DataFrame:
    """Typed transactions from lines with exactly fifteen fields.

    Header lines stay, with NULL numbers; empty fields become NULL.
    """
    rows = lines_of_kind(lines, "transactions").where(F.size("fields") == TRANSACTION_FIELDS)
    return rows.select(
        "file",
        "line_no",
        _field(0).alias("hash"),
        parse_integer(_field(3)).alias("block_number"),
        _field(5).alias("from_address"),
        _field(6).alias("to_address"),
        parse_amount(_field(7)).alias("value"),
        parse_integer(_field(8)).alias("gas"),
        parse_amount(_field(9)).alias("gas_price"),
        parse_epoch_seconds(_field(11)).alias("block_timestamp"),
    )


def _is_block_row() -> Column:
    return (F.size("fields") == BLOCK_FIELDS) & (F.get(F.col("fields"), 1) != "hash")


def _is_contract_row() -> Column:
    return (F.size("fields") == CONTRACT_FIELDS) & (F.get(F.col("fields"), 0) != "address")


def read_block_lines(lines: DataFrame) -> DataFrame:
    """Typed blocks from lines with exactly nineteen fields, header lines dropped anywhere."""
    rows = lines_of_kind(lines, "blocks").where(_is_block_row())
    return rows.select(
        "file",
        "line_no",
        parse_integer(_field(0)).alias("number"),
        _field(1).alias("hash"),
        _field(9).alias("miner"),
        parse_integer(_field(12)).alias("size"),
        parse_epoch_seconds(_field(16)).alias("timestamp"),
    )


def read_contract_lines(lines: DataFrame) -> DataFrame:
    """Typed contracts from lines with exactly six fields, header lines dropped.

    A quoted selector list holding commas splits into more fields and is
    rejected, as the export's own reader would.
    """
    rows = lines_of_kind(lines, "contracts").where(_is_contract_row())
    return rows.select(
        "file",
        "line_no",
        _field(0).alias("address"),
        _field(3).alias("is_erc20"),
        parse_integer(_field(5)).alias("block_number"),
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every line the three readers reject, with the reason.

    Reasons, in order: ``blank`` (nothing left after cleaning),
    ``field_count`` (wrong number of fields for its kind), ``header`` (a
    block or contract header line), and ``unknown_kind`` for files outside
    the three export folders.  Together with the readers' rows, every line
    appears exactly once.
    """
    kind = F.split(F.col("file"), "/", 2).getItem(0)
    expected = F.create_map(*(x for k, n in KIND_FIELDS.items() for x in (F.lit(k), F.lit(n))))[kind]
    fields = split_fields()
    reason = (
        F.when(expected.isNull(), F.lit("unknown_kind"))
        .when(clean_line() == "", F.lit("blank"))
        .when(F.size(fields) != expected, F.lit("field_count"))
        .when((kind == "blocks") & (F.get(fields, 1) == "hash"), F.lit("header"))
        .when((kind == "contracts") & (F.get(fields, 0) == "address"), F.lit("header"))
    )
    return lines.select("file", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())

