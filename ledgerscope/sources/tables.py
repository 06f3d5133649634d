"""Reading the ledger tables from an input root.

The transaction, block and contract exports keep every field as text, so the
readers only locate the tables; each analysis parses the fields it needs by
its own rule (see :mod:`ledgerscope.operators.validity`).  Parquet scans
prune columns, so an analysis reads only what it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRANSACTION_COLUMNS = (
    "hash",
    "nonce",
    "block_hash",
    "block_number",
    "transaction_index",
    "from_address",
    "to_address",
    "value",
    "gas",
    "gas_price",
    "input",
    "block_timestamp",
    "max_fee_per_gas",
    "max_priority_fee_per_gas",
    "transaction_type",
)

BLOCK_COLUMNS = (
    "number",
    "hash",
    "parent_hash",
    "nonce",
    "sha3_uncles",
    "logs_bloom",
    "transactions_root",
    "state_root",
    "receipts_root",
    "miner",
    "difficulty",
    "total_difficulty",
    "size",
    "extra_data",
    "gas_limit",
    "gas_used",
    "timestamp",
    "transaction_count",
    "base_fee_per_gas",
)

CONTRACT_COLUMNS = ("address", "bytecode", "function_sighashes", "is_erc20", "is_erc721", "block_number")

SCAM_REPORT_COLUMNS = (
    "report_key",
    "id",
    "name",
    "url",
    "coin",
    "category",
    "subcategory",
    "addresses",
    "reporter",
    "status",
)

SCAM_REPORT_SCHEMA = (
    "report_key string, id bigint, name string, url string, coin string, category string, "
    "subcategory string, addresses array<string>, reporter string, status string"
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transaction export: fifteen text columns."""
    return read_table(spark, root, "txs")


def read_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The block export: nineteen text columns."""
    return read_table(spark, root, "blocks")


def read_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The contract export: six text columns."""
    return read_table(spark, root, "contracts")


def read_scam_reports(spark: SparkSession, root: str) -> DataFrame:
    """The scam registry, one row per report with its list of addresses."""
    return spark.read.schema(SCAM_REPORT_SCHEMA).parquet(table_path(root, "scam_reports"))


def read_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw text lines of CSV export files: (file, line_no, line)."""
    return read_table(spark, root, "export_lines")
