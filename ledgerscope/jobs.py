"""Runnable jobs: read the tables under an input root, analyse, save.

Every job takes ``(spark, input_root)`` and returns a DataFrame.  Jobs that
produce a report for later use save it as named JSON records in a new
per-run folder under the session's output root (see
:func:`ledgerscope.session.output_root`) and return the saved rows, so the
returned frame is exactly what was written.  The other jobs return the lazy
analysis and leave the action to the caller.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.imports import delivery_report, load_deliveries
from ledgerscope.plans import exports as export_plans
from ledgerscope.plans import activity, approx, blocks, contracts, flows, gas, graph, models, quality, rankings, scams, trends, wash
from ledgerscope.sinks.registry_csv import write_registry_csv
from ledgerscope.sinks.reports import read_report_csv, write_report_csv
from ledgerscope.sinks.results import new_run_folder, save_and_load, save_json
from ledgerscope.sources import exports
from ledgerscope.sources.registry import read_registry_csv, read_registry_document, read_registry_rows
from ledgerscope.sources.tables import (
    read_blocks,
    read_contracts,
    read_export_lines,
    read_scam_reports,
    read_transactions,
)


def _saved(
    spark: SparkSession,
    job: str,
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_root: str | None = None,
) -> DataFrame:
    folder = new_run_folder(spark, job, output_root)
    return save_and_load(df, folder, job, order_by)


# ---------------------------------------------------------------- monthly series


def monthly_transaction_counts(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Transactions per UTC month (valid block_timestamp), saved as a series."""
    result = activity.monthly_tx_count(read_transactions(spark, input_root))
    return _saved(spark, "monthly_transaction_counts", result, ["month"], output_root)


def monthly_average_value(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Mean value per UTC month over valid rows, zero amounts included, saved as a series."""
    result = activity.monthly_avg_value(read_transactions(spark, input_root))
    return _saved(spark, "monthly_average_value", result, ["month"], output_root)


def monthly_average_gas_price(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Unweighted mean gas price per UTC month, saved as a series."""
    result = gas.monthly_avg_gas_price(read_transactions(spark, input_root))
    return _saved(spark, "monthly_average_gas_price", result, ["month"], output_root)


def monthly_average_contract_gas(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Mean gas per UTC month of transactions to contracts, each listing a match; saved."""
    tx, c = read_transactions(spark, input_root), read_contracts(spark, input_root)
    result = gas.monthly_avg_contract_gas(tx, c)
    return _saved(spark, "monthly_average_contract_gas", result, ["month"], output_root)


def monthly_average_contract_gas_distinct(spark: SparkSession, input_root: str) -> DataFrame:
    """Mean gas per UTC month of transactions to contracts, each transaction counted once."""
    tx, c = read_transactions(spark, input_root), read_contracts(spark, input_root)
    return gas.monthly_avg_contract_gas(tx, c, dedupe=True)


def gas_trends_report(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Both monthly gas series from one run, saved as two named results in one folder.

    The validated transaction columns are read once per series; the parquet
    scan reads only the five columns the two series need.
    """
    tx, c = read_transactions(spark, input_root), read_contracts(spark, input_root)
    folder = new_run_folder(spark, "gas_trends_report", output_root)
    # one scan: both series derive from the per-(recipient, month) partial sums,
    # kept for the two saves (recomputed from the scan if an executor is lost)
    partials = gas.gas_partials(tx).persist()
    try:
        price_df, used_df = gas.gas_series_from_partials(partials, c)
        price = save_and_load(price_df, folder, "avg_price", ["month"])
        used = save_and_load(used_df, folder, "avg_gas_used", ["month"])
    finally:
        partials.unpersist()
    return (
        price.select(F.lit("avg_price").alias("series"), "month", F.col("avg_gas_price").alias("average"))
        .unionByName(
            used.select(F.lit("avg_gas_used").alias("series"), "month", F.col("avg_gas").alias("average"))
        )
        .orderBy("series", "month")
    )


def daily_transaction_counts(spark: SparkSession, input_root: str) -> DataFrame:
    """Transactions per UTC day."""
    return activity.daily_tx_count(read_transactions(spark, input_root))


def address_first_seen(spark: SparkSession, input_root: str) -> DataFrame:
    """First block time of every address."""
    return activity.address_first_seen(read_transactions(spark, input_root))


def monthly_fee_totals(spark: SparkSession, input_root: str) -> DataFrame:
    """Fees offered per UTC month."""
    return gas.monthly_fee_totals(read_transactions(spark, input_root))


def monthly_cohort_retention(spark: SparkSession, input_root: str) -> DataFrame:
    """Active addresses per UTC month and cohort of first appearance."""
    return activity.monthly_cohort_retention(read_transactions(spark, input_root))


def monthly_active_addresses(spark: SparkSession, input_root: str) -> DataFrame:
    """Distinct senders and recipients per UTC month."""
    return activity.monthly_active_addresses(read_transactions(spark, input_root))


def monthly_contract_creations(spark: SparkSession, input_root: str) -> DataFrame:
    """Contract creations per UTC month and their distinct creators."""
    return activity.monthly_contract_creations(read_transactions(spark, input_root))


def monthly_self_transfer_summary(spark: SparkSession, input_root: str) -> DataFrame:
    """Self-transfers per UTC month: count, value and share."""
    return activity.monthly_self_transfer_summary(read_transactions(spark, input_root))


def monthly_value_running_total(spark: SparkSession, input_root: str) -> DataFrame:
    """Value per UTC month and its running total."""
    return activity.monthly_value_running_total(read_transactions(spark, input_root))


def monthly_tx_growth(spark: SparkSession, input_root: str) -> DataFrame:
    """Month-over-month change in transaction counts."""
    return activity.monthly_tx_growth(read_transactions(spark, input_root))


def monthly_zero_value_share(spark: SparkSession, input_root: str) -> DataFrame:
    """Share of zero-value transactions per UTC month."""
    return activity.monthly_zero_value_share(read_transactions(spark, input_root))


def value_magnitude_histogram(spark: SparkSession, input_root: str) -> DataFrame:
    """Transaction amounts by order of magnitude."""
    return activity.value_magnitude_histogram(read_transactions(spark, input_root))


def gas_price_by_block_fullness(spark: SparkSession, input_root: str) -> DataFrame:
    """Mean gas price per UTC month and fullness of the including block."""
    return gas.gas_price_by_block_fullness(read_transactions(spark, input_root), read_blocks(spark, input_root))


def monthly_gas_used_and_given(spark: SparkSession, input_root: str) -> DataFrame:
    """Mean gas used per transaction and mean gas limit given, per UTC month."""
    return gas.monthly_gas_used_and_given(read_transactions(spark, input_root), read_blocks(spark, input_root))


def hourly_gas_price_profile(spark: SparkSession, input_root: str) -> DataFrame:
    """Mean gas price by UTC hour of day."""
    return gas.hourly_gas_price_profile(read_transactions(spark, input_root))


# ---------------------------------------------------------------- rankings


def top_contracts_by_value(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """The ten contracts that received the most value, every listing a row; saved."""
    tx, c = read_transactions(spark, input_root), read_contracts(spark, input_root)
    result = rankings.top_contracts(tx, c)
    return _saved(
        spark, "top_contracts_by_value", result, [F.col("total_value").desc(), "address"], output_root
    )


def top_contracts_by_value_distinct(spark: SparkSession, input_root: str) -> DataFrame:
    """The ten contracts that received the most value, each address once."""
    tx, c = read_transactions(spark, input_root), read_contracts(spark, input_root)
    return rankings.top_contracts(tx, c, dedupe=True)


def top_miners_by_size(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """The ten miners whose block rows add up to the most bytes; saved."""
    result = rankings.top_miners_by_size(read_blocks(spark, input_root))
    return _saved(
        spark, "top_miners_by_size", result, [F.col("total_size").desc(), F.col("miner").asc_nulls_last()],
        output_root,
    )


def top_self_transfers(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """The ten addresses that sent the most value to themselves; saved."""
    result = wash.top_self_transfers(read_transactions(spark, input_root))
    return _saved(
        spark, "top_self_transfers", result, [F.col("total_value").desc(), "from_address"], output_root
    )


def top_senders_by_value(spark: SparkSession, input_root: str) -> DataFrame:
    """The ten senders of the most value."""
    return rankings.top_senders_by_value(read_transactions(spark, input_root))


def top_recipients_by_count(spark: SparkSession, input_root: str) -> DataFrame:
    """The ten recipients of the most transactions."""
    return rankings.top_recipients_by_count(read_transactions(spark, input_root))


def monthly_top_contracts(spark: SparkSession, input_root: str) -> DataFrame:
    """The three contracts with the most value received in each UTC month."""
    tx, c = read_transactions(spark, input_root), read_contracts(spark, input_root)
    return rankings.monthly_top_contracts(tx, c)


def address_net_flow_top(spark: SparkSession, input_root: str) -> DataFrame:
    """The ten addresses with the largest net inflow."""
    return rankings.address_net_flow_top(read_transactions(spark, input_root))


def recipient_value_totals(spark: SparkSession, input_root: str) -> DataFrame:
    """Every recipient with its valid incoming row count and exact total."""
    return rankings.recipient_totals(read_transactions(spark, input_root))


def top_gas_transactions(spark: SparkSession, input_root: str) -> DataFrame:
    """The ten single transactions given the most gas."""
    return gas.top_gas_transactions(read_transactions(spark, input_root))


def top_contracts_by_gas(spark: SparkSession, input_root: str) -> DataFrame:
    """The ten contracts whose incoming transactions were given the most gas."""
    tx, c = read_transactions(spark, input_root), read_contracts(spark, input_root)
    return gas.top_contracts_by_gas(tx, c)


def whale_transfers(spark: SparkSession, input_root: str) -> DataFrame:
    """Every valid transaction of at least 10,000 ether."""
    return quality.whale_transfers(read_transactions(spark, input_root))


def round_trip_transfers(spark: SparkSession, input_root: str) -> DataFrame:
    """Round trips A -> B -> A within a day, per address pair."""
    return wash.round_trip_transfers(read_transactions(spark, input_root))


def monthly_wash_adjusted_volume(spark: SparkSession, input_root: str) -> DataFrame:
    """Artificial and remaining transfer volume per UTC month."""
    return wash.monthly_wash_adjusted_volume(read_transactions(spark, input_root))


def monthly_value_flow_by_role(spark: SparkSession, input_root: str) -> DataFrame:
    """Transactions and value per UTC month between accounts, contracts, miners and reported scams."""
    tables = (read(spark, input_root) for read in (read_transactions, read_contracts, read_blocks, read_scam_reports))
    return flows.monthly_value_flow_by_role(*tables)


def wash_trade_cycles(spark: SparkSession, input_root: str) -> DataFrame:
    """Three-address transfer cycles completed within a day."""
    return wash.wash_trade_cycles(read_transactions(spark, input_root))


# ---------------------------------------------------------------- blocks and miners


def miner_monthly_share(spark: SparkSession, input_root: str) -> DataFrame:
    """Each miner's blocks and share per UTC month."""
    return blocks.miner_monthly_share(read_blocks(spark, input_root))


def miner_concentration_monthly(spark: SparkSession, input_root: str) -> DataFrame:
    """Concentration of block production per UTC month."""
    return blocks.miner_concentration_monthly(read_blocks(spark, input_root))


def top_miners_by_block_count(spark: SparkSession, input_root: str) -> DataFrame:
    """The ten miners with the most distinct blocks."""
    return blocks.top_miners_by_block_count(read_blocks(spark, input_root))


def block_interval_stats_monthly(spark: SparkSession, input_root: str) -> DataFrame:
    """Time between consecutive listed blocks per UTC month."""
    return blocks.block_interval_stats_monthly(read_blocks(spark, input_root))


def block_gas_utilisation_monthly(spark: SparkSession, input_root: str) -> DataFrame:
    """How full blocks were per UTC month."""
    return blocks.block_gas_utilisation_monthly(read_blocks(spark, input_root))


def monthly_average_block_size(spark: SparkSession, input_root: str) -> DataFrame:
    """Mean distinct block size per UTC month."""
    return blocks.monthly_average_block_size(read_blocks(spark, input_root))


def block_chain_segments(spark: SparkSession, input_root: str) -> DataFrame:
    """Stretches of blocks held together by parent links."""
    return blocks.block_chain_segments(read_blocks(spark, input_root))


def block_transaction_count_check(spark: SparkSession, input_root: str) -> DataFrame:
    """Blocks whose declared transaction count differs from the export."""
    return blocks.block_transaction_count_check(read_blocks(spark, input_root), read_transactions(spark, input_root))


def transactions_without_block(spark: SparkSession, input_root: str) -> DataFrame:
    """Transactions whose block is missing from the block export."""
    return blocks.transactions_without_block(read_transactions(spark, input_root), read_blocks(spark, input_root))


def miner_fee_totals(spark: SparkSession, input_root: str) -> DataFrame:
    """Fees offered to each miner by its blocks' transactions."""
    return gas.miner_fee_totals(read_blocks(spark, input_root), read_transactions(spark, input_root))


# ---------------------------------------------------------------- contracts


def erc20_monthly_call_volume(spark: SparkSession, input_root: str) -> DataFrame:
    """Calls to token contracts per UTC month."""
    return contracts.erc20_monthly_call_volume(read_transactions(spark, input_root), read_contracts(spark, input_root))


def method_selector_usage(spark: SparkSession, input_root: str) -> DataFrame:
    """Calls, callers and targets per method selector."""
    return contracts.method_selector_usage(read_transactions(spark, input_root))


def bytecode_clone_groups(spark: SparkSession, input_root: str) -> DataFrame:
    """Contracts deployed with byte-identical code."""
    return contracts.bytecode_clone_groups(read_contracts(spark, input_root))


def contracts_without_calls(spark: SparkSession, input_root: str) -> DataFrame:
    """Contracts that never received a transaction."""
    return contracts.contracts_without_calls(read_contracts(spark, input_root), read_transactions(spark, input_root))


# ---------------------------------------------------------------- scams


def top_scams_by_value(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """The ten scam reports whose addresses received the most value; saved."""
    tx, r = read_transactions(spark, input_root), read_scam_reports(spark, input_root)
    result = scams.top_scams(tx, r)
    return _saved(
        spark, "top_scams_by_value", result, [F.col("total_value").desc(), "scam_id", "category"], output_root
    )


def top_scams_by_value_distinct(spark: SparkSession, input_root: str) -> DataFrame:
    """The ten scam reports by value, each listed address once per report."""
    tx, r = read_transactions(spark, input_root), read_scam_reports(spark, input_root)
    return scams.top_scams(tx, r, dedupe=True)


def monthly_scam_value_by_category(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Value sent to scam addresses per UTC month and category; saved."""
    tx, r = read_transactions(spark, input_root), read_scam_reports(spark, input_root)
    result = scams.monthly_scam_value(tx, r)
    return _saved(spark, "monthly_scam_value_by_category", result, ["month", "category"], output_root)


def monthly_scam_value_by_category_distinct(spark: SparkSession, input_root: str) -> DataFrame:
    """Value sent to scam addresses per UTC month and category, each address once per category."""
    tx, r = read_transactions(spark, input_root), read_scam_reports(spark, input_root)
    return scams.monthly_scam_value(tx, r, dedupe=True)


def _save_scam_results(pairs: DataFrame, folder: str) -> DataFrame:
    """Save the ranking and the monthly series of matched pairs in one folder; returns both."""
    # both results derive from the matched pairs, a small fraction of all transactions
    pairs = pairs.select("month", "scam_id", "category", "value").persist()
    try:
        top = save_and_load(
            scams.top_scams_from_pairs(pairs), folder, "top_lucrative_scams",
            [F.col("total_value").desc(), "scam_id", "category"],
        )
        series = save_and_load(
            scams.monthly_scam_value_from_pairs(pairs), folder, "ethertimeseries", ["month", "category"]
        )
    finally:
        pairs.unpersist()
    return scams.tagged_results(top, series)


def scam_analysis_report(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Both scam results from one run and one scan, saved as two named results in one folder."""
    tx, r = read_transactions(spark, input_root), read_scam_reports(spark, input_root)
    return _save_scam_results(scams.scam_pairs(tx, r), new_run_folder(spark, "scam_analysis_report", output_root))


def scam_analysis_from_document(
    spark: SparkSession, document: str, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Both scam results from the registry's own nested document and the transactions of ``input_root``.

    The document is flattened to headerless CSV, with each report's key as its
    id, and read back.  Rows whose id is no integer are dropped and counted:
    their number is the third result, ``dropped_rows``, in ``total_value``.
    The run folder receives the CSV and all three results.
    """
    folder = new_run_folder(spark, "scam_analysis_from_document", output_root)
    entries = scams.registry_entries(read_registry_document(spark, document)).withColumn("id", F.col("report_key"))
    rows = read_registry_rows(spark, write_registry_csv(scams.flatten_registry(entries), f"{folder}/registry_csv")).persist()
    try:
        pairs = scams.pairs_with_rows(read_transactions(spark, input_root), rows.where("id IS NOT NULL"))
        results = _save_scam_results(pairs, folder)
        dropped = rows.agg(F.count_if(F.col("id").isNull()).alias("dropped_rows"))
        dropped = save_and_load(dropped, folder, "dropped_rows")
    finally:
        rows.unpersist()
    return results.unionByName(
        dropped.select(
            F.lit("dropped_rows").alias("result"), F.col("dropped_rows").cast("decimal(38,0)").alias("total_value")
        ),
        allowMissingColumns=True,
    )


def scam_campaign_totals(spark: SparkSession, input_root: str) -> DataFrame:
    """What each campaign of reports with common addresses received."""
    return scams.campaign_totals(read_transactions(spark, input_root), read_scam_reports(spark, input_root))


def scam_suspects_by_shared_payers(spark: SparkSession, input_root: str) -> DataFrame:
    """Unreported addresses whose payers also pay reported scams."""
    return flows.scam_suspects_by_shared_payers(read_transactions(spark, input_root), read_scam_reports(spark, input_root))


def scam_category_totals(spark: SparkSession, input_root: str) -> DataFrame:
    """Total value and credited payments per scam category."""
    return scams.scam_category_totals(read_transactions(spark, input_root), read_scam_reports(spark, input_root))


def scam_address_activity(spark: SparkSession, input_root: str) -> DataFrame:
    """First and last payment, count and total for every paid scam address."""
    return scams.scam_address_activity(read_transactions(spark, input_root), read_scam_reports(spark, input_root))


def scam_victim_counts(spark: SparkSession, input_root: str) -> DataFrame:
    """Distinct paying senders per scam report."""
    return scams.scam_victim_counts(read_transactions(spark, input_root), read_scam_reports(spark, input_root))


def scam_registry_summary(spark: SparkSession, input_root: str) -> DataFrame:
    """Registry size per category and status."""
    return scams.registry_summary(read_scam_reports(spark, input_root))


def scam_address_normalisation_audit(spark: SparkSession, input_root: str) -> DataFrame:
    """Listed addresses that only match after trimming and lower-casing."""
    return scams.address_normalisation_audit(
        read_transactions(spark, input_root), read_scam_reports(spark, input_root)
    )


# ---------------------------------------------------------------- data quality


def transaction_validity_profile(spark: SparkSession, input_root: str) -> DataFrame:
    """Rows accepted and rejected by each analysis's validity rule."""
    return quality.transaction_validity_profile(read_transactions(spark, input_root))


def duplicate_transaction_report(spark: SparkSession, input_root: str) -> DataFrame:
    """Hashes occurring more than once, exact repeats told from re-inclusions."""
    return quality.duplicate_transaction_report(read_transactions(spark, input_root))


def deduplicated_transactions(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """One row per hash, latest inclusion kept, written as a Parquet table and read back."""
    result = quality.deduplicated_transactions(read_transactions(spark, input_root))
    path = f"{new_run_folder(spark, 'deduplicated_transactions', output_root)}/transactions"
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- raw exports


def read_transaction_export(spark: SparkSession, input_root: str) -> DataFrame:
    """Typed transactions parsed from raw export lines with the fifteen-field layout."""
    return exports.read_transaction_lines(read_export_lines(spark, input_root))


def read_block_export(spark: SparkSession, input_root: str) -> DataFrame:
    """Typed blocks parsed from raw export lines, header lines dropped anywhere."""
    return exports.read_block_lines(read_export_lines(spark, input_root))


def read_contract_export(spark: SparkSession, input_root: str) -> DataFrame:
    """Typed contracts parsed from raw export lines, headers and broken lines dropped."""
    return exports.read_contract_lines(read_export_lines(spark, input_root))


def export_line_quarantine(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Parse all raw export lines; write accepted rows and quarantined lines side by side.

    The run folder holds ``transactions``, ``blocks`` and ``contracts``
    (Parquet) and ``quarantine`` (JSON Lines).  Returns the quarantine.
    """
    lines = read_export_lines(spark, input_root)
    folder = new_run_folder(spark, "export_line_quarantine", output_root)
    exports.read_transaction_lines(lines).write.parquet(f"{folder}/transactions")
    exports.read_block_lines(lines).write.parquet(f"{folder}/blocks")
    exports.read_contract_lines(lines).write.parquet(f"{folder}/contracts")
    return save_and_load(exports.quarantine_lines(lines), folder, "quarantine", ["file", "line_no"])


def analyses_from_exports(spark: SparkSession, exports_root: str, output_root: str | None = None) -> DataFrame:
    """Four monthly series and three rankings straight from CSV exports, each export parsed once.

    ``exports_root`` holds the folders ``transactions``, ``blocks`` and
    ``contracts``.  The run folder receives every result by name, the
    summaries they follow from, and ``line_outcomes``: how many lines were
    loaded and how many were not, with the reason.
    """
    folder = new_run_folder(spark, "analyses_from_exports", output_root)
    summarise = {
        "transactions": export_plans.summarise_transactions,
        "blocks": export_plans.summarise_blocks,
        "contracts": export_plans.summarise_contracts,
    }
    summaries = {}
    for kind, summary in summarise.items():
        rows = exports.read_export_rows(spark, f"{exports_root.rstrip('/')}/{kind}", kind)
        summary(rows).write.parquet(f"{folder}/summaries/{kind}")
        summaries[kind] = spark.read.parquet(f"{folder}/summaries/{kind}")
    save_json(export_plans.line_outcomes(summaries), folder, "line_outcomes")
    saved = [
        save_and_load(result, folder, name)
        for name, result in export_plans.analyses(*(summaries[kind] for kind in summarise)).items()
    ]
    return reduce(DataFrame.unionByName, saved).orderBy("analysis", "month", "rank")


def ledger_tables_from_exports(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Raw export lines loaded into typed tables split by month; returns the count of lines by outcome and month."""
    folder = new_run_folder(spark, "ledger_tables_from_exports", output_root)
    load_deliveries(read_export_lines(spark, input_root), folder)
    return delivery_report(spark, folder)


# ---------------------------------------------------------------- scam registry files


def flatten_scam_registry(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """The flat registry, one row per listed address, also written as headerless CSV."""
    flat = scams.flatten_registry(read_scam_reports(spark, input_root))
    folder = new_run_folder(spark, "flatten_scam_registry", output_root)
    write_registry_csv(flat, f"{folder}/scams_csv")
    return flat


def scam_registry_csv_round_trip(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Write the flat registry as headerless CSV and return what reading it back gives."""
    flat = scams.flatten_registry(read_scam_reports(spark, input_root))
    path = write_registry_csv(flat, f"{new_run_folder(spark, 'scam_registry_csv_round_trip', output_root)}/scams_csv")
    return read_registry_csv(spark, path)


# ---------------------------------------------------------------- chart reports

REPORT_LABELS = {
    "monthly_tx_count": "Number of transactions",
    "monthly_avg_value": "Average value of transactions",
    "monthly_avg_gas_price": "Average gas price",
    "monthly_avg_contract_gas": "Gas usage",
}


def monthly_series_reports_csv(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Write the four monthly series as ``Date,<label>`` CSV reports and load them back."""
    tx, c = read_transactions(spark, input_root), read_contracts(spark, input_root)
    series = {
        "monthly_tx_count": (activity.monthly_tx_count(tx), "tx_count"),
        "monthly_avg_value": (activity.monthly_avg_value(tx), "avg_value"),
        "monthly_avg_gas_price": (gas.monthly_avg_gas_price(tx), "avg_gas_price"),
        "monthly_avg_contract_gas": (gas.monthly_avg_contract_gas(tx, c), "avg_gas"),
    }
    folder = new_run_folder(spark, "monthly_series_reports_csv", output_root)
    loaded = []
    for name, (df, value_col) in series.items():
        path = write_report_csv(df, f"{folder}/{name}", REPORT_LABELS[name], value_col)
        loaded.append(read_report_csv(spark, path))
    out = loaded[0]
    for df in loaded[1:]:
        out = out.unionByName(df)
    return out.orderBy("report", "month")


# ---------------------------------------------------------------- transfer graph


def address_pagerank(spark: SparkSession, input_root: str) -> DataFrame:
    """PageRank of every address in the transfer graph."""
    return graph.address_pagerank(read_transactions(spark, input_root))


def address_connected_components(spark: SparkSession, input_root: str) -> DataFrame:
    """Every address with its component label and size."""
    return graph.address_connected_components(read_transactions(spark, input_root))


def scam_taint_hops(spark: SparkSession, input_root: str) -> DataFrame:
    """Addresses within three value hops of a listed scam address."""
    return graph.scam_taint_hops(read_transactions(spark, input_root), read_scam_reports(spark, input_root))


# ---------------------------------------------------------------- approximate and trend analyses


def monthly_active_senders_approx(spark: SparkSession, input_root: str) -> DataFrame:
    """Approximate distinct senders per UTC month."""
    return approx.monthly_active_senders_approx(read_transactions(spark, input_root))


def monthly_gas_price_quantiles_approx(spark: SparkSession, input_root: str) -> DataFrame:
    """Approximate gas price percentiles per UTC month."""
    return approx.monthly_gas_price_quantiles_approx(read_transactions(spark, input_root))


def top_senders_heavy_hitters_approx(spark: SparkSession, input_root: str) -> DataFrame:
    """The ten most frequent senders from a bounded-memory summary."""
    return approx.top_senders_heavy_hitters_approx(read_transactions(spark, input_root))


def distinct_counterparties_per_contract_approx(spark: SparkSession, input_root: str) -> DataFrame:
    """Approximate distinct callers of every called contract."""
    return approx.distinct_counterparties_per_contract_approx(
        read_transactions(spark, input_root), read_contracts(spark, input_root)
    )


def monthly_activity_trend_fit(spark: SparkSession, input_root: str) -> DataFrame:
    """Exponential growth fit of monthly transaction counts."""
    return trends.monthly_activity_trend_fit(read_transactions(spark, input_root))


def monthly_volume_forecast(spark: SparkSession, input_root: str) -> DataFrame:
    """Forecast transaction counts for the six months after the last month."""
    return trends.monthly_volume_forecast(read_transactions(spark, input_root))


def gas_price_anomaly_months(spark: SparkSession, input_root: str) -> DataFrame:
    """Months whose mean gas price is far from the typical month."""
    return trends.gas_price_anomaly_months(read_transactions(spark, input_root))


# ---------------------------------------------------------------- learned models


def scam_address_classifier(spark: SparkSession, input_root: str) -> DataFrame:
    """Scam-likeness score for every recipient address, trained on registry addresses."""
    return models.scam_address_classifier(read_transactions(spark, input_root), read_scam_reports(spark, input_root))


def address_behaviour_clusters(spark: SparkSession, input_root: str) -> DataFrame:
    """k-means clusters of addresses by activity profile."""
    return models.address_behaviour_clusters(read_transactions(spark, input_root), read_blocks(spark, input_root))
