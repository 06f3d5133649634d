"""Every job with a reference SQL file returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from ledgerscope import jobs
from ledgerscope.plans.sql import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck_views

SQL = reference_sql()
# results whose order is part of the contract
ORDERED = {
    "monthly_transaction_counts", "monthly_average_value", "top_contracts_by_value", "top_miners_by_size",
    "monthly_average_gas_price", "monthly_average_contract_gas", "top_self_transfers", "top_scams_by_value",
    "monthly_scam_value_by_category", "top_contracts_by_value_distinct", "top_scams_by_value_distinct",
    "top_senders_by_value", "top_recipients_by_count", "address_net_flow_top", "top_contracts_by_gas",
    "top_gas_transactions", "top_miners_by_block_count", "whale_transfers",
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, table_set):
    root = data_dir(table_set)
    con = duck_views(root)
    expected = con.execute(SQL[name]).fetchall()
    actual = getattr(jobs, name)(spark, root).collect()
    assert_same_rows(actual, expected, ordered=name in ORDERED)
