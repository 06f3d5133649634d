"""Raw CSV exports and registry files, once imported, give the hand-worked answers of the small ledger."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerscope import imports, jobs
from ledgerscope.plans import activity, models
from ledgerscope.sources import tables
from tests import ledger_fixture as fx

DEC, JAN, FEB = dt.date(2017, 12, 1), dt.date(2018, 1, 1), dt.date(2018, 2, 1)


def rows(df):
    return [tuple(r) for r in df.collect()]


def write_export(folder, df, columns):
    """Two CSV files with a header each, and lines that are broken on purpose."""
    folder.mkdir(parents=True)
    lines = [",".join(r.asDict().get(c) or "" for c in columns) for r in df.collect()]
    header = ",".join(columns)
    (folder / "a.csv").write_text("\n".join([header, *lines[::2], "", "cut,off"]) + "\n")
    (folder / "b.csv").write_text("\r\n".join([header, *lines[1::2], lines[0] + ",one field more"]) + "\r\n")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("imports")
    exports = {
        "transactions": (fx.transactions(spark), tables.TRANSACTION_COLUMNS),
        "blocks": (fx.blocks(spark), tables.BLOCK_COLUMNS),
        "contracts": (fx.contracts(spark), tables.CONTRACT_COLUMNS),
    }
    for kind, (df, columns) in exports.items():
        write_export(folder / "raw" / kind, df, columns)
        left_out = imports.import_export(spark, kind, str(folder / "raw" / kind), str(folder))
        # the block fixture brings a header line of its own
        assert left_out == {"blank": 1, "field_count": 2, "header": 3 if kind == "blocks" else 2}
    return str(folder)


def test_analyses_straight_from_the_exports(spark, root, tmp_path):
    found = jobs.analyses_from_exports(spark, f"{root}/raw", str(tmp_path)).collect()
    by_name = {}
    for r in found:
        by_name.setdefault(r.analysis, []).append((r.month or r.address, r.average if r.total is None else int(r.total)))
    big = 30000000000000000003
    assert by_name == {
        "tx_count": [(DEC, 1), (JAN, 4), (FEB, 5)],
        "avg_value": [(DEC, 1e19), (JAN, 5e18), (FEB, 23.4)],
        "avg_gas_price": [(DEC, 10.0), (JAN, 35.0), (FEB, 70.0)],
        "avg_contract_gas": [(DEC, 21000.0), (JAN, 30000.0)],
        "top_contracts": [("0xc1", big), ("0xc2", 12), ("0xc2", 12)],
        "top_miners": [("0xe1", 800), ("0xe2", 800), ("0xe3", 100)],
        "top_self_transfers": [("0xb", 7), ("0xc2", 7)],
    }
    assert {r.rank for r in found if r.analysis == "top_contracts"} == {1, 2, 3}
    (run,) = (tmp_path / "analyses_from_exports").iterdir()
    assert {p.name for p in run.iterdir()} == {*by_name, "line_outcomes", "summaries"}
    lines = {(r.export, r.outcome): r.lines for r in spark.read.json(str(run / "line_outcomes")).collect()}
    assert lines["transactions", "loaded"] == len(fx.TX_ROWS) and lines["transactions", "field_count"] == 2


TOP_SCAMS = [(2, "Phishing", Decimal(17)), (3, "Phishing", Decimal(9)), (1, "Scamming", Decimal(8))]


def test_scam_analysis_of_a_document_counts_rows_with_a_bad_id(spark, root, tmp_path):
    keys = {"a": "1", "b": " +2 ", "c": "three", "d": "4"}  # the keys serve as ids
    names = ("id", "name", "category", "subcategory", "addresses", "reporter", "status")
    entries = {keys[key]: {k: v for k, v in zip(names, rest) if v is not None} for key, *rest in fx.REPORTS}
    (tmp_path / "scams.json").write_text(json.dumps({"success": True, "result": entries}))
    found = rows(jobs.scam_analysis_from_document(spark, str(tmp_path / "scams.json"), root, str(tmp_path / "out")))
    assert found == [
        ("top_lucrative_scams", 2, None, "Phishing", Decimal(17)),
        ("top_lucrative_scams", 1, None, "Scamming", Decimal(8)),
        ("ethertimeseries", None, FEB, "Phishing", Decimal(17)),
        ("ethertimeseries", None, FEB, "Scamming", Decimal(8)),
        ("dropped_rows", None, None, None, Decimal(1)),
    ]
    (run,) = (tmp_path / "out" / "scam_analysis_from_document").iterdir()
    assert {p.name for p in run.iterdir()} == {"registry_csv", "top_lucrative_scams", "ethertimeseries", "dropped_rows"}


def test_addresses_are_scored_in_a_session_that_observes(spark, root, tmp_path):
    """An observation stays in the session; scoring must not send the session to the executors."""
    seen = Observation()
    tx = tables.read_transactions(spark, root)
    tx.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(str(tmp_path / "copy"))
    assert seen.get["rows"] == len(fx.TX_ROWS)
    scored = models.scam_address_classifier(tx, fx.reports(spark)).collect()
    assert {r.address for r in scored if r.is_listed} == {"0xd1", "0xd2"}
    assert all(0 <= r.score <= 1 for r in scored)
    assert models.address_behaviour_clusters(tx, fx.blocks(spark), k=2).count() > 0
