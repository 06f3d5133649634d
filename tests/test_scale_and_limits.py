"""Hot keys, extreme but legal values and session settings, on rows made up for each test."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from urllib.parse import urlparse

import pytest

from ledgerscope.operators.graph import connected_components, pagerank
from ledgerscope.operators.screen import screened
from ledgerscope.operators.skew import salted_join
from ledgerscope.plans.activity import address_first_seen, monthly_avg_value
from ledgerscope.plans.approx import distinct_counterparties_per_contract_approx
from ledgerscope.plans.graph import address_connected_components
from ledgerscope.session import checkpoint_root, object_store_conf

TX = "hash string, block_hash string, block_number string, from_address string, to_address string, value string, gas string, gas_price string, block_timestamp string"


def transaction(**fields):
    row = {"hash": "0x" + "1" * 64, "block_hash": "b1", "block_number": "1", "from_address": "a", "to_address": "c"}
    return {**row, "value": "1", "gas": "1", "gas_price": "1", "block_timestamp": "1500000000", **fields}


def test_hub_and_one_giant_component(spark):
    hub = [("hub", f"n{i:03}") for i in range(300)]
    chain = [(f"z{i}", f"z{i + 1}") for i in range(9)]
    edges = spark.createDataFrame([*hub, *hub, *chain, ("alone", "alone")], "u string, v string")
    labels = {r.node: r.component for r in connected_components(edges).collect()}
    assert labels == {**{n: "hub" for pair in hub for n in pair}, **{n: "z0" for pair in chain for n in pair}, "alone": "alone"}


def folder_size(spark):
    root = urlparse(checkpoint_root(spark)).path
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(root) for name in names)


def long_names(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices("0123456789abcdef", k=2000)) for _ in range(n)]


def test_pagerank_steps_do_not_write_node_names(spark):
    names = long_names(200, 1)
    links = [(a, names[(i + k) % 200]) for i, a in enumerate(names) for k in (3, i % 50 + 4)]
    links = spark.createDataFrame(links, "src string, dst string")
    before = folder_size(spark)
    assert pagerank(links, tol=1e-2).count() == 200
    # once with their numbers and once with their ranks
    assert folder_size(spark) - before < 3 * 200 * 2000


def test_component_rounds_do_not_write_node_names(spark):
    names = long_names(200, 2)
    links = spark.createDataFrame(list(zip(names, names[1:])), "u string, v string")
    before = folder_size(spark)
    assert {r.component for r in connected_components(links).collect()} == {min(names)}
    # once with their numbers and once with their centres
    assert folder_size(spark) - before < 3 * 200 * 2000


def test_address_components_do_not_write_addresses_every_round(spark):
    names = long_names(200, 3)
    tx = spark.createDataFrame([transaction(from_address=a, to_address=b) for a, b in zip(names, names[1:])], TX)
    before = folder_size(spark)
    assert {(r.component, r.size) for r in address_connected_components(tx).collect()} == {(min(names), 200)}
    assert folder_size(spark) - before < 4 * 200 * 2000


def test_screened_rows_join_as_all_rows_would(spark):
    rows = spark.createDataFrame([(f"k{i % 900}", i) for i in range(1000)] + [(None, 1), ("", 2)], "k string, x int")
    listed = spark.createDataFrame([(f"k{i}",) for i in range(0, 2000, 9)] * 2 + [(None,)], "k string")
    likely, others = screened(rows, listed, "k")
    assert sorted(map(str, likely.union(others).collect())) == sorted(map(str, rows.collect()))
    names = {r.k for r in listed.collect()}
    assert {r.k for r in likely.collect()} == {r.k for r in rows.collect() if r.k in names}
    assert screened(rows, listed.limit(0), "k")[0].isEmpty()


def test_salted_join_equals_plain_join(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(50)] + [("cold", 1), ("none", 2), (None, 3)], "k string, x int")
    lookup = spark.createDataFrame([("hot", 7), ("cold", 8)], "k string, y int")
    for how in ("inner", "left", "left_semi"):
        want = sorted(map(str, rows.join(lookup, "k", how).collect()))
        assert sorted(map(str, salted_join(rows, lookup, "k", "x", how).collect())) == want


def test_pagerank_reports_missing_convergence(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string")
    with pytest.raises(RuntimeError, match="did not converge"):
        pagerank(links, damping=0.99, max_iter=10).collect()


def test_first_seen_as_sender_or_recipient(spark):
    rows = [transaction(block_timestamp=t, to_address=to) for t, to in (("30", "c"), ("20", None), ("x", "d"), ("40", "a"))]
    found = address_first_seen(spark.createDataFrame(rows, TX)).selectExpr("address", "unix_seconds(first_seen) AS t")
    assert {(r.address, r.t) for r in found.collect()} == {("a", 20), ("c", 30)}


def test_caller_estimates_within_five_percent(spark):
    calls = spark.range(400 * 3000).selectExpr(
        "'1' AS block_number", "concat('c', id % 400) AS to_address", "concat('a', id) AS from_address"
    )
    contracts = spark.range(400).selectExpr("concat('c', id) AS address")
    found = distinct_counterparties_per_contract_approx(calls, contracts).collect()
    assert len(found) == 400
    assert all(abs(r.approx_callers - 3000) <= 150 for r in found)


def test_object_store_settings():
    # made-up key pair
    conf = object_store_conf("http://store:9000", "key", "word", secure=False)
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert "spark.hadoop.fs.s3a.secret.key" not in object_store_conf("http://store:9000")


def test_local_session_without_a_checkpoint_folder(tmp_path):
    (tmp_path / "spark-defaults.conf").write_text("spark.ui.enabled false\n")
    code = (
        "from ledgerscope.session import build_session, checkpoint_root\n"
        "spark = build_session('local[1]')\n"
        "root = checkpoint_root(spark)\n"
        "assert root == checkpoint_root(spark)\n"
        "assert spark.range(3).checkpoint().count() == 3\n"
    )
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": here}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
