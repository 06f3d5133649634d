"""Graph, wash-trading and approximate analyses against brute-force answers on real tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict, deque

import duckdb
import numpy as np
import pytest

from ledgerscope.plans import approx, graph, trends
from tests.conftest import data_dir

INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
AMT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]{{1,38}}') THEN TRY_CAST(trim({c}) AS DECIMAL(38,0)) END"


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def tx_rows(root):
    con = duckdb.connect()
    sql = (
        f"SELECT from_address, to_address, {AMT.format(c='value')} AS value, {INT.format(c='block_number')} AS bn, "
        f"{INT.format(c='transaction_index')} AS idx, {INT.format(c='block_timestamp')} AS ts "
        f"FROM read_parquet('{os.path.join(root, 'txs.parquet')}')"
    )
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module")
def tx(spark, root):
    return spark.read.parquet(os.path.join(root, "txs.parquet"))


def test_connected_components_match_union_find(tx, tx_rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for f, t, _, bn, _, _ in tx_rows:
        if f is not None and t is not None and bn is not None:
            a, b = find(f), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {n: (min(ms, key=lambda s: s.encode()), len(ms)) for ms in members.values() for n in ms}
    got = {r.address: (r.component, r.size) for r in graph.address_connected_components(tx).collect()}
    assert got == want


def test_pagerank_matches_dense_solution(tx, tx_rows):
    nodes = sorted({a for f, t, v, bn, _, _ in tx_rows if bn is not None and v is not None for a in (f, t) if a})
    index = {n: i for i, n in enumerate(nodes)}
    edges = {(f, t) for f, t, v, bn, _, _ in tx_rows if bn is not None and v is not None and f and t and f != t}
    n, d = len(nodes), 0.85
    out = np.zeros(n)
    for f, _ in edges:
        out[index[f]] += 1
    m = np.zeros((n, n))
    for f, t in edges:
        m[index[t], index[f]] += 1.0 / out[index[f]]
    dangling = (out == 0).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        r = (1 - d) / n + d * (m @ r + dangling @ r / n)
    got = {row.address: row.rank for row in graph.address_pagerank(tx).collect()}
    assert len(got) == n
    assert max(abs(got[k] - r[index[k]]) for k in nodes) < 1e-9
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_taint_hops_match_bfs(spark, tx, tx_rows, root):
    reports = spark.read.parquet(os.path.join(root, "scam_reports.parquet"))
    seeds = {a for r in reports.collect() for a in r.addresses}
    adj = defaultdict(set)
    for f, t, v, bn, _, _ in tx_rows:
        if f and t and bn is not None and v is not None and v > 0:
            adj[f].add(t)
    linked = set(adj) | {t for ts in adj.values() for t in ts}
    dist = {s: 0 for s in seeds if s in linked}
    queue = deque(dist)
    while queue:
        u = queue.popleft()
        if dist[u] == 3:
            continue
        for w in adj[u]:
            if w not in dist:
                dist[w] = dist[u] + 1
                queue.append(w)
    got = {r.address: r.hops for r in graph.scam_taint_hops(tx, reports).collect()}
    assert got == dist


def test_approximate_distinct_senders_within_bounds(tx, root):
    con = duckdb.connect()
    exact = dict(con.execute(
        f"SELECT CAST(date_trunc('month', to_timestamp(ts)) AS DATE), count(DISTINCT from_address) FROM ("
        f"SELECT from_address, {INT.format(c='block_timestamp')} AS ts FROM read_parquet('{root}/txs.parquet'))"
        f" WHERE ts BETWEEN -62135596800 AND 253402300799 GROUP BY 1").fetchall())
    got = {r.month: r.approx_senders for r in approx.monthly_active_senders_approx(tx).collect()}
    assert set(got) == set(exact)
    for m, e in exact.items():
        assert abs(got[m] - e) <= max(0.05 * e, 2)


def test_heavy_hitters_within_bounds(tx, tx_rows):
    counts = defaultdict(int)
    for f, _, _, bn, _, _ in tx_rows:
        if f is not None and bn is not None:
            counts[f] += 1
    total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[9]
    got = {r.from_address: r.est_count for r in approx.top_senders_heavy_hitters_approx(tx).collect()}
    assert len(got) <= 10
    for a, est in got.items():
        assert abs(est - counts[a]) <= 0.001 * total
        assert counts[a] >= kth - 0.002 * total
    for a, c in counts.items():
        if c > kth + 0.002 * total:
            assert a in got


def test_gas_price_quantiles_within_rank_bounds(tx, root):
    con = duckdb.connect()
    per_month = defaultdict(list)
    for m, gp in con.execute(
        f"SELECT CAST(date_trunc('month', to_timestamp(ts)) AS DATE), gp FROM ("
        f"SELECT {INT.format(c='block_number')} AS bn, {AMT.format(c='gas_price')} AS gp, "
        f"{INT.format(c='block_timestamp')} AS ts FROM read_parquet('{root}/txs.parquet'))"
        f" WHERE bn IS NOT NULL AND gp IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799").fetchall():
        per_month[m].append(gp)
    for r in approx.monthly_gas_price_quantiles_approx(tx).collect():
        values = sorted(per_month[r.month])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= max(0.01 * n, 0)


def test_trend_fit_matches_least_squares(tx):
    counts = [(r.month, r.tx_count) for r in trends.monthly_tx_count(tx).collect()]
    first = counts[0][0]
    x = np.array([(m.year - first.year) * 12 + m.month - first.month for m, _ in counts], dtype=float)
    y = np.log([c for _, c in counts])
    slope, intercept = np.polyfit(x, y, 1)
    fit = trends.monthly_activity_trend_fit(tx).first()
    assert fit.months == len(counts)
    assert math.isclose(fit.slope, slope, rel_tol=1e-9) and math.isclose(fit.intercept, intercept, rel_tol=1e-9)
    r2 = 1 - ((y - (intercept + slope * x)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert math.isclose(fit.r2, r2, rel_tol=1e-9)
