"""Approximate statistics stay within their stated error bounds of the exact ones."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from walletscore.operators import approx as X
from walletscore.operators import features as FT
from walletscore.plans import scoring as P
from walletscore.sources.tables import read_dump_directory


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_knots_distinct_and_median_within_bounds(spark, data_root, tables):
    d = read_dump_directory(spark, os.path.join(data_root, tables))
    run = P.prepare(d)
    n = run.wallets
    approx = X.approx_knots(run.features, n)
    pdf = run.features.toPandas()
    for feature, knots in approx.items():
        v = np.sort(pdf[feature].astype(float).to_numpy())
        m = len(knots)
        assert knots[0] == v[0] and knots[-1] == v[-1]
        assert all(a <= b for a, b in zip(knots, knots[1:]))
        for j in range(1, m - 1):
            p = j / (m - 1)
            low, high = np.quantile(v, [max(p - 0.001, 0), min(p + 0.001, 1)])
            assert low - 1e-9 <= knots[j] <= high + 1e-9, (feature, j)

    tx = run.transactions
    got = {r["action_type"]: (r["rows"], r["wallets"]) for r in X.distinct_wallets(tx).collect()}
    exact = {r["action_type"]: (r["rows"], r["w"]) for r in tx.rollup("action_type").agg(
        F.count("*").alias("rows"), F.count_distinct("wallet").alias("w")).collect()}
    assert set(got) == set(exact)
    for k, (rows, w) in exact.items():
        assert got[k][0] == rows and got[k][1] <= rows
        assert got[k][1] == w if w < 100 else abs(got[k][1] - w) <= 0.05 * w

    gaps = FT.transaction_gaps(tx).toPandas()
    med = {r["wallet"]: r["median_tx_gap_hours"] for r in X.median_gap(tx).collect()}
    for wallet, grp in gaps.groupby("wallet"):
        g = np.sort(grp["gap_seconds"].dropna().to_numpy() / 3600.0)
        k = len(g)
        if k == 0:
            assert med[wallet] == 0.0
            continue
        c, dlt = (k - 1) / 2, 0.005 * k
        lo, hi = g[max(0, math.floor(c - dlt))], g[min(k - 1, math.ceil(c + dlt))]
        assert lo <= med[wallet] <= hi, wallet
