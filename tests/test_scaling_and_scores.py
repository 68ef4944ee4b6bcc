"""Quantile knots, the quantile transform, weights and the final score."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from walletscore.operators.scaling import check_stored_knots, fit_knots, knot_count, scaled
from walletscore.operators.scoring import final_score, validate_weight_sets, validate_weights


def test_transform_at_ties_and_ends(spark):
    df = spark.createDataFrame([(x,) for x in (-1.0, 0.5, 1.0, 2.0, 9.0, 0.0, 3.0)], "x double")
    got = [r["s"] for r in df.select(scaled(F.col("x"), [0.0, 1.0, 1.0, 1.0, 3.0]).alias("s")).collect()]
    assert got == [0.0, 0.125, 0.5, 0.875, 1.0, 0.0, 1.0]


def test_transform_is_monotone(spark):
    rng = np.random.default_rng(7)
    knots = sorted(rng.choice([0.0, 1.0, 1.5, 2.0, 2.0, 5.0], 12).tolist())
    xs = sorted(rng.uniform(-1, 6, 300).tolist() + knots)
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = [r["s"] for r in df.select("x", scaled(F.col("x"), knots).alias("s")).orderBy("x").collect()]
    assert all(a <= b for a, b in zip(got, got[1:]))
    assert all(0.0 <= v <= 1.0 for v in got)


def test_constant_and_single_knot(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert [r[0] for r in df.select(scaled(F.col("x"), [2.0, 2.0])).collect()] == [0.0, 0.0]
    assert [r[0] for r in df.select(scaled(F.col("x"), [2.0])).collect()] == [0.0, 0.0]


def test_knot_count():
    assert [knot_count(n) for n in (1, 2, 15, 29, 30, 150, 1500, 5000)] == [1, 2, 2, 2, 3, 15, 100, 100]


@pytest.mark.parametrize("n", [1, 7, 40, 151])
def test_knots_are_exact_order_statistics(spark, n):
    rng = np.random.default_rng(n)
    values = np.round(rng.normal(size=n), 1)  # many ties
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(values)], "a double, b long")
    knots = fit_knots(df, n, ["a", "b"])
    m = knot_count(n)
    for col, vals in (("a", values), ("b", np.array([i % 3 for i in range(n)], dtype=float))):
        s = np.sort(vals)
        want = []
        for j in range(m):
            num, den = (j * (n - 1), m - 1) if m > 1 else (0, 1)
            lo, rem = divmod(num, den)
            want.append(s[lo] if rem == 0 else s[lo] + rem / den * (s[lo + 1] - s[lo]))
        assert knots[col] == pytest.approx(want, rel=1e-15, abs=0)


def test_final_score_rounds_half_to_even(spark):
    df = spark.createDataFrame([(x,) for x in (0.125, 0.375, -0.2, 1.7, 0.005, 0.015)], "r double")
    assert [r[0] for r in df.select(final_score(F.col("r"))).collect()] == [12, 38, 0, 100, 0, 2]


def test_weights_validation():
    assert validate_weights({"health": 0.7, "trust": 0.5, "risk": -0.2})["risk"] == -0.2
    for bad in ({"health": 0.45, "trust": 0.35}, {"health": 0.45, "trust": 0.35, "risk": 0.19},
                {"health": math.nan, "trust": 0.5, "risk": 0.5}, {"health": 0.45, "trust": 0.35, "risk": 0.2, "x": 0.0}):
        with pytest.raises(ValueError):
            validate_weights(bad)


def test_weight_sets_validation(spark):
    rows = [("base", 0.45, 0.35, 0.20), ("short", 0.45, 0.35, 0.19), ("none", 0.5, 0.5, None),
            ("nan", 0.5, math.nan, 0.5), ("neg", 0.7, 0.5, -0.2), ("inf", math.inf, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "scenario string, health double, trust double, risk double")
    got = {r["scenario"]: (r["valid"], r["reason"]) for r in validate_weight_sets(df).collect()}
    assert got == {"base": (True, None), "short": (False, "bad_sum"), "none": (False, "missing"),
                   "nan": (False, "not_finite"), "neg": (True, None), "inf": (False, "not_finite")}


def test_stored_knot_checks(spark):
    model = ["health_factor", "repayment_ratio", "log_net_collateral_flow", "log_account_age_days",
             "log_unique_active_days", "log_median_tx_gap_hours", "liquidation_count", "log_tx_freq_per_day",
             "log_usd_amount_std", "asset_diversity"]
    rows = [("full", f, [0.0, 1.0, 1.0, 2.0]) for f in model] + [("full", "other", [2.0, 1.0])]
    rows += [("part", "health_factor", [0.0, float("nan")]), ("part", "asset_diversity", None)]
    df = spark.createDataFrame(rows, "scaler_name string, feature string, knots array<double>").withColumn(
        "fitted_at", F.current_timestamp()
    )
    got = {(r["scaler_name"], r["feature"]): r for r in check_stored_knots(df).collect()}
    assert got[("full", "health_factor")]["ordered"] and got[("full", "health_factor")]["distinct_knots"] == 3
    assert got[("full", "other")]["known"] is False and got[("full", "other")]["ordered"] is False
    assert all(r["complete"] for (s, _), r in got.items() if s == "full")
    assert got[("part", "health_factor")]["ordered"] is False
    assert got[("part", "asset_diversity")]["knot_count"] == 0
    assert not got[("part", "asset_diversity")]["complete"]


def test_saved_scaler_round_trip_scores_identically(spark, data_root, tmp_path):
    import os

    from walletscore.operators.scaling import read_saved_knots, save_knots, stored_knots
    from walletscore.plans import scoring as P
    from walletscore.sources.tables import read_dump_directory

    run = P.prepare(read_dump_directory(spark, os.path.join(data_root, "odd")))
    fitted = run.scores().select("wallet", "score", "raw_score").collect()
    save_knots(spark, run.knots, "scaler", str(tmp_path / "scaler"))
    again = P.ScoringRun(run.transactions, run.table, stored_knots(read_saved_knots(spark, str(tmp_path / "scaler")), "scaler"))
    reused = again.scores().select("wallet", "score", "raw_score").collect()
    assert sorted(map(tuple, reused)) == sorted(map(tuple, fitted))
    with pytest.raises(ValueError):
        stored_knots(read_saved_knots(spark, str(tmp_path / "scaler")).where("feature <> 'asset_diversity'"), "scaler")
