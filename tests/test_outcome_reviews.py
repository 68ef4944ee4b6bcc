"""Reviews that compare scores with later outcomes, lost events and earlier landings."""

import math
import os
from collections import Counter

import numpy as np
import pytest

from walletscore.operators.scaling import MODEL_FEATURES
from walletscore.plans import jobs, reviews


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def test_share_of_right_pairs_counts_every_pair(spark):
    rows = [("a", s, f) for s, f in [(10, True), (10, False), (40, True), (70, False), (70, True), (90, False), (5, False)]]
    rows += [("none flagged", 10, False), ("none flagged", 20, False)]
    bad, good = ([s for n, s, f in rows if n == "a" and f is flag] for flag in (True, False))
    want = sum((b < g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    got = dict(reviews.share_of_right_pairs(spark.createDataFrame(rows, "scenario string, score int, flagged boolean")).collect())
    assert got == {"a": pytest.approx(want), "none flagged": None}


def test_weight_tuning_covers_the_grid(spark, tables):
    rows = reviews.weight_tuning(spark, tables).collect()
    assert len({(r["health"], r["trust"]) for r in rows}) == len(rows) == 231
    assert all(0 <= r["auc"] <= 1 for r in rows)
    late = reviews.weight_tuning(spark, tables, "2200-01-01T00:00:00Z", steps=2).collect()
    assert [r["auc"] for r in late] == [None] * 6


def examples(spark, flags):
    """Made-up scaled features, the first of which foretells trouble."""
    values = np.random.default_rng(3).random((len(flags), len(MODEL_FEATURES)))
    values[:, 0] = values[:, 0] / 2 + np.array(flags) / 3
    schema = ", ".join(f"{f}_scaled double" for f in MODEL_FEATURES) + ", flagged boolean"
    return values, spark.createDataFrame([(*map(float, v), bool(f)) for v, f in zip(values, flags)], schema)


def test_trouble_model_is_at_the_minimum(spark):
    flags = [i % 3 == 0 for i in range(300)]
    x, rows = examples(spark, flags)
    intercept, coefficients = reviews.fit_trouble(rows)
    b = np.array([coefficients[f] for f in MODEL_FEATURES])
    error = 1 / (1 + np.exp(-(intercept + x @ b))) - np.array(flags)
    assert abs(error.mean()) < 1e-7  # the slopes of the loss vanish
    assert np.abs(error @ x / len(flags) + 0.01 * b).max() < 1e-7
    assert b[0] > 1


def test_trouble_model_without_contrast(spark):
    assert reviews.fit_trouble(examples(spark, [True] * 5)[1])[0] == math.inf
    assert reviews.fit_trouble(examples(spark, [False] * 5)[1])[0] == -math.inf
    assert reviews.fit_trouble(examples(spark, [True])[1].limit(0)) is None


def test_trouble_probability_follows_the_written_model(spark, tables, tmp_path):
    got = {r["wallet"]: r for r in reviews.trouble_probability(spark, tables, output_dir=str(tmp_path)).collect()}
    model = dict(spark.read.parquet(str(tmp_path / "trouble_model")).collect())
    inputs = jobs.invert_negative_features(spark, tables).collect()
    assert len(inputs) == len(got)
    for r in inputs:
        total = model["intercept"] + sum(model[f] * r[f"{f}_scaled"] for f in MODEL_FEATURES)
        assert got[r["wallet"]]["probability"] == pytest.approx(1 / (1 + math.exp(-total)))
    late = reviews.trouble_probability(spark, tables, "2200-01-01T00:00:00Z", str(tmp_path)).collect()
    assert {r["probability"] for r in late} == {None}


def test_dedup_impact_counts_every_event(spark, tables):
    legs = jobs.drop_incomplete(spark, tables).collect()
    kept = {(r["tx_hash"], r["wallet"], r["action_type"], r["asset"]) for r in jobs.load_transactions(spark, tables).collect()}
    first = {}
    for r in sorted(legs, key=lambda r: (r["timestamp"], r["file_name"].encode(), r["key_pos"], r["leg"], r["record_pos"])):
        first.setdefault((r["tx_hash"], r["wallet"].lower(), r["action_type"], r["asset"]), r["amountUSD"])
    events, lost, usd = Counter(), Counter(), Counter()
    for key, amount in first.items():
        events[key[1]] += 1
        if key not in kept:
            lost[key[1]] += 1
            usd[key[1]] += amount
    scores = {r["wallet"]: r["score"] for r in jobs.wallet_scores(spark, tables).collect()}
    got = reviews.dedup_impact(spark, tables).collect()
    assert {r["wallet"]: (r["events"], r["lost"]) for r in got} == {w: (n, lost[w]) for w, n in events.items()}
    for r in got:
        assert r["lost_usd"] == pytest.approx(usd[r["wallet"]])
        assert r["score"] == scores.get(r["wallet"]) and r["full_score"] is not None


def test_score_changes_are_split_without_a_rest(spark, tables):
    changes = {r["wallet"]: r for r in jobs.rescore_after_landing(spark, tables).collect() if r["delta"] is not None}
    got = {r["wallet"]: r for r in reviews.score_change_causes(spark, tables).collect()}
    assert got.keys() == changes.keys()
    for wallet, r in got.items():
        assert (r["old_score"], r["new_score"]) == (changes[wallet]["old_score"], changes[wallet]["new_score"])
        assert r["population_change"] + r["own_change"] == changes[wallet]["delta"]
    assert any(r["population_change"] for r in got.values()) and any(r["own_change"] for r in got.values())
    assert sum(r["own_change"] == 0 for r in got.values()) > len(got) / 4


def test_events_of_a_transaction_are_marked_in_one_place(spark):
    """The first event is kept; a wallet liquidated of two assets counts once."""
    rows = [("h", 1, "v", "liquidated_event", "B"), ("h", 0, "l", "liquidator_action", "A"), ("h", 1, "v", "liquidated_event", "A"), ("g", 0, "v", "deposit", "A")]
    legs = spark.createDataFrame(rows, "tx_hash string, leg int, wallet string, action_type string, asset string").selectExpr(
        "*", "'f.json' AS file_name", "0 AS key_pos", "0 AS record_pos", "timestamp_seconds(0) AS timestamp", "1.0D AS amountUSD", "'none' AS relation"
    )
    marked = reviews.marked_events(legs)
    got = {(r["tx_hash"], r["action_type"], r["asset"]): (r["kept"], r["again"]) for r in marked.collect()}
    assert got == {
        ("h", "liquidator_action", "A"): (True, False), ("h", "liquidated_event", "A"): (False, False),
        ("h", "liquidated_event", "B"): (False, True), ("g", "deposit", "A"): (True, False),
    }
