"""Reviews of the scores against the scores themselves and plain Python."""

import math
import os
from collections import defaultdict

import pytest

from walletscore.operators import ingest as I
from walletscore.plans import jobs, reviews
from walletscore.plans import scoring as P
from walletscore.sources.tables import read_dump_directory


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def scores(spark, tables):
    return {r["wallet"]: r for r in jobs.wallet_scores(spark, tables).collect()}


def test_points_add_up_to_the_raw_score(spark, tables, scores):
    points, most, items = defaultdict(float), defaultdict(float), defaultdict(set)
    for r in reviews.score_explanations(spark, tables).collect():
        points[r["wallet"]] += r["points"]
        most[r["wallet"]] += r["max_points"]
        items[r["wallet"]].add(r["item"])
    assert points.keys() == scores.keys()
    for wallet, s in scores.items():
        assert math.isclose(points[wallet], 100 * s["raw_score"], abs_tol=1e-9)
        assert math.isclose(most[wallet], 100)
        assert ("liquidation_penalty" in items[wallet]) == (s["ever_liquidated"] == 1)
        assert ("low_repayment_penalty" in items[wallet]) == (s["repayment_ratio"] < 0.8)


def test_history_ends_with_the_current_scores(spark, tables, scores):
    history = reviews.wallet_score_history(spark, tables).collect()
    by_landing = defaultdict(dict)
    for r in history:
        by_landing[r["landing_no"]][r["wallet"]] = r
    last = max(by_landing)
    assert {w: r["score"] for w, r in by_landing[last].items()} == {w: s["score"] for w, s in scores.items()}
    for r in history:
        before = by_landing[r["landing_no"] - 1].get(r["wallet"]) if r["landing_no"] - 1 in by_landing else None
        assert r["delta"] == (r["score"] - before["score"] if before else None)


def test_history_has_the_scores_of_each_landing_alone(spark, tables):
    """A landing's scores are those of the files landed until then, and are found without parsing them again."""
    d = read_dump_directory(spark, tables)
    fields = I.ingest(d, merge_copies=False).fields
    got = {}
    for r in reviews.wallet_score_history(spark, tables).collect():
        got.setdefault((r["landing_no"], r["landing_id"]), {})[r["wallet"]] = r["score"]
    order = d.landings().groupBy("landing_id").agg({"landed_at": "max"}).orderBy("max(landed_at)", "landing_id").collect()
    ids = [r["landing_id"] for r in order]
    for number, landing in enumerate(ids, 1):
        alone = P.scores_of_fields(fields.where(fields.landing_id.isin(ids[:number])))
        assert got.get((number, landing), {}) == {r["wallet"]: r["score"] for r in alone.collect()}


def test_features_over_time_compute_only_what_changed(spark):
    """Wallet a has two changes, one of them a row that moves to b; c has one, whatever the number of landings."""
    rows = [("a", 10, 1, None), ("a", 20, 1, 4), ("b", 15, 4, None), ("c", 30, 2, 3)]
    legs = spark.createDataFrame(rows, "wallet string, at long, since int, until int").selectExpr(
        "wallet", "timestamp_seconds(at) AS timestamp", "'deposit' AS action_type", "1.0D AS amountUSD", "'DAI' AS asset", "since", "until"
    )
    got = {(r["wallet"], r["since"], r["until"]): r["tx_count"] for r in reviews.features_over_time(legs).collect()}
    assert got == {("a", 1, 4): 2, ("a", 4, reviews.LAST): 1, ("b", 4, reviews.LAST): 1, ("c", 2, 3): 1}


def test_missed_liquidations_are_those_without_a_transaction(spark, tables, scores):
    legs = I.ingest(read_dump_directory(spark, tables)).complete.where("action_type = 'liquidated_event'").collect()
    suffered = defaultdict(set)
    for r in legs:
        suffered[r["wallet"].lower()].add(r["tx_hash"])
    got = {r["wallet"]: r for r in reviews.missed_liquidations(spark, tables).collect()}
    kept = {w: scores[w]["liquidation_count"] if w in scores else 0 for w in suffered}
    assert {w: (r["liquidations"], r["missed"]) for w, r in got.items()} == {w: (len(h), len(h) - kept[w]) for w, h in suffered.items() if len(h) > kept[w]}
    for w, r in got.items():
        assert r["score"] == (scores[w]["score"] if w in scores else None)
        if w in scores and not scores[w]["ever_liquidated"]:
            assert r["penalised_score"] == round(20 * scores[w]["raw_score"])


def test_stale_scalers_are_compared_with_current_scores(spark, tables, scores):
    rows = reviews.scaler_staleness(spark, tables).collect()
    assert any(r["usable"] for r in rows)
    for r in rows:
        if not r["usable"]:
            assert all(v is None for v in r[2:])
            continue
        stored = {s["wallet"]: s["score"] for s in jobs.score_with_stored_knots(spark, tables, r["scaler_name"]).collect()}
        change = [stored[w] - s["score"] for w, s in scores.items()]
        assert (r["wallets"], r["changed"], r["max_abs_change"]) == (len(scores), sum(c != 0 for c in change), max(map(abs, change)))
        assert math.isclose(r["mean_change"], sum(change) / len(change), abs_tol=1e-9)
        assert r["jaccard"] == 1.0  # fewer than 1000 wallets: both lists hold them all


def test_backtest_bands(spark, tables, scores):
    rows = reviews.score_backtest(spark, tables).orderBy("band").collect()
    assert [r["band"] for r in rows] == list(range(10))
    assert 0 < sum(r["wallets"] for r in rows) <= len(scores)
    for r in rows:
        assert max(r["liquidated"], r["low_ratio"]) <= r["flagged"] <= min(r["active"], r["liquidated"] + r["low_ratio"])
        assert r["flagged_share"] == (r["flagged"] / r["active"] if r["active"] else None)
    # With a cutoff after all activity, everybody is scored and nobody is active.
    late = reviews.score_backtest(spark, tables, "2200-01-01T00:00:00Z").collect()
    assert (sum(r["wallets"] for r in late), sum(r["active"] for r in late)) == (len(scores), 0)


def test_profiles_are_the_best_wallets(spark, tables, scores):
    best = sorted(scores.values(), key=lambda s: (-s["score"], s["wallet"]))[:20]
    got = reviews.top_wallet_profiles(spark, tables).collect()
    assert [(r["rank"], r["wallet"], r["trust_score"]) for r in got] == [(i, s["wallet"], s["trust_score"]) for i, s in enumerate(best, 1)]
