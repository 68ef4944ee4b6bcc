"""Leaderboards, sensitivity, distribution summaries and audits against plain Python."""

import math
import os
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from walletscore.operators import analysis as A
from walletscore.plans import jobs
from walletscore.plans import scoring as P
from walletscore.sources.tables import read_dump_directory


@pytest.fixture(scope="module")
def scored(spark, data_root):
    run = P.prepare(read_dump_directory(spark, os.path.join(data_root, "sf0.001")))
    scores = run.scores().cache()
    rows = scores.select("wallet", "score", "ever_liquidated", "repayment_ratio").collect()
    return run, scores, rows


def ordered(rows):
    return sorted(rows, key=lambda r: (-r["score"], r["wallet"].encode()))


def test_rank_and_top_bottom(scored):
    _, scores, rows = scored
    want = [(i + 1, r["wallet"], r["score"]) for i, r in enumerate(ordered(rows))]
    assert [tuple(r) for r in A.rank_wallets(scores).collect()] == want
    assert [tuple(r) for r in A.top_k(scores, 5).collect()] == want[:5]
    assert A.top_k(scores, 0).count() == 0
    bottom = [(r["wallet"], r["score"]) for r in A.bottom_k(scores, 7).collect()]
    assert bottom == [(w, s) for _, w, s in reversed(want)][:7]
    with pytest.raises(ValueError):
        A.top_k(scores, -1)


def test_summary_histogram_density(scored):
    _, scores, rows = scored
    s = [r["score"] for r in rows]
    summ = A.score_summary(A.score_counts(scores)).first()
    assert (summ["wallets"], summ["mean_score"], summ["median_score"]) == (len(s), pytest.approx(statistics.mean(s)), statistics.median(s))
    hist = A.score_histogram(A.score_counts(scores)).collect()
    lo, hi = min(s), max(s)
    counts, edges = np.histogram(s, bins=50, range=(lo, hi))
    assert [r["wallets"] for r in hist] == counts.tolist()
    assert [r["bin_lo"] for r in hist] == pytest.approx(edges[:-1].tolist())
    dens = A.score_density(A.score_counts(scores)).collect()
    n, sd = len(s), statistics.stdev(s)
    h = sd * n ** (-1 / 5)
    xs = np.linspace(lo, hi, 200)
    want = [sum(math.exp(-((x - v) ** 2) / (2 * h * h)) for v in s) / (n * h * math.sqrt(2 * math.pi)) for x in xs]
    assert [r["x"] for r in dens] == pytest.approx(xs.tolist())
    assert [r["density"] for r in dens] == pytest.approx(want, rel=1e-9)
    assert [r["scaled_count"] for r in dens] == pytest.approx([w * n * (hi - lo) / 50 for w in want], rel=1e-9)


def test_histogram_of_equal_scores(spark):
    df = spark.createDataFrame([("a", 40), ("b", 40)], "wallet string, score int")
    hist = A.score_histogram(A.score_counts(df)).collect()
    assert hist[0]["bin_lo"] == 39.5 and hist[-1]["bin_hi"] == pytest.approx(40.5)
    assert sum(r["wallets"] for r in hist) == 2
    assert A.score_density(A.score_counts(df)).count() == 0


def test_scenarios_and_jaccard(scored):
    run, _, _ = scored
    scen = {"base": {"health": 0.45, "trust": 0.35, "risk": 0.2}, "alt1": {"health": 0.6, "trust": 0.2, "risk": 0.2}}
    all_scores = P.scenario_run(run, scen).collect()
    top = {}
    for name in scen:
        mine = sorted([r for r in all_scores if r["scenario"] == name], key=lambda r: (-r["score"], r["wallet"].encode()))
        top[name] = {r["wallet"] for r in mine[:10]}
    j = A.jaccard_of_all(P.scenario_run(run, scen), 10, list(scen)).first()
    inter = len(top["base"] & top["alt1"])
    assert (j["intersection"], j["union"]) == (inter, len(top["base"] | top["alt1"]))
    assert j["jaccard"] == pytest.approx(inter / len(top["base"] | top["alt1"]))
    st = A.stability(A.jaccard_of_all(P.scenario_run(run, scen), 10, list(scen))).first()
    assert st["stable"] == (j["jaccard"] > 0.8)


def test_stability_threshold_is_strict(spark):
    df = spark.createDataFrame([("alt1", 0.8), ("alt2", 0.9)], "scenario string, jaccard double")
    assert A.stability(df).first()["stable"] is False


def test_grid_has_231_points():
    grid = A.grid_weights()
    assert len(grid) == 231 and all(abs(h + t + r - 1) < 1e-12 for h, t, r in grid)


def test_profile_matches_pandas_definitions(scored):
    run, _, _ = scored
    prof = {r["feature"]: r for r in A.feature_profile(run.features).collect()}
    pdf = run.features.toPandas()
    for c in ["repayment_ratio", "tx_count", "log_tx_freq_per_day", "liquidation_count"]:
        x = pdf[c].astype(float).to_numpy()
        n = len(x)
        m2 = ((x - x.mean()) ** 2).mean()
        m3 = ((x - x.mean()) ** 3).mean()
        skew = 0.0 if m2 == 0 else m3 / m2**1.5 * math.sqrt(n * (n - 1)) / (n - 2)
        assert prof[c]["mean"] == pytest.approx(round(x.mean(), 4), abs=1e-4)
        assert prof[c]["std"] == pytest.approx(round(x.std(ddof=1), 4), abs=1e-4)
        assert prof[c]["skew"] == pytest.approx(round(skew, 4), abs=1e-4)


def test_validation_row(spark, data_root, scored):
    _, scores, rows = scored
    v = P.model_validation(scores).first()
    best = ordered(rows)[:20]
    worst = sorted(rows, key=lambda r: (r["score"], [-b for b in r["wallet"].encode()]))[:20]
    assert v["top_min_score"] == min(r["score"] for r in best)
    assert v["bottom_max_score"] == max(r["score"] for r in worst)
    assert v["bottom_flagged"] == sum(1 for r in worst if r["ever_liquidated"] == 1 or r["repayment_ratio"] < 0.5)
    assert v["top_min_ok"] == (v["top_min_score"] > 80)


def test_score_and_export_writes_leaderboard(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    board = jobs.score_and_export(spark, folder, str(tmp_path), k=5).collect()
    assert [r["rank"] for r in board] == [1, 2, 3, 4, 5]
    csv = spark.read.option("header", True).csv(str(tmp_path / "top_5_wallets")).collect()
    assert [(r["wallet"], int(r["score"])) for r in csv] == [(r["wallet"], r["score"]) for r in board]
    assert (tmp_path / "scaler").exists()
    again = jobs.score_and_export(spark, folder, str(tmp_path), k=5).collect()
    assert again == board


def test_stored_scaler_scores(spark, data_root):
    got = jobs.score_with_stored_knots(spark, os.path.join(data_root, "sf0.001"), "pilot_scaler")
    assert got.where((F.col("score") < 0) | (F.col("score") > 100)).count() == 0
    with pytest.raises(ValueError):
        jobs.score_with_stored_knots(spark, os.path.join(data_root, "sf0.001"), "no_such_scaler")


def test_scenario_top_k_beyond_group_limit(spark, scored):
    run, _, _ = scored
    scen = {"base": {"health": 0.45, "trust": 0.35, "risk": 0.2}, "alt2": {"health": 0.4, "trust": 0.4, "risk": 0.2}}
    window_way = sorted(tuple(r) for r in A.scenario_top_k(P.scenario_run(run, scen), 7).collect())
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "3")
    try:
        ranked_way = sorted(tuple(r) for r in A.scenario_top_k(P.scenario_run(run, scen), 7).collect())
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    assert ranked_way == window_way
    assert len(window_way) == 14


def test_histogram_edges_open_their_bin(spark):
    from walletscore.operators.analysis import score_counts, score_histogram

    for top in (1, 7, 68, 100):
        scores = spark.createDataFrame([(s,) for s in range(top + 1)], "score int")
        want = [0] * 50
        for s in range(top + 1):
            want[min(49, s * 50 // top)] += 1
        assert [r["wallets"] for r in score_histogram(score_counts(scores)).collect()] == want


def test_dump_bodies_are_judged_as_a_whole(spark):
    from walletscore.operators.ingest import classify_dump_files, dump_records
    from walletscore.sources.tables import DumpDirectory

    # Made-up bodies, some damaged on purpose.
    bodies = {
        "ok": '{"deposits": [{"hash": "a", "hash": "b"}], "meta": {"v": 1}, "deposits": [{"hash": "c"}, {"hash": "d"}]}',
        "junk": '{"a": [1]}]] junk', "two": '{"a": [1]} {"b": 1}', "quotes": "{'a': [1]}", "cut": '{"a": [1]', "member": '{"a": 1}, "b": {}', "list": "[1, 2]", "none": "",
    }
    files = spark.createDataFrame([(f"{k}.json", v, 1, None) for k, v in bodies.items()], "file_name string, body string, landing_id long, landed_at timestamp")
    records = spark.createDataFrame([], "file_name string, key_pos int, action_key string, record_pos int, record string, landing_id long, landed_at timestamp")
    d = DumpDirectory(files, records)
    status = {r["file_name"][:-5]: r["status"] for r in classify_dump_files(d).collect()}
    assert status == {k: {"ok": "object", "list": "not_object"}.get(k, "not_json") for k in bodies}
    assert sorted((r["key_pos"], r["record_pos"]) for r in dump_records(d).collect()) == [(0, 0), (2, 0), (2, 1)]
