"""Tables that jobs write beside their result."""

import json
import logging
import os

from pyspark.sql import functions as F

from walletscore.operators import analysis as A
from walletscore.operators import ingest as I

from walletscore.plans import jobs
from walletscore.plans import scoring as P
from walletscore.session import checkpoint_dir
from walletscore.sources.tables import DUMP_FILES_SCHEMA, TX_RECORDS_SCHEMA, DumpDirectory, read_dump_directory


def test_loading_lists_what_was_left_out(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    jobs.load_transactions(spark, folder, output_dir=str(tmp_path))
    for table, job in (("skipped_files", jobs.skip_corrupt_dumps), ("rejected_batches", jobs.reject_assetless_batches)):
        written = spark.read.parquet(str(tmp_path / table))
        assert written.count() > 0
        assert sorted(written.collect()) == sorted(job(spark, folder).select(written.columns).collect())


def test_scoring_stores_its_scaler_and_validation_its_tables(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    scores = jobs.wallet_scores(spark, folder, scaler_name="pilot", output_dir=str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "pilot"))
    assert stored.count() == 10 and {r["scaler_name"] for r in stored.collect()} == {"pilot"}
    P.model_validation(scores, str(tmp_path))
    wallets = scores.count()
    assert spark.read.parquet(str(tmp_path / "score_histogram")).agg(F.sum("wallets")).first()[0] == wallets
    assert spark.read.parquet(str(tmp_path / "score_density")).count() > 0
    top = spark.read.parquet(str(tmp_path / "top_cohort"))
    assert top.count() == min(20, wallets)
    assert {"trust_score", "account_age_days", "unique_active_days"} <= set(top.columns)
    assert spark.read.parquet(str(tmp_path / "bottom_cohort")).count() == min(20, wallets)


def test_first_landing_has_no_old_scores(spark, data_root):
    d = read_dump_directory(spark, os.path.join(data_root, "odd"))
    only = d.where(F.col("landing_id") == F.lit(P.latest_landing(d)))
    rows = P.rescore_after_landing(only).collect()
    assert all(r["old_score"] is None and r["delta"] is None for r in rows)


def made_up_record(tx_hash, wallet, epoch):
    return json.dumps({"hash": tx_hash, "account": {"id": wallet}, "timestamp": epoch, "amountUSD": 5.0, "asset": "DAI"})


def test_transactions_around_a_landing_are_found_once(spark):
    """The second landing brings an earlier copy of a hash, and a record that turns its batch's seconds into milliseconds."""
    records = [  # made up for this test
        ("a.json", 0, "deposits", 0, made_up_record("h1", "W1", 1_600_000_000), 1, None),
        ("a.json", 0, "deposits", 1, made_up_record("h2", "W1", 1_600_000_000_000), 2, None),
        ("b.json", 0, "deposits", 0, made_up_record("h3", "W2", 1_600_000_000), 1, None),
        ("b.json", 0, "deposits", 1, made_up_record("h4", "W3", 1_600_000_000), 1, None),
        ("c.json", 0, "borrows", 0, made_up_record("h4", "W4", 1_500_000_000), 2, None),
    ]
    d = DumpDirectory(spark.createDataFrame([], DUMP_FILES_SCHEMA), spark.createDataFrame(records, TX_RECORDS_SCHEMA))
    stages, is_earlier = I.ingest(d, merge_copies=False), F.col("landing_id") == 1
    earlier = stages.fields.where(is_earlier)
    readings = I.batch_readings(stages.profile, I.batch_profile(earlier))
    found = I.transactions_around(stages.fields, is_earlier, readings)
    columns = ["wallet", "timestamp", "action_type", "amountUSD", "asset"]
    for mark, alone in (("before", I.Ingest(earlier, I.batch_profile(earlier), "auto")), ("after", stages)):
        assert sorted(found.where(mark).select(columns).collect()) == sorted(alone.transactions.select(columns).collect())
    assert sorted((r["wallet"], r["before"], r["after"]) for r in found.collect()) == [
        ("w1", False, True), ("w1", False, True), ("w1", True, False), ("w2", True, True), ("w3", True, False), ("w4", False, True),
    ]


def test_repeated_deliveries_are_no_duplicates(spark, tmp_path, caplog):
    """Two made-up transactions, one in two files; all records come twice. Ids are most of a table, so it is packed well."""
    once = [(f"{f}.json", 0, "deposits", i, made_up_record(f"h{i}", "w", 1_600_000_000), 1, None) for f, i in (("a", 0), ("a", 1), ("b", 0))]
    d = DumpDirectory(spark.createDataFrame([], DUMP_FILES_SCHEMA), spark.createDataFrame(once * 2, TX_RECORDS_SCHEMA))
    with caplog.at_level(logging.INFO):
        loaded = P.load_and_report(d, str(tmp_path))
    assert loaded.count() == 2
    assert "dropped 1 duplicate transactions" in caplog.text
    assert all(name.endswith(".zstd.parquet") for name in loaded.inputFiles())


def stored_tables(spark):
    folder = checkpoint_dir(spark).removeprefix("file:") + "/tables"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_jobs_leave_only_their_result(spark, data_root):
    folder = os.path.join(data_root, "odd")
    before = stored_tables(spark)
    board = jobs.top_k_wallets(spark, folder, 5)
    left = stored_tables(spark) - before
    assert len(left) == 1 and left.pop() in board.inputFiles()[0]
    assert [r["rank"] for r in board.collect()] == [1, 2, 3, 4, 5]
    before = stored_tables(spark)
    assert jobs.leaderboard_stability(spark, folder).count() == 1
    assert len(stored_tables(spark) - before) == 1


def test_transactions_come_in_order(spark, data_root):
    rows = jobs.chronological_order(spark, os.path.join(data_root, "odd")).collect()
    keys = [(r["timestamp"], r["tx_hash"].encode()) for r in rows]
    assert len(keys) > 100 and keys == sorted(keys)


def test_skipped_files_and_batches_are_named_in_the_log(spark, data_root, caplog):
    folder = os.path.join(data_root, "odd")
    with caplog.at_level(logging.WARNING):
        skipped = jobs.skip_corrupt_dumps(spark, folder).collect()
        rejected = jobs.reject_assetless_batches(spark, folder).collect()
    assert skipped and rejected
    for r in skipped:
        assert f"skipped {r['file_name']}: {r['reason']}" in caplog.text
    for r in rejected:
        assert f"rejected batch {r['key_pos']} ({r['action_key']}) of {r['file_name']}: {r['reason']}" in caplog.text


# Made-up records whose numbers a JSON parser would write differently.
ODD_NUMBERS = [
    '{"hash": 12.50, "timestamp": 1.60E9, "asset": "DAI", "note": "\\"timestamp\\": 7.70, {"}',
    '{"transactionHash": "1e5", "blockTimestamp": "1.50e9", "asset": {"symbol": "X", "timestamp": 3.10}, "amount": 4.00}',
    '{"hash": 7, "timestamp": null, "blockTimestamp": 1600000000, "asset": "DAI", "id": -0.50}',
]


def odd_dump(spark):
    body = '{"meta": 1.0, "deposits": [' + ", ".join(ODD_NUMBERS) + "]}"
    return DumpDirectory(
        spark.createDataFrame([("small.json", body, 1, None)], DUMP_FILES_SCHEMA),
        spark.createDataFrame([("large.json", 0, "deposits", i, r, 1, None) for i, r in enumerate(ODD_NUMBERS)], TX_RECORDS_SCHEMA),
    )


def test_numbers_stay_as_written(spark):
    rows = I.ingest(odd_dump(spark)).accepted.select("file_name", "record_pos", "tx_hash", "time_raw").collect()
    want = {0: ("12.50", "1.60E9"), 1: ("1e5", "1.50e9"), 2: ("7", "1600000000")}
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows} == {(f, i): v for f in ("small.json", "large.json") for i, v in want.items()}


def test_records_are_landed_as_a_table(spark, tmp_path):
    d = odd_dump(spark)
    for name, table in (("dump_files", d.files), ("tx_records", d.records)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    jobs.explode_action_records(spark, str(tmp_path), output_dir=str(tmp_path / "out"))
    landed = spark.read.parquet(str(tmp_path / "out" / "records")).collect()
    assert len(landed) == 6
    for r in landed:
        assert json.loads(r["record"]) == json.loads(ODD_NUMBERS[r["record_pos"]])
        assert (r["key_pos"], r["action_key"]) == (1 if r["file_name"] == "small.json" else 0, "deposits")


def test_only_wallets_at_the_cut_off_or_above_are_ranked(spark):
    scores = [("a", f"w{i:02d}", s) for i, s in enumerate([90, 80, 80, 80, 10])] + [("b", f"w{i:02d}", 50) for i in range(3)]
    df = spark.createDataFrame(scores, "scenario string, wallet string, score int")
    assert {r["scenario"]: r["cut_off"] for r in A.cut_offs(df, 2).collect()} == {"a": 80, "b": 50}
    for k in (0, 1, 2, 4, 5, 9):
        want = [(s, w, i + 1) for s in "ab" for i, (_, w) in enumerate(sorted((-v, w) for t, w, v in scores if t == s)[:k])]
        assert sorted((r["scenario"], r["wallet"], r["rank"]) for r in A.scenario_top_k(df, k).collect()) == sorted(want)
