"""A five-wallet dump, from JSON text to scores, checked against worked values.

All records below are made up for the test: invented hashes, wallets and
amounts, shaped like real lending-protocol exports, including broken files
and rows that must be dropped.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from walletscore.operators import ingest as I
from walletscore.operators.features import build_features
from walletscore.operators.scaling import fit_knots
from walletscore.operators.scoring import ALTERNATIVE_WEIGHTS, BASE_WEIGHTS, score
from walletscore.sources.tables import DUMP_FILES_SCHEMA, TX_RECORDS_SCHEMA, DumpDirectory

CHUNK_0 = """{
  "deposits": [
    {"account": {"id": "0xA"}, "hash": "h01", "timestamp": "1600000000", "amountUSD": "1000", "asset": {"symbol": "DAI"}},
    {"account": {"id": "0xb"}, "hash": "h02", "timestamp": 1600003600, "amountUSD": 500, "asset": "ETH"},
    {"account": {"id": "0xc"}, "hash": "h03", "timestamp": 1600007200, "amountUSD": 200, "asset": "ETH"},
    {"account": {"id": "0xd"}, "hash": "h04", "timestamp": 1600010800, "amountUSD": 300, "asset": "ETH"},
    {"account": "0xf", "hash": "h90", "timestamp": 1600000000, "amountUSD": 1, "asset": "ETH"},
    {"account": {"id": "0xf"}, "hash": "h91", "timestamp": 1600000000, "amountUSD": "n/a", "asset": "ETH"},
    {"account": {"id": "0xf"}, "hash": "h92", "timestamp": "2020-09-13", "amountUSD": 1, "asset": "ETH"}
  ],
  "borrows": [
    {"account": {"id": "0xc"}, "hash": "h05", "timestamp": 1600036000, "amountUSD": 100, "asset": "DAI"},
    {"account": {"id": "0xa"}, "hash": "h07", "timestamp": 1600086400, "amountUSD": 100, "asset": "USDC"},
    {"account": {"id": "0xd"}, "hash": "h08", "timestamp": 1600172800, "amountUSD": 200, "asset": "DAI"}
  ],
  "repays": [
    {"account": {"id": "0xc"}, "payer": "0xc", "hash": "h06", "timestamp": 1600043200, "amountUSD": 80, "asset": "DAI"},
    {"account": {"id": "0xa"}, "payer": {"id": "0xa"}, "hash": "h09", "timestamp": 1600259200, "amountUSD": 100, "asset": "USDC"}
  ],
  "liquidates": [
    {"user": {"id": "0xd"}, "hash": "h11", "timestamp": 1600432000, "amountUSD": 50, "asset": "DAI"},
    {"liquidator": {"id": "0xe"}, "user": {"id": "0xb"}, "hash": "h12", "timestamp": 1600518400, "amountUSD": 25, "asset": "DAI"}
  ],
  "withdraws": [],
  "meta": {"version": 1}
}"""

CHUNK_1 = """{
  "withdraws": [
    {"account": {"id": "0xd"}, "transactionHash": "h10", "blockTimestamp": 1600345600000, "amountUSD": 350, "asset": "ETH"}
  ],
  "deposits": [
    {"account": {"id": "0xa"}, "transactionHash": "h01", "blockTimestamp": 1600600000000, "amountUSD": 9999, "asset": "DAI"}
  ],
  "borrows": [
    {"account": {"id": "0xf"}, "transactionHash": "h93", "blockTimestamp": 1600600000000, "amountUSD": 1}
  ]
}"""

LANDED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def golden(spark):
    files = spark.createDataFrame(
        [
            ("chunk_0.json", CHUNK_0, 1, LANDED),
            ("chunk_1.json", CHUNK_1, 1, LANDED),
            ("broken.json", '{"deposits": [', 1, LANDED),
            ("notes.txt", "not a dump", 1, LANDED),
        ],
        DUMP_FILES_SCHEMA,
    )
    return DumpDirectory(files, spark.createDataFrame([], TX_RECORDS_SCHEMA))


def utc(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


EXPECTED_ROWS = {
    ("0xa", "h01", 1600000000, "deposit", 1000.0, "DAI", "none"),
    ("0xb", "h02", 1600003600, "deposit", 500.0, "ETH", "none"),
    ("0xc", "h03", 1600007200, "deposit", 200.0, "ETH", "none"),
    ("0xd", "h04", 1600010800, "deposit", 300.0, "ETH", "none"),
    ("0xc", "h05", 1600036000, "borrow", 100.0, "DAI", "none"),
    ("0xc", "h06", 1600043200, "repay", 80.0, "DAI", "self_pay"),
    ("0xa", "h07", 1600086400, "borrow", 100.0, "USDC", "none"),
    ("0xd", "h08", 1600172800, "borrow", 200.0, "DAI", "none"),
    ("0xa", "h09", 1600259200, "repay", 100.0, "USDC", "third_party_pay"),
    ("0xd", "h10", 1600345600, "withdraw", 350.0, "ETH", "none"),
    ("0xd", "h11", 1600432000, "liquidated_event", 50.0, "DAI", "none"),
    ("0xe", "h12", 1600518400, "liquidator_action", 25.0, "DAI", "none"),
}


def test_files_and_batches(spark, golden):
    assert {tuple(r) for r in I.corrupt_dump_files(golden).collect()} == {("broken.json", "not_json")}
    scan = {r["file_name"]: (r["parsed"], r["batches"], r["records"]) for r in I.scan_dump_directory(golden).collect()}
    assert scan == {"chunk_0.json": (True, 4, 14), "chunk_1.json": (True, 3, 3), "broken.json": (False, 0, 0)}
    rejected = [tuple(r) for r in I.ingest(golden).rejected_batches.collect()]
    assert rejected == [("chunk_1.json", 2, "borrows", "no_asset")]


def test_twelve_clean_rows(spark, golden):
    stages = I.ingest(golden)
    assert stages.legs.count() == 18
    assert stages.complete.count() == 14
    rows = {
        (r["wallet"], r["tx_hash"], int(r["timestamp"].replace(tzinfo=dt.timezone.utc).timestamp()), r["action_type"],
         r["amountUSD"], r["asset"], r["relation"])
        for r in I.load_transactions(golden).collect()
    }
    assert rows == EXPECTED_ROWS
    dup = I.duplicate_count(stages.complete).first()
    assert (dup["rows_before"], dup["rows_after"], dup["duplicates"]) == (14, 12, 2)


def test_features_and_scores(spark, golden):
    table = build_features(I.load_transactions(golden))
    feats = {r["wallet"]: r for r in table.features.collect()}
    assert feats["0xa"]["repayment_ratio"] == pytest.approx(0.99999999999, rel=1e-12)
    assert feats["0xc"]["repayment_ratio"] == pytest.approx(0.799999999992, rel=1e-12)
    assert feats["0xb"]["health_factor"] == pytest.approx(5e11, rel=1e-9)
    assert feats["0xd"]["health_factor"] == pytest.approx(-0.25, rel=1e-9)
    assert [feats[w]["account_age_days"] for w in "abcde" for w in ["0x" + w]] == [3, 0, 0, 4, 0]
    assert [feats["0x" + w]["unique_active_days"] for w in "abcde"] == [3, 1, 2, 4, 1]
    assert [feats["0x" + w]["median_tx_gap_hours"] for w in "abcde"] == [36.0, 0.0, 5.0, 45.0, 0.0]
    assert feats["0xa"]["usd_amount_std"] == pytest.approx(519.615242, rel=1e-8)
    assert [feats["0x" + w]["liquidation_count"] for w in "abcde"] == [0, 0, 0, 1, 0]
    knots = fit_knots(table.features, table.wallets)
    assert all(len(k) == 2 for k in knots.values())
    expected = {"base": [75, 59, 23, 5, 39], "alt1": [72, 73, 25, 3, 46], "alt2": [76, 54, 23, 5, 36]}
    for name, weights in {"base": BASE_WEIGHTS, **ALTERNATIVE_WEIGHTS}.items():
        got = {r["wallet"]: r["score"] for r in score(table.features, knots, weights).collect()}
        assert [got["0x" + w] for w in "abcde"] == expected[name], name
    base = {r["wallet"]: r for r in score(table.features, knots).collect()}
    assert base["0xa"]["raw_score"] == pytest.approx(0.750458, abs=1e-6)
    assert base["0xd"]["raw_score"] == pytest.approx(0.046055, abs=1e-6)
    assert base["0xc"]["trust_score"] == pytest.approx(0.305305, abs=1e-6)


def test_keep_both_liquidation_legs_when_deduplicating_by_hash_and_action(spark, golden):
    stages = I.ingest(golden)
    legs = stages.complete
    by_action = legs.groupBy("tx_hash", "action_type").agg(F.min(F.struct(*I.DEDUP_ORDER)).alias("first"))
    assert by_action.count() == 13
