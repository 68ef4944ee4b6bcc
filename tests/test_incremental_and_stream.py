"""Incremental merges and the record stream end where a full reload ends."""

import json
import os
from datetime import timedelta
from functools import reduce

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from walletscore.operators import ingest as I
from walletscore.sources.tables import DUMP_FILES_SCHEMA, TX_RECORDS_SCHEMA, DumpDirectory
from walletscore.streaming import ingest as S


def rows(df):
    return sorted(tuple(r) for r in df.select(*I.TRANSACTION_COLUMNS).collect())


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stream_survives_restart(spark, folder, tmp_path):
    table = pq.read_table(os.path.join(folder, "tx_records.parquet"))
    order = sorted(set(zip(table.column("landed_at").to_pylist(), table.column("landing_id").to_pylist())))
    landings = list(dict.fromkeys(lid for _, lid in order))
    source = tmp_path / "landing"
    source.mkdir()
    out = tmp_path / "out"

    def stage(i, landing):
        part = table.filter(pc.equal(table.column("landing_id"), landing))
        pq.write_table(part, source / f"landing_{i:03d}.parquet")

    def run():
        q = S.start_ingest(S.record_stream(spark, str(source), files_per_batch=1), str(out / "table"), str(out / "ck"), with_totals=True)
        q.awaitTermination()

    stage(0, landings[0])
    run()
    first = S.transactions_table(spark, str(out / "table")).count()
    assert first > 0
    for i, landing in enumerate(landings[1:], start=1):
        stage(i, landing)
    run()
    run()
    empty = spark.createDataFrame([], DUMP_FILES_SCHEMA)
    full = I.load_transactions(DumpDirectory(empty, spark.read.parquet(os.path.join(folder, "tx_records.parquet"))))
    got = S.transactions_table(spark, str(out / "table"))
    assert rows(got) == rows(full)
    totals = {r["wallet"]: r for r in S.latest_totals(spark, str(out / "table")).collect()}
    want = {r["wallet"]: r for r in S.wallet_totals(full).collect()}
    assert set(totals) == set(want)
    for w, r in want.items():
        assert totals[w]["tx_count"] == r["tx_count"]
        assert totals[w]["raw_deposits_usd"] == pytest.approx(r["raw_deposits_usd"])
        assert totals[w]["first_seen"] == r["first_seen"]


def test_landing_report_counts_repeated_records_once(spark):
    """Made-up records: the second landing repeats the first one's file, and the third has another copy of its transaction."""
    record = json.dumps({"hash": "h", "account": {"id": "w"}, "timestamp": 1_600_000_000, "amountUSD": 5.0, "asset": "DAI"})
    rows = [(name, 0, "deposits", 0, record, landing, None) for name, landing in (("a.json", 1), ("a.json", 1), ("a.json", 2), ("b.json", 3))]
    rows.append(("b.json", 1, "deposits", 0, "{}", 3, None))
    d = DumpDirectory(spark.createDataFrame([], DUMP_FILES_SCHEMA), spark.createDataFrame(rows, TX_RECORDS_SCHEMA))
    stages = I.ingest(d, merge_copies=False)
    assert sorted(map(tuple, S.landing_report(stages, stages.kept).collect())) == [(1, 0, 0), (2, 0, 0), (3, 1, 1)]
