"""Spark jobs against the row-by-row restatement in ``bruteforce.py``.

Runs on the smallest table set and on the odd one (nulls, repeated rows,
repeated keys).
"""

import datetime as dt
import os

import pytest

from tests import bruteforce as B
from tests.conftest import table_rows
from walletscore.operators import ingest as I
from walletscore.operators.features import build_features
from walletscore.sources.tables import read_dump_directory

SETS = ["sf0.001", "odd"]


def micros(ts):
    return int((ts.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


@pytest.fixture(scope="module", params=SETS)
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    expected, complete = B.load(table_rows(folder, "dump_files"), table_rows(folder, "tx_records"))
    d = read_dump_directory(spark, folder)
    got = I.load_transactions(d).collect()
    return folder, d, expected, complete, got


def test_transactions_match(case):
    _, _, expected, _, got = case
    exp = {(r["wallet"], r["tx_hash"], r["us"], r["action_type"], r["amountUSD"], r["asset"], r["relation"]) for r in expected}
    act = {(r["wallet"], r["tx_hash"], micros(r["timestamp"]), r["action_type"], r["amountUSD"], r["asset"], r["relation"]) for r in got}
    assert len(got) == len(act), "one row per tx_hash"
    assert act == exp


def test_duplicate_count_matches(case):
    _, d, expected, complete, _ = case
    dup = I.duplicate_count(I.ingest(d).complete).first()
    assert dup["rows_before"] == complete
    assert dup["rows_after"] == len(expected)


def test_features_match(case):
    _, d, expected, _, _ = case
    want = B.features(expected)
    table = build_features(I.load_transactions(d))
    got = {r["wallet"]: r for r in table.base.collect()}
    assert set(got) == set(want)
    for w, f in want.items():
        g = got[w]
        for k, v in f.items():
            if isinstance(v, float):
                assert g[k] == pytest.approx(v, rel=1e-9, abs=1e-9), (w, k)
            else:
                assert g[k] == v, (w, k)
