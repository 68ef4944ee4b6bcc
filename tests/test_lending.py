"""Loans, debts and sponsored repayments against row-by-row Python."""

import json
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tests.conftest import table_rows
from walletscore.operators import ingest as I
from walletscore.operators import loans as L
from walletscore.plans import jobs

START = datetime(2021, 1, 1, tzinfo=timezone.utc)


def loans_row_by_row(transactions):
    by_wallet = defaultdict(list)
    for t in transactions:
        if t["action_type"] in ("borrow", "repay") and t["amountUSD"] > 0:
            by_wallet[t["wallet"]].append(t)
    found = {}
    for wallet, rows in by_wallet.items():
        number, loan = 0, None
        for t in sorted(rows, key=lambda t: (t["timestamp"], t["tx_hash"])):
            if loan is None:
                if t["action_type"] == "repay":
                    continue
                number += 1
                loan = found[wallet, number] = {"opened": t["timestamp"], "closed": None, "borrow": [], "repay": []}
            loan[t["action_type"]].append(t["amountUSD"])
            if t["action_type"] == "repay" and sum(loan["repay"]) >= sum(loan["borrow"]) * (1 - 1e-9):
                loan["closed"], loan = t["timestamp"], None
    return found


def assert_same_loans(got, transactions):
    want = loans_row_by_row(transactions)
    got = {(r["wallet"], r["loan_no"]): r for r in got}
    assert got.keys() == want.keys()
    for key, loan in want.items():
        r = got[key]
        assert (r["opened_at"], r["closed_at"]) == (loan["opened"], loan["closed"]), key
        assert (r["borrows"], r["repays"]) == (len(loan["borrow"]), len(loan["repay"]))
        assert (r["borrowed_usd"], r["repaid_usd"]) == pytest.approx((sum(loan["borrow"]), sum(loan["repay"])))


def transactions_of(spark, steps):
    """``steps``: (wallet, minutes after the start, action, amount); made up for the test."""
    rows = [(w, f"h{i:05}", START + timedelta(minutes=m), a, float(usd), "DAQ") for i, (w, m, a, usd) in enumerate(steps)]
    return spark.createDataFrame(rows, "wallet string, tx_hash string, timestamp timestamp, action_type string, amountUSD double, asset string")


CASES = {
    "repaid in parts, then a new loan": [(0, "borrow", 100.1), (1, "borrow", 200.2), (70, "repay", 300.3), (71, "borrow", 5)],
    "an excess is not carried over": [(0, "borrow", 10), (1, "repay", 25), (2, "borrow", 12), (3, "repay", 11), (200, "repay", 1)],
    "repays without a loan": [(0, "repay", 50), (1, "borrow", 40), (2, "repay", 30), (500, "deposit", 10), (501, "repay", 10), (502, "repay", 3)],
    "just within the tolerance": [(0, "borrow", 100), (1, "repay", 100 - 5e-8), (2, "borrow", 1), (3, "repay", 1 - 5e-10), (4, "repay", 1)],
    "just outside it": [(0, "borrow", 100), (1, "repay", 100 - 5e-7), (2, "borrow", 1)],
    "amounts that don't count": [(0, "borrow", -5), (1, "borrow", 0), (2, "repay", 4)],
    "very large": [(0, "borrow", 1e23), (1, "repay", 1e23), (2, "borrow", 3e22), (3, "repay", 1e22)],
    "very small": [(0, "borrow", 1e-7), (1, "repay", 1e-7), (2, "borrow", 3e-7), (3, "repay", 1e-7)],
    "at one time": [(0, "borrow", 7), (0, "repay", 7), (0, "borrow", 8), (0, "repay", 9)],
}


def test_loans_of_made_up_wallets(spark):
    steps = [(wallet, *step) for wallet, rows in CASES.items() for step in rows]
    dice = random.Random(5)
    for n in range(2000):  # one busy wallet over many hours, and amounts that often meet exactly
        steps.append((f"busy{n % 3 // 2}", n * 7, dice.choice(["borrow", "repay", "repay"]), dice.choice([0.1, 0.2, 0.3, 10, 1234.56])))
    transactions = transactions_of(spark, steps)
    assert_same_loans(L.loan_history(transactions, lambda df: df).collect(), transactions.collect())


def test_loans_of_no_transactions(spark):
    assert L.loan_history(transactions_of(spark, []), lambda df: df).collect() == []


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def transactions(spark, tables):
    return jobs.load_transactions(spark, tables).collect()


@pytest.fixture(scope="module")
def scores(spark, tables):
    return {r["wallet"]: r for r in jobs.wallet_scores(spark, tables).collect()}


def payers(tables):
    """Payer of each record by (file_name, key_pos, record_pos), read with the standard JSON module."""
    records = {(r["file_name"], r["key_pos"], r["record_pos"]): r["record"] for r in table_rows(tables, "tx_records")}
    found = {key: json.loads(text) for key, text in records.items() if text}
    for f in table_rows(tables, "dump_files"):
        try:
            document = json.loads(f["body"])
        except (TypeError, ValueError):
            continue
        for key_pos, items in enumerate(document.values() if isinstance(document, dict) else []):
            for record_pos, record in enumerate(items if isinstance(items, list) else []):
                found[f["file_name"], key_pos, record_pos] = record
    payer = {key: r.get("payer") for key, r in found.items() if isinstance(r, dict)}
    payer = {key: p.get("id") if isinstance(p, dict) else p for key, p in payer.items()}
    return {key: p for key, p in payer.items() if isinstance(p, str)}
