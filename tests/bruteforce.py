"""Plain-Python restatement of the loading and feature rules, row by row.

Used only as an independent check of the Spark jobs on small tables: it
parses every document with the standard ``json`` module and applies each
rule literally, with no shared code.
"""

from __future__ import annotations

import json
import math
import re
import statistics
from collections import defaultdict

PLAIN = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
LO_US = -9223286400000000
END_US = 9223372800000000
EPS = 1e-9


class Num(str):
    """A JSON number, kept as the text it was written with."""


def _reject_constant(name):
    raise ValueError(name)


class ObjectPairs(list):
    """Key/value pairs of a JSON object, in text order."""


def parse_doc(text):
    try:
        return json.loads(
            text,
            object_pairs_hook=ObjectPairs,
            parse_int=Num,
            parse_float=Num,
            parse_constant=_reject_constant,
        )
    except (ValueError, TypeError, RecursionError):
        return None


def member(obj, name):
    """(present, value) of an object member; last duplicate wins."""
    if not isinstance(obj, ObjectPairs):
        return False, None
    found, value = False, None
    for k, v in obj:
        if k == name:
            found, value = True, v
    return found, value


def text_of(v):
    if v is None:
        return None
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return "<json>"


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (Num, str)) and not isinstance(v, ObjectPairs):
        s = str(v)
        if not PLAIN.match(s):
            return None
        x = float(s.strip())
        return x if math.isfinite(x) else None
    return None


def json_kind(v):
    if isinstance(v, ObjectPairs):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, Num):
        return "number"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    return "null"


def to_micros(epoch, unit):
    if epoch is None:
        return None
    m = epoch * (1e3 if unit == "ms" else 1e6)
    if not (LO_US <= m < END_US):
        return None
    return int(m)


def records_of(dump_files, tx_records):
    """(file_name, key_pos, action_key, record_pos, parsed record) of readable files."""
    out = []
    for f in dump_files:
        name, body = f["file_name"], f["body"]
        if not name.endswith(".json"):
            continue
        doc = parse_doc(body)
        if not isinstance(doc, ObjectPairs):
            continue
        for pos, (k, v) in enumerate(doc):
            if isinstance(v, list) and not isinstance(v, ObjectPairs) and v:
                for rpos, rec in enumerate(v):
                    out.append((name, pos, k, rpos, rec))
    seen = set()
    for r in tx_records:
        if not r["file_name"].endswith(".json"):
            continue
        key = (r["file_name"], r["key_pos"], r["record_pos"])
        if key in seen:
            continue
        seen.add(key)
        out.append((r["file_name"], r["key_pos"], r["action_key"], r["record_pos"], parse_doc(r["record"])))
    return out


def load(dump_files, tx_records, unit="auto"):
    """Clean transactions as dicts, one per tx_hash, following the loading rules."""
    recs = records_of(dump_files, tx_records)
    batches = defaultdict(list)
    for name, pos, key, rpos, rec in recs:
        batches[(name, pos, key)].append((rpos, rec))
    legs = []
    for (name, pos, key), items in batches.items():

        def has(f, items=items):
            return any(member(rec, f)[0] for _, rec in items)

        if key == "liquidates" and not has("liquidator") and not has("user"):
            continue
        if not has("asset"):
            continue
        fields = []
        for rpos, rec in items:
            hsh = None
            for alias in ("hash", "transactionHash", "tx_hash"):
                p, v = member(rec, alias)
                if p and v is not None:
                    hsh = text_of(v) if not isinstance(v, (ObjectPairs, list)) else "<json>"
                    break
            p, tv = member(rec, "timestamp")
            if not p or tv is None:
                p, tv = member(rec, "blockTimestamp")
            epoch = number(tv) if json_kind(tv) in ("number", "string") else None
            p, av = member(rec, "amountUSD")
            amount = number(av) if json_kind(av) in ("number", "string") else None
            p, asset_v = member(rec, "asset")
            if json_kind(asset_v) == "object":
                sp, sv = member(asset_v, "symbol")
                asset = text_of(sv) if sp else None
            else:
                asset = text_of(asset_v) if p else None
            fields.append((rpos, rec, hsh, epoch, amount, asset))
        epochs = [f[3] for f in fields if f[3] is not None]
        u = unit if unit != "auto" else ("ms" if epochs and max(epochs) > 1e12 else "s")
        any_account = has("account")
        for rpos, rec, hsh, epoch, amount, asset in fields:
            ts = to_micros(epoch, u)
            base = dict(file_name=name, key_pos=pos, record_pos=rpos, tx_hash=hsh, ts=ts, amountUSD=amount, asset=asset)
            if key == "liquidates":
                for leg, party, action in ((0, "liquidator", "liquidator_action"), (1, "user", "liquidated_event")):
                    if not has(party):
                        continue
                    _, pv = member(rec, party)
                    ip, iv = member(pv, "id")
                    wallet = text_of(iv) if ip and not isinstance(iv, (ObjectPairs, list)) else None
                    legs.append({**base, "leg": leg, "wallet": wallet, "action_type": action, "relation": "none"})
            else:
                if any_account:
                    _, acc = member(rec, "account")
                    ip, iv = member(acc, "id")
                    wallet = text_of(iv) if ip and not isinstance(iv, (ObjectPairs, list)) else None
                else:
                    wp, wv = member(rec, "wallet")
                    wallet = wv if json_kind(wv) == "string" else None
                relation = "none"
                if key == "repays":
                    pp, pv = member(rec, "payer")
                    relation = "self_pay" if json_kind(pv) == "string" and wallet is not None and pv == wallet else "third_party_pay"
                legs.append({**base, "leg": 0, "wallet": wallet, "action_type": re.sub("s+$", "", key), "relation": relation})
    complete = [l for l in legs if all(l[c] is not None for c in ("wallet", "tx_hash", "ts", "amountUSD", "asset"))]
    best = {}
    for l in complete:
        k = (l["ts"], l["file_name"].encode("utf-8"), l["key_pos"], l["leg"], l["record_pos"])
        cur = best.get(l["tx_hash"])
        if cur is None or k < cur[0]:
            best[l["tx_hash"]] = (k, l)
    out = []
    for h, (_, l) in best.items():
        out.append(dict(wallet=l["wallet"].lower(), tx_hash=h, us=l["ts"], action_type=l["action_type"],
                        amountUSD=l["amountUSD"], asset=l["asset"], relation=l["relation"]))
    return out, len(complete)


def features(transactions):
    """Per-wallet base features from transaction dicts (keys as returned by ``load``)."""
    by = defaultdict(list)
    for t in transactions:
        by[t["wallet"]].append(t)
    out = {}
    for w, rows in by.items():
        sums = defaultdict(float)
        for r in rows:
            sums[r["action_type"]] += r["amountUSD"]
        dep, bor, rep, wd = (sums.get(a, 0.0) for a in ("deposit", "borrow", "repay", "withdraw"))
        ratio = 1.0 if bor < EPS else min(rep / (bor + EPS), 1.0)
        flow = dep - wd
        us = sorted((r["us"], r["tx_hash"].encode()) for r in rows)
        gaps = [(us[i][0] - us[i - 1][0]) / 1e6 / 3600 for i in range(1, len(us))]
        days = {r["us"] // 86_400_000_000 for r in rows}
        amounts = [r["amountUSD"] for r in rows]
        out[w] = dict(
            tx_count=len(rows),
            raw_deposits_usd=dep,
            raw_borrows_usd=bor,
            repayment_ratio=ratio,
            net_collateral_flow=flow,
            health_factor=flow / (bor + EPS),
            liquidation_count=sum(1 for r in rows if r["action_type"] == "liquidated_event"),
            account_age_days=(max(u for u, _ in us) - min(u for u, _ in us)) // 86_400_000_000,
            unique_active_days=len(days),
            asset_diversity=len({r["asset"] for r in rows}),
            usd_amount_std=statistics.stdev(amounts) if len(amounts) > 1 else 0.0,
            median_tx_gap_hours=statistics.median(gaps) if gaps else 0.0,
            tx_freq_per_day=len(rows) / max(len(days), 1),
        )
    return out
