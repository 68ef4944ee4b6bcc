"""Runs against a search for every period."""

from __future__ import annotations

import hashlib
import random

import pytest

from walletscore.llm.periodic_runs import repeating_stretches, run_report, runs_of

SCHEMA = "doc_id long, text string, runs long, best string"


def brute_force(words):
    """(start, length, period) of every run, by comparing all words that are q apart, for every q."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            run = words[start : end + q]
            if len(run) >= max(24, 3 * q) and all(run[d:] != run[:-d] for d in range(1, q)):
                found.append((start, len(run), q))
            start = max(end, start) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(draw):
    words = []
    while len(words) < draw.randint(0, 200):
        part = [draw.choice("abc"[: draw.randint(1, 3)]) for _ in range(draw.randint(1, 12))]
        words += (part * 40)[: draw.randint(1, 60)] * draw.randint(1, 2)
    return words


def test_runs_match_a_plain_search():
    draw = random.Random(3)
    texts = [[w.encode() for w in repetitive(draw)] for _ in range(400)]
    want = [brute_force(words) for words in texts]
    assert sum(map(len, want)) > 400
    assert [runs_of(words) for words in texts] == want
    found = [[] for _ in texts]
    for i, start, end in repeating_stretches(texts):
        found[i] += [(start + at, length, period) for at, length, period in runs_of(texts[i][start:end])]
    assert [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found] == want


def test_report_of_odd_and_long_texts(spark):
    draw = random.Random(4)
    texts = [" ".join(repetitive(draw)) for _ in range(60)]
    texts += [None, "", " \n\x0b", "a\tb", "a " * 50_000, "é\u00a0é " * 30, " ".join(map(str, range(30_000))), "x" * 100_000, texts[0]]
    rows = [(i % 65, t, 1, "x") for i, t in enumerate(texts)] + [(None, texts[1], 1, "x")]
    got = sorted(map(tuple, run_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()), key=repr)
    want = []
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        runs = [(0, 50_000, 1)] if text == "a " * 50_000 else [] if len(words) > 20_000 else brute_force(words)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        digests = hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()
        want.append((i, len(runs), *best, 1000 * best[1] // best[2] if runs else None, *digests))
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_no_texts_no_runs(spark, rows):
    assert [r["n_runs"] for r in run_report(spark.createDataFrame(rows, SCHEMA)).collect()] == [0] * len(rows)
