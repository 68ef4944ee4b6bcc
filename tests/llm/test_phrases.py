"""Collocations against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from walletscore.llm import phrases

SCHEMA = "text string, lang string, phrase string, n long, id long"


def brute_force(rows, least, most):
    """Follows the definition word by word."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            totals[lang] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + k])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(t, lang, "x", 1, 2) for t, lang in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    vocabulary = ["a", "b", "c", "É", "é", "\x00", "New", "york", " ", "d"]

    def text():
        fixed = ["of the new york kind", "a a a a a a"]
        parts = [draw.choice(fixed) if draw.random() < 0.2 else draw.choice(vocabulary) for _ in range(draw.randint(0, 60))]
        return "".join(p + draw.choice([" ", " ", " ", "\t ", ", ", "\r\n"]) for p in parts)

    made = [(text(), draw.choice(["en", "de", None, "und"])) for _ in range(150)]
    return [*made, *made[:20], (None, "en"), ("", "fr"), (None, None), ("of the new york kind " * 3000, "en"), ("x" * 5000, "en")]


def test_collocations_match_a_plain_count(spark, rows):
    want = brute_force(rows, 12, 2000)
    assert len(want) > 60
    assert sorted(map(tuple, phrases.best_collocations(table(spark, rows), least=12).collect())) == want
    assert sorted(map(tuple, phrases.best_collocations(table(spark, rows), 3, 12).collect())) == [r for r in want if r[1] <= 3]


def test_phrases_in_several_tries_give_the_same(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 7)
    assert sorted(map(tuple, phrases.best_collocations(table(spark, rows)).collect())) == brute_force(rows, 100, 2000)


def test_no_texts_no_collocations(spark):
    assert phrases.best_collocations(table(spark, [])).count() == 0
    assert phrases.best_collocations(table(spark, [(None, None), ("a b", "en")])).count() == 0


def test_trie_knows_its_phrases_and_no_others():
    draw = np.random.default_rng(1)
    known = np.unique(draw.integers(-30, 30, (4000, 3)), axis=0)
    trie = phrases.DoubleArrayTrie(known)
    assert len(set(trie.accepted)) == len(known) and trie.accepted.min() > 1
    asked = draw.integers(-32, 32, (20_000, 3))
    state = np.ones(len(asked), np.int64)
    for code in trie.code(asked).T:
        state = trie.step(state, code)
    kept = set(map(tuple, known.tolist()))
    assert [s > 0 for s in state] == [tuple(a) in kept for a in asked.tolist()]
