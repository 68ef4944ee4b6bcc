"""Stretches of text that repeat themselves, such as a sentence said over and over.

A run has a period q: words q apart are the same. It has at least three periods
and ``SHORTEST`` words, and cannot be made longer at either end.

The words go into a suffix automaton one by one. Its links form a tree in which
the path from a prefix to the root passes all suffixes of that prefix, and each
state remembers where its words last ended. Appending a word gives the whole path
the new end; the path falls into few segments of equal former ends. If the longest
suffix of a segment last ended p words earlier and is at least 2 p words long, the
two occurrences overlap and make a stretch of period p. The path is kept in
pieces (heavy paths), as a stack of segments each, so that appending n words
touches O(n log n) segments.

A run has 16 words in a row twice, so only the stretches that such repeats cover
go through an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscore.llm.common import python_workers
from walletscore.llm.repeated_passages import words_of

SHORTEST, PERIODS, SEED = 24, 3, 16
RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_automaton(words: list[bytes]) -> tuple[list[int], list[int], list[int]]:
    """Links and lengths of the states, and the state of each prefix. State 0 is the root."""
    after, link, length, prefix = [{}], [-1], [0], []
    last = 0
    for word in words:
        new = len(link)
        length.append(length[last] + 1)
        after.append({})
        link.append(0)
        p = last
        while p >= 0 and word not in after[p]:
            after[p][word] = new
            p = link[p]
        if p >= 0:
            q = after[p][word]
            if length[q] > length[p] + 1:
                copy = len(link)
                length.append(length[p] + 1)
                after.append(after[q].copy())
                link.append(link[q])
                link[q] = copy
                while p >= 0 and after[p].get(word) == q:
                    after[p][word] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
        prefix.append(new)
    return link, length, prefix


def heads_of_paths(link: list[int], length: list[int]) -> list[int]:
    """For each state, the state nearest the root on its heavy path."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    size, heavy = [1] * len(link), [-1] * len(link)
    for v in reversed(order[1:]):
        up = link[v]
        size[up] += size[v]
        if heavy[up] < 0 or size[v] > size[heavy[up]]:
            heavy[up] = v
    head = list(range(len(link)))
    for v in order[1:]:
        if heavy[link[v]] == v:
            head[v] = head[link[v]]
    return head


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as (start, length, period), by start, then period."""
    link, length, prefix = suffix_automaton(words)
    head = heads_of_paths(link, length)
    # Per heavy path: (length of the segment's longest state, where it last ended), the segment nearest the root on top.
    segments: dict[int, list[tuple[int, int]]] = {}
    found = []
    for i, v in enumerate(prefix):
        former = -1
        while v > 0:
            top = head[v]
            deep = length[v]
            stack = segments.setdefault(top, [])
            passed = []
            while stack and stack[-1][0] <= deep:
                passed.append(stack.pop())
            if stack and (not passed or passed[-1][0] < deep):
                passed.append((deep, stack[-1][1]))
            stack.append((deep, i))
            for longest, end in reversed(passed):
                period = i - end
                # The run is reported where it ends; a segment may go on over several paths, its longest state comes first.
                if end != former and longest >= (PERIODS - 1) * period and longest + period >= SHORTEST:
                    if i + 1 == len(words) or words[i + 1] != words[i + 1 - period]:
                        found.append((i - longest - period + 1, longest + period, period))
                former = end
            v = link[top]
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_stretches(texts: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
    """(text, start, end) of the maximal stretches covered by runs of ``SEED`` words that a text has twice."""
    sizes = np.array([len(words) for words in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    hashes = np.fromiter((hash(w) for words in texts for w in words), np.int64, sizes.sum()).view(np.uint64)
    places = len(hashes) - SEED + 1
    if places < 1:
        return
    key = np.zeros(places, np.uint64)
    for k in range(SEED):
        key = key * np.uint64(0x9E3779B97F4A7C15) + (hashes[k : k + places] ^ (hashes[k : k + places] >> np.uint64(31)))
    key += owner[:places].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    inside = np.flatnonzero(owner[:places] == owner[SEED - 1 :])
    order = inside[np.argsort(key[inside], kind="stable")]
    same = key[order[1:]] == key[order[:-1]]
    twice = order[np.r_[same, False] | np.r_[False, same]]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + SEED, -1)
    covered = cover.cumsum()[:-1] > 0
    first = np.r_[0, sizes.cumsum()]
    edge = np.flatnonzero(np.diff(np.r_[False, covered, False]) | np.r_[False, np.diff(owner) != 0, False])
    for start, end in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True):
        if covered[start] and end - start >= SHORTEST:
            text = int(owner[start])
            yield text, start - int(first[text]), end - int(first[text])


def without_repetition(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that a run contains after its first period."""
    if not runs:
        return words
    stay = np.ones(len(words), bool)
    for start, length, period in runs:
        stay[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(stay)]


def periodic_runs(text: Column) -> Column:
    """The runs of a text and what is left of it, as a struct of ``runs`` and ``collapsed``.

    ``runs`` are in order of start, then period, counted in words from 0.
    ``collapsed`` has each run's first period and all words outside of runs,
    joined by single blanks. Null and empty texts have no runs and no words.
    """

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [words_of(t) for t in batch.fillna("")]
            runs = [[] for _ in texts]
            for i, start, end in repeating_stretches(texts):
                runs[i] += [(start + at, length, period) for at, length, period in runs_of(texts[i][start:end])]
            left = [b" ".join(without_repetition(words, found)).decode() for words, found in zip(texts, runs, strict=True)]
            named = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
            yield pd.DataFrame({"runs": named, "collapsed": left})

    return find(text)


def run_report(docs: DataFrame) -> DataFrame:
    """Every document's runs in numbers: how many, the one with most periods, and digests of all runs and of the text left.

    The strongest run has the greatest length / period; among equals the first
    counts. Documents without runs have nulls there. Rows stay apart even where
    ids or texts repeat.
    """
    python_workers(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    stronger = F.reduce(
        "runs",
        F.lit(None).cast("struct<start: long, length: long, period: long>"),
        lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best),
    )
    line = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("best", stronger).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
