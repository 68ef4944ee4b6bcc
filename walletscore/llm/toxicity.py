"""Toxicity scores from a subsequence string kernel.

The kernel compares words by the letter triples they share as subsequences; a
triple counts less the more letters it spans, and word ends count as letters.
Misspelt, stretched, interrupted or inflected insults therefore stay close to
the plain ones. A support vector machine is trained on the words of labelled
texts, with a few landmark words standing for the whole training set (the
Nyström method). A text is judged by its most toxic words and by how many
there are for its length. Everything is learned from a bounded sample of
labelled texts.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.llm.common import keep, let, python_workers, read_table

#: Most labelled texts per class that training reads, words of each class it learns from, and landmark words of each class.
TRAINING_TEXTS, TRAINING_WORDS, LANDMARKS = 3000, 20_000, 150
#: The G statistic beyond which a word's share of toxic contexts is no chance, even among a million words.
SURPRISE = 27.0
#: Weight of a triple per letter it spans, and the widest span.
DECAY, SPAN = 0.7, 7
#: Words are compared by up to this many letters at a time; longer ones in overlapping parts.
LETTERS = 16
#: a to z, the word's end, and 13 signs shared by all other letters.
ALPHABET = 40
CACHED_WORDS = 400_000
#: Training words that are compared with the landmarks at a time.
BLOCK = 2048
#: Stretched letters, and single letters in a row, as in "i d i o t".
REPEATED = re.compile(r"(.)\1{2,}", re.S)
SPACED = re.compile(r"(?<!\S)(?:[^\W\d_] ){3,}[^\W\d_](?!\S)")


def triples(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all triples within ``n`` signs, and their weights, scaled to length 1."""
    at = np.array([t for t in combinations(range(n), 3) if t[2] - t[0] < SPAN], np.int64).reshape(-1, 3)
    weight = DECAY ** (at[:, 2] - at[:, 0] + 1.0)
    return at, weight / max(np.sqrt((weight**2).sum()), 1e-9)


TRIPLES = [triples(n) for n in range(LETTERS + 3)]


def letters(word: str) -> str:
    """The word's letters in lower case, other than a to z as signs from "|" on; no letter more than twice in a row."""
    word = unicodedata.normalize("NFC", word).lower()
    if not (word.isascii() and word.isalpha()):
        word = "".join(c if c.isascii() else chr(124 + ord(c) % 13) for c in word if c.isalpha())
    return REPEATED.sub(r"\1\1", word)


def parts(word: str) -> list[str]:
    """A plain word with its ends marked, cut into overlapping parts if it is long; none below three letters."""
    marked = f"{{{word}{{"  # "{" follows "z"
    return [marked[at : at + LETTERS + 2] for at in range(0, max(1, len(marked) - LETTERS // 2 - 2), LETTERS // 2)] if len(word) > 2 else []


def triple_codes(same_length: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The triples of parts of one length as numbers, a row per part, and their weights."""
    n = len(same_length[0])
    at, weight = TRIPLES[n]
    c = np.frombuffer("".join(same_length).encode("latin-1"), np.uint8).reshape(-1, n).astype(np.int32) - 97
    return (c[:, at[:, 0]] * ALPHABET + c[:, at[:, 1]]) * ALPHABET + c[:, at[:, 2]], weight


def features(words: list[str]) -> np.ndarray:
    """The weight of every triple in each word (its first part), scaled to length 1."""
    out = np.zeros((len(words), ALPHABET**3), "float32")
    for i, word in enumerate(words):
        code, weight = triple_codes(parts(word)[:1])
        np.add.at(out[i], code[0], weight)
        out[i] /= np.linalg.norm(out[i])
    return out


def kernel(words: list[str], marks: np.ndarray) -> np.ndarray:
    """The kernel value of each word with each landmark, given the landmarks' features."""
    known = np.flatnonzero(marks.any(axis=0))  # few of all triples occur in landmarks
    place = np.full(marks.shape[1], len(known))
    place[known] = np.arange(len(known))
    by_triple = np.zeros((len(known) + 1, len(marks)), "float32")
    by_triple[:-1] = marks.T[known]
    out = np.empty((len(words), len(marks)), "float32")
    for i, word in enumerate(words):
        code, weight = triple_codes(parts(word)[:1])
        out[i] = weight.astype("float32") @ by_triple[place[code[0]]]
    return out


@dataclass
class Model:
    """What each triple adds to a word's margin, the bias, and the weights that turn a text's ``signs`` into log-odds."""

    triples: np.ndarray
    bias: float
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, -3.0)


class WordMargins(dict):
    """The margins of words under a model, each computed once."""

    def __init__(self, model: Model):
        self.model = model

    def add(self, words: list[str]) -> None:
        """Score new words, all parts of one length at once; a word counts as its most toxic part."""
        lowest = self.model.bias - 1.0
        self.update(dict.fromkeys(words, lowest))
        by_length: dict[int, list[tuple[str, str]]] = {}
        for word in words:
            for part in parts(letters(word)):
                by_length.setdefault(len(part), []).append((word, part))
        for same in by_length.values():
            for some in (same[k : k + 4096] for k in range(0, len(same), 4096)):
                code, weight = triple_codes([p for _, p in some])
                for (word, _), margin in zip(some, (self.model.triples[code] @ weight + self.model.bias).tolist(), strict=True):
                    if margin > self[word]:
                        self[word] = margin

    def signs(self, texts: list[str]) -> list[list[float]]:
        """Of each text: its highest margin, the mean of the three highest, and what near-toxic words add up to for its length."""
        if len(self) > CACHED_WORDS:
            self.clear()
        split = [SPACED.sub(lambda m: m[0].replace(" ", ""), t).split() for t in texts]
        self.add([w for w in set().union(*split) if w not in self])
        low, out = self.model.bias - 1.0, []
        for words in split:
            high = [m for m in map(self.__getitem__, words) if m > -0.5]
            top = sorted(high, reverse=True)[:3]
            top += [max(low, -0.5)] * (3 - len(top))
            out.append([top[0], sum(top) / 3, sum(m + 0.5 for m in high) / max(20, len(words)) ** 0.5])
        return out


def signs(text: Column, model: Model) -> Column:
    """The signs of toxicity in each text, as an array; the lowest there are for null and empty texts."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordMargins(model)
        for texts in batches:
            yield pd.Series(words.signs(texts.fillna("").tolist()))

    return F.pandas_udf(score, "array<double>")(text)


def toxicity(text: Column, model: Model) -> Column:
    """The probability that each text is toxic."""
    factors = F.zip_with(signs(text, model), F.lit(list(model.weights[:-1])), lambda x, w: x * w)
    odds = F.aggregate(factors, F.lit(float(model.weights[-1])), lambda a, x: a + x)
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds))))


def counted_words(labelled: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Words that speak for toxic texts and words of clean texts, each with the number of its contexts there.

    A context is the word before. Counting contexts rather than texts keeps the
    words of one often-copied text from looking typical. A word speaks for
    toxic texts if it has at least six times as large a share of their
    contexts as of those of clean ones, and more than chance can explain (a G test).
    """
    words = F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\s]+", ""), r"\s+")
    pairs = let(words, lambda w: F.transform(w, lambda x, i: F.struct(x.alias("word"), F.when(i > 0, F.get(w, i - 1)).alias("before"))))
    seen = labelled.select("toxic", F.explode(F.array_distinct(pairs)).alias("pair")).groupBy("pair").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("least"))
    seen = keep(seen.groupBy("pair.word").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("least")).alias("in_clean")))
    n = seen.agg(F.sum("in_toxic").alias("toxic"), F.sum("in_clean").alias("clean")).first()
    if not n["toxic"] or not n["clean"]:
        return {}, {}
    seen = seen.where(F.length("word").between(3, LETTERS))
    telling = F.col("in_toxic") / n["toxic"] > 6 * (F.col("in_clean") + 0.2) / n["clean"]
    share = (F.col("in_toxic") + F.col("in_clean")) / (n["toxic"] + n["clean"])
    surprise = 2 * sum(F.col(c) * F.log(F.greatest(F.col(c), F.lit(1)) / (share * n[k])) for c, k in (("in_toxic", "toxic"), ("in_clean", "clean")))
    toxic = seen.where(telling & (surprise > SURPRISE)).orderBy(F.desc("in_toxic"), "word").limit(TRAINING_WORDS)
    clean = seen.where(~telling & (F.col("in_clean") > 0)).orderBy(F.desc("in_clean"), "word").limit(TRAINING_WORDS)
    sums = []
    for rows, count in ((toxic, "in_toxic"), (clean, "in_clean")):
        total: Counter = Counter()
        for r in rows.collect():
            if len(plain := letters(r["word"])) > 2:
                total[plain] += r[count]
        sums.append(dict(total))
    return sums[0], {w: c for w, c in sums[1].items() if w not in sums[0]}


def blocks(words: list[str]) -> list[list[str]]:
    return [words[at : at + BLOCK] for at in range(0, len(words), BLOCK)]


def fit_words(toxic: dict[str, float], clean: dict[str, float]) -> Model:
    """The support vector machine of toxic against clean words.

    Landmarks are the most frequent toxic words and the clean words closest to them.
    """
    words = [*toxic, *clean]
    leading = sorted(toxic, key=lambda w: -toxic[w])[:LANDMARKS]
    marks = features(leading)
    highest = np.concatenate([kernel(some, marks).max(axis=1) for some in blocks([*clean])])
    near = np.argsort(-highest, kind="stable")[:LANDMARKS] + len(toxic)
    landmarks, marks = [*leading, *(words[i] for i in near)], None
    marks = features(landmarks)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    root = vectors / np.sqrt(np.maximum(values, 1e-2))  # in these coordinates, dot products are kernel values
    x = np.ones((len(words), len(marks) + 1), "float32")
    for at, some in zip(range(0, len(words), BLOCK), blocks(words), strict=True):
        x[at : at + BLOCK, :-1] = kernel(some, marks) @ root
    y = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    count = np.sqrt(np.r_[[*toxic.values()], [*clean.values()]])
    cost = np.where(y > 0, count / count[y > 0].sum(), 3 * count / count[y < 0].sum())
    w = np.zeros(x.shape[1])
    for _ in range(30):  # squared hinge loss by Newton's method
        squares, pull = 1e-4 * np.eye(len(w)), np.zeros(len(w))
        for at in range(0, len(x), BLOCK):
            z, sign, c = x[at : at + BLOCK].astype(float), y[at : at + BLOCK], cost[at : at + BLOCK]
            c = np.where(sign * (z @ w) < 1, c, 0.0)
            squares += z.T @ (c[:, None] * z)
            pull += z.T @ (c * sign)
        new = np.linalg.solve(squares, pull)
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return Model((root @ w[:-1]).astype("float32") @ marks, float(w[-1]))


def calibrated(model: Model, found: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray) -> Model:
    """``model`` with the weights that fit the signs found in texts to their labels: logistic regression by Newton's method.

    Each text counts as often as the number of labelled texts it stands for.
    """
    n = toxic.sum()
    target = np.where(toxic, 1 - 1 / (n + 2), 1 / (len(toxic) - n + 2))
    x = np.c_[found, np.ones(len(found))]
    w, ridge = np.zeros(x.shape[1]), np.diag([0.1] * found.shape[1] + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve(x.T @ ((stands_for * (p * (1 - p) + 1e-3))[:, None] * x) + ridge, x.T @ (stands_for * (p - target)) + ridge @ w)
    return Model(model.triples, model.bias, tuple(w.tolist()))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the model to ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic: 0 or 1).

    Reads at most TRAINING_TEXTS texts per class, picked by a hash of their id;
    copies of a text count once. Scores keep to the classes' shares of all
    labels, however many of each are read. Without telling words of both classes, every
    text gets the same score.
    """
    python_workers(docs.sparkSession)
    known = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null").distinct().withColumn("draw", F.xxhash64("doc_id"))
    picked = known.where("toxic = 1").orderBy("draw", "doc_id").limit(TRAINING_TEXTS).union(known.where("toxic = 0").orderBy("draw", "doc_id").limit(TRAINING_TEXTS))
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    labelled = keep(labelled.select("text", "toxic").distinct())
    toxic, clean = counted_words(labelled)
    if not toxic or not clean:
        return Model(np.zeros(ALPHABET**3, "float32"), 0.0)
    model = fit_words(toxic, clean)
    rows = labelled.select("toxic", signs(F.col("text"), model).alias("signs")).collect()
    stands_for = {r["toxic"]: max(1.0, r["count"] / TRAINING_TEXTS) for r in known.groupBy("toxic").count().collect()}
    return calibrated(model, np.array([r["signs"] for r in rows]), np.array([r["toxic"] == 1 for r in rows]), np.array([stands_for[r["toxic"]] for r in rows]))


def _fifth(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def trained_on(spark: SparkSession, tables_dir: str) -> Model:
    """The model of the labelled documents, without the held-out fifth."""
    labels = read_table(spark, tables_dir, "labels")
    return train(read_table(spark, tables_dir, "documents"), labels.where(~_fifth(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, and whether its label was held out from training."""
    model = trained_on(spark, tables_dir)
    scored = read_table(spark, tables_dir, "documents").select("doc_id", _fifth(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
