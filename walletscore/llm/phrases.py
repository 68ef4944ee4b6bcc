"""Word combinations that occur together more often than their parts suggest.

A phrase can only be frequent if the phrase without its last word and the one
without its first word are. So phrases grow word by word: a double-array trie of
the frequent phrases found so far is broadcast, numpy moves the trie states of
all text positions forward at once, one word per step, and every position where
both shorter phrases end in an accepting state gives a candidate. Each shard of
the text counts its candidates, and the sums decide which enter the next trie.

A broadcast trie holds at most about ``TRIE_PHRASES`` phrases. More are dealt
out by their first word over several tries, with one pass over the text for
each. Words stand as 64-bit hashes of language and word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletscore.llm.common import keep, python_workers, read_table

TRIE_PHRASES = 500_000
#: Candidates that a task gathers before it adds up equal ones.
GATHERED = 1_000_000
LONGEST, SALTS = 5, 64
PIECE_ENDS = r"[.,;:!?\x0A-\x0D]"
BREAK = "\n"


class DoubleArrayTrie:
    """Phrases of one length as paths of word codes.

    The child of state s by code c is the slot base[s] + c if check of that slot
    is s. ``words`` holds all word hashes in order; a word's code is its place
    there plus one, and 0 stands for any other word. State 0 is "no phrase", state
    1 the empty phrase; the outermost slots stay empty.
    """

    def __init__(self, phrases: np.ndarray):
        """``phrases`` has one row of word hashes per phrase."""
        self.words = np.unique(phrases)
        size = 4 * len(phrases) * phrases.shape[1] + len(self.words) + 64
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[[0, 1, -1]] = -2
        state = np.ones(len(phrases), np.int64)
        for code in self.code(phrases).T:
            edges = np.unique(np.stack([state, code]), axis=1)
            self._add(*edges)
            state = self.step(state, code)
        self.accepted = state

    def code(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 1, 0)

    def step(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The states one word further on; 0 where no phrase goes on that way."""
        slot = np.clip(self.base[state] + code, 0, len(self.check) - 1)
        return np.where((self.check[slot] == state) & (code > 0) & (state > 0), slot, 0)

    def _add(self, parent: np.ndarray, code: np.ndarray) -> None:
        """Children for states that have none yet; the pairs are distinct and sorted."""
        start = np.flatnonzero(np.r_[True, parent[1:] != parent[:-1]])
        size = np.diff(np.r_[start, len(parent)])
        # The states with most children choose first; a single child fits into any slot.
        many = np.flatnonzero(size > 1)
        for i in many[np.argsort(-size[many], kind="stable")]:
            children = code[start[i] : start[i] + size[i]]
            base = self._free_base(children)
            self.base[parent[start[i]]] = base
            self.check[base + children] = parent[start[i]]
        single = start[size == 1]
        slots = np.flatnonzero(self.check == -1)[: len(single)]
        self.base[parent[single]] = slots - code[single]
        self.check[slots] = parent[single]

    def _free_base(self, children: np.ndarray, window: int = 4096) -> int:
        """The first base at which the slots of all children are empty."""
        start = 0
        while True:
            if start + window + children[-1] >= len(self.check):
                more = len(self.check) + window
                self.base = np.r_[self.base, np.zeros(more, np.int64)]
                self.check = np.r_[self.check[:-1], np.full(more, -1, np.int64), -2]
            taken = np.zeros(window, bool)
            for c in children:
                taken |= self.check[start + c : start + c + window] != -1
            if not taken.all():
                return start + int(np.argmin(taken))
            start += window


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other letter stays."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def words_and_breaks(text: Column) -> Column:
    """The words of a text, with ``BREAK`` between its pieces."""
    marked = F.regexp_replace(lower_ascii(text), PIECE_ENDS + "+", f" {BREAK} ")
    return F.filter(F.split(marked, r"[\x20\x09]+"), lambda w: w != "")


def word_hash(lang: Column, word: Column) -> Column:
    return F.xxhash64(lang, word)


def flattened(arrays: pd.Series) -> np.ndarray:
    """The words of all texts, with a 0 after each text."""
    return np.concatenate([part for words in arrays for part in (words, [0])] or [np.zeros(0)]).astype(np.int64)


def without_rare_words(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``texts`` with 0 for words that are not in ``vocabulary``: no phrase holds them, and Parquet stores the rest in little space.

    A vocabulary too large to broadcast leaves the texts as they are.
    """
    if vocabulary.count() > 4 * TRIE_PHRASES:
        return texts
    shared = texts.sparkSession.sparkContext.broadcast(np.sort(vocabulary.select("id").toArrow()["id"].to_numpy()))

    def blank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.append(shared.value, 0)  # a last element for the places past the end
        for pdf in batches:
            flat = flattened(pdf["words"])
            flat[known[np.searchsorted(known[:-1], flat)] != flat] = 0
            ends = np.cumsum(pdf["words"].map(len).to_numpy() + 1)
            yield pd.DataFrame({"words": np.split(flat, ends[:-1]) if len(pdf) else []})

    return texts.mapInPandas(blank, "words array<long>")


def added_up(pair: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    """One row per distinct pair, with the sum of its n."""
    pairs, at = np.unique(pair, return_inverse=True)
    return pd.DataFrame({"pair": pairs, "n": np.bincount(at, n, len(pairs)).astype(np.int64)})


def frequent_extensions(texts: DataFrame, phrases: np.ndarray, ids: np.ndarray, nexts: np.ndarray, whole: bool, least: int) -> DataFrame:
    """(parent, word, n): phrases, named by their ids, that are followed ``least`` times by a word of ``nexts``.

    With ``whole``, ``phrases`` are all frequent ones of their length, and only
    words that end another of them are counted. Candidates travel as small
    numbers, the phrase's place times the number of words plus the word's place.
    """
    trie = DoubleArrayTrie(phrases)
    place = np.zeros(len(trie.check), np.int64)
    place[trie.accepted] = np.arange(len(ids))
    nexts = np.sort(nexts)
    shared = texts.sparkSession.sparkContext.broadcast((trie, place, ids, nexts))
    length = phrases.shape[1]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, place, _, nexts = shared.value
        gathered, rows = [], 0
        for pdf in batches:
            flat = flattened(pdf["words"])
            if len(flat) <= length:
                continue
            code = trie.code(flat)
            places = len(flat) - length + 1
            state = np.ones(places, np.int64)
            for k in range(length):
                state = trie.step(state, code[k : k + places])
            at = np.flatnonzero((state[:-1] > 0) & ((state[1:] > 0) | (not whole)))
            word = np.minimum(np.searchsorted(nexts, flat[at + length]), len(nexts) - 1)
            known = nexts[word] == flat[at + length]
            gathered.append(added_up(place[state[at[known]]] * len(nexts) + word[known], np.ones(known.sum())))
            rows += len(gathered[-1])
            if rows >= GATHERED:
                every = pd.concat(gathered)
                yield added_up(every["pair"].to_numpy(), every["n"].to_numpy())
                gathered, rows = [], 0
        if gathered:
            every = pd.concat(gathered)
            yield added_up(every["pair"].to_numpy(), every["n"].to_numpy())

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, _, ids, nexts = shared.value
        for pdf in batches:
            pair = pdf["pair"].to_numpy()
            yield pd.DataFrame({"parent": ids[pair // len(nexts)], "word": nexts[pair % len(nexts)], "n": pdf["n"]})

    summed = texts.mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return summed.where(F.col("n") >= least).mapInPandas(named, "parent long, word long, n long")


def longer_phrases(texts: DataFrame, vocabulary: DataFrame, shorter: DataFrame, length: int, least: int) -> DataFrame:
    """The frequent phrases of ``length`` words, from those with one word less."""
    tries = -(-shorter.count() // TRIE_PHRASES)
    frequent = None
    # Words are dealt out as well, so that neither broadcast grows with the vocabulary.
    parts = -(-vocabulary.count() // TRIE_PHRASES)
    for i, j in product(range(tries), range(parts)):
        part = shorter.where(F.pmod(F.element_at("hashes", 1), F.lit(tries)) == i)
        found = part.select("id", *[F.element_at("hashes", k + 1).alias(f"w{k}") for k in range(length - 1)]).toArrow()
        nexts = vocabulary.where(F.pmod("id", F.lit(parts)) == j).select("id").toArrow()["id"].to_numpy()
        if not len(found) or not len(nexts):
            continue
        ids, *hashes = (column.to_numpy() for column in found.columns)
        counts = frequent_extensions(texts, np.stack(hashes, axis=1), ids, nexts, tries == 1, least)
        frequent = counts if frequent is None else frequent.union(counts)
    if frequent is None:
        return shorter.limit(0)
    next_word = vocabulary.select(F.col("id").alias("word"), F.col("phrase").alias("next_word"))
    grown = frequent.join(shorter.drop("n").withColumnRenamed("id", "parent"), "parent").join(next_word, "word")
    phrase = F.concat_ws(" ", "phrase", "next_word")
    return grown.select("lang", phrase.alias("phrase"), F.xxhash64("lang", phrase).alias("id"), F.array_append("hashes", F.col("word")).alias("hashes"), "n")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of ``docs`` (text, lang) that occur ``least`` times, and the number of words of each language.

    The first table has lang, phrase, length and n; the second lang and total.
    Words are what blanks and tabs separate; no phrase goes over a punctuation
    mark or line end. Null texts are empty, a null lang is ``und``; repeated
    rows count as often as they occur.
    """
    python_workers(docs.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    split = docs.select(lang.alias("lang"), words_and_breaks(F.col("text")).alias("words"))
    # Before a plain explode, Spark checks for empty lists, which would split each text once more.
    counts = keep(split.select("lang", F.explode_outer("words").alias("phrase")).where(F.col("phrase") != BREAK).groupBy("lang", "phrase").agg(F.count("*").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    word_id = word_hash(F.col("lang"), F.col("phrase"))
    vocabulary = keep(counts.where(F.col("n") >= least).select("lang", "phrase", word_id.alias("id"), F.array(word_id).alias("hashes"), "n"))
    texts = split.select(F.transform("words", lambda w: F.when(w == BREAK, F.lit(0)).otherwise(word_hash(F.col("lang"), w))).alias("words"))
    texts = keep(without_rare_words(texts, vocabulary))
    levels = [vocabulary]
    for length in range(2, longest + 1):
        levels.append(keep(longer_phrases(texts, vocabulary, levels[-1], length, least)))
    found = [level.select("lang", "phrase", F.lit(length).alias("length"), "n") for length, level in enumerate(levels, 1)]
    every = found[0]
    for level in found[1:]:
        every = every.union(level)
    return every, totals


def exact(count: Column) -> Column:
    return count.cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = 100, longest: int = LONGEST) -> DataFrame:
    """All phrases of two words or more that occur ``least`` times, scored by their weakest cut.

    Cutting a phrase into two parts that occur l and r times gives the score
    floor(1000 * a * n / (l * r)), for a occurrences of the phrase among n words
    of the language. The lowest score counts, that of the earliest cut among
    equals. A phrase that never occurs outside a longer one is left out.
    Returns lang, phrase, a, l, r, n and score.
    """
    phrases, totals = frequent_phrases(docs, least, longest)
    longer = phrases.where("length > 1").withColumnRenamed("n", "a")
    words = F.split("phrase", " ")

    def part(start: int | Column, size: Column) -> Column:
        return F.array_join(F.slice(words, start, size), " ")

    inner = F.array(part(1, F.col("length") - 1), part(2, F.col("length") - 1))
    covered = longer.where("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("within")).groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    own = longer.join(covered, ["lang", "phrase"], "left").where("within is null or within < a").drop("within")
    cuts = own.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumn("left", part(1, F.col("cut"))).withColumn("right", part(F.col("cut") + 1, F.col("length") - F.col("cut")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    scored = cuts.join(totals.withColumnRenamed("total", "n"), "lang").withColumn("over", exact(F.col("a")) * exact(F.col("n")) * 1000)
    score = F.expr("over div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_collocations(docs: DataFrame, most: int = 2000, least: int = 100) -> DataFrame:
    """Each language's ``most`` best collocations by score, then frequency, then phrase, with their rank from 1."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    salted = collocations(docs, least).withColumn("salt", F.pmod(F.hash("phrase"), F.lit(SALTS)))
    # The best of each part of a language come first, so that no task sorts a whole language.
    some = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= most)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best collocations of each language of the documents."""
    return best_collocations(read_table(spark, tables_dir, "documents").select("text", "lang"))
