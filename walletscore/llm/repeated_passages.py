"""Removes passages that an earlier document already has.

A passage counts from ``WINDOW`` words on. Comparing every window of a corpus
with every other would move several times the corpus between machines, so the
search has two steps:

1. Each window is represented by the smallest hash among its short word runs.
   Neighbouring windows mostly share it, and equal windows always do, so far
   fewer of these anchors than windows are counted. The anchors found in more
   than one document are marked in a bitmap of fixed size, which is broadcast.
2. Only windows whose anchor is marked are compared, by a hash of all their
   words. A wrongly marked anchor costs time, not correctness.

Copies of a whole text are found first and take no part in either step. What is
left to send to the documents is a few word ranges for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletscore.llm.common import keep, python_workers, read_table

#: Words in a window, and in the runs that anchors are taken from.
WINDOW, RUN = 13, 5
#: Bits of the bitmap (32 MB) and in each of the pieces in which it is built.
BITS, PIECE = 1 << 28, 32768
CACHED_WORDS = 500_000
#: Rows of small tables (repeated texts, documents with their ranges) that may be broadcast: about 100 MB.
BROADCAST_ROWS = 2_000_000
#: The end of a range that covers the whole text.
WHOLE = (1 << 31) - 1
_MIX = np.random.default_rng(3).integers(1, 1 << 63, (2, WINDOW), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str) -> list[bytes]:
    """The words of a text: whatever ASCII white space separates, unchanged, as UTF-8."""
    return text.encode().split()


class WordHashes(dict):
    """A 64-bit hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest())
        if len(word) <= 40:
            self[word] = value
        return value


def _runs(hashes: np.ndarray, n: int, mix: np.ndarray) -> np.ndarray:
    """A hash of every ``n`` words in a row."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for j in range(n):
        out += hashes[j : j + len(out)] * mix[j]
    return out ^ (out >> np.uint64(29))


def windows(texts: list[str], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some texts: the text's place in the list, the first word's place in the text, hash and anchor."""
    split = [words_of(t) for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    every = np.fromiter((h for words in split for h in map(hashes.__getitem__, words)), np.uint64, sizes.sum())
    whole = _runs(every, WINDOW, _MIX[0])
    run = _runs(every, RUN, _MIX[1])
    anchor = run[: len(whole)].copy()
    for j in range(1, WINDOW - RUN + 1):
        np.minimum(anchor, run[j : j + len(whole)], out=anchor)
    text = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(every)) - np.repeat(np.r_[0, sizes.cumsum()[:-1]], sizes)
    inside = np.flatnonzero(at[: len(whole)] + WINDOW <= np.repeat(sizes, sizes)[: len(whole)])
    return text[inside], at[inside], whole[inside].view(np.int64), anchor[inside].view(np.int64)


def repeated_anchors(rows: DataFrame) -> np.ndarray:
    """The bitmap of anchors that occur in more than one document of ``rows`` (doc_id, text)."""

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for pdf in batches:
            text, _, _, anchor = windows(pdf["text"].tolist(), hashes)
            new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])][: len(text)])
            yield pd.DataFrame({"anchor": anchor[new], "doc_id": pdf["doc_id"].to_numpy()[text[new]]})

    seen = rows.select("doc_id", "text").mapInPandas(anchors, "anchor long, doc_id long")
    repeated = seen.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    bit = F.pmod("anchor", F.lit(BITS))
    pieces = repeated.select(F.floor(bit / PIECE).alias("piece"), (bit % PIECE).alias("bit")).groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("bits"))
    marked = np.zeros(BITS // 8, np.uint8)
    for row in pieces.toLocalIterator():
        marked[row["piece"] * PIECE // 8 :][: PIECE // 8] = np.frombuffer(row["bits"], np.uint8)
    return marked


def _broadcast_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Word ranges of ``docs`` (doc_id, text) that a document with a smaller doc_id also has.

    Returns doc_id, copy (a hash of the text, which tells rows with equal ids
    apart) and ranges, an array of (start, end) in words, end exclusive, that
    may overlap or pass the text's end; texts of fewer words than a window keep
    them all. Rows with a null id or text take no part.
    """
    spark = docs.sparkSession
    python_workers(spark)
    every = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("copy"), "text").where("doc_id is not null and text is not null")
    texts = every.groupBy(F.xxhash64("text").alias("key")).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    repeated = _broadcast_if_small(keep(texts.where("first_id < last_id").select("key", "first_id")))
    every = every.join(repeated, F.xxhash64("text") == F.col("key"), "left")
    copies = every.where("doc_id > first_id").select("doc_id", "copy", F.array(F.struct(F.lit(0).alias("start"), F.lit(WHOLE).alias("end"))).alias("ranges"))
    rows = every.where("first_id is null or doc_id = first_id").select("doc_id", "copy", "text")
    marked = spark.sparkContext.broadcast(repeated_anchors(rows))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, bitmap = WordHashes(), marked.value
        for pdf in batches:
            text, at, whole, anchor = windows(pdf["text"].tolist(), hashes)
            bit = anchor % BITS
            hit = np.flatnonzero(bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            yield pd.DataFrame({"hash": whole[hit], "doc_id": pdf["doc_id"].to_numpy()[text[hit]], "copy": pdf["copy"].to_numpy()[text[hit]], "at": at[hit]})

    found = keep(rows.mapInPandas(candidates, "hash long, doc_id long, copy int, at int"))
    first = found.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("hash", "first")
    later = found.join(first, "hash").where("doc_id > first").select("doc_id", "copy", "at").distinct()
    # Windows that follow each other word by word become one range.
    row = Window.partitionBy("doc_id", "copy").orderBy("at")
    ranges = later.withColumn("island", F.col("at") - F.row_number().over(row)).groupBy("doc_id", "copy", "island").agg(F.min("at").alias("start"), (F.max("at") + WINDOW).alias("end"))
    return ranges.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("start", "end")).alias("ranges")).union(copies.distinct())


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text): doc_id, n_words, n_removed, and kept: the words left, joined by blanks.

    A null or empty text has no words.
    """
    ranges = _broadcast_if_small(keep(repeated_ranges(docs).select(F.col("doc_id").alias("in_doc"), F.col("copy").alias("in_copy"), "ranges")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for text, spans in zip(pdf["text"], pdf["ranges"], strict=True):
                words = words_of(text)
                kept = words
                if spans is not None and len(words) >= WINDOW:
                    stay = np.ones(len(words), bool)
                    for s in spans:
                        stay[s["start"] : s["end"]] = False
                    kept = [words[i] for i in np.flatnonzero(stay)]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            frame = pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])
            frame.insert(0, "doc_id", pdf["doc_id"].to_numpy())
            yield frame

    same = (F.col("doc_id") == F.col("in_doc")) & (F.hash("text") == F.col("in_copy"))
    joined = docs.select("doc_id", "text").join(ranges, same, "left")
    id_type = docs.schema["doc_id"].dataType
    rows = joined.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"), "ranges")
    return rows.mapInPandas(remove, "doc_id string, n_words long, n_removed long, kept string").withColumn("doc_id", F.col("doc_id").cast(id_type))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words are in passages of earlier documents, and a digest of the others."""
    kept = without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
