"""N-gram Jaccard join with Bayesian pruning.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least the threshold. The join runs in three steps:

1. Banded MinHash values put documents that may be linked into one candidate
   group. A group's members are tied to its smallest member only, never to
   each other, so the step stays linear for a text with very many variants.
2. Within a group, pairs are compared a few MinHash values at a time. A pair
   is dropped as soon as the posterior probability that it reaches the
   threshold falls below a tolerance. Large groups are cut into blocks, and
   every pair of blocks is a task of its own.
3. Whatever is left is verified on the exact sets.

Documents with equal sets are compared once. Results are counts and classes,
one row per document, however many pairs a group has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.llm.common import keep, python_workers, read_table, word_shingles
from walletscore.llm.graph import components

THRESHOLD = 0.8
#: A pair at the threshold shares no band with probability (1 - 0.8**ROWS)**BANDS, about 1 in 17,000; more similar ones far less.
BANDS, ROWS = 32, 6
#: MinHash values compared per step and at most, and the posterior probability below which a pair is dropped.
STEP, COMPARED, TOLERANCE = 16, 128, 1e-6
#: Texts in a block; a task compares two blocks.
BLOCK = 700
#: Rows of (text key, group) that may be broadcast: about 100 MB.
BROADCAST_ROWS = 2_000_000


@cache
def _multipliers(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    return rng.integers(1, 1 << 32, n, dtype=np.uint32) | np.uint32(1), rng.integers(0, 1 << 32, n, dtype=np.uint32)


def min_hashes(shingles: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values of a set of 64-bit shingle hashes."""
    a, b = _multipliers(n)
    x = (shingles.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    low = np.full(n, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(x), 4096):  # long texts in slices
        np.minimum(low, (a[:, None] * x[None, at : at + 4096] + b[:, None]).min(axis=1), out=low)
    return low


def band_keys(sets: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """For each shingle set, a 64-bit key per band; equal keys make candidates."""
    mix = np.random.default_rng(5).integers(1, 1 << 63, (BANDS, ROWS + 1), dtype=np.uint64) | np.uint64(1)
    for batch in sets:
        out = []
        for s in batch:
            rows = min_hashes(np.asarray(s, np.int64), BANDS * ROWS).reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
            key = (rows * mix[:, :ROWS]).sum(axis=1, dtype=np.uint64) ^ mix[:, ROWS]
            key ^= key >> np.uint64(31)
            out.append((key * np.uint64(0x9E3779B97F4A7C15)).view(np.int64))
        yield pd.Series(out)


@cache
def fewest_matches(threshold: float) -> dict[int, int]:
    """By number of values compared: the fewest equal ones with which a pair stays.

    With every similarity equally likely beforehand, the posterior after m of
    n equal values is a Beta(m + 1, n - m + 1) distribution.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    fewest = {}
    for n in range(STEP, COMPARED + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= threshold].sum() / density.sum() >= TOLERANCE:
                fewest[n] = m
                break
    return fewest


def similar_pairs(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (first[i], second[i]) of ``sets`` whose Jaccard similarity reaches ``threshold``."""
    values = np.array([min_hashes(s, COMPARED) for s in sets])
    equal = np.zeros(len(first), np.int32)
    for n, fewest in fewest_matches(threshold).items():
        equal += (values[first, n - STEP : n] == values[second, n - STEP : n]).sum(axis=1, dtype=np.int32)
        stay = equal >= fewest
        first, second, equal = first[stay], second[stay], equal[stay]
    found = np.zeros(len(first), bool)
    order = np.argsort(first, kind="stable")
    cuts = np.flatnonzero(np.diff(first[order])) + 1
    for group in np.split(order, cuts) if len(order) else []:
        own, others = sets[first[group[0]]], [sets[j] for j in second[group]]
        sizes = np.array([len(o) for o in others])
        every = np.concatenate(others)
        place = np.minimum(np.searchsorted(own, every), len(own) - 1)
        shared = np.add.reduceat((own[place] == every).astype(np.int64), np.r_[0, sizes.cumsum()[:-1]])
        # The small term keeps a similarity that equals the threshold in spite of rounding.
        found[group] = shared >= threshold * (len(own) + sizes - shared) - 1e-9
    return first[found], second[found]


def compare_groups(pdf: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within one task's groups: a row (a, a, links) for each linked set, links in texts, and rows (a, b, 0) that connect each class."""
    rows = []
    for _, group in pdf.groupby("component", sort=False):
        keys, texts, block = group["set_key"].to_numpy(), group["texts"].to_numpy(), group["block"].to_numpy()
        sets = [np.sort(np.asarray(s, np.int64)) for s in group["shingles"]]
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        a, b = (x.astype(np.int32) for x in (np.triu_indices(len(keys), 1) if low == high else np.meshgrid(np.flatnonzero(block == low), np.flatnonzero(block == high), indexing="ij")))
        a, b = similar_pairs(sets, a.ravel(), b.ravel(), threshold)
        links = np.bincount(a, texts[b], len(keys)) + np.bincount(b, texts[a], len(keys))
        for x, y in zip(*_forest(a, b, len(keys)), strict=True):
            rows.append((keys[x], keys[y], 0))
        rows.extend((k, k, int(n)) for k, n in zip(keys, links, strict=True) if n)
    return pd.DataFrame(rows, columns=["a", "b", "links"])


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[list[int], list[int]]:
    """Enough of the links to keep connected what they connect: fewer than ``n``."""
    root = list(range(n))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    kept: tuple[list[int], list[int]] = ([], [])
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = top(x), top(y)
        if p != q:
            root[p] = q
            kept[0].append(x)
            kept[1].append(y)
    return kept


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Classes and links of the distinct texts of ``docs`` (text).

    Returns a row per distinct text: text_key (``xxhash64`` of the text, null
    as empty), class_key (equal for texts that links connect, directly or not)
    and links (how many other texts reach ``threshold`` with it). Texts of
    under five words are one shingle; texts without any words are linked to
    none but have a class of their own each.
    """
    spark = docs.sparkSession
    python_workers(spark)
    text = F.coalesce("text", F.lit(""))
    shingled = docs.select(F.xxhash64(text).alias("text_key"), word_shingles(text).alias("shingles"))
    bands = F.pandas_udf(band_keys, "array<bigint>")
    # Copies of a text leave here as one row, before anything is compared.
    texts = shingled.select("text_key", F.when(F.size("shingles") > 0, F.xxhash64(F.array_sort("shingles"))).otherwise(F.col("text_key")).alias("set_key"), F.size("shingles").alias("size"), bands("shingles").alias("bands"))
    texts = keep(texts.groupBy("text_key").agg(*[F.any_value(c).alias(c) for c in ("set_key", "size", "bands")]))
    sets = texts.groupBy("set_key").agg(F.min("text_key").alias("text_key"), F.count("*").alias("texts"))

    # Step 1: candidate groups.
    banded = texts.where("size > 0").select("set_key", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("set_key").alias("leader"), F.max("set_key").alias("last")).where("leader <> last")
    groups = components(banded.join(leaders, "band").select(F.col("set_key").alias("a"), F.col("leader").alias("b")))

    # Steps 2 and 3: compare within groups, block by block.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    sized = groups.groupBy("component").agg(F.count("*").alias("members"))
    members = keep(groups.join(sized, "component").withColumnRenamed("node", "set_key").join(sets, "set_key").withColumn("blocks", blocks))
    n = members.count()
    wanted = members.select("text_key", "set_key", "component", "texts", "blocks")
    rows = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text")).join(F.broadcast(wanted) if n <= BROADCAST_ROWS else wanted, "text_key")
    rows = rows.dropDuplicates(["text_key"]).withColumn("shingles", word_shingles(F.col("text"))).drop("text")
    block = F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("blocks")).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, F.col("block")).alias("low"), F.greatest(i, F.col("block")).alias("high")))
    # Groups of one block share tasks; each pair of blocks of a larger group has its own.
    share = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(max(1, n // BLOCK)))).otherwise(F.xxhash64("component", "low", "high"))
    dealt = rows.withColumn("block", block).select("set_key", "component", "texts", "shingles", "blocks", "block", F.inline(tasks)).withColumn("task", share)
    found = keep(dealt.groupBy("task").applyInPandas(lambda pdf: compare_groups(pdf, threshold), "a long, b long, links long"))

    classes = components(found.where("a <> b").select("a", "b")).select(F.col("node").alias("set_key"), F.col("component").alias("class_key"))
    links = found.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("links"))
    known = sets.select("set_key", "texts").join(classes, "set_key", "left").join(links, "set_key", "left")
    known = known.select("set_key", F.coalesce("class_key", "set_key").alias("class_key"), (F.coalesce("links", F.lit(0)) + F.col("texts") - 1).alias("links"))
    return texts.select("text_key", "set_key").join(known, "set_key").select("text_key", "class_key", "links")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class (the smallest doc_id in it), its number of linked texts, and of copies of its own text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    keyed = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    classes = keep(near_duplicates(docs))
    copies = keyed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).join(classes, "text_key")
    first = copies.groupBy("class_key").agg(F.min("first_id").alias("class_id"))
    known = copies.join(first, "class_key").select("text_key", "class_id", "links", (F.col("copies") - 1).alias("n_copies"))
    return keyed.join(known, "text_key").select("doc_id", "class_id", F.col("links").alias("n_links"), "n_copies")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each class of near-duplicates: the one with the smallest doc_id (nulls last), then text."""
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    classes = keep(near_duplicates(docs))
    rows = docs.select(F.col("doc_id"), key.alias("text_key")).join(classes, "text_key")
    best = rows.groupBy("class_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("best"))
    best = keep(best.select(F.col("best.doc_id").alias("kept_id"), F.col("best.text_key").alias("kept_key")))
    own_key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    stay = docs.join(best, (own_key == best["kept_key"]) & docs["doc_id"].eqNullSafe(best["kept_id"]), "left_semi")
    return stay.dropDuplicates(["doc_id", "text"])
