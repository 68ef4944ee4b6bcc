"""Finds benchmark items inside documents, however long the documents are.

Similarity between a short item and a long document is always low, so the
search asks for containment: the share of the item's five-word shingles that
the document has. Items are partitioned by size. Each one's MinHash sketch is
its smallest shingle hashes, as many as its size class needs for certainty: a
document that lacks all of them lacks too much of the item to matter. The
documents that hit a sketch are then compared with the whole item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.llm.common import keep, read_table, word_shingles, words_of

THRESHOLD, WORDS = 0.8, 5


def sketched(benchmark: DataFrame, threshold: float) -> DataFrame:
    """item_id, words, shingles, and sketch: enough of the smallest hashes that one must lie in every match.

    An item of n shingles may miss n - ceil(threshold n) of them, so one more
    than that is enough. The number is set for the largest size of the class
    (sizes from a power of two to the next).
    """
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    enough = (largest - F.ceil(largest * threshold - 1e-9) + 1).cast("int")
    return (
        benchmark.select("item_id", F.size(words_of(F.col("text"))).alias("words"), word_shingles(F.col("text"), WORDS).alias("shingles"))
        .where(F.size("shingles") > 0)
        .withColumn("sketch", F.slice(F.array_sort("shingles"), F.lit(1), enough))
    )


def contained_items(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Benchmark items of which a text holds at least ``threshold`` of the shingles.

    ``docs`` has a text column, ``benchmark`` has item_id and text. Returns
    text_key (``xxhash64`` of the text), item_id and containment, one row per
    distinct text and item. Texts and items without words match nothing. An
    item of under five words is found wherever its words follow each other.
    """
    items = keep(sketched(benchmark, threshold))
    short = [r["words"] for r in items.where(F.col("words") < WORDS).select("words").distinct().collect()]  # four sizes at most

    def shingles(text: Column) -> Column:
        every = [word_shingles(text, k) for k in (WORDS, *short)]
        return F.array_distinct(F.concat(*every)) if short else every[0]

    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").where("text is not null")
    hits = (
        texts.select("text_key", F.explode(shingles(F.col("text"))).alias("hash"))
        .join(items.select("item_id", F.explode("sketch").alias("hash")), "hash")
        .select("text_key", "item_id")
        .distinct()
    )
    # Written, so that the join below knows their size: few hits are sent to the texts, many are shuffled.
    candidates = keep(hits)
    shared = F.size(F.array_intersect("found", "shingles")) / F.size("shingles")
    return (
        texts.join(candidates, "text_key")
        .withColumn("found", shingles(F.col("text")))
        .join(items.select("item_id", "shingles"), "item_id")
        .select("text_key", "item_id", shared.alias("containment"))
        .where(F.col("containment") >= threshold)
        .distinct()
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item: doc_id, item_id and the share of the item it holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = keep(contained_items(docs, read_table(spark, tables_dir, "benchmark")))
    return docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(found, "text_key").select("doc_id", "item_id", "containment").distinct()


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; null texts stay."""
    found = keep(contained_items(docs, benchmark).select("text_key").distinct())
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_key"], "left_anti")
