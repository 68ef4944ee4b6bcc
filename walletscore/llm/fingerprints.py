"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed; of each ``WINDOW`` consecutive hashes
the smallest is kept, the rightmost one on ties. Two texts that share
``GRAM + WINDOW - 1`` words in a row therefore share at least one kept hash,
and the kept positions tell where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletscore.llm.common import let, read_table

GRAM, WINDOW = 5, 8
#: A kept hash and its word position share one number: the hash above, the position counted down below.
POSITION_BITS, HASH_BITS = 28, 35
LAST_POSITION = (1 << POSITION_BITS) - 1


def winnow(text: Column) -> Column:
    """The kept (hash, position) numbers of a text, in order of position; empty without words."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")

    def number(w: Column, i: Column) -> Column:
        gram = F.xxhash64(F.slice(w, i + 1, GRAM)).bitwiseAND((1 << HASH_BITS) - 1)
        # Counting positions down makes the rightmost of equal hashes the smallest number.
        return F.shiftleft(gram, POSITION_BITS) + (LAST_POSITION - i)

    numbers = let(words, lambda w: F.when(F.size(w) > 0, F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - GRAM, F.lit(0))), lambda i: number(w, i))))
    kept = let(numbers, lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.size(n) - WINDOW, F.lit(0)) + 1), lambda i: F.array_min(F.slice(n, i, WINDOW))))
    return F.coalesce(F.array_distinct(F.array_compact(kept)), F.array().cast("array<bigint>"))


def hashes(kept: Column) -> Column:
    """The kept hashes without their positions."""
    return F.transform(kept, lambda n: F.shiftright(n, POSITION_BITS))


def as_text(kept: Column) -> Column:
    """A fingerprint as text: ``position:hash`` pairs, the hash in hexadecimal, separated by blanks."""
    place = lambda n: (LAST_POSITION - n.bitwiseAND(LAST_POSITION)).cast("string")
    return F.concat_ws(" ", F.transform(kept, lambda n: F.concat(place(n), F.lit(":"), F.hex(F.shiftright(n, POSITION_BITS)))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints' hashes; 1 if both are empty."""
    return let(
        F.struct(hashes(a).alias("a"), hashes(b).alias("b")),
        lambda x: F.when((F.size(x.a) == 0) & (F.size(x.b) == 0), 1.0).otherwise(
            F.size(F.array_intersect(x.a, x.b)) / F.size(F.array_union(x.a, x.b))
        ),
    )


def with_next(docs: DataFrame, make: Column) -> DataFrame:
    """``docs`` (doc_id, text) with ``made`` = ``make``, and next_text, next_made of the document after it.

    Documents are ordered by descending id, null ids last, equal ids by text;
    the first document follows the last. The ids are cut into blocks of about
    equal numbers of rows, and the row at a block's edge is also sent to the
    block before it, so no task needs more than its own block.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(
        F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [1.0], 20 * n).alias("inner"), F.max("doc_id").alias("top")
    ).first()
    edges = sorted({*(cuts["inner"] or []), *([cuts["top"]] if cuts["top"] is not None else [])})
    edge = F.lit(edges) if edges else F.array().cast("array<bigint>")
    block = F.size(F.filter(edge, lambda e: e < F.col("doc_id")))
    copies = F.when(F.col("doc_id") == F.lit(cuts["top"]), F.array(F.struct(block.alias("block"), F.lit(0).alias("guest")), F.struct(F.lit(0).alias("block"), F.lit(2).alias("guest"))))
    copies = copies.when(F.array_contains(edge, F.col("doc_id")), F.array(F.struct(block.alias("block"), F.lit(0).alias("guest")), F.struct((block + 1).alias("block"), F.lit(1).alias("guest"))))
    copies = copies.otherwise(F.array(F.struct(block.alias("block"), F.lit(0).alias("guest"))))
    order = Window.partitionBy("block").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.inline(copies))
        .repartition("block")
        .withColumn("made", make)
        .withColumns({"next_text": F.lead("text").over(order), "next_made": F.lead("made").over(order)})
        .where("guest = 0")
        .drop("block", "guest")
    )


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose last third comes from the next document."""
    rows = with_next(read_table(spark, tables_dir, "documents"), winnow(F.col("text")))
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third))
    return (
        rows.withColumn("edited", edited)
        .withColumn("edited_made", winnow(F.col("edited")))
        .select(
            "doc_id",
            n.cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            as_text(F.col("made")).alias("fingerprint"),
            as_text(F.col("edited_made")).alias("edited_fingerprint"),
            likeness(F.col("made"), F.col("edited_made")).alias("near_edited"),
            likeness(F.col("made"), F.coalesce("next_made", F.array().cast("array<bigint>"))).alias("near_next"),
        )
    )
