"""Exact order statistics (the k-th smallest value) without one giant task.

Percentile caps and scaler knots reduce to "the value at rank k of a column".
Equal values are counted first, so however many rows share a value, it is one
row from then on. The counts are dealt out in ranges by (column, value); running
counts inside each range, plus the sizes of the ranges before it, tell which
ranks every value covers. Only the values at the wanted ranks reach the driver.

Interpolation between two ranks is done by the callers, with the rational
position computed in integers, so that a position meant to be whole is whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def value_ranks(values: DataFrame) -> DataFrame:
    """(feature, value, first, last): the 0-based ranks that each distinct value takes among its feature's values."""
    counts = values.groupBy("feature", "value").agg(F.count("*").alias("n"))
    # Pinned, so that the sizes and the running counts see the same ranges.
    ranges = materialize(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("feature", "part").agg(F.sum("n").alias("size"))
    starts = sizes.select("feature", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    so_far = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("start") + F.col("so_far")
    return (
        ranges.withColumn("so_far", F.sum("n").over(so_far))
        .join(starts, ["feature", "part"])
        .select("feature", "value", (end - F.col("n")).alias("first"), (end - 1).alias("last"))
    )


def column_order_statistics(df: DataFrame, ranks: Mapping[str, Iterable[int]]) -> dict[str, dict[int, float]]:
    """For each column, the values at the given 0-based ranks (NULLs excluded); ranks past the end are left out."""
    wanted = {c: sorted({int(r) for r in rs}) for c, rs in ranks.items()}
    if not wanted:
        return {}
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in wanted]))
    values = df.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull())
    # One small row per column, which travels as data.
    targets = df.sparkSession.createDataFrame(list(wanted.items()), "feature string, ranks array<long>")
    hits = F.filter("ranks", lambda r: (r >= F.col("first")) & (r <= F.col("last")))
    # Most values take one rank, and a look-up tells cheaply that nobody asked for it.
    asked = (F.col("first") < F.col("last")) | F.array_contains("ranks", F.col("first"))
    placed = value_ranks(values).join(F.broadcast(targets), "feature").where(asked)
    found = placed.select("feature", "value", F.explode(hits).alias("rank"))
    out: dict[str, dict[int, float]] = {c: {} for c in wanted}
    for r in found.collect():
        out[r["feature"]][r["rank"]] = r["value"]
    return out


def interpolation_points(numerator: int, denominator: int) -> tuple[int, int, float]:
    """Ranks and weight of the position numerator / denominator.

    Returns (lower rank, upper rank, fraction) with exact integer arithmetic,
    so a whole position gives fraction 0 and equal ranks.
    """
    lo, rem = divmod(numerator, denominator)
    return lo, lo + (1 if rem else 0), rem / denominator


def interpolate(low: float, high: float, fraction: float) -> float:
    """v[lo] + f (v[hi] - v[lo]); exactly v[lo] when f is 0."""
    if fraction == 0:
        return low
    return low + fraction * (high - low)
