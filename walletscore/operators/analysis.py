"""Leaderboards, weight sensitivity, distribution summaries and cohort audits.

Everything runs over the scored wallet table. Orderings are deterministic:
score descending, then wallet ascending in binary order; the bottom of the
table is the exact reverse. Top-K selections are written as ``limit`` or
``row_number() <= K`` so Spark keeps only K rows per partition before any
shuffle (TakeOrderedAndProject / WindowGroupLimit).
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .features import FEATURE_COLUMNS
from .scoring import final_score, penalised



def best_first() -> list:
    """Score descending, then wallet ascending (binary order)."""
    return [F.col("score").desc(), F.col("wallet").asc()]


def worst_first() -> list:
    """The exact reverse of best_first."""
    return [F.col("score").asc(), F.col("wallet").desc()]


HIST_BINS = 50
DENSITY_POINTS = 200
COHORT = 20


def check_k(k: int) -> int:
    if k is None or int(k) < 0:
        raise ValueError(f"K must be 0 or more, got {k}")
    return int(k)


def rank_within(df: DataFrame, groups: list[str], order: list) -> DataFrame:
    """``df`` plus ``rank`` (1, 2, ...) within each group, in ``order``.

    The order is a range-partitioned sort; rows are numbered inside each
    sorted partition and shifted by the sizes of the earlier partitions of the
    same group, read from a table with one row per (partition, group). No task
    ever holds a whole group, however large.
    """
    cols = df.columns
    ordered = (
        df.repartitionByRange(*[F.col(g) for g in groups], *order)
        .sortWithinPartitions(*[F.col(g) for g in groups], *order)
        .select(*cols, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    )
    # Pinned so the offsets and the rows agree on partitions and positions.
    ordered = materialize(ordered)
    blocks = ordered.groupBy("_pid", *groups).agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_pid", *groups, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # At most (partitions + groups) rows: each partition holds a contiguous range.
    ranked = ordered.join(F.broadcast(blocks), ["_pid", *groups])
    return ranked.select(*cols, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias("rank"))


def rank_wallets(scores: DataFrame) -> DataFrame:
    """(rank, wallet, score) for all wallets, best first, in rank order."""
    ranked = rank_within(scores.select("wallet", "score"), [], best_first())
    return ranked.select("rank", "wallet", "score").orderBy("rank")


def top_k(scores: DataFrame, k: int = 1000, columns: list[str] | None = None) -> DataFrame:
    """The first K wallets, best first, with rank 1..K."""
    k = check_k(k)
    cols = columns or ["wallet", "score"]
    best = scores.orderBy(*best_first()).limit(k).select(*cols)
    return best.select(F.row_number().over(Window.orderBy(*best_first())).cast("long").alias("rank"), *cols).orderBy("rank")


def bottom_k(scores: DataFrame, k: int = COHORT, columns: list[str] | None = None) -> DataFrame:
    """The last K wallets, worst first, with rank 1..K (1 the lowest)."""
    k = check_k(k)
    cols = columns or ["wallet", "score"]
    worst = scores.orderBy(*worst_first()).limit(k).select(*cols)
    return worst.select(F.row_number().over(Window.orderBy(*worst_first())).cast("long").alias("rank"), *cols).orderBy("rank")


BOTTOM_COLUMNS = ["wallet", "score", "health_score", "trust_score", "risk_score", "ever_liquidated", "liquidation_count", "repayment_ratio"]
TOP_COLUMNS = ["wallet", "score", "health_score", "trust_score", "risk_score", "ever_liquidated", "repayment_ratio", "account_age_days", "unique_active_days"]


# ------------------------------------------------------------ scenarios ----


def scenario_scores(components: DataFrame, scenarios: Mapping[str, Mapping[str, float]], *more: str) -> DataFrame:
    """(scenario, wallet, raw_score, score) for every scenario and wallet, and the columns named in ``more``.

    Components do not depend on the weights, so they are computed once. The
    weightings (a small validated set) enter as literal tuples; each wallet row
    fans out to one row per weighting and a single scoring expression runs on
    the fanned rows, which keeps the generated code small for any number of
    scenarios.
    """
    weights = F.array(*[
        F.struct(F.lit(name).alias("scenario"), F.lit(float(w["health"])).alias("h"),
                 F.lit(float(w["trust"])).alias("t"), F.lit(float(w["risk"])).alias("r"))
        for name, w in scenarios.items()
    ])
    fanned = components.select(
        "wallet", "ever_liquidated", "repayment_ratio", "health_score", "trust_score", "risk_score", *more,
        F.explode(weights).alias("w"),
    )
    raw = penalised(
        F.col("health_score") * F.col("w.h") + F.col("trust_score") * F.col("w.t") + F.col("risk_score") * F.col("w.r")
    )
    return fanned.select(F.col("w.scenario").alias("scenario"), "wallet", *more, raw.alias("raw_score")).withColumn(
        "score", final_score(F.col("raw_score"))
    )


def cut_offs(scored: DataFrame, k: int) -> DataFrame:
    """(scenario, cut_off): the highest score that K wallets of a scenario reach, or its lowest where fewer than K exist.

    Scores are whole numbers from 0 to 100, so this takes one count per score.
    """
    counts = scored.groupBy("scenario", "score").agg(F.count("*").alias("n"))
    better = Window.partitionBy("scenario").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    needed = counts.withColumn("better", F.coalesce(F.sum("n").over(better), F.lit(0))).where(F.col("better") < k)
    return needed.groupBy("scenario").agg(F.min("score").alias("cut_off"))


def scenario_top_k(scored: DataFrame, k: int) -> DataFrame:
    """(scenario, wallet, rank, score): each scenario's top K, ties by wallet ascending.

    Only wallets at or above the scenario's cut-off score are sorted, in even
    ranges, whatever K is and however many wallets tie.
    """
    k = check_k(k)
    scored = scored.select("scenario", "wallet", "score")
    reached = scored.join(F.broadcast(cut_offs(scored, k)), "scenario").where(F.col("score") >= F.col("cut_off"))
    ranked = rank_within(reached.drop("cut_off"), ["scenario"], best_first())
    return ranked.where(F.col("rank") <= k).select("scenario", "wallet", F.col("rank").cast("long").alias("rank"), "score")


def jaccard_against(top: DataFrame, base: str = "base") -> DataFrame:
    """(scenario, intersection, union, jaccard) of each scenario's top-K set with the base one."""
    top = materialize(top)  # small, read four times below, and costly to rank
    sizes = top.groupBy("scenario").agg(F.count("*").alias("size"))
    base_set = top.where(F.col("scenario") == base).select("wallet")
    shared = top.where(F.col("scenario") != base).join(base_set, "wallet").groupBy("scenario").agg(
        F.count("*").alias("intersection")
    )
    base_size = sizes.where(F.col("scenario") == base).select(F.col("size").alias("base_size"))
    others = sizes.where(F.col("scenario") != base)
    out = others.join(shared, "scenario", "left").join(F.broadcast(base_size), how="left")
    inter = F.coalesce("intersection", F.lit(0)).cast("long")
    union = (F.coalesce("base_size", F.lit(0)) + F.col("size") - inter).cast("long")
    return out.select(
        "scenario",
        inter.alias("intersection"),
        union.alias("union"),
        F.when(union == 0, F.lit(0.0)).otherwise(inter / union).alias("jaccard"),
    )


def jaccard_of_all(scored: DataFrame, k: int, scenarios: list[str], base: str = "base") -> DataFrame:
    """Jaccard of each listed scenario's top-K with the base top-K, including empty scenarios."""
    j = jaccard_against(scenario_top_k(scored, k), base)
    names = scored.sparkSession.createDataFrame([(s,) for s in scenarios if s != base], "scenario string")
    return names.join(j, "scenario", "left").select(
        "scenario",
        F.coalesce("intersection", F.lit(0)).cast("long").alias("intersection"),
        F.coalesce("union", F.lit(0)).cast("long").alias("union"),
        F.coalesce("jaccard", F.lit(0.0)).alias("jaccard"),
    )


def stability(jaccards: DataFrame, threshold: float = 0.8) -> DataFrame:
    """min_jaccard and stable (every Jaccard strictly above the threshold)."""
    return jaccards.agg(
        F.min("jaccard").alias("min_jaccard"),
        F.coalesce(F.bool_and(F.col("jaccard") > F.lit(threshold)), F.lit(False)).alias("stable"),
    )


def grid_weights(step_count: int = 20) -> list[tuple[float, float, float]]:
    """health = a/N, trust = b/N, risk = (N - a - b)/N for whole a, b >= 0, a + b <= N."""
    n = step_count
    return [(a / n, b / n, (n - a - b) / n) for a in range(n + 1) for b in range(n + 1 - a)]


def grid_name(h: float, t: float, r: float) -> str:
    return f"{h!r}/{t!r}/{r!r}"


# ---------------------------------------------------------- distribution ---


def score_counts(scores: DataFrame) -> DataFrame:
    """(score, wallets): the distribution that the reports below come from, as a small local table.

    Scores are whole numbers from 0 to 100, so it has at most 101 rows.
    """
    counts = scores.groupBy("score").agg(F.count("*").alias("wallets")).orderBy("score")
    return scores.sparkSession.createDataFrame(counts.collect(), "score int, wallets bigint")


def score_summary(counts: DataFrame) -> DataFrame:
    """wallets, mean_score and median_score (interpolated) of the integer scores."""
    n = F.sum("wallets")
    return counts.agg(
        F.coalesce(n, F.lit(0)).alias("wallets"),
        F.try_divide(F.sum(F.col("score") * F.col("wallets")), n).alias("mean_score"),
        F.percentile(F.col("score").cast("double"), 0.5, F.col("wallets")).alias("median_score"),
    )


def score_histogram(counts: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """(bin, bin_lo, bin_hi, wallets) over equal-width bins from min to max score."""
    stats = counts.agg(F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    spark = counts.sparkSession
    if stats["lo"] is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, wallets bigint")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    # Doubled, all terms are whole numbers: a score on an edge falls into the bin that the edge opens.
    place = F.floor((F.col("score") * 2 - int(2 * lo)) * bins / int(2 * (hi - lo)))
    b = F.least(place + 1, F.lit(bins)).cast("int")
    filled = counts.groupBy(b.alias("bin")).agg(F.sum("wallets").alias("wallets"))
    grid = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("bin_hi"),
    )
    return grid.join(F.broadcast(filled), "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce("wallets", F.lit(0)).cast("long").alias("wallets")
    ).orderBy("bin")


def score_density(counts: DataFrame, points: int = DENSITY_POINTS, bins: int = HIST_BINS) -> DataFrame:
    """Gaussian kernel density of the scores on an evenly spaced grid.

    Bandwidth h = s * n^(-1/5) with s the sample standard deviation. The
    (score, wallets) pairs enter the grid projection as a literal.
    """
    spark = counts.sparkSession
    pairs = [(r["score"], r["wallets"]) for r in counts.collect()]
    n = sum(c for _, c in pairs)
    mean = sum(v * c for v, c in pairs) / n if n else 0.0
    s = math.sqrt(sum(c * (v - mean) ** 2 for v, c in pairs) / (n - 1)) if n > 1 else 0.0
    if s == 0:
        return spark.createDataFrame([], "point int, x double, density double, scaled_count double")
    lo, hi = float(min(v for v, _ in pairs)), float(max(v for v, _ in pairs))
    h = s * n ** (-1 / 5)
    weighed = F.array(*[F.struct(F.lit(float(v)).alias("v"), F.lit(float(c)).alias("c")) for v, c in pairs])
    step = (hi - lo) / (points - 1)
    x = F.lit(lo) + F.col("id") * F.lit(step)
    kernel_sum = F.aggregate(
        weighed, F.lit(0.0), lambda acc, p: acc + p["c"] * F.exp(-((x - p["v"]) ** 2) / F.lit(2 * h * h))
    )
    density = kernel_sum / F.lit(n * h * math.sqrt(2 * math.pi))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"), x.alias("x"), density.alias("density"))
    return grid.withColumn("scaled_count", F.col("density") * F.lit(n * (hi - lo) / bins)).orderBy("point")


def feature_profile(features: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """(feature, mean, std, skew) of each feature, rounded half to even to 4 places.

    One aggregate computes all moments; the single result row is then turned
    into one row per feature. skew is the bias-adjusted G1: NULL below three
    wallets, 0 for a constant column.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}|mean"), F.stddev_samp(x).alias(f"{c}|std"), F.skewness(x).alias(f"{c}|g1"),
                 F.count(x).alias(f"{c}|n"), (F.max(x) == F.min(x)).alias(f"{c}|const")]
    row = features.agg(*aggs)
    per = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}|mean").alias("mean"), F.col(f"{c}|std").alias("std"),
                 F.col(f"{c}|g1").alias("g1"), F.col(f"{c}|n").alias("n"), F.col(f"{c}|const").alias("const"))
        for c in columns
    ]))
    long = row.where(F.col(f"{columns[0]}|n") > 0).select(per.alias("p")).select("p.*")
    n = F.col("n").cast("double")
    adjusted = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    skew = F.when(n < 3, F.lit(None).cast("double")).when(F.col("const"), F.lit(0.0)).otherwise(adjusted)
    std = F.when(n < 2, F.lit(None).cast("double")).otherwise(F.col("std"))
    return long.select(
        "feature", F.bround("mean", 4).alias("mean"), F.bround(std, 4).alias("std"), F.bround(skew, 4).alias("skew")
    )


# --------------------------------------------------------------- audits ----


def top_cohort_checks(cohort: DataFrame) -> DataFrame:
    """Checks on the best wallets: min score > 80, none liquidated, mean ratio > 0.98."""
    m = cohort.agg(
        F.min("score").alias("min_score"),
        F.count_if(F.col("ever_liquidated") == 1).alias("liquidated"),
        F.avg("repayment_ratio").alias("mean_ratio"),
    )
    return m.select(
        "min_score", "liquidated", "mean_ratio",
        (F.col("min_score") > 80).alias("min_score_ok"),
        (F.col("liquidated") == 0).alias("no_liquidation_ok"),
        (F.col("mean_ratio") > 0.98).alias("ratio_ok"),
    ).withColumn("all_ok", F.col("min_score_ok") & F.col("no_liquidation_ok") & F.col("ratio_ok"))


def bottom_cohort_checks(cohort: DataFrame) -> DataFrame:
    """Checks on the worst wallets: max score < 30, and some liquidation or ratio < 0.5."""
    liq = F.col("ever_liquidated") == 1
    low = F.col("repayment_ratio") < 0.5
    m = cohort.agg(
        F.max("score").alias("max_score"),
        F.count_if(liq).alias("liquidated"),
        F.count_if(low).alias("low_ratio"),
        F.count_if(liq | low).alias("flagged"),
    )
    return m.select(
        "max_score", "liquidated", "low_ratio", "flagged",
        (F.col("max_score") < 30).alias("max_score_ok"),
        (F.col("flagged") > 0).alias("risk_found_ok"),
    ).withColumn("all_ok", F.col("max_score_ok") & F.col("risk_found_ok"))
