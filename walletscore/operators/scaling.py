"""Quantile scaling of the model features.

The scaler is a set of knots per feature: evenly spaced exact quantiles over
all wallets. Knots are small (at most 100 per feature), so once fitted they
live on the driver and enter the scoring projection as literal arrays; the
transform itself is a plain Column expression evaluated per wallet.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import quantiles as Q

# The scoring model: component -> features, in component order.
MODEL = {
    "health": ["health_factor", "repayment_ratio", "log_net_collateral_flow"],
    "trust": ["log_account_age_days", "log_unique_active_days", "log_median_tx_gap_hours"],
    "risk": ["liquidation_count", "log_tx_freq_per_day", "log_usd_amount_std", "asset_diversity"],
}
MODEL_FEATURES = [f for fs in MODEL.values() for f in fs]
# Features where a higher value is worse; their scaled value is flipped.
INVERTED = ["liquidation_count", "log_tx_freq_per_day", "log_usd_amount_std"]
MAX_KNOTS = 100

OrderStatistics = Callable[[Mapping[str, Iterable[int]]], dict[str, dict[int, float]]]

KNOTS_SCHEMA = "feature string, knots array<double>"
STORED_KNOTS_SCHEMA = "scaler_name string, feature string, knots array<double>, fitted_at timestamp"


def knot_count(n: int) -> int:
    """m = max(2, min(100, n // 10)), never more than the number of wallets."""
    return min(max(2, min(MAX_KNOTS, n // 10)), n)


def fit_knots(
    features: DataFrame, n: int, columns: Sequence[str] = MODEL_FEATURES, statistics: OrderStatistics | None = None
) -> dict[str, list[float]]:
    """Exact knots of each column: m evenly spaced, linearly interpolated quantiles.

    Knot j sits at position j (n - 1) / (m - 1) of the sorted values; the
    position is split into whole rank and fraction with integer arithmetic.
    ``statistics`` gives the values at the ranks asked for, where something
    better than a pass over ``features`` can.
    """
    if n <= 0:
        raise ValueError("cannot fit a scaler on zero wallets")
    m = knot_count(n)
    points = [(0, 0, 0.0)] if m == 1 else [Q.interpolation_points(j * (n - 1), m - 1) for j in range(m)]
    ranks = sorted({r for lo, hi, _ in points for r in (lo, hi)})
    wanted = {c: ranks for c in columns}
    stats = statistics(wanted) if statistics else Q.column_order_statistics(features, wanted)
    return {c: [Q.interpolate(stats[c][lo], stats[c][hi], f) for lo, hi, f in points] for c in columns}


def knots_frame(spark: SparkSession, knots: Mapping[str, Sequence[float]]) -> DataFrame:
    """The knots as a table (feature, knots)."""
    return spark.createDataFrame([(f, [float(v) for v in k]) for f, k in knots.items()], KNOTS_SCHEMA)


def knots_from_frame(df: DataFrame) -> dict[str, list[float]]:
    """Knots table (feature, knots) to a mapping. The table has one small row per feature."""
    return {r["feature"]: list(r["knots"]) for r in df.select("feature", "knots").collect()}


def double_literal(v: float) -> str:
    return f"{float(v)!r}D" if math.isfinite(v) else f"double('{float(v)!r}')"


def double_array(values: Sequence[float]) -> Column:
    """One SQL literal: a hundred single ones take longer to send to the JVM than small tables take to score."""
    return F.expr(f"array({', '.join(double_literal(v) for v in values)})")


def scaled(x: Column, knots: Sequence[float]) -> Column:
    """Uniform quantile transform of ``x`` with ascending knots q[0..m-1].

    0 at or below q[0]; 1 at or above q[m-1]; for x equal to one or more knots
    the mid rank (L + R - 1) / (2 (m - 1)); otherwise linear between the two
    enclosing knots. L and R count knots below and at-or-below x.
    """
    m = len(knots)
    if m == 0:
        raise ValueError("a scaler needs at least one knot")
    q, span = double_array(knots), float(max(m - 1, 1))
    # For each knot, how many knots are at or below it.
    upto = double_array([bisect_right(knots, v) for v in knots])
    # Halving steps find the number of knots below x: from each place, step on while the knot there is below x.
    steps = [2**i for i in reversed(range(m.bit_length()))]

    def step(at: Column, size: Column) -> Column:
        return F.when(F.get(q, at + size - 1) < x, at + size).otherwise(at)

    def place(below: Column) -> Column:
        left, right = F.get(q, below - 1), F.get(q, below)
        return F.when(right == x, (below + F.get(upto, below) - 1) / F.lit(2.0 * span)).otherwise(
            (below - 1 + (x - left) / (right - left)) / F.lit(span)
        )

    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(x <= F.lit(float(knots[0])), F.lit(0.0))
        .when(x >= F.lit(float(knots[-1])), F.lit(1.0))
        .otherwise(F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step, place))
    )


def quantile_transform(features: DataFrame, knots: Mapping[str, Sequence[float]]) -> DataFrame:
    """wallet and <feature>_scaled for each feature with knots, in model order."""
    cols = [f for f in MODEL_FEATURES if f in knots and f in features.columns]
    return features.select("wallet", *[scaled(F.col(f), knots[f]).alias(f"{f}_scaled") for f in cols])


def oriented(feature: str, knots: Sequence[float]) -> Column:
    """The feature scaled so that more is better."""
    v = scaled(F.col(feature), knots)
    return F.lit(1.0) - v if feature in INVERTED else v


def orient(scaled_df: DataFrame) -> DataFrame:
    """Flip the scaled features where higher is worse: v -> 1 - v."""
    out = []
    for c in scaled_df.columns:
        if c.endswith("_scaled") and c[: -len("_scaled")] in INVERTED:
            out.append((F.lit(1.0) - F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return scaled_df.select(*out)


def check_stored_knots(stored: DataFrame) -> DataFrame:
    """Per stored row: known feature, knot count, ordered, distinct knots, complete scaler."""
    k = F.col("knots")
    ordered = (
        k.isNotNull()
        & (F.size(k) > 0)
        & ~F.exists(k, lambda v: v.isNull() | F.isnan(v))
        & F.forall(F.sequence(F.lit(1), F.greatest(F.size(k), F.lit(1))), lambda i: (i == 1) | (F.element_at(k, i - 1) <= F.element_at(k, i)))
    )
    per_scaler = (
        stored.where(F.col("feature").isin(MODEL_FEATURES))
        .groupBy("scaler_name")
        .agg((F.count_distinct("feature") == len(MODEL_FEATURES)).alias("complete"))
    )
    rows = stored.select(
        "scaler_name",
        "feature",
        F.col("feature").isin(MODEL_FEATURES).alias("known"),
        F.coalesce(F.size(k), F.lit(0)).cast("int").alias("knot_count"),
        F.coalesce(ordered, F.lit(False)).alias("ordered"),
        F.coalesce(F.size(F.array_distinct(k)), F.lit(0)).cast("int").alias("distinct_knots"),
    )
    return rows.join(per_scaler, "scaler_name", "left").select(
        "scaler_name", "feature", "known", "knot_count", "ordered", "distinct_knots",
        F.coalesce("complete", F.lit(False)).alias("complete"),
    )


def stored_knots(stored: DataFrame, scaler_name: str) -> dict[str, list[float]]:
    """Knots of one stored scaler for the model features; fails if one is missing."""
    rows = stored.where((F.col("scaler_name") == scaler_name) & F.col("feature").isin(MODEL_FEATURES))
    knots = knots_from_frame(rows.dropDuplicates(["feature"]))
    missing = [f for f in MODEL_FEATURES if f not in knots or not knots[f]]
    if missing:
        raise ValueError(f"stored scaler {scaler_name!r} has no knots for {missing}")
    return knots


def save_knots(spark: SparkSession, knots: Mapping[str, Sequence[float]], scaler_name: str, path: str) -> None:
    """Store a fitted scaler as a knots table at ``path`` (one row per feature).

    Rows carry the scaler name and fit time, in the layout of the stored
    scalers table, so a later run can reuse them with ``stored_knots``. A
    scaler stored earlier at the same path is replaced.
    """
    fitted = spark.createDataFrame(
        [(scaler_name, f, [float(v) for v in k]) for f, k in knots.items()],
        "scaler_name string, feature string, knots array<double>",
    ).withColumn("fitted_at", F.current_timestamp())
    fitted.coalesce(1).write.mode("overwrite").parquet(path)


def read_saved_knots(spark: SparkSession, path: str) -> DataFrame:
    """A knots table written by ``save_knots``."""
    return spark.read.schema(STORED_KNOTS_SCHEMA).parquet(path)
