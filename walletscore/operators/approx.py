"""Approximate statistics for very large inputs, with stated error bounds.

These trade exactness for bounded memory: sketches merge map-side, so no task
gathers a whole column or a whole wallet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import transaction_gaps
from .quantiles import interpolate, interpolation_points
from .scaling import MODEL_FEATURES, knot_count

# percentile_approx accuracy: rank error at most n / ACCURACY.
KNOT_ACCURACY = 10_000
GAP_ACCURACY = 1_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Below this estimated size a group's distinct count is computed exactly.
EXACT_BELOW = 1_000


def approx_knots(features: DataFrame, n: int, columns=MODEL_FEATURES) -> dict[str, list[float]]:
    """Knots whose interior points are within 0.001 n ranks of the exact ones.

    The end knots are the exact minimum and maximum.
    """
    if n <= 0:
        raise ValueError("cannot fit a scaler on zero wallets")
    m = knot_count(n)
    # Both neighbours of each position; a rank r is asked for as the share of rows in its middle.
    points = [interpolation_points(j * (n - 1), m - 1) for j in range(1, m - 1)]
    interior = [(r + 0.5) / n for lo, hi, _ in points for r in (lo, hi)]
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}|min"), F.max(x).alias(f"{c}|max")]
        if interior:
            aggs.append(F.percentile_approx(x, interior, KNOT_ACCURACY).alias(f"{c}|mid"))
    row = features.agg(*aggs).first()
    knots = {}
    for c in columns:
        lo, hi = row[f"{c}|min"], row[f"{c}|max"]
        mid = row[f"{c}|mid"] if interior else []
        inner = [interpolate(a, b, f) for a, b, (_, _, f) in zip(mid[::2], mid[1::2], points)]
        knots[c] = [lo] if m == 1 else [lo, *inner, hi]
    return knots


def distinct_wallets(transactions: DataFrame) -> DataFrame:
    """(action_type, rows, wallets) per action type plus a NULL row for all.

    rows is exact; wallets is a sketch estimate within about 1% (and never
    above rows), replaced by the exact count for groups estimated under
    EXACT_BELOW wallets.
    """
    est = transactions.rollup("action_type").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("wallet", DISTINCT_RSD).alias("estimate")
    )
    est = est.where(F.col("rows") > 0)
    small = [r["action_type"] for r in est.where(F.col("estimate") < EXACT_BELOW).select("action_type").collect()]
    out = est.withColumn("exact", F.lit(None).cast("long"))
    if small:
        whole = None in small
        typed = [a for a in small if a is not None]
        parts = []
        if typed:
            parts.append(
                transactions.where(F.col("action_type").isin(typed))
                .groupBy("action_type")
                .agg(F.count_distinct("wallet").alias("exact"))
            )
        if whole:
            parts.append(transactions.agg(F.count_distinct("wallet").alias("exact")).select(F.lit(None).cast("string").alias("action_type"), "exact"))
        exact = parts[0]
        for p in parts[1:]:
            exact = exact.unionByName(p)
        out = est.join(F.broadcast(exact), est["action_type"].eqNullSafe(exact["action_type"]), "left").select(
            est["action_type"], "rows", "estimate", "exact"
        )
    return out.select(
        "action_type", "rows", F.least(F.coalesce("exact", "estimate"), F.col("rows")).cast("long").alias("wallets")
    )


def median_gap(transactions: DataFrame) -> DataFrame:
    """(wallet, median_tx_gap_hours) from a mergeable sketch: rank error under 0.001 k."""
    gaps = transaction_gaps(transactions)
    return gaps.groupBy("wallet").agg(
        F.coalesce(F.percentile_approx(F.col("gap_seconds") / F.lit(3600.0), 0.5, GAP_ACCURACY), F.lit(0.0)).alias(
            "median_tx_gap_hours"
        )
    )
