"""From scaled features to a 0-100 credit score.

Component scores are means of oriented scaled features; the raw score is their
weighted sum, cut by two rule-based penalties, clipped, scaled to 0-100 and
rounded half to even. All of it is column arithmetic in one projection.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scaling import MODEL, MODEL_FEATURES, oriented

COMPONENTS = list(MODEL)
BASE_WEIGHTS = {"health": 0.45, "trust": 0.35, "risk": 0.20}
# The two alternative weightings of the sensitivity check.
ALTERNATIVE_WEIGHTS = {"alt1": {"health": 0.60, "trust": 0.20, "risk": 0.20}, "alt2": {"health": 0.40, "trust": 0.40, "risk": 0.20}}
WEIGHT_TOLERANCE = 1e-6
LIQUIDATION_FACTOR = 0.2
LOW_REPAYMENT_FACTOR = 0.5
LOW_REPAYMENT_BELOW = 0.8
SCORE_COLUMNS = ["health_score", "trust_score", "risk_score", "raw_score", "score"]


def validate_weights(weights: Mapping[str, float]) -> dict[str, float]:
    """Exactly health, trust and risk, all finite, summing to 1 within 1e-6."""
    if set(weights) != set(COMPONENTS):
        raise ValueError(f"weights must have exactly the keys {COMPONENTS}, got {sorted(weights)}")
    vals = {k: float(weights[k]) for k in COMPONENTS}
    if not all(math.isfinite(v) for v in vals.values()):
        raise ValueError(f"weights must be finite numbers, got {vals}")
    total = vals["health"] + vals["trust"] + vals["risk"]
    if abs(total - 1.0) > WEIGHT_TOLERANCE:
        raise ValueError(f"weights must sum to 1, got {total}")
    return vals


def weight_check(health: Column, trust: Column, risk: Column) -> tuple[Column, Column, Column]:
    """(valid, reason, total) of a weighting as columns; reason NULL when valid."""
    total = health + trust + risk
    missing = health.isNull() | trust.isNull() | risk.isNull()

    def bad(c: Column) -> Column:
        return F.isnan(c) | (F.abs(c) == float("inf"))

    not_finite = bad(health) | bad(trust) | bad(risk)
    reason = (
        F.when(missing, F.lit("missing"))
        .when(not_finite, F.lit("not_finite"))
        .when(~(F.abs(total - F.lit(1.0)) <= F.lit(WEIGHT_TOLERANCE)), F.lit("bad_sum"))
    )
    return reason.isNull(), reason, total


def validate_weight_sets(weight_sets: DataFrame) -> DataFrame:
    """(scenario, valid, reason, total) for each stored weighting."""
    valid, reason, total = weight_check(F.col("health"), F.col("trust"), F.col("risk"))
    return weight_sets.select("scenario", valid.alias("valid"), reason.alias("reason"), total.alias("total"))


def valid_scenarios(weight_sets: DataFrame) -> dict[str, dict[str, float]]:
    """The valid weightings, by scenario name. The weight table is a small config table."""
    valid, _, _ = weight_check(F.col("health"), F.col("trust"), F.col("risk"))
    rows = weight_sets.where(valid).select("scenario", *COMPONENTS).collect()
    return {r["scenario"]: {k: float(r[k]) for k in COMPONENTS} for r in rows}


def component_scores(oriented: DataFrame) -> DataFrame:
    """wallet, health_score, trust_score, risk_score: plain means of the present features.

    A component with none of its features present is 0.0; with no model
    feature at all the job fails.
    """
    present = [f for f in MODEL_FEATURES if f"{f}_scaled" in oriented.columns]
    if not present:
        raise ValueError("no model feature to score")
    comps = []
    for comp, feats in MODEL.items():
        cols = [F.col(f"{f}_scaled") for f in feats if f in present]
        value = F.lit(0.0) if not cols else sum(cols[1:], cols[0]) / F.lit(float(len(cols)))
        comps.append(value.alias(f"{comp}_score"))
    keep = [c for c in oriented.columns if not c.endswith("_scaled")]
    return oriented.select(*keep, *comps)


def weighted(weights: Mapping[str, float]) -> Column:
    """health_score * w_h + trust_score * w_t + risk_score * w_r, added in that order."""
    return (
        F.col("health_score") * F.lit(weights["health"])
        + F.col("trust_score") * F.lit(weights["trust"])
        + F.col("risk_score") * F.lit(weights["risk"])
    )


def liquidation_penalty(raw: Column) -> Column:
    return F.when(F.col("ever_liquidated") == 1, raw * F.lit(LIQUIDATION_FACTOR)).otherwise(raw)


def low_repayment_penalty(raw: Column) -> Column:
    return F.when(F.col("repayment_ratio") < F.lit(LOW_REPAYMENT_BELOW), raw * F.lit(LOW_REPAYMENT_FACTOR)).otherwise(raw)


def penalised(raw: Column) -> Column:
    """Both penalties, liquidation first; they stack."""
    return low_repayment_penalty(liquidation_penalty(raw))


def final_score(raw: Column) -> Column:
    """clip(raw, 0, 1) * 100, rounded half to even, as int."""
    clipped = F.when(raw < 0, F.lit(0.0)).when(raw > 1, F.lit(1.0)).otherwise(raw)
    return F.bround(clipped * F.lit(100.0), 0).cast("int")


def score_band() -> Column:
    """Bands of ten points: 0 for scores 0 to 9, up to 9 for 90 to 100."""
    return F.least(F.floor(F.col("score") / 10), F.lit(9)).cast("int")


def with_components(features: DataFrame, knots: Mapping[str, Sequence[float]]) -> DataFrame:
    """Features plus the three component scores, in one projection (scale, orient, average)."""
    present = [f for f in MODEL_FEATURES if f in knots and f in features.columns]
    if not present:
        raise ValueError("no model feature to score")

    comps = []
    for comp, feats in MODEL.items():
        cols = [oriented(f, knots[f]) for f in feats if f in present]
        value = F.lit(0.0) if not cols else sum(cols[1:], cols[0]) / F.lit(float(len(cols)))
        comps.append(value.alias(f"{comp}_score"))
    return features.select("*", *comps)


def score(features: DataFrame, knots: Mapping[str, Sequence[float]], weights: Mapping[str, float] = BASE_WEIGHTS) -> DataFrame:
    """Features plus health_score, trust_score, risk_score, raw_score and score."""
    w = validate_weights(weights)
    comps = with_components(features, knots)
    raw = penalised(weighted(w))
    return comps.withColumn("raw_score", raw).withColumn("score", final_score(F.col("raw_score")))


def override_counts(features: DataFrame) -> DataFrame:
    """n_liquidated, n_low_repayment and n_both over the features."""
    liq = F.col("ever_liquidated") == 1
    low = F.col("repayment_ratio") < F.lit(LOW_REPAYMENT_BELOW)
    return features.agg(
        F.count_if(liq).alias("n_liquidated"), F.count_if(low).alias("n_low_repayment"), F.count_if(liq & low).alias("n_both")
    )
