"""Jobs that review the scores: why a wallet has its score, how scores drift, and whether they can be trusted.

Each takes a session and the folder of tables, like the jobs in ``jobs``.
"""

from __future__ import annotations

import logging
import math
import os
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import analysis as A
from ..operators import ingest as I
from ..operators import scaling as S
from ..operators import scoring as SC
from ..operators.features import FeatureTable, build_features
from ..session import job, materialize, output_folder
from ..sources.tables import read_dump_directory, read_stored_knots, table_path
from . import incremental as INC
from . import scoring as P

log = logging.getLogger(__name__)


@job(order=("rank",))
def top_wallet_profiles(spark: SparkSession, tables_dir: str, k: int = A.COHORT) -> DataFrame:
    """The best K wallets with the components, repayment and history behind their scores."""
    A.check_k(k)
    return A.top_k(P.prepare(read_dump_directory(spark, tables_dir)).scores(), k, A.TOP_COLUMNS)


def explain_scores(features: DataFrame, knots: dict[str, list[float]], weights: dict[str, float] = SC.BASE_WEIGHTS) -> DataFrame:
    """The points that each model feature adds to a wallet's score and each penalty takes away.

    Returns (wallet, item, component, value, scaled, max_points, points), a row
    per model feature and per penalty that hits the wallet. A wallet's points
    sum to 100 times its raw score.
    """

    def item(name: str, component: str | None, value: Column, scaled: Column, most: float, points: Column) -> Column:
        return F.struct(
            F.lit(name).alias("item"), F.lit(component).cast("string").alias("component"), value.cast("double").alias("value"),
            scaled.cast("double").alias("scaled"), F.lit(most).alias("max_points"), points.alias("points"),
        )

    rows = features.select("*", *[S.oriented(f, knots[f]).alias(f"{f}_scaled") for f in S.MODEL_FEATURES])
    items, total = [], F.lit(0.0)
    for component, names in SC.MODEL.items():
        most = 100 * weights[component] / len(names)
        for name in names:
            points = F.col(f"{name}_scaled") * most
            items.append(item(name, component, F.col(name), F.col(f"{name}_scaled"), most, points))
            total = total + points
    nothing = F.lit(None)
    left = SC.liquidation_penalty(F.col("total"))
    penalties = [
        F.when(F.col("ever_liquidated") == 1, item("liquidation_penalty", None, nothing, nothing, 0.0, left - F.col("total"))),
        F.when(F.col("repayment_ratio") < SC.LOW_REPAYMENT_BELOW, item("low_repayment_penalty", None, nothing, nothing, 0.0, SC.low_repayment_penalty(left) - left)),
    ]
    return rows.withColumn("total", total).select("wallet", F.inline(F.array_compact(F.array(*items, *penalties))))


@job
def score_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wallet's score, taken apart into points per feature and penalty."""
    run = P.prepare(read_dump_directory(spark, tables_dir))
    return explain_scores(run.features, run.fit())


STALENESS_SCHEMA = (
    "scaler_name string, usable boolean, wallets bigint, changed bigint, mean_change double, "
    "mean_abs_change double, max_abs_change int, jaccard double"
)


def usable_scalers(stored: DataFrame) -> dict[str, dict[str, list[float]] | None]:
    """The knots of each stored scaler, None where they are incomplete, unordered or not finite. The table is small."""
    checks = S.check_stored_knots(stored).groupBy("scaler_name").agg(F.bool_and(F.col("complete") & (F.col("ordered") | ~F.col("known"))).alias("fine"))
    found = {r["scaler_name"]: S.stored_knots(stored, r["scaler_name"]) if r["fine"] else None for r in checks.collect()}
    return {name: knots if knots and all(math.isfinite(v) for k in knots.values() for v in k) else None for name, knots in found.items()}


@job
def scaler_staleness(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """How far each stored scaler's scores are from those of a scaler fitted on the current wallets."""
    run = P.prepare(read_dump_directory(spark, tables_dir))
    needed = dict.fromkeys(["wallet", "ever_liquidated", "repayment_ratio", *S.MODEL_FEATURES])
    fresh = materialize(run.scores().select(*needed, F.col("score").alias("refitted")))
    best = A.top_k(fresh.select("wallet", F.col("refitted").alias("score")), k).select("wallet")
    change = F.col("score") - F.col("refitted")
    rows = []
    for name, knots in usable_scalers(read_stored_knots(spark, table_path(tables_dir, "stored_knots"))).items():
        if knots is None:
            rows.append((name, False, *[None] * 6))
            continue
        scores = materialize(SC.score(fresh, knots).select("wallet", "refitted", "score"))
        total = scores.agg(F.count("*"), F.count_if(change != 0), F.avg(change), F.avg(F.abs(change)), F.max(F.abs(change))).first()
        shared = A.top_k(scores, k).join(best, "wallet").count()
        either = 2 * min(k, total[0]) - shared
        rows.append((name, True, *total, shared / either if either else 0.0))
    return spark.createDataFrame(rows, STALENESS_SCHEMA)


@job
def missed_liquidations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Liquidated wallets of which a liquidation was lost to deduplication, and their score with the penalty."""
    stages = I.require_batches(I.ingest(read_dump_directory(spark, tables_dir), merge_copies=False))
    transactions = materialize(stages.transactions)
    event = F.col("action_type") == I.LIQUIDATED_EVENT
    suffered = I.lower_wallet(stages.complete.where(event)).select("wallet", "tx_hash").distinct()
    kept = transactions.where(event).select("wallet", "tx_hash", F.lit(True).alias("kept"))
    counts = suffered.join(kept, ["wallet", "tx_hash"], "left").groupBy("wallet").agg(F.count("*").alias("liquidations"), F.count_if(F.col("kept").isNull()).alias("missed"))
    scores = P.ScoringRun(transactions, build_features(transactions)).scores().select("wallet", "ever_liquidated", "raw_score", "score")
    penalised = F.when(F.col("ever_liquidated") == 0, SC.final_score(F.col("raw_score") * SC.LIQUIDATION_FACTOR)).otherwise(F.col("score"))
    return counts.where("missed > 0").join(scores, "wallet", "left").select("wallet", "liquidations", "missed", "score", penalised.alias("penalised_score"))


CUTOFF = "2022-01-01T00:00:00Z"


def first_per(legs: DataFrame, keys: list[str]) -> DataFrame:
    """The first leg of each combination of ``keys``, in the order of deduplication, with wallets lower-cased."""
    rest = [c for c in I.LEG_COLUMNS if c not in [*keys, *I.DEDUP_ORDER]]
    first = I.lower_wallet(legs).groupBy(*keys).agg(F.min(F.struct(*I.DEDUP_ORDER, *rest)).alias("first"))
    return first.select(*keys, "first.*").select(*I.LEG_COLUMNS)


def run_before(transactions: DataFrame, cutoff: str) -> P.ScoringRun:
    """A scoring run on what wallets did before ``cutoff``."""
    before = transactions.where(F.col("timestamp") < F.lit(cutoff).cast("timestamp"))
    return P.ScoringRun(before, build_features(before))


def outcomes_after(stages: I.Ingest, cutoff: str) -> DataFrame:
    """(wallet, active, hit, low) of wallets active from ``cutoff`` on: whether they were liquidated or repaid under half."""
    # Both legs of a liquidation count here, so rows are told apart by wallet and action as well.
    after = first_per(stages.complete, ["wallet", "tx_hash", "action_type"]).where(F.col("timestamp") >= F.lit(cutoff).cast("timestamp"))
    low = F.col("repayment_ratio") < 0.5
    return build_features(after).base.select("wallet", F.lit(True).alias("active"), (F.col("ever_liquidated") == 1).alias("hit"), low.alias("low"))


@job
def score_backtest(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Per band of ten points: wallets scored on what they did before ``cutoff``, and how many got into trouble after it."""
    stages = I.require_batches(I.ingest(read_dump_directory(spark, tables_dir), merge_copies=False))
    scores = run_before(stages.transactions, cutoff).scores().select("wallet", SC.score_band().alias("band"))
    counted = scores.join(outcomes_after(stages, cutoff), "wallet", "left").groupBy("band").agg(
        F.count("*").alias("wallets"), F.count_if("active").alias("active"), F.count_if("hit").alias("liquidated"),
        F.count_if("low").alias("low_ratio"), F.count_if(F.col("hit") | F.col("low")).alias("flagged"),
    )
    bands = spark.range(10).select(F.col("id").cast("int").alias("band"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("wallets", "active", "liquidated", "low_ratio", "flagged")]
    share = F.when(F.col("active") > 0, F.col("flagged") / F.col("active"))
    return bands.join(counted, "band", "left").select("band", *counts).withColumn("flagged_share", share)


# No landing has this number.
LAST = 2**31 - 1
# Landings scored at the same time.
AT_A_TIME = 8


def features_over_time(legs: DataFrame) -> DataFrame:
    """The base features of each wallet from every landing that changed its transactions (``since``) to the next one (``until``).

    ``legs`` say in the same way how long they were in the table. A wallet
    without transactions has no row for that time.
    """
    changes = legs.select("wallet", F.explode(F.array("since", "until")).alias("from")).where(F.col("from").isNotNull()).distinct()
    following = F.lead("from", 1, LAST).over(Window.partitionBy("wallet").orderBy("from"))
    there = (F.col("since") <= F.col("from")) & (F.coalesce("until", F.lit(LAST)) > F.col("from"))
    rows = legs.join(changes.withColumn("to", following), "wallet").where(there)
    # Each wallet counts as another one after each change, so one pass computes all features.
    states = build_features(rows.withColumn("wallet", F.struct("wallet", "from", "to"))).rows
    return states.select(
        F.col("wallet.from").alias("since"), F.col("wallet.to").alias("until"), F.col("wallet.wallet").alias("wallet"), *[c for c in states.columns if c != "wallet"]
    )


@job
def wallet_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wallet's score after each landing, and its change since the landing before.

    Wallet features are computed anew only for wallets that a landing touched.
    Scores depend on all wallets, so each landing has a scaler of its own; these
    are small pieces of work, of which several run at a time.
    """
    d = read_dump_directory(spark, tables_dir)
    landings = d.landings().groupBy("landing_id").agg(F.max("landed_at").alias("last")).orderBy("last", "landing_id").collect()
    ids = [r["landing_id"] for r in landings]
    legs = INC.numbered(ids, I.ingest(d, merge_copies=False).complete).select(*INC.STORED_COLUMNS, "since")
    entered = materialize(I.lower_wallet(INC.in_turn(legs)).select(*I.TRANSACTION_COLUMNS, "since", "until"))
    states = materialize(features_over_time(entered))

    def scored(number: int) -> DataFrame:
        now = states.where((F.col("since") <= number) & (F.col("until") > number)).drop("since", "until")
        scores = P.ScoringRun(entered, FeatureTable(now, pin=False)).scores()
        return materialize(scores.select(F.lit(number).alias("landing_no"), F.lit(ids[number - 1]).cast("bigint").alias("landing_id"), "wallet", "score"))

    history = spark.createDataFrame([], "landing_no int, landing_id bigint, wallet string, score int")
    with ThreadPoolExecutor(AT_A_TIME) as pool:
        runs = [pool.submit(copy_context().run, scored, number) for number in range(1, len(ids) + 1)]
        for run in runs:
            history = history.union(run.result())
    by_wallet = Window.partitionBy("wallet").orderBy("landing_no")
    followed = F.lag("landing_no").over(by_wallet) == F.col("landing_no") - 1
    return history.withColumn("delta", F.when(followed, F.col("score") - F.lag("score").over(by_wallet)))


def share_of_right_pairs(scored: DataFrame) -> DataFrame:
    """(scenario, auc): over all pairs of a troubled and an untroubled wallet, how often the troubled one scores lower.

    ``scored`` has the columns scenario, score and flagged. Equal scores count
    half. Scores are whole numbers from 0 to 100, so counts per score stand for
    all pairs.
    """
    counts = scored.groupBy("scenario", "score").agg(F.count_if("flagged").cast("double").alias("bad"), F.count_if(~F.col("flagged")).cast("double").alias("good"))
    lower = Window.partitionBy("scenario").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    right = F.col("good") * (F.coalesce(F.sum("bad").over(lower), F.lit(0.0)) + F.col("bad") / 2)
    totals = counts.withColumn("right", right).groupBy("scenario").agg(F.sum("right").alias("right"), (F.sum("bad") * F.sum("good")).alias("pairs"))
    return totals.select("scenario", F.when(F.col("pairs") > 0, F.col("right") / F.col("pairs")).alias("auc"))


@job
def weight_tuning(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, steps: int = 20) -> DataFrame:
    """For a grid of component weights, how well the scores before ``cutoff`` tell who got into trouble after it."""
    stages = I.require_batches(I.ingest(read_dump_directory(spark, tables_dir), merge_copies=False))
    outcomes = outcomes_after(stages, cutoff).select("wallet", (F.col("hit") | F.col("low")).alias("flagged"))
    components = run_before(stages.transactions, cutoff).components().select("wallet", "ever_liquidated", "repayment_ratio", *[f"{c}_score" for c in SC.COMPONENTS])
    active = materialize(components.join(outcomes, "wallet"))
    grid = {A.grid_name(*point): dict(zip(SC.COMPONENTS, point)) for point in A.grid_weights(steps)}
    scored = A.scenario_scores(active, grid, "flagged")
    points = spark.createDataFrame([(name, *w.values()) for name, w in grid.items()], "scenario string, health double, trust double, risk double")
    return points.join(share_of_right_pairs(scored), "scenario", "left").drop("scenario")


def fit_trouble(examples: DataFrame) -> tuple[float, dict[str, float]] | None:
    """Intercept and coefficients, by feature name, of a logistic regression of ``flagged`` on the scaled features.

    It minimises mean log loss + 0.005 * the sum of squared coefficients. With
    one kind of label alone the intercept is infinite; without examples there
    is no model.
    """
    names = [f"{f}_scaled" for f in S.MODEL_FEATURES]
    rows, flagged = examples.agg(F.count("*"), F.count_if("flagged")).first()
    if not rows:
        return None
    if flagged in (0, rows):
        return math.inf if flagged else -math.inf, dict.fromkeys(S.MODEL_FEATURES, 0.0)
    inputs = VectorAssembler(inputCols=names, outputCol="features").transform(examples.withColumn("label", F.col("flagged").cast("double")))
    # regParam counts half the sum of squares.
    model = LogisticRegression(regParam=0.01, standardization=False, tol=1e-14, maxIter=1000).fit(inputs.select("features", "label"))
    return model.intercept, dict(zip(S.MODEL_FEATURES, model.coefficients.toArray().tolist()))


@job
def trouble_probability(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, output_dir: str | None = None) -> DataFrame:
    """Every wallet's probability of liquidation or poor repayment, learnt from what followed ``cutoff``.

    The model is logged and written as the table ``trouble_model`` (feature,
    coefficient), the intercept under the name ``intercept``.
    """
    stages = I.require_batches(I.ingest(read_dump_directory(spark, tables_dir), merge_copies=False))
    transactions = materialize(stages.transactions)
    past = run_before(transactions, cutoff)
    outcomes = outcomes_after(stages, cutoff).select("wallet", (F.col("hit") | F.col("low")).alias("flagged"))
    inputs = S.orient(S.quantile_transform(past.features, past.fit()))
    model = fit_trouble(materialize(inputs.join(outcomes, "wallet")))
    now = P.ScoringRun(transactions, build_features(transactions))
    scores = now.scores()
    if model is None:
        log.warning("no wallet was active before and after %s; nothing learnt", cutoff)
        return scores.select("wallet", F.lit(None).cast("double").alias("probability"), "score")
    intercept, coefficients = model
    table = [("intercept", intercept), *coefficients.items()]
    log.info("trouble model: %s", ", ".join(f"{name} {value:.6g}" for name, value in table))
    path = os.path.join(output_folder(spark, "trouble_model", output_dir), "trouble_model")
    spark.createDataFrame(table, "feature string, coefficient double").coalesce(1).write.mode("overwrite").parquet(path)
    knots = now.fit()
    total = F.lit(intercept)
    for name, value in coefficients.items():
        total = total + S.oriented(name, knots[name]) * value
    return scores.select("wallet", (1 / (1 + F.exp(-total))).alias("probability"), "score")


def marked_events(events: DataFrame) -> DataFrame:
    """The events in the transaction columns, with two marks, for which each transaction's events come together once.

    ``kept``: it is the row that deduplication keeps of its hash. ``again``: it
    liquidates a wallet that another event of the transaction, with a lesser
    asset, liquidates too.
    """
    order = [*I.DEDUP_ORDER, "wallet", "action_type", "asset"]
    together = Window.partitionBy("tx_hash")
    victim = F.when(F.col("action_type") == I.LIQUIDATED_EVENT, F.col("wallet"))
    lesser = F.lag("asset").over(Window.partitionBy("tx_hash", victim).orderBy("asset"))
    placed = events.withColumn("kept", F.row_number().over(together.orderBy(*order)) == 1)
    return placed.select(*I.TRANSACTION_COLUMNS, "kept", (victim.isNotNull() & lesser.isNotNull()).alias("again"))


@job
def dedup_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What keeping one row per transaction hash costs each wallet: events lost, and its score if all of them counted."""
    stages = I.require_batches(I.ingest(read_dump_directory(spark, tables_dir), merge_copies=False))
    events = materialize(marked_events(first_per(stages.complete, ["tx_hash", "wallet", "action_type", "asset"])))
    transactions = events.where("kept")
    lost = ~F.col("kept")
    counts = events.groupBy("wallet").agg(
        F.count("*").alias("events"), F.count_if(lost).alias("lost"), F.coalesce(F.sum(F.when(lost, F.col("amountUSD"))), F.lit(0.0)).alias("lost_usd"),
    )
    # A liquidation counts once per transaction, however many assets it took.
    everything = events.withColumn("action_type", F.when(F.col("again"), F.lit("further_liquidated_asset")).otherwise(F.col("action_type")))
    result = counts
    for rows, name in ((transactions, "score"), (everything, "full_score")):
        scores = P.ScoringRun(rows, build_features(rows)).scores()
        result = result.join(scores.select("wallet", F.col("score").alias(name)), "wallet", "left")
    return result


@job
def score_change_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a wallet's score moved with the latest landing through its own transactions or through other wallets."""
    return P.score_change_causes(read_dump_directory(spark, tables_dir))
