"""End-to-end scoring jobs over a dump directory.

A run loads the transactions once (pinned), builds the wallet features once
(pinned), fits or loads knots (a few hundred doubles on the driver) and then
derives every output from the same pinned tables: scores, leaderboards,
weight sensitivity, validation checks.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..operators import analysis as A
from ..operators import ingest as I
from ..operators.features import FeatureTable, build_features
from ..operators.scaling import MODEL_FEATURES, fit_knots, read_saved_knots, save_knots, stored_knots
from ..operators.scoring import BASE_WEIGHTS, COMPONENTS, override_counts, score, validate_weights, with_components
from ..session import materialize, path_status
from ..sources.tables import DumpDirectory

log = logging.getLogger(__name__)


@dataclass
class ScoringRun:
    """Transactions and features of one dump directory, plus fitted knots."""

    transactions: DataFrame
    table: FeatureTable
    knots: dict[str, list[float]] = field(default_factory=dict)

    @property
    def features(self) -> DataFrame:
        return self.table.features

    @property
    def wallets(self) -> int:
        return self.table.wallets

    def fit(self) -> dict[str, list[float]]:
        if not self.knots and not self.wallets:
            return {f: [0.0, 1.0] for f in MODEL_FEATURES}  # nothing to scale, but the columns stay the same
        if not self.knots:
            # The table finds its caps in the same pass, so the features are asked for afterwards.
            self.knots = fit_knots(self.table.base, self.wallets, statistics=self.table.order_statistics)
        return self.knots

    def scores(self, weights: Mapping[str, float] = BASE_WEIGHTS) -> DataFrame:
        """Features plus the five score columns, for every wallet."""
        knots = self.fit()
        return score(self.features, knots, weights)

    def components(self) -> DataFrame:
        knots = self.fit()
        return with_components(self.features, knots)


def prepare(d: DumpDirectory, unit: str = "auto") -> ScoringRun:
    """Load the transactions and set up the wallet features, which are pinned when first needed as a whole."""
    transactions = I.load_transactions(d, unit)
    return ScoringRun(transactions, build_features(transactions))


def wallet_scores(
    d: DumpDirectory, weights: Mapping[str, float] = BASE_WEIGHTS, unit: str = "auto", scaler_path: str | None = None
) -> DataFrame:
    """Every wallet with its 20 features and scores; knots fitted on all wallets.

    The knots are stored at ``scaler_path`` when it is given, under its last part as their name.
    """
    validate_weights(weights)
    run = prepare(d, unit)
    scores = run.scores(weights)
    if scaler_path:
        save_knots(scores.sparkSession, run.fit(), os.path.basename(scaler_path), scaler_path)
    report_penalties(run)
    return scores


def report_penalties(run: ScoringRun) -> None:
    """Log how many wallets each penalty hits."""
    n = override_counts(run.table.base).first()
    log.info("penalties: %d liquidated wallets, %d with low repayment", n["n_liquidated"], n["n_low_repayment"])


def load_and_report(d: DumpDirectory, output_dir: str, unit: str = "auto") -> DataFrame:
    """Write the clean transactions, and what was left out, as tables under ``output_dir``.

    ``transactions`` is returned; ``skipped_files`` and ``rejected_batches``
    name each file and batch left out, with the reason, as does the log, which
    also gives the number of duplicates. Records are parsed once for all of it.
    Records delivered repeatedly count once, for which only their keys are compared.
    """
    stages = I.require_batches(I.ingest(d, unit, merge_copies=False))
    kept = Observation()
    tables = {
        "transactions": stages.transactions.observe(kept, F.count("*").alias("rows")),
        "skipped_files": I.corrupt_dump_files(d),
        "rejected_batches": stages.rejected_batches,
    }
    for name, table in tables.items():
        path = os.path.join(output_dir, name)
        table.write.mode("overwrite").option("compression", "zstd").parquet(path)
        tables[name] = table.sparkSession.read.parquet(path)
    log_skipped_files(tables["skipped_files"])
    log_rejected_batches(tables["rejected_batches"])
    log.info("dropped %d duplicate transactions", I.without_copies(stages.complete).count() - kept.get["rows"])
    return tables["transactions"]


def log_skipped_files(skipped: DataFrame) -> None:
    """Name each skipped file in the log. The rows come one partition at a time."""
    for r in skipped.toLocalIterator():
        log.warning("skipped %s: %s", r["file_name"], r["reason"])


def log_rejected_batches(rejected: DataFrame) -> None:
    """Name each rejected batch in the log. The rows come one partition at a time."""
    for r in rejected.toLocalIterator():
        log.warning("rejected batch %d (%s) of %s: %s", r["key_pos"], r["action_key"], r["file_name"], r["reason"])


def score_and_export(
    d: DumpDirectory,
    output_dir: str,
    k: int = 1000,
    weights: Mapping[str, float] = BASE_WEIGHTS,
    unit: str = "auto",
    scaler_name: str = "scaler",
    profile_only: bool = False,
) -> DataFrame:
    """The scoring job: dumps -> scores -> top-K leaderboard CSV.

    Reuses the knots stored under ``scaler_name`` in ``output_dir`` when they
    exist, otherwise fits and stores them. Writes ``top_{k}_wallets`` (a CSV
    folder with header wallet,score, rows in rank order, replacing an earlier
    one) and the tables of ``load_and_report``, and returns (rank, wallet, score). With no features nothing is
    scored and no rows are returned. ``profile_only`` returns the feature
    profile instead and scores nothing.
    """
    k = A.check_k(k)
    validate_weights(weights)
    transactions = load_and_report(d, output_dir, unit)
    run = ScoringRun(transactions, build_features(transactions))
    empty = run.transactions.sparkSession.createDataFrame([], "rank int, wallet string, score int")
    if run.wallets == 0:
        log.warning("no features; nothing written")
        return empty
    if profile_only:
        return A.feature_profile(run.features)
    scaler_path = os.path.join(output_dir, scaler_name)
    spark = run.transactions.sparkSession
    if path_status(spark, scaler_path):
        run.knots = stored_knots(read_saved_knots(spark, scaler_path), scaler_name)
        log.info("reusing stored scaler %s", scaler_path)
    else:
        save_knots(spark, run.fit(), scaler_name, scaler_path)
        log.info("stored scaler with %d knots at %s", len(next(iter(run.knots.values()))), scaler_path)
    report_penalties(run)
    board = A.top_k(run.scores(weights), k).select(F.col("rank").cast("int").alias("rank"), "wallet", "score")
    board = materialize(board)
    path = os.path.join(output_dir, f"top_{k}_wallets")
    board.orderBy("rank").select("wallet", "score").coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return board.orderBy("rank")


# ---------------------------------------------------------- sensitivity ----


def scenario_run(run: ScoringRun, scenarios: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """(scenario, wallet, raw_score, score) under every weighting, components computed once."""
    components = run.components().select("wallet", "ever_liquidated", "repayment_ratio", *[f"{c}_score" for c in COMPONENTS])
    return A.scenario_scores(materialize(components), scenarios)


def weight_sensitivity(run: ScoringRun, k: int = 1000, output_dir: str | None = None) -> DataFrame:
    """(scenario, jaccard, stable) for alt1 and alt2 against base; one shared scaler."""
    if run.wallets == 0:
        raise ValueError("no features to score")
    from ..operators.scoring import ALTERNATIVE_WEIGHTS

    scenarios = {"base": BASE_WEIGHTS, **ALTERNATIVE_WEIGHTS}
    knots = run.fit()
    if output_dir:
        save_knots(run.transactions.sparkSession, knots, "sensitivity_scaler", os.path.join(output_dir, "sensitivity_scaler"))
    j = A.jaccard_of_all(scenario_run(run, scenarios), k, list(scenarios))
    j = materialize(j)
    verdict = A.stability(j).first()
    for r in j.collect():
        log.info("jaccard base vs %s: %.3f", r["scenario"], r["jaccard"])
    log.info("leaderboard %s", "stable" if verdict["stable"] else "not stable")
    return j.select("scenario", "jaccard", F.lit(bool(verdict["stable"])).alias("stable"))


# ----------------------------------------------------------- validation ----


def listed(cohort: DataFrame, name: str) -> DataFrame:
    """``cohort`` (20 wallets at most) as a small local table, with its rows written to the log."""
    rows = cohort.collect()
    for r in rows:
        log.info("%s: %s", name, ", ".join(f"{k} {v}" for k, v in r.asDict().items()))
    return cohort.sparkSession.createDataFrame(rows, cohort.schema)


def top_cohort(scores: DataFrame) -> DataFrame:
    """The best 20 wallets with components, age and active days; also logged."""
    return listed(A.top_k(scores, A.COHORT, A.TOP_COLUMNS), "top cohort")


def bottom_cohort(scores: DataFrame) -> DataFrame:
    """The worst 20 wallets with components and risk signals; also logged."""
    return listed(A.bottom_k(scores, A.COHORT, A.BOTTOM_COLUMNS), "bottom cohort")


def model_validation(scores: DataFrame, output_dir: str | None = None) -> DataFrame:
    """One row: score summary plus the five top-20 / bottom-20 checks.

    With ``output_dir``, the tables ``score_histogram``, ``score_density``,
    ``top_cohort`` and ``bottom_cohort`` are written there.
    """
    # Read three times below, and costly to compute.
    scores = materialize(scores.select(*dict.fromkeys(A.TOP_COLUMNS + A.BOTTOM_COLUMNS)))
    counts = A.score_counts(scores)
    summary = A.score_summary(counts)
    top, bottom = top_cohort(scores), bottom_cohort(scores)
    if output_dir:
        parts = {"score_histogram": A.score_histogram(counts), "score_density": A.score_density(counts), "top_cohort": top, "bottom_cohort": bottom}
        for name, table in parts.items():
            table.write.mode("overwrite").parquet(os.path.join(output_dir, name))
    t = A.top_cohort_checks(top).select(
        F.col("min_score").alias("top_min_score"),
        F.col("liquidated").alias("top_liquidated"),
        F.col("mean_ratio").alias("top_mean_ratio"),
    )
    b = A.bottom_cohort_checks(bottom).select(F.col("max_score").alias("bottom_max_score"), F.col("flagged").alias("bottom_flagged"))
    # Three one-row results; their values are combined into one row.
    values = {**summary.first().asDict(), **t.first().asDict(), **b.first().asDict()}
    row = scores.sparkSession.createDataFrame([values], VALIDATION_SCHEMA)
    return row.select(
        "*",
        (F.col("top_min_score") > 80).alias("top_min_ok"),
        (F.col("top_liquidated") == 0).alias("top_clean_ok"),
        (F.col("top_mean_ratio") > 0.98).alias("top_ratio_ok"),
        (F.col("bottom_max_score") < 30).alias("bottom_max_ok"),
        (F.col("bottom_flagged") > 0).alias("bottom_risk_ok"),
    )


VALIDATION_SCHEMA = (
    "wallets bigint, mean_score double, median_score double, top_min_score int, top_liquidated bigint, "
    "top_mean_ratio double, bottom_max_score int, bottom_flagged bigint"
)


# ------------------------------------------------------------ landings ----


def latest_landing(d: DumpDirectory) -> int | None:
    """landing_id of the most recently landed file (ties: the largest id)."""
    row = d.landings().orderBy(F.col("landed_at").desc(), F.col("landing_id").desc()).select("landing_id").first()
    return None if row is None else row["landing_id"]


def runs_around_latest_landing(d: DumpDirectory, unit: str = "auto") -> tuple[ScoringRun | None, ScoringRun | None]:
    """Scoring runs without the latest landing and with it; None where no batch is accepted.

    Records are parsed, and transactions found, once for both.
    """
    stages = I.ingest(d, unit, merge_copies=False)
    is_earlier = F.coalesce(F.col("landing_id") != F.lit(latest_landing(d)), F.lit(False))
    readings = materialize(I.batch_readings(stages.profile, I.batch_profile(stages.fields.where(is_earlier))))
    accepted = readings.where(F.col("reason").isNull()).agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after")).first()
    rows = materialize(I.transactions_around(stages.fields, is_earlier, readings, unit))

    def run(mark: str) -> ScoringRun | None:
        transactions = rows.where(mark).drop("before", "after")
        return ScoringRun(transactions, build_features(transactions)) if accepted[mark] else None

    return run("before"), run("after")


def rescore_after_landing(d: DumpDirectory, unit: str = "auto") -> DataFrame:
    """Per wallet: score without the latest landing, with it, and the change."""
    none = d.files.sparkSession.createDataFrame([], "wallet string, score int")
    old, new = [run.scores() if run else none for run in runs_around_latest_landing(d, unit)]
    old = old.select("wallet", F.col("score").alias("old_score"))
    new = new.select("wallet", F.col("score").alias("new_score"))
    return old.join(new, "wallet", "full_outer").select(
        "wallet", "old_score", "new_score", (F.col("new_score") - F.col("old_score")).alias("delta")
    )


def run_of_fields(fields: DataFrame, unit: str = "auto") -> ScoringRun | None:
    """A scoring run from parsed record fields alone; None while no batch is accepted."""
    try:
        transactions = I.require_batches(I.Ingest(fields, materialize(I.batch_profile(fields)), unit)).transactions
    except I.NoAcceptedBatch:
        return None
    return ScoringRun(transactions, build_features(transactions))


def scores_of_fields(fields: DataFrame, unit: str = "auto") -> DataFrame:
    """Scores from parsed record fields alone; no rows while no batch is accepted."""
    run = run_of_fields(fields, unit)
    return run.scores() if run else fields.sparkSession.createDataFrame([], "wallet string, score int")


def score_change_causes(d: DumpDirectory, unit: str = "auto") -> DataFrame:
    """Per wallet scored before and after the latest landing: the change that the other wallets caused, and its own.

    Between the two scores stands the one that the wallet's old features earn
    in the new population: its lowest flow, caps and knots.
    """
    old, new = runs_around_latest_landing(d, unit)
    if old is None or new is None:
        return d.files.sparkSession.createDataFrame([], "wallet string, old_score int, new_score int, population_change int, own_change int")
    between = score(new.table.features_in_this_population(old.table.base), new.fit())
    scores = old.scores().select("wallet", F.col("score").alias("old_score"))
    for run_scores, name in ((new.scores(), "new_score"), (between, "between")):
        scores = scores.join(run_scores.select("wallet", F.col("score").alias(name)), "wallet")
    return scores.select(
        "wallet", "old_score", "new_score",
        (F.col("between") - F.col("old_score")).alias("population_change"), (F.col("new_score") - F.col("between")).alias("own_change"),
    )
