"""Ready-to-run jobs over a folder of tables.

Each job takes a session and ``tables_dir``, the folder holding the
``dump_files``, ``tx_records``, ``weight_sets`` and ``stored_knots`` Parquet
tables, and returns a DataFrame. Jobs that write (leaderboards, scalers,
landed records, the transactions table) write under ``output_dir``; when none
is given they use a fresh folder under the session's checkpoint directory,
which on a cluster is shared storage.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analysis as A
from ..operators import approx as X
from ..operators import features as FT
from ..operators import ingest as I
from ..operators import scaling as S
from ..operators import scoring as SC
from ..session import job, materialize, output_folder
from ..sources.tables import read_dump_directory, read_stored_knots, read_weight_sets, table_path
from . import incremental as INC
from . import scoring as P


def _dir(spark: SparkSession, tables_dir: str):
    return read_dump_directory(spark, tables_dir)


def _unique_records(spark: SparkSession, tables_dir: str) -> I.Ingest:
    """Ingest stages with repeated deliveries merged, for per-record reports."""
    return I.ingest(_dir(spark, tables_dir), merge_copies=True)


# ----------------------------------------------------------------- ingest ---


def scan_json_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the jobs read, whether each parses, and its batch and record counts."""
    return I.scan_dump_directory(_dir(spark, tables_dir))


@job
def skip_corrupt_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump files skipped because their text is not one JSON object; each is named in the log."""
    skipped = materialize(I.corrupt_dump_files(_dir(spark, tables_dir)))
    P.log_skipped_files(skipped)
    return skipped


@job
def explode_action_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every record of readable dump files as one row, written as a landed-records table."""
    out = os.path.join(output_folder(spark, "landed_records", output_dir), "records")
    recs = I.dump_records(_dir(spark, tables_dir), merge_copies=True).select(
        "file_name", "key_pos", "action_key", "record_pos", "record"
    )
    recs.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


@job
def reject_assetless_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches rejected whole: no asset field, or a liquidation batch naming no party; each is named in the log."""
    rejected = _unique_records(spark, tables_dir).rejected_batches
    P.log_rejected_batches(rejected)
    return rejected


@job
def action_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(action_key, action_type) pairs that accepted batches produce."""
    prof = _unique_records(spark, tables_dir).profile.where(F.col("reason").isNull())
    key = F.col("action_key")
    types = F.when(
        key == I.LIQUIDATES,
        F.filter(
            F.array(
                F.when(F.col("any_liquidator"), F.lit(I.LIQUIDATOR_ACTION)),
                F.when(F.col("any_user"), F.lit(I.LIQUIDATED_EVENT)),
            ),
            lambda t: t.isNotNull(),
        ),
    ).otherwise(F.array(I.action_label(key)))
    return prof.select("action_key", F.explode(types).alias("action_type")).distinct()


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _unique_records(spark, tables_dir).accepted


@job
def asset_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted record's asset as one symbol string."""
    return _records(spark, tables_dir).select("file_name", "key_pos", "record_pos", "asset")


@job
def field_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted record's transaction hash and raw time, whichever alias holds them."""
    return _records(spark, tables_dir).select("file_name", "key_pos", "record_pos", "tx_hash", "time_raw")


@job
def coerce_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted record's epoch and USD amount as numbers (NULL when unparsable)."""
    return _records(spark, tables_dir).select(
        "file_name", "key_pos", "record_pos", "epoch", F.col("amount_usd").alias("amount_usd")
    )


@job
def wallet_from_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet id of each accepted non-liquidation record."""
    recs = _records(spark, tables_dir).where(F.col("action_key") != I.LIQUIDATES)
    wallet = F.when(F.col("any_account"), F.col("account_wallet")).otherwise(F.col("own_wallet"))
    return recs.select("file_name", "key_pos", "record_pos", wallet.alias("wallet"))


def _legs(spark: SparkSession, tables_dir: str, unit: str = "auto") -> DataFrame:
    st = _unique_records(spark, tables_dir)
    return I.legs_of(st.accepted, unit)


@job
def liquidation_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Liquidator and liquidated legs of each accepted liquidation record."""
    legs = _legs(spark, tables_dir).where(F.col("action_key") == I.LIQUIDATES)
    return legs.select("file_name", "key_pos", "record_pos", "leg", "wallet", "action_type")


@job
def repay_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relation of every leg: self_pay, third_party_pay or none."""
    return _legs(spark, tables_dir).select("file_name", "key_pos", "record_pos", "leg", "relation")


@job
def epoch_to_timestamp(spark: SparkSession, tables_dir: str, unit: str = "auto") -> DataFrame:
    """Each accepted record's timestamp, with the unit chosen once per batch."""
    recs = _records(spark, tables_dir)
    from ..functions.time import epoch_to_timestamp as to_ts

    u = I.batch_unit(unit)
    return recs.select("file_name", "key_pos", "record_pos", u.alias("unit"), to_ts(F.col("epoch"), u).alias("timestamp"))


@job
def union_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All legs of accepted batches in the seven transaction columns, nothing dropped."""
    return _legs(spark, tables_dir).select(*I.LEG_COLUMNS)


@job
def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs with wallet, hash, time, amount and asset all present."""
    return I.complete_legs(_legs(spark, tables_dir)).select(*I.LEG_COLUMNS)


@job
def dedup_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest complete leg of each transaction hash."""
    return _unique_records(spark, tables_dir).kept.select(*I.LEG_COLUMNS)


@job
def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after hash deduplication, and the difference."""
    return I.duplicate_count(_unique_records(spark, tables_dir).complete)


@job
def lowercase_wallet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet ids grouped across letter case: spellings and rows per id."""
    return I.wallet_spellings(_unique_records(spark, tables_dir).kept)


@job
def load_transactions(spark: SparkSession, tables_dir: str, unit: str = "auto", output_dir: str | None = None) -> DataFrame:
    """Clean, deduplicated transactions, written as a table beside those of skipped files and rejected batches."""
    return P.load_and_report(_dir(spark, tables_dir), output_folder(spark, "transactions", output_dir), unit)


@job(order=("timestamp", "tx_hash"))
def chronological_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean transactions ordered by time, then hash."""
    return I.load_transactions(_dir(spark, tables_dir))


@job
def rejected_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg dropped as incomplete, and which of wallet, hash, time, amount or asset it lacked."""
    return I.incomplete_legs(_legs(spark, tables_dir))


@job
def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable file: where its rows went during cleaning."""
    d = _dir(spark, tables_dir)
    return I.ingest_quality(d, I.ingest(d, merge_copies=True))


# --------------------------------------------------------------- features ---


def _prepared(spark: SparkSession, tables_dir: str) -> P.ScoringRun:
    return P.prepare(_dir(spark, tables_dir))


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir).table.rows


@job
def wallet_tx_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir).select("wallet", "tx_count")


@job
def action_usd_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir).select("wallet", "raw_deposits_usd", "raw_borrows_usd", "repays_usd", "withdraws_usd")


@job
def repayment_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir).select("wallet", "repayment_ratio")


@job
def net_collateral_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir).select("wallet", "net_collateral_flow")


@job
def health_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir).select("wallet", "health_factor")


@job
def liquidation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir).select("wallet", "liquidation_count")


@job
def ever_liquidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir).select("wallet", "ever_liquidated")


@job
def account_age_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir).select("wallet", "account_age_days")


@job
def unique_active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir).select("wallet", "unique_active_days")


@job
def asset_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir).select("wallet", "asset_diversity")


@job
def usd_amount_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir).select("wallet", "usd_amount_std")


@job
def tx_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since the same wallet's previous transaction, for every transaction."""
    return FT.transaction_gaps(I.load_transactions(_dir(spark, tables_dir)))


@job
def median_tx_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir).select("wallet", "median_tx_gap_hours")


@job
def tx_freq_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir).select("wallet", "tx_freq_per_day")


@job
def log_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five log-transformed activity features, before capping."""
    logs = _prepared(spark, tables_dir).table.uncapped
    return logs.select("wallet", *FT.LOG_OF.values())


@job
def log_shifted_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log of net flow shifted by the population minimum, before capping."""
    return _prepared(spark, tables_dir).table.uncapped.select("wallet", "log_net_collateral_flow")


@job
def cap_p99(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six log features capped at their population 99th percentiles."""
    return _prepared(spark, tables_dir).features.select("wallet", *FT.LOG_COLUMNS)


@job
def wallet_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twenty behavioural features of every wallet."""
    return _prepared(spark, tables_dir).features


# ---------------------------------------------------------------- scoring ---


@job
def quantile_fit(spark: SparkSession, tables_dir: str, scaler_name: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Exact scaler knots per model feature; stored under ``scaler_name`` when given."""
    run = _prepared(spark, tables_dir)
    knots = run.fit()
    if scaler_name:
        S.save_knots(spark, knots, scaler_name, os.path.join(output_folder(spark, "scalers", output_dir), scaler_name))
    return S.knots_frame(spark, knots)


@job
def quantile_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _prepared(spark, tables_dir)
    return S.quantile_transform(run.features, run.fit())


@job
def invert_negative_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _prepared(spark, tables_dir)
    return S.orient(S.quantile_transform(run.features, run.fit()))


@job
def component_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir).components().select("wallet", "health_score", "trust_score", "risk_score")


def _scenarios(spark: SparkSession, tables_dir: str) -> dict[str, dict[str, float]]:
    return SC.valid_scenarios(read_weight_sets(spark, table_path(tables_dir, "weight_sets")))


@job
def weighted_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw score before penalties for every valid weighting and wallet."""
    comps = _prepared(spark, tables_dir).components()
    per = [F.struct(F.lit(n).alias("scenario"), SC.weighted(w).alias("raw_score")) for n, w in _scenarios(spark, tables_dir).items()]
    if not per:
        return comps.select(F.lit(None).cast("string").alias("scenario"), "wallet", F.lit(None).cast("double").alias("raw_score")).limit(0)
    return comps.select("wallet", F.explode(F.array(*per)).alias("s")).select("s.scenario", "wallet", "s.raw_score")


@job
def override_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.override_counts(_prepared(spark, tables_dir).features)


@job
def liquidation_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    comps = _prepared(spark, tables_dir).components()
    return comps.select("wallet", SC.liquidation_penalty(SC.weighted(SC.BASE_WEIGHTS)).alias("raw_score"))


@job
def low_repayment_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    comps = _prepared(spark, tables_dir).components()
    return comps.select("wallet", SC.penalised(SC.weighted(SC.BASE_WEIGHTS)).alias("raw_score"))


@job
def final_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir).select("wallet", "score")


def _scores(spark: SparkSession, tables_dir: str, weights: Mapping[str, float] = SC.BASE_WEIGHTS) -> DataFrame:
    return _prepared(spark, tables_dir).scores(weights)


@job
def wallet_scores(
    spark: SparkSession,
    tables_dir: str,
    weights: Mapping[str, float] = SC.BASE_WEIGHTS,
    scaler_name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Every wallet with its features and scores; the fitted knots are stored under ``scaler_name`` when given."""
    path = os.path.join(output_folder(spark, "scalers", output_dir), scaler_name) if scaler_name else None
    return P.wallet_scores(_dir(spark, tables_dir), weights, scaler_path=path)


@job(order=("rank",))
def rank_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rank_wallets(_scores(spark, tables_dir))


@job(order=("rank",))
def top_k_wallets(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    return A.top_k(_scores(spark, tables_dir), k)


@job(order=("rank",))
def bottom_k_wallets(spark: SparkSession, tables_dir: str, k: int = A.COHORT) -> DataFrame:
    return A.bottom_k(_scores(spark, tables_dir), k, A.BOTTOM_COLUMNS)


@job
def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.feature_profile(_prepared(spark, tables_dir).features)


@job
def weight_scenarios(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """Each valid weighting's top K wallets, from one shared scaler."""
    run = _prepared(spark, tables_dir)
    return A.scenario_top_k(P.scenario_run(run, _scenarios(spark, tables_dir)), k)


@job
def topk_jaccard(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    return _overlaps(spark, tables_dir, k, _scenarios(spark, tables_dir))


def _overlaps(spark: SparkSession, tables_dir: str, k: int, scenarios: dict[str, dict[str, float]]) -> DataFrame:
    return A.jaccard_of_all(P.scenario_run(_prepared(spark, tables_dir), scenarios), k, list(scenarios))


@job
def leaderboard_stability(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    compared = {n: w for n, w in _scenarios(spark, tables_dir).items() if n in ("base", "alt1", "alt2")}
    return A.stability(_overlaps(spark, tables_dir, k, compared).where(F.col("scenario") != "base"))


@job
def score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.score_summary(A.score_counts(_scores(spark, tables_dir)))


@job(order=("bin",))
def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.score_histogram(A.score_counts(_scores(spark, tables_dir)))


@job(order=("point",))
def score_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.score_density(A.score_counts(_scores(spark, tables_dir)))


@job
def top_cohort_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_cohort_checks(P.top_cohort(_scores(spark, tables_dir)))


@job
def bottom_cohort_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.bottom_cohort_checks(P.bottom_cohort(_scores(spark, tables_dir)))


@job
def weight_grid_sensitivity(spark: SparkSession, tables_dir: str, k: int = 1000, steps: int = 20) -> DataFrame:
    """Top-K overlap with the base leaderboard over a grid of weightings."""
    run = _prepared(spark, tables_dir)
    grid = A.grid_weights(steps)
    scenarios = {"base": SC.BASE_WEIGHTS}
    scenarios.update({A.grid_name(h, t, r): {"health": h, "trust": t, "risk": r} for h, t, r in grid})
    j = A.jaccard_against(A.scenario_top_k(P.scenario_run(run, scenarios), k))
    points = spark.createDataFrame([(A.grid_name(h, t, r), h, t, r) for h, t, r in grid], "scenario string, health double, trust double, risk double")
    return points.join(j, "scenario", "left").select(
        "health", "trust", "risk",
        F.coalesce("intersection", F.lit(0)).cast("long").alias("overlap"),
        F.coalesce("jaccard", F.lit(0.0)).alias("jaccard"),
    )


@job
def rescore_after_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.rescore_after_landing(_dir(spark, tables_dir))


@job(order=("rank",))
def score_and_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 1000) -> DataFrame:
    """The scoring job end to end: writes top_{k}_wallets and the scaler, returns the leaderboard."""
    return P.score_and_export(_dir(spark, tables_dir), output_folder(spark, "score", output_dir), k)


@job
def weight_sensitivity(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 1000) -> DataFrame:
    return P.weight_sensitivity(_prepared(spark, tables_dir), k, output_folder(spark, "sensitivity", output_dir))


@job
def model_validation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Summary and cohort checks in one row; the distribution and both cohorts are written as tables."""
    return P.model_validation(_scores(spark, tables_dir), output_folder(spark, "validation", output_dir))


def validate_weight_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.validate_weight_sets(read_weight_sets(spark, table_path(tables_dir, "weight_sets")))


@job
def score_with_stored_knots(spark: SparkSession, tables_dir: str, scaler_name: str = "scaler") -> DataFrame:
    """Scores of current wallets from a scaler stored by an earlier run."""
    knots = S.stored_knots(read_stored_knots(spark, table_path(tables_dir, "stored_knots")), scaler_name)
    run = _prepared(spark, tables_dir)
    run.knots = knots
    return run.scores().select("wallet", *SC.SCORE_COLUMNS)


def check_stored_knots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.check_stored_knots(read_stored_knots(spark, table_path(tables_dir, "stored_knots")))


# ------------------------------------------------------- approximations ----


@job
def quantile_fit_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _prepared(spark, tables_dir)
    return S.knots_frame(spark, X.approx_knots(run.features, run.wallets))


@job
def distinct_wallets_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.distinct_wallets(I.load_transactions(_dir(spark, tables_dir)))


@job
def median_tx_gap_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.median_gap(I.load_transactions(_dir(spark, tables_dir)))


# ------------------------------------------------------------ incremental ---


@job
def upsert_new_landings(spark: SparkSession, tables_dir: str, cutoff=None, output_dir: str | None = None) -> DataFrame:
    """Transactions built from older files, then merged landing by landing."""
    return INC.upsert_new_landings(_dir(spark, tables_dir), output_folder(spark, "upsert", output_dir), cutoff)


# -------------------------------------------------------------- streaming ---


def _stream(spark: SparkSession, tables_dir: str, output_dir: str | None, with_totals: bool) -> str:
    from ..streaming.ingest import record_stream, start_ingest

    out = output_folder(spark, "stream", output_dir)
    query = start_ingest(
        record_stream(spark, table_path(tables_dir, "tx_records")),
        os.path.join(out, "table"),
        os.path.join(out, "checkpoint"),
        with_totals=with_totals,
    )
    query.awaitTermination()
    return os.path.join(out, "table")


@job
def stream_ingest_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Landed records ingested as a stream; the resulting transactions table."""
    from ..streaming.ingest import transactions_table

    return transactions_table(spark, _stream(spark, tables_dir, output_dir, with_totals=False))


@job
def stream_wallet_totals(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-wallet running totals kept up to date by the record stream."""
    from ..streaming.ingest import latest_totals

    return latest_totals(spark, _stream(spark, tables_dir, output_dir, with_totals=True))
