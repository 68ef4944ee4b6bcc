"""Per-wallet behavioural features from clean transactions.

Each wallet's rows come together in one group, and everything is computed
there. Only the rows of busy wallets (``BUSY_FROM`` transactions or more) are
dealt out by the hour, so that such a wallet lies in many partitions: an hour
holds only as many transactions as a chain can take in an hour. A small table
with one row per busy wallet and active hour (``hours``) carries over what an
hour needs from the others: the last time before it, and the range of the
wallet's amounts.

Population statistics (minimum flow, 99th percentiles) are exact and reach
the driver as a handful of scalars.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import micros
from ..session import materialize
from . import quantiles as Q

EPS = 1e-9
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
# Wallets with this many transactions are dealt out by the hour.
BUSY_FROM = 1000

CORE_ACTIONS = {"deposit": "raw_deposits_usd", "borrow": "raw_borrows_usd", "repay": "repays_usd", "withdraw": "withdraws_usd"}

# Skewed quantities that enter the model through ln(1 + x + EPS), and the
# name of the log column each becomes.
LOG_OF = {
    "usd_amount_std": "log_usd_amount_std",
    "account_age_days": "log_account_age_days",
    "unique_active_days": "log_unique_active_days",
    "median_tx_gap_hours": "log_median_tx_gap_hours",
    "tx_freq_per_day": "log_tx_freq_per_day",
}
LOG_COLUMNS = [
    "log_net_collateral_flow",
    "log_usd_amount_std",
    "log_account_age_days",
    "log_unique_active_days",
    "log_median_tx_gap_hours",
    "log_tx_freq_per_day",
]
# The 20 features, in table order.
FEATURE_COLUMNS = [
    "raw_deposits_usd",
    "raw_borrows_usd",
    "repayment_ratio",
    "net_collateral_flow",
    "health_factor",
    "liquidation_count",
    "ever_liquidated",
    "account_age_days",
    "unique_active_days",
    "tx_count",
    "asset_diversity",
    "usd_amount_std",
    "median_tx_gap_hours",
    "tx_freq_per_day",
] + LOG_COLUMNS
CAP_PERCENT = 99


# ------------------------------------------------------------------ gaps ---


def with_hour(transactions: DataFrame) -> DataFrame:
    """The columns that features need, with the time in microseconds, ``us``, and the ``hour`` it lies in."""
    us = micros(F.col("timestamp"))
    names = [c for c in ("wallet", "tx_hash", "action_type", "amountUSD", "asset") if c in transactions.columns]
    return transactions.select(*names, us.alias("us")).withColumn("hour", F.floor(F.col("us") / F.lit(MICROS_PER_HOUR)))


def with_slice(rows: DataFrame) -> DataFrame:
    """Adds ``slice``: the hour for the rows of busy wallets, NULL for all others."""
    busy = rows.groupBy("wallet").agg(F.count("*").alias("n")).where(F.col("n") >= BUSY_FROM).select("wallet", F.lit(True).alias("busy"))
    # One small row per thousand transactions at most.
    return rows.join(F.broadcast(busy), "wallet", "left").withColumn("slice", F.when(F.col("busy"), F.col("hour"))).drop("busy")


def centre_of(low: Column, high: Column, total: Column, n: Column) -> Column:
    """A value near the mean of amounts, never outside their range, and the same for any partitioning."""
    return F.greatest(low, F.least(high, F.coalesce(total.cast("double") / n, low)))


def exact_total(amount: Column) -> Column:
    return F.try_sum(amount.try_cast("decimal(28,6)"))


def hours(rows: DataFrame) -> DataFrame:
    """One row per wallet and hour that holds rows of it.

    ``before_us`` is the wallet's last time in earlier hours; ``low``,
    ``high`` and ``centre`` describe all amounts of the wallet.
    """
    amount = F.col("amountUSD")
    ends = rows.groupBy("wallet", "hour").agg(
        F.max("us").alias("end_us"),
        F.min(amount).alias("low"),
        F.max(amount).alias("high"),
        exact_total(amount).alias("total"),
        F.count("*").alias("n"),
    )
    whole = Window.partitionBy("wallet")
    low, high = F.min("low").over(whole), F.max("high").over(whole)
    return ends.select(
        "wallet",
        "hour",
        F.lag("end_us").over(whole.orderBy("hour")).alias("before_us"),
        low.alias("low"),
        high.alias("high"),
        centre_of(low, high, F.try_sum("total").over(whole), F.sum("n").over(whole)).alias("centre"),
    )


def with_previous_time(transactions: DataFrame) -> DataFrame:
    """Adds ``prev_us``, the time of the wallet's previous transaction, and ``low``, ``high`` and ``centre`` as in ``hours``.

    Order is timestamp, then tx_hash in binary order. Without a tx_hash column,
    rows of the same time come in any order, which leaves the same gaps.
    """
    rows = with_slice(with_hour(transactions))
    together = Window.partitionBy("wallet", "slice")
    in_order = together.orderBy(*[c for c in ("us", "tx_hash") if c in rows.columns])
    amount = F.col("amountUSD")
    low, high = F.min(amount).over(together), F.max(amount).over(together)
    seen = rows.select(
        "*",
        F.lag("us").over(in_order).alias("prev_us"),
        low.alias("low"),
        high.alias("high"),
        centre_of(low, high, exact_total(amount).over(together), F.count("*").over(together)).alias("centre"),
    )
    ranges = ["low", "high", "centre"]
    busy = hours(rows.where(F.col("slice").isNotNull())).withColumnRenamed("hour", "slice")
    busy = busy.select("wallet", "slice", "before_us", *[F.col(c).alias(f"all_{c}") for c in ranges])
    joined = seen.join(busy, ["wallet", "slice"], "left")
    return joined.select(
        *[c for c in rows.columns if c != "slice"],
        F.coalesce("prev_us", "before_us").alias("prev_us"),
        *[F.coalesce(f"all_{c}", c).alias(c) for c in ranges],
    )


def gap_seconds() -> Column:
    return (F.col("us") - F.col("prev_us")) / F.lit(1e6)


def transaction_gaps(transactions: DataFrame) -> DataFrame:
    """(wallet, tx_hash, gap_seconds): seconds since the wallet's previous transaction."""
    return with_previous_time(transactions).select("wallet", "tx_hash", gap_seconds().alias("gap_seconds"))


# -------------------------------------------------------------- features ---


def power_of_two(x: Column) -> Column:
    """The power of two next to ``x`` > 0; 1 for 0. Dividing by it loses no digits."""
    return F.when(x > 0, F.pow(F.lit(2.0), F.floor(F.log2(x)))).otherwise(F.lit(1.0))


def exact_sum(x: Column) -> Column:
    """Sum of values of at most about 2 in size, the same for any row order: 26 decimal places, up to 10^11 rows."""
    return F.coalesce(F.sum(x.cast("decimal(28,26)")).cast("double"), F.lit(0.0))


def activity(rows: DataFrame) -> DataFrame:
    """The per-wallet aggregate behind every base feature.

    ``rows`` come from ``with_previous_time``; the table must hold one row per
    tx_hash, as load_transactions guarantees. Amounts are summed in units of
    the wallet's largest one, and their squared distances from ``centre`` in
    units of the wallet's spread, so sums are exact at any magnitude.

    The median keeps one counter per distinct gap. Those stay few however busy
    a wallet is: d different gaps of whole seconds span d * d / 2 seconds.
    """
    unit = power_of_two(F.greatest(F.abs("low"), F.abs("high")))
    spread = power_of_two(F.col("high") / F.col("unit") - F.col("low") / F.col("unit"))
    rows = rows.withColumn("unit", unit).withColumn("spread", spread)
    share = F.col("amountUSD") / F.col("unit")
    off = (share - F.col("centre") / F.col("unit")) / F.col("spread")
    sums = rows.withColumn("share", share).withColumn("off", F.when(F.col("low") < F.col("high"), off).otherwise(F.lit(0.0)))
    totals = sums.groupBy("wallet").agg(
        F.count("*").alias("tx_count"),
        *[exact_sum(F.when(F.col("action_type") == a, F.col("share"))).alias(name) for a, name in CORE_ACTIONS.items()],
        F.count_if(F.col("action_type") == "liquidated_event").alias("liquidation_count"),
        F.min("us").alias("first_us"),
        F.max("us").alias("last_us"),
        F.size(F.collect_set(F.floor(F.col("us") / F.lit(MICROS_PER_DAY)))).cast("long").alias("unique_active_days"),
        F.size(F.collect_set("asset")).cast("long").alias("asset_diversity"),
        F.median(gap_seconds() / F.lit(3600.0)).alias("median_tx_gap_hours"),
        exact_sum(F.col("off")).alias("off"),
        exact_sum(F.col("off") * F.col("off")).alias("off_squared"),
        F.max("unit").alias("unit"),
        F.max("spread").alias("spread"),
    )
    n = F.col("tx_count")
    variance = F.greatest(F.col("off_squared") - F.col("off") * F.col("off") / n, F.lit(0.0)) / (n - 1)
    std = F.when(n > 1, F.sqrt(variance) * F.col("spread") * F.col("unit")).otherwise(F.lit(0.0))
    return totals.withColumns({name: F.col(name) * F.col("unit") for name in CORE_ACTIONS.values()}).withColumn("usd_amount_std", std)


def repaid_share(repaid: Column, borrowed: Column) -> Column:
    """Share of the borrowed sum that was repaid, at most 1; 1 where nothing was borrowed."""
    return F.when(borrowed < EPS, F.lit(1.0)).otherwise(F.least(repaid / (borrowed + F.lit(EPS)), F.lit(1.0)))


def base_features(agg: DataFrame) -> DataFrame:
    """The 14 wallet features that need no population statistic."""
    dep, bor, rep, wd = (F.col(c) for c in CORE_ACTIONS.values())
    flow = dep - wd
    days = F.col("unique_active_days")
    return agg.select(
        "wallet",
        "raw_deposits_usd",
        "raw_borrows_usd",
        "repays_usd",
        "withdraws_usd",
        repaid_share(rep, bor).alias("repayment_ratio"),
        flow.alias("net_collateral_flow"),
        F.try_divide(flow, bor + F.lit(EPS)).alias("health_factor"),
        F.col("liquidation_count").cast("long").alias("liquidation_count"),
        (F.col("liquidation_count") > 0).cast("long").alias("ever_liquidated"),
        F.floor((F.col("last_us") - F.col("first_us")) / F.lit(MICROS_PER_DAY)).cast("long").alias("account_age_days"),
        days.alias("unique_active_days"),
        F.col("tx_count").cast("long").alias("tx_count"),
        "asset_diversity",
        "usd_amount_std",
        F.coalesce(F.col("median_tx_gap_hours"), F.lit(0.0)).alias("median_tx_gap_hours"),
        (F.col("tx_count") / F.when(days == 0, F.lit(1)).otherwise(days)).alias("tx_freq_per_day"),
    )


def log1p_eps(x: Column) -> Column:
    return F.log1p(x + F.lit(EPS))


def uncapped_logs(base: DataFrame, flow_min: float) -> DataFrame:
    """Adds the six log columns before capping; flow is shifted by the population minimum."""
    shift = -flow_min + EPS
    return base.select(
        "*",
        F.log1p(F.col("net_collateral_flow") + F.lit(shift)).alias("log_net_collateral_flow"),
        *[log1p_eps(F.col(src)).alias(dst) for src, dst in LOG_OF.items()],
    )


class FeatureTable:
    """Wallet features of one transactions table.

    ``rows`` holds the 14 base features (plus repays_usd and withdraws_usd),
    not yet computed, so a job that reads one of them computes no other.
    ``base`` is the same table, pinned on first use (unless ``pin`` says that
    reading it again costs little); the population statistics
    (wallet count, minimum flow, percentile caps) come from it.
    """

    def __init__(self, rows: DataFrame, pin: bool = True):
        self.rows = rows
        self._pin = pin
        self._stats: tuple[int, float | None] | None = None
        self._caps: dict[str, float] | None = None

    @cached_property
    def base(self) -> DataFrame:
        return materialize(self.rows) if self._pin else self.rows

    def _population(self) -> tuple[int, float | None]:
        if self._stats is None:
            row = self.base.agg(F.count("*").alias("n"), F.min("net_collateral_flow").alias("fmin")).first()
            self._stats = (int(row["n"]), row["fmin"])
        return self._stats

    @property
    def wallets(self) -> int:
        return self._population()[0]

    @property
    def flow_min(self) -> float | None:
        return self._population()[1]

    @property
    def uncapped(self) -> DataFrame:
        """Base features plus the six log columns before capping."""
        return uncapped_logs(self.base, self.flow_min if self.flow_min is not None else 0.0)

    def order_statistics(self, ranks: Mapping[str, Iterable[int]]) -> dict[str, dict[int, float]]:
        """For each feature, its values at the given 0-based ranks.

        The caps come out of the same pass: a capped column has the same order
        as before, so its value at a rank is the lesser of the old one and the cap.
        """
        if not self.wallets:
            return {}
        lo, hi, frac = Q.interpolation_points(CAP_PERCENT * (self.wallets - 1), 100)
        wanted = {c: set(rs) for c, rs in ranks.items()}
        if self._caps is None:
            for c in LOG_COLUMNS:
                wanted.setdefault(c, set()).update((lo, hi))
        found = Q.column_order_statistics(self.uncapped, wanted)
        if self._caps is None:
            self._caps = {c: Q.interpolate(found[c][lo], found[c][hi], frac) for c in LOG_COLUMNS}
        return {c: {r: min(found[c][r], self._caps.get(c, math.inf)) for r in rs} for c, rs in ranks.items()}

    @property
    def caps(self) -> dict[str, float]:
        """Exact, linearly interpolated 99th percentile of each log column."""
        if self._caps is None:
            self.order_statistics({})
        return self._caps or {}

    @property
    def features(self) -> DataFrame:
        """wallet and the 20 features, capped logs included."""
        return self.capped(self.uncapped)

    def capped(self, logs: DataFrame) -> DataFrame:
        """wallet and the 20 features from a table with uncapped logs, by the caps of this one."""
        caps = self.caps
        capped = [F.least(F.col(c), F.lit(caps[c])).alias(c) if c in caps else F.col(c) for c in LOG_COLUMNS]
        return logs.select("wallet", *[c for c in FEATURE_COLUMNS if c not in LOG_COLUMNS], *capped)

    def features_in_this_population(self, other: DataFrame) -> DataFrame:
        """The features that wallets with the base features ``other`` would have among the wallets of this table."""
        lowest = F.lit(self.flow_min).cast("double")
        logs = uncapped_logs(other.withColumn("net_collateral_flow", F.greatest("net_collateral_flow", lowest)), self.flow_min or 0.0)
        return self.capped(logs)


def build_features(transactions: DataFrame) -> FeatureTable:
    """All wallet features of a transactions table. Empty input gives an empty table with the same schema."""
    return FeatureTable(base_features(activity(with_previous_time(transactions.drop("tx_hash")))))


def wallet_features(transactions: DataFrame) -> DataFrame:
    """wallet and the 20 features; see build_features."""
    return build_features(transactions).features
