"""Loans and debts of wallets, rebuilt from their borrows and repays.

Only borrows and repays of a positive amount count; liquidations repay nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .features import power_of_two, with_hour

# A debt of at most this share of what was borrowed counts as repaid.
TOLERANCE = 1e-9
STEP, BALANCE = "decimal(26,24)", "decimal(36,24)"


def borrows_and_repays(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("action_type").isin("borrow", "repay") & (F.col("amountUSD") > 0))


def usd_of(action: str) -> Column:
    """Sum of the group's amounts of one action; 0.0 if there are none."""
    return F.coalesce(F.sum(F.when(F.col("action_type") == action, F.col("amountUSD"))), F.lit(0.0))


def debts(transactions: DataFrame) -> DataFrame:
    """(wallet, asset, owed_usd) wherever a wallet borrowed more of an asset than it repaid."""
    sums = borrows_and_repays(transactions).groupBy("wallet", "asset").agg(usd_of("borrow").alias("borrowed"), usd_of("repay").alias("repaid"))
    owed = F.col("borrowed") - F.col("repaid")
    return sums.where(owed > TOLERANCE * F.col("borrowed")).select("wallet", "asset", owed.alias("owed_usd"))


def running(rows: DataFrame, combine: Callable[[Column], Column], value: Column, kind: str, name: str) -> DataFrame:
    """Adds ``name``: F.sum or F.max of ``value`` over the wallet's rows up to each one, by time, then tx_hash.

    Rows are dealt out by wallet and hour, and one row per hour carries over
    what came before, so a busy wallet is never sorted in one task.
    """
    hourly = rows.groupBy("wallet", "hour").agg(combine(value).alias("part"))
    earlier = Window.partitionBy("wallet").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hourly.select("wallet", "hour", combine(F.col("part")).over(earlier).cast(kind).alias("carried"))
    here = Window.partitionBy("wallet", "hour").orderBy("us", "tx_hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = combine(value).over(here).cast(kind)
    both = F.greatest(F.col("carried"), within) if combine is F.max else F.coalesce(F.col("carried"), F.lit(0).cast(kind)) + within
    return rows.join(carried, ["wallet", "hour"]).withColumn(name, both).drop("carried")


def loan_history(transactions: DataFrame, pin: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every wallet's loans: (wallet, loan_no, opened_at, closed_at, borrows, repays, borrowed_usd, repaid_usd).

    A borrow opens a loan or adds to the open one; the repay that brings the
    loan's repaid sum to its borrowed sum, within ``TOLERANCE``, closes it. An excess
    isn't carried over, and repays without an open loan count nowhere.

    ``balance`` adds up repays minus borrows, borrows cut by the tolerance. A
    loan is open exactly while the balance is below its highest value so far:
    what it is below it is the debt. So running sums and maxima find all loans,
    without stepping through a wallet's rows one by one. The balance is exact, in units of
    the wallet's largest amount. ``pin`` keeps a table that is read several times.
    """
    rows = with_hour(borrows_and_repays(transactions))
    largest = rows.groupBy("wallet", "hour").agg(F.max("amountUSD").alias("most"))
    unit = power_of_two(F.max("most").over(Window.partitionBy("wallet")))
    units = largest.select("wallet", "hour", unit.alias("unit"))
    is_borrow = F.col("action_type") == "borrow"
    share = F.col("amountUSD") / F.col("unit")
    step = F.when(is_borrow, share * (TOLERANCE - 1)).otherwise(share).cast(STEP)
    steps = pin(rows.join(units, ["wallet", "hour"]).select("wallet", "hour", "us", "tx_hash", "action_type", "amountUSD", step.alias("step")))

    balances = pin(running(steps, F.sum, F.col("step"), BALANCE, "balance").withColumn("before", F.col("balance") - F.col("step")))
    highs = running(balances, F.max, F.col("before"), "decimal(38,24)", "high")
    is_open = F.col("before") < F.col("high")
    counted = highs.where(is_open | is_borrow).select(
        "wallet", "hour", "us", "tx_hash", "action_type", "amountUSD",
        (~is_open).cast("long").alias("opens"),
        (~is_borrow & (F.col("balance") >= F.col("high"))).alias("closes"),
    )
    numbered = running(pin(counted), F.sum, F.col("opens"), "long", "loan_no")
    return numbered.groupBy("wallet", "loan_no").agg(
        F.timestamp_micros(F.min("us")).alias("opened_at"),
        F.timestamp_micros(F.max(F.when(F.col("closes"), F.col("us")))).alias("closed_at"),
        F.count_if(is_borrow).alias("borrows"),
        F.count_if(~is_borrow).alias("repays"),
        usd_of("borrow").alias("borrowed_usd"),
        usd_of("repay").alias("repaid_usd"),
    )
