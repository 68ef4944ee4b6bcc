"""Features and order statistics where one wallet or one value has most of the rows."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from walletscore.operators import features as FT
from walletscore.operators import quantiles as Q


@pytest.fixture
def small_partitions(spark):
    """Runs a function with a given number of shuffle partitions, none merged."""
    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"]
    before = {k: spark.conf.get(k) for k in keys}

    def run(partitions, job):
        spark.conf.set(keys[0], partitions)
        spark.conf.set(keys[1], "false")
        return job()

    yield run
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture(scope="module")
def transactions(spark):
    """One wallet with 4,000 of 4,300 rows, one of them misread as 1970, and amounts of very different size."""
    i = F.col("id")
    amount = F.when(i % 50 == 0, F.lit(3e16)).when(i % 7 == 0, F.lit(4e-14)).otherwise(F.sqrt(i) * 0.37)
    return spark.range(4300).select(
        F.when(i < 4000, F.lit("busy")).otherwise(F.concat(F.lit("w"), i % 40)).alias("wallet"),
        F.concat(F.lit("h"), i).alias("tx_hash"),
        F.timestamp_seconds(F.when(i == 5, F.lit(1_600_000)).otherwise(1_600_000_000 + F.floor(i / 3) * 100)).alias("timestamp"),
        F.element_at(F.array(*map(F.lit, FT.CORE_ACTIONS)), (i % 4 + 1).cast("int")).alias("action_type"),
        F.when(i >= 4200, F.lit(0.1)).otherwise(amount).alias("amountUSD"),
        F.lit("DAI").alias("asset"),
    )


def test_features_do_not_depend_on_partitioning(transactions, small_partitions):
    def job():
        return sorted(map(tuple, FT.wallet_features(transactions.repartition(5)).collect()))

    three, eight = small_partitions(3, job), small_partitions(8, job)
    assert len(three) == 41
    assert three == eight


def test_busy_wallet_is_spread_and_its_gaps_are_right(transactions, small_partitions):
    def job():
        dealt = FT.with_previous_time(transactions).withColumn("part", F.spark_partition_id())
        return [r["count"] for r in dealt.groupBy("part").count().collect()]

    sizes = small_partitions(8, job)
    assert len(sizes) == 8 and max(sizes) < 4300 / 3
    got = {r["tx_hash"]: r["gap_seconds"] for r in FT.transaction_gaps(transactions).collect()}
    rows = sorted((r["wallet"], r["timestamp"], r["tx_hash"]) for r in transactions.collect())
    for before, row in zip([(None,) * 3, *rows], rows):
        want = (row[1] - before[1]).total_seconds() if before[0] == row[0] else None
        assert got[row[2]] == want


def test_ordinary_wallets_stay_together(transactions, small_partitions):
    """Only busy wallets are dealt out by the hour; the others need no rows sent around again."""
    quiet = transactions.where("wallet != 'busy'").withColumn("timestamp", F.timestamp_seconds(F.unix_seconds("timestamp") + F.crc32("tx_hash") % 10_000_000))

    def job():
        dealt = FT.with_previous_time(quiet).withColumn("part", F.spark_partition_id())
        return {r["parts"] for r in dealt.groupBy("wallet").agg(F.count_distinct("part").alias("parts")).collect()}

    assert small_partitions(8, job) == {1}


def test_spread_of_amounts(transactions):
    got = {r["wallet"]: r["usd_amount_std"] for r in FT.build_features(transactions).base.collect()}
    amounts = {}
    for r in transactions.collect():
        amounts.setdefault(r["wallet"], []).append(r["amountUSD"])
    for wallet, values in amounts.items():
        assert got[wallet] == pytest.approx(statistics.stdev(values), rel=1e-12)


def test_nearly_equal_and_extreme_amounts(spark):
    """Amounts one double apart, very small and very large ones: every wallet gets its exact spread."""
    cases = {"near": 1523.4567891234, "small": 1e-7, "large": 1e23}
    amounts = {w: [x, math.nextafter(x, math.inf)] for w, x in cases.items()} | {"mixed": [1e-7, 1e23, 5.0], "one": [3.0]}
    rows = [(w, f"{w}{i}", 1_600_000_000 + 4000 * i, x) for w, xs in amounts.items() for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "wallet string, tx_hash string, at long, amountUSD double").select(
        "*", F.timestamp_seconds("at").alias("timestamp"), F.lit("deposit").alias("action_type"), F.lit("DAI").alias("asset")
    )
    got = {r["wallet"]: r["usd_amount_std"] for r in FT.wallet_features(df).collect()}
    for wallet, xs in amounts.items():
        assert got[wallet] == pytest.approx(statistics.stdev(xs) if len(xs) > 1 else 0.0, rel=1e-12)


def test_tied_values_do_not_pile_up(spark, small_partitions):
    """Nineteen of twenty values are the same; each distinct value is one row, so no partition gets them all."""
    x = F.when(F.col("id") % 20 != 0, F.lit(7.0)).otherwise(F.col("id") % 1000)
    df = spark.range(20_000).select(x.alias("x"), F.lit(None).cast("double").alias("nothing"))
    ranks = [0, 1, 19, 500, 19_500, 19_999, 20_000]
    got = small_partitions(8, lambda: Q.column_order_statistics(df, {"x": ranks, "nothing": [0]}))
    values = sorted(r["x"] for r in df.collect())
    assert got == {"x": {r: values[r] for r in ranks[:-1]}, "nothing": {}}
    placed = Q.value_ranks(df.select(F.lit("x").alias("feature"), F.col("x").alias("value")))
    assert placed.count() == len(set(values))
