"""Running totals of the stream add amounts of any size exactly."""

import math

from pyspark.sql import functions as F

from walletscore.streaming.ingest import wallet_totals


def test_totals_of_mixed_sizes(spark):
    amounts = [0.1, 0.2, 3e17, -3e17, 4e-14, 0.0, -7.25]
    rows = [("w", "deposit", x) for x in amounts] + [("v", "repay", 0.1)]
    df = spark.createDataFrame(rows, "wallet string, action_type string, amountUSD double")
    got = {r["wallet"]: r for r in wallet_totals(df.withColumn("timestamp", F.timestamp_seconds(F.lit(0)))).collect()}
    assert got["w"]["tx_count"] == 7
    assert math.isclose(got["w"]["raw_deposits_usd"], math.fsum(amounts), rel_tol=1e-12)
    assert (got["v"]["repays_usd"], got["v"]["raw_deposits_usd"]) == (0.1, 0.0)
