"""Streaming ingest of landed records into the transactions table.

Landed record rows arrive as a Structured Streaming source. Every micro-batch
holds whole files (a file lands at once), so batch rejection and unit
detection are decided inside the micro-batch with the same DataFrame code as
the batch loader. Each micro-batch appends its earliest leg per tx_hash to a
log partitioned by batch id; the transactions table is the earliest leg per
tx_hash over the whole log.

Why this survives stops and retries: "earliest wins" is a minimum, so the
table does not depend on how rows were split into batches, and a batch that
is replayed after a crash rewrites its own partition (the write is keyed by
the batch id) instead of adding rows twice. The stream checkpoint records
which files were consumed.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import ingest as I
from ..operators.features import CORE_ACTIONS
from ..plans.incremental import STORED_COLUMNS
from ..session import intermediate_tables, materialize, path_status
from ..sources.tables import TX_RECORDS_SCHEMA, DumpDirectory

log = logging.getLogger(__name__)

TOTALS_SCHEMA = (
    "wallet string, tx_count bigint, raw_deposits_usd double, raw_borrows_usd double, repays_usd double, "
    "withdraws_usd double, liquidation_count bigint, first_seen timestamp, last_seen timestamp"
)


def record_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed record files as a stream, with the landed-records schema.

    ``path`` is a folder of Parquet files, or a single Parquet file (then its
    folder is watched for that name only).
    """
    reader = spark.readStream.schema(TX_RECORDS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path_status(spark, path) == "file":
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def log_path(table_dir: str) -> str:
    return os.path.join(table_dir, "legs")


def read_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """All legs appended so far (empty when nothing has been written)."""
    path = log_path(table_dir)
    if path_status(spark, path):
        return spark.read.parquet(path).select(*STORED_COLUMNS)
    schema = "file_name string, key_pos int, record_pos int, leg int, wallet string, tx_hash string, timestamp timestamp, action_type string, amountUSD double, asset string, relation string"
    return spark.createDataFrame([], schema)


def transactions_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current transactions table: earliest leg per tx_hash over the log."""
    return I.as_transactions(I.earliest_per_hash(read_log(spark, table_dir)))


def wallet_totals(transactions: DataFrame) -> DataFrame:
    """Running per-wallet activity totals over a transactions table.

    Amounts are first summed with those of similar size, as exact decimals in
    units of a power of two, and these few sums are then added in order of
    size: no arrival order changes a total.
    """
    size = F.when(F.col("amountUSD") != 0, F.floor(F.log2(F.abs("amountUSD")) / 16) * 16).otherwise(F.lit(0))
    unit = F.pow(F.lit(2.0), F.col("size"))
    share = (F.col("amountUSD") / unit).cast("decimal(28,20)")
    by_size = transactions.withColumn("size", size).groupBy("wallet", "size").agg(
        F.count("*").alias("n"),
        *[F.sum(F.when(F.col("action_type") == a, share)).cast("double").alias(name) for a, name in CORE_ACTIONS.items()],
        F.count_if(F.col("action_type") == I.LIQUIDATED_EVENT).alias("liquidations"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )

    def total(name: str):
        parts = F.sort_array(F.collect_list(F.struct("size", (F.coalesce(name, F.lit(0.0)) * unit).alias("usd"))))
        return F.aggregate(parts, F.lit(0.0), lambda acc, p: acc + p["usd"]).alias(name)

    return by_size.groupBy("wallet").agg(
        F.sum("n").alias("tx_count"),
        *[total(name) for name in CORE_ACTIONS.values()],
        F.sum("liquidations").alias("liquidation_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def current_legs(log: DataFrame, batch_id: int) -> DataFrame:
    """The winning leg of every hash, in the stored columns, and what this batch did to it.

    ``fresh``: the batch has the hash. ``held_by``: the wallet that owned the
    winning leg before.
    """
    rest = [c for c in STORED_COLUMNS if c not in I.DEDUP_ORDER and c != "tx_hash"]
    older = F.col("batch") != batch_id
    found = log.groupBy("tx_hash").agg(
        F.min(F.struct(*I.DEDUP_ORDER, *rest)).alias("best"),
        F.min(F.when(older, F.struct(*I.DEDUP_ORDER, "wallet"))).alias("held"),
        F.bool_or(~older).alias("fresh"),
    )
    return found.select("tx_hash", "best.*", F.col("held.wallet").alias("held_by"), "fresh")


def update_totals(spark: SparkSession, table_dir: str, batch_id: int) -> None:
    """Recompute totals only for wallets whose transactions this batch changed.

    A wallet is touched when it owned the old or owns the new winning row of a
    hash in the batch. Its totals are recomputed from the current table and
    written under the batch id; a wallet left with no rows gets a zero-count
    row so that readers drop it. Rewriting the batch's folder on a replay
    gives the same rows, so retries never double count.
    """
    legs = materialize(current_legs(spark.read.parquet(log_path(table_dir)), batch_id))
    owners = F.explode(F.array("wallet", "held_by")).alias("wallet")
    touched = legs.where("fresh").select(owners).where("wallet IS NOT NULL").select(F.lower("wallet").alias("wallet")).distinct()
    current = I.as_transactions(legs).join(touched, "wallet", "left_semi")
    totals = wallet_totals(current)
    gone = touched.join(totals.select("wallet"), "wallet", "left_anti").select(
        "wallet", F.lit(0).cast("long").alias("tx_count"), *[F.lit(0.0).alias(c) for c in ("raw_deposits_usd", "raw_borrows_usd", "repays_usd", "withdraws_usd")],
        F.lit(0).cast("long").alias("liquidation_count"), F.lit(None).cast("timestamp").alias("first_seen"), F.lit(None).cast("timestamp").alias("last_seen"),
    )
    totals.unionByName(gone).write.mode("overwrite").parquet(os.path.join(table_dir, "wallet_totals", f"after={batch_id:012d}"))


def landing_report(stages: I.Ingest, kept: DataFrame) -> DataFrame:
    """(landing_id, rejected_batches, duplicates) for each landing of a micro-batch.

    ``kept`` holds the legs that the micro-batch keeps. A duplicate is a complete leg that another one of the micro-batch precedes.
    Records that were delivered repeatedly count once, for the first landing that brought their file.
    """
    files = stages.fields.groupBy("file_name").agg(F.min_by("landing_id", F.struct("landed_at", "landing_id")).alias("landing_id"))
    counts = files
    for rows, name in ((stages.rejected_batches, "rejected"), (I.without_copies(stages.complete), "complete"), (kept, "kept")):
        counts = counts.join(rows.groupBy("file_name").agg(F.count("*").alias(name)), "file_name", "left").fillna(0, name)
    sums = counts.groupBy("landing_id").agg(F.sum("rejected").alias("rejected_batches"), F.sum(F.col("complete") - F.col("kept")).alias("duplicates"))
    return stages.fields.select("landing_id").distinct().join(sums, "landing_id", "left").fillna(0, ["rejected_batches", "duplicates"])


def _process(table_dir: str, unit: str, with_totals: bool):
    def process(batch: DataFrame, batch_id: int) -> None:
        with intermediate_tables(batch.sparkSession):
            store(batch, batch_id)

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        d = DumpDirectory(spark.createDataFrame([], "file_name string, body string, landing_id bigint, landed_at timestamp"), batch)
        stages = I.ingest(d, unit, merge_copies=False)
        path = os.path.join(log_path(table_dir), f"batch={batch_id}")
        legs = I.earliest_per_hash(stages.complete.select(*STORED_COLUMNS))
        legs.write.mode("overwrite").option("compression", "zstd").parquet(path)
        for r in landing_report(stages, spark.read.parquet(path)).toLocalIterator():
            log.info("landing %s: %d rejected batches, %d duplicates", r["landing_id"], r["rejected_batches"], r["duplicates"])
        if with_totals:
            update_totals(spark, table_dir, batch_id)

    return process


def start_ingest(
    records: DataFrame,
    table_dir: str,
    checkpoint_location: str,
    unit: str = "auto",
    with_totals: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming ingest of ``records`` into the table under ``table_dir``."""
    writer = records.writeStream.foreachBatch(_process(table_dir, unit, with_totals)).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current wallet totals: each wallet's row from the latest batch that touched it."""
    root = os.path.join(table_dir, "wallet_totals")
    rows = spark.read.schema(TOTALS_SCHEMA + ", after bigint").parquet(root)
    latest = rows.groupBy("wallet").agg(F.max("after").alias("after"))
    current = rows.join(latest, ["wallet", "after"], "left_semi")
    return current.where(F.col("tx_count") > 0).drop("after")
