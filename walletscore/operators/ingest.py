"""Ingest: from raw dump files and landed records to clean transactions.

A dump file is one JSON object mapping an action key (``deposits``,
``borrows``, ``repays``, ``withdraws``, ``liquidates``, any other) to a list of
records. A *batch* is the list under one key of one file, identified by
(file_name, key_pos). Small files arrive whole; large ones arrive already split
into one row per record. Both become the same record rows here, and every later
step is a DataFrame transformation over them:

    records -> per-batch profile (aggregate, joined back)
            -> legs (one per record, two per liquidation)
            -> complete legs -> earliest leg per tx_hash -> lower-case wallet

Each record is parsed once into a VARIANT column; no Python touches the data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.time import check_unit, detected_unit, epoch_to_timestamp
from ..session import materialize, spread
from ..sources.tables import DumpDirectory

log = logging.getLogger(__name__)

JSON_SUFFIX = ".json"
LIQUIDATES = "liquidates"
REPAYS = "repays"

# Action types the liquidation legs carry, and the relations of a leg.
LIQUIDATOR_ACTION = "liquidator_action"
LIQUIDATED_EVENT = "liquidated_event"
SELF_PAY, THIRD_PARTY_PAY, NO_RELATION = "self_pay", "third_party_pay", "none"

SOURCE_FILES, SOURCE_RECORDS = "dump_files", "tx_records"

# Record members the jobs read. Parsing into this struct skips every other
# field (ids, block numbers, long hex payloads) without materializing it.
# Members whose JSON type matters (object or string, null or absent) stay
# VARIANT; the others are read as text: a string gives its content, a number
# its digits, so numbers and numeric strings parse alike.
TYPED_MEMBERS = ["asset", "liquidator", "user", "account", "payer", "wallet"]
HASH_MEMBERS = ["hash", "transactionHash", "tx_hash"]
TIME_MEMBERS = ["timestamp", "blockTimestamp"]
TEXT_MEMBERS = [*HASH_MEMBERS, *TIME_MEMBERS, "amountUSD"]
RECORD_MEMBERS = TYPED_MEMBERS + TEXT_MEMBERS
MEMBERS_SCHEMA = (
    "struct<"
    + ", ".join([f"`{m}`: variant" for m in TYPED_MEMBERS] + [f"`{m}`: string" for m in TEXT_MEMBERS])
    + ">"
)

BATCH_KEY = ["file_name", "key_pos"]
LEG_KEY = ["file_name", "key_pos", "record_pos", "leg"]
TRANSACTION_COLUMNS = ["wallet", "tx_hash", "timestamp", "action_type", "amountUSD", "asset", "relation"]
LEG_COLUMNS = ["file_name", "key_pos", "record_pos", "leg"] + TRANSACTION_COLUMNS
# Which leg survives deduplication: earliest time, then file name in binary
# order, then key position, leg and record position.
DEDUP_ORDER = ["timestamp", "file_name", "key_pos", "leg", "record_pos"]


def is_dump_name(name: Column) -> Column:
    """Only names ending exactly in '.json' are dump files (case-sensitive)."""
    return name.endswith(JSON_SUFFIX)


def action_label(action_key: Column) -> Column:
    """Action type of a non-liquidation key: the key without trailing lower-case 's'."""
    return F.regexp_replace(action_key, "s+$", "")


# ---------------------------------------------------------------- files ----


# Strict JSON: Spark's readers would also take single quotes and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def classify_dump_files(d: DumpDirectory) -> DataFrame:
    """Dump files with their parse status and, for objects, their members as JSON text.

    status is 'object' for a body that is exactly one JSON object, 'not_json'
    when the text as a whole is not valid JSON (truncated, trailing junk,
    single quotes, empty) and 'not_object' for valid JSON of another type.
    Parsers stop after the first value, so the body is also read as one member
    of a wrapping object, which any text after the value breaks or adds names
    to. Neither step limits a body's size, and a name may occur repeatedly.
    """
    body = F.col("body")
    files = spread(d.files.where(is_dump_name(F.col("file_name")))).select(
        "file_name", "body", "landing_id", "landed_at", F.from_json(J.numbers_in_quotes(F.col("body"), J.MARK), "map<string,string>", STRICT_JSON).alias("doc")
    )
    wrapped = F.json_object_keys(F.concat(F.lit('{"x":'), body, F.lit(',"y":0}')))
    alone = F.coalesce(wrapped == F.array(F.lit("x"), F.lit("y")), F.lit(False))
    is_object = body.rlike(r"^[ \t\n\r]*\{")
    status = F.when(alone & is_object & F.col("doc").isNotNull(), "object").when(
        alone & ~is_object & F.try_parse_json("body").isNotNull(), "not_object"
    )
    return files.withColumn("status", status.otherwise("not_json"))


def corrupt_dump_files(d: DumpDirectory) -> DataFrame:
    """Dump files the jobs skip: (file_name, reason) with reason not_json or not_object."""
    return classify_dump_files(d).where(F.col("status") != "object").select(
        "file_name", F.col("status").alias("reason")
    )


def _file_records(d: DumpDirectory) -> DataFrame:
    """One row per element of every non-empty list of every readable small file."""
    members = classify_dump_files(d).where(F.col("status") == "object").select(
        "file_name", "landing_id", "landed_at", F.posexplode(F.map_entries("doc")).alias("key_pos", "member")
    )
    lists = members.select(
        "file_name",
        "landing_id",
        "landed_at",
        F.col("key_pos").cast("int").alias("key_pos"),
        F.col("member.key").alias("action_key"),
        F.from_json("member.value", "array<string>").alias("items"),
    ).where(F.size("items") > 0)
    exploded = lists.select(
        "file_name", "landing_id", "landed_at", "key_pos", "action_key", F.posexplode("items").alias("record_pos", "marked")
    ).withColumn("record", J.marked_numbers_restored(F.col("marked")))
    return exploded.select(
        F.lit(SOURCE_FILES).alias("source"),
        "file_name",
        "key_pos",
        "action_key",
        F.col("record_pos").cast("int").alias("record_pos"),
        "record",
        F.from_json("record", MEMBERS_SCHEMA).alias("m"),
        "landing_id",
        "landed_at",
    )


def _landed_records(d: DumpDirectory, merge_copies: bool) -> DataFrame:
    recs = spread(d.records.where(is_dump_name(F.col("file_name"))))
    if merge_copies:
        # Rows agreeing in file_name, key_pos and record_pos are copies of one delivery.
        recs = recs.dropDuplicates(["file_name", "key_pos", "record_pos"])
    return recs.select(
        F.lit(SOURCE_RECORDS).alias("source"),
        "file_name",
        "key_pos",
        "action_key",
        "record_pos",
        "record",
        F.from_json("record", MEMBERS_SCHEMA).alias("m"),
        "landing_id",
        "landed_at",
    )


def dump_records(d: DumpDirectory, merge_copies: bool = True) -> DataFrame:
    """Every record of every readable dump file, one row each.

    Columns: source, file_name, key_pos, action_key, record_pos, record (JSON
    text), m (the members the jobs read, as VARIANTs), landing_id, landed_at. With ``merge_copies`` repeated
    deliveries of a landed record count once; the transaction path skips that
    shuffle because copies collapse in the per-hash deduplication anyway.
    """
    return _file_records(d).unionByName(_landed_records(d, merge_copies))


def scan_dump_directory(d: DumpDirectory) -> DataFrame:
    """Files the jobs read: (file_name, source, parsed, batches, records)."""
    files = classify_dump_files(d)
    recs = _file_records(d).groupBy("file_name").agg(
        F.count_distinct("key_pos").cast("int").alias("batches"), F.count("*").alias("records")
    )
    from_files = (
        files.select("file_name", (F.col("status") == "object").alias("parsed"))
        .join(recs, "file_name", "left")
        .select(
            "file_name",
            F.lit(SOURCE_FILES).alias("source"),
            "parsed",
            F.coalesce("batches", F.lit(0)).cast("int").alias("batches"),
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        )
    )
    landed = d.records.where(is_dump_name(F.col("file_name")))
    from_records = landed.groupBy("file_name").agg(
        F.count_distinct("key_pos", "action_key").cast("int").alias("batches"),
        F.count_distinct("key_pos", "record_pos").cast("long").alias("records"),
    )
    from_records = from_records.select(
        "file_name", F.lit(SOURCE_RECORDS).alias("source"), F.lit(True).alias("parsed"), "batches", "records"
    )
    return from_files.unionByName(from_records)


# -------------------------------------------------------------- records ----


def record_fields(records: DataFrame) -> DataFrame:
    """Typed fields of each record, read from its VARIANT once.

    Adds: has_asset, has_liquidator, has_user, has_account (member present,
    even if null), tx_hash, time_raw, epoch, amount_usd, asset,
    account_wallet, own_wallet, liquidator_wallet, user_wallet, payer_is_string,
    payer (a string, or an object's string id). Drops the member struct and the record text, which nothing reads later.

    Two projections: members, then values. The optimizer keeps them apart
    because merging would evaluate the member lookups once per use instead of
    once per record.
    """
    keep = [c for c in records.columns if c not in ("m", "record")]
    members = records.select(
        *keep,
        F.col("record").alias("_record"),
        *[F.col("m").getField(m).alias(f"_{m}") for m in RECORD_MEMBERS],
    )
    c = F.col
    time_raw = F.coalesce(c("_timestamp"), c("_blockTimestamp"))
    payer_id = F.try_variant_get(c("_payer"), "$.id", "variant")
    payer_id = F.when(J.kind(payer_id) == "string", payer_id)
    typed = members.select(
        *keep,
        c("_asset").isNotNull().alias("has_asset"),
        c("_liquidator").isNotNull().alias("has_liquidator"),
        c("_user").isNotNull().alias("has_user"),
        c("_account").isNotNull().alias("has_account"),
        J.as_written(F.coalesce(c("_hash"), c("_transactionHash"), c("_tx_hash")), c("_record"), *HASH_MEMBERS).alias("tx_hash"),
        J.as_written(time_raw, c("_record"), *TIME_MEMBERS).alias("time_raw"),
        J.parse_decimal_text(time_raw).alias("epoch"),
        J.parse_decimal_text(c("_amountUSD")).alias("amount_usd"),
        "_asset",
        J.kind(c("_asset")).alias("_asset_kind"),
        J.text(F.variant_get(c("_account"), "$.id", "variant")).alias("account_wallet"),
        F.when(J.kind(c("_wallet")) == "string", J.text(c("_wallet"))).alias("own_wallet"),
        J.text(F.variant_get(c("_liquidator"), "$.id", "variant")).alias("liquidator_wallet"),
        J.text(F.variant_get(c("_user"), "$.id", "variant")).alias("user_wallet"),
        (J.kind(c("_payer")) == "string").alias("payer_is_string"),
        J.text(F.when(J.kind(c("_payer")) == "string", c("_payer")).otherwise(payer_id)).alias("payer"),
    )
    return typed.select(
        *[x for x in typed.columns if not x.startswith("_")],
        F.when(c("_asset_kind") == "object", J.text(J.field(c("_asset"), "symbol")))
        .otherwise(J.text(c("_asset")))
        .alias("asset"),
    )


def batch_profile(fields: DataFrame) -> DataFrame:
    """One row per batch: presence flags, largest epoch and rejection reason.

    A batch is rejected whole: under 'liquidates' with reason 'no_party' when
    no record names a liquidator or a user; otherwise with 'no_asset' when no
    record has an asset field. Accepted batches have a NULL reason. This is a
    partial aggregate, so a huge batch costs no more than a small one.
    """
    prof = fields.groupBy("source", "file_name", "key_pos", "action_key").agg(
        F.bool_or("has_asset").alias("any_asset"),
        F.bool_or("has_liquidator").alias("any_liquidator"),
        F.bool_or("has_user").alias("any_user"),
        F.bool_or("has_account").alias("any_account"),
        F.max("epoch").alias("max_epoch"),
        F.count("*").alias("batch_records"),
    )
    reason = (
        F.when((F.col("action_key") == LIQUIDATES) & ~F.col("any_liquidator") & ~F.col("any_user"), "no_party")
        .when(~F.col("any_asset"), "no_asset")
    )
    return prof.withColumn("reason", reason)


def batch_unit(unit: str) -> Column:
    """Epoch unit of each batch: detected from its largest epoch, or fixed."""
    check_unit(unit)
    if unit == "auto":
        return detected_unit(F.col("max_epoch"))
    return F.lit(unit)


def accepted_records(fields: DataFrame, profile: DataFrame) -> DataFrame:
    """Record fields of accepted batches, with their batch's flags joined on."""
    accepted = profile.where(F.col("reason").isNull()).drop("reason", "action_key", "source")
    return fields.join(accepted, BATCH_KEY, "inner")


def legs_of(records: DataFrame, unit: str = "auto", *more: str) -> DataFrame:
    """Transaction legs of accepted records.

    One leg per record, except under 'liquidates': leg 0 is the liquidator
    (if any record of the batch names one) and leg 1 the liquidated user (if
    any names one). Columns: source, landing_id, landed_at, the leg key, the
    seven transaction columns, unit and the record fields named in ``more``.
    """
    key = F.col("action_key")
    wallet = F.when(F.col("any_account"), F.col("account_wallet")).otherwise(F.col("own_wallet"))
    relation = F.when(
        key == REPAYS,
        F.when(F.col("payer_is_string") & (F.col("payer") == wallet), F.lit(SELF_PAY)).otherwise(F.lit(THIRD_PARTY_PAY)),
    ).otherwise(F.lit(NO_RELATION))

    def leg(n: int, w: Column, action: Column, rel: Column) -> Column:
        return F.struct(F.lit(n).alias("leg"), w.alias("wallet"), action.alias("action_type"), rel.alias("relation"))

    plain = F.array(leg(0, wallet, action_label(key), relation))
    liquidation = F.filter(
        F.array(
            F.when(F.col("any_liquidator"), leg(0, F.col("liquidator_wallet"), F.lit(LIQUIDATOR_ACTION), F.lit(NO_RELATION))),
            F.when(F.col("any_user"), leg(1, F.col("user_wallet"), F.lit(LIQUIDATED_EVENT), F.lit(NO_RELATION))),
        ),
        lambda x: x.isNotNull(),
    )
    u = batch_unit(unit)
    with_legs = records.select(
        "source",
        "landing_id",
        "landed_at",
        "action_key",
        "file_name",
        "key_pos",
        "record_pos",
        "tx_hash",
        epoch_to_timestamp(F.col("epoch"), u).alias("timestamp"),
        u.alias("unit"),
        F.col("amount_usd").alias("amountUSD"),
        "asset",
        *more,
        F.inline(F.when(key == LIQUIDATES, liquidation).otherwise(plain)),
    )
    return with_legs.select("source", "landing_id", "landed_at", "action_key", *LEG_COLUMNS, "unit", *more)


def complete_legs(legs: DataFrame) -> DataFrame:
    """Legs with wallet, tx_hash, timestamp, amountUSD and asset all present."""
    cond = F.lit(True)
    for c in ("wallet", "tx_hash", "timestamp", "amountUSD", "asset"):
        cond = cond & F.col(c).isNotNull()
    return legs.where(cond)


def earliest_per_hash(legs: DataFrame, *within: str) -> DataFrame:
    """One leg per tx_hash (and value of ``within``): the first in (timestamp, file_name, key_pos, leg, record_pos).

    A min over a struct is a partial aggregate, so a hash repeated many times
    is combined map-side instead of being gathered and sorted in one task.
    Identical copies tie and collapse. Idempotent.
    """
    keys = ["tx_hash", *within]
    rest = [c for c in legs.columns if c not in DEDUP_ORDER and c not in keys]
    best = F.min(F.struct(*[F.col(c) for c in DEDUP_ORDER + rest])).alias("best")
    return legs.groupBy(*keys).agg(best).select(*keys, "best.*").select(legs.columns)


def without_copies(legs: DataFrame) -> DataFrame:
    """The keys of the legs, once each, however often their records were delivered."""
    return legs.select("source", *LEG_KEY).distinct()


def batch_readings(profile: DataFrame, earlier: DataFrame) -> DataFrame:
    """How each batch is read with all records (``profile``) and with the earlier ones alone.

    More records can make a batch acceptable or change its time unit. One row
    per reading; ``before`` and ``after`` tell which of the two share it.
    """
    marks = ["before", "after"]
    both = earlier.select("*", F.lit(True).alias("before"), F.lit(False).alias("after")).unionByName(
        profile.select("*", F.lit(False).alias("before"), F.lit(True).alias("after"))
    )
    keys = [c for c in both.columns if c not in (*marks, "batch_records")]
    return both.groupBy(*keys).agg(*[F.bool_or(m).alias(m) for m in marks])


def transactions_around(fields: DataFrame, is_earlier: Column, readings: DataFrame, unit: str = "auto") -> DataFrame:
    """The transactions of the earlier records (``before``) and of all records (``after``), in one table.

    Returns (wallet, timestamp, action_type, amountUSD, asset, before, after).
    A row that both have in common comes once, marked for both, and each leg
    is sent to its hash once for both.
    """
    records = accepted_records(fields, readings).withColumn("before", F.col("before") & is_earlier).where("before OR after")
    leg = F.struct(*DEDUP_ORDER, "wallet", "action_type", "amountUSD", "asset")
    found = complete_legs(legs_of(records, unit, "before", "after")).groupBy("tx_hash").agg(
        F.min(F.when(F.col("before") & F.col("after"), leg)).alias("shared"),
        F.min(F.when(~F.col("after"), leg)).alias("before"),
        F.min(F.when(~F.col("before"), leg)).alias("after"),
    )
    firsts = found.select(F.least("shared", "before").alias("old"), F.least("shared", "after").alias("new"))
    same = F.coalesce(F.col("old") == F.col("new"), F.lit(False))

    def row(first: Column, before: Column, after: Column) -> Column:
        return F.struct(first.alias("leg"), before.alias("before"), after.alias("after"))

    rows = F.array(row(F.col("new"), same, F.lit(True)), row(F.when(~same, F.col("old")), F.lit(True), F.lit(False)))
    marked = firsts.select(F.inline(rows)).where(F.col("leg").isNotNull())
    return lower_wallet(marked.select("leg.wallet", "leg.timestamp", "leg.action_type", "leg.amountUSD", "leg.asset", "before", "after"))


def lower_wallet(df: DataFrame) -> DataFrame:
    """Wallet ids lower-cased by Unicode rules; nothing else changes."""
    return df.withColumn("wallet", F.lower("wallet"))


def as_transactions(kept: DataFrame) -> DataFrame:
    """Kept legs in the seven transaction columns, wallets lower-cased."""
    return lower_wallet(kept).select(*TRANSACTION_COLUMNS)


# ------------------------------------------------------------- pipeline ----


@dataclass(frozen=True)
class Ingest:
    """Ingest stages of one dump directory, all lazy except the batch profile."""

    fields: DataFrame
    profile: DataFrame
    unit: str

    @property
    def rejected_batches(self) -> DataFrame:
        return self.profile.where(F.col("reason").isNotNull()).select(*BATCH_KEY, "action_key", "reason")

    @property
    def accepted(self) -> DataFrame:
        return accepted_records(self.fields, self.profile)

    @property
    def legs(self) -> DataFrame:
        return legs_of(self.accepted, self.unit)

    @property
    def complete(self) -> DataFrame:
        return complete_legs(self.legs)

    @property
    def kept(self) -> DataFrame:
        return earliest_per_hash(self.complete)

    @property
    def transactions(self) -> DataFrame:
        # The first leg of a hash travels whole, so what nobody reads of it is left out before.
        return as_transactions(earliest_per_hash(self.complete.select(*LEG_COLUMNS)))


def ingest(d: DumpDirectory, unit: str = "auto", merge_copies: bool = True, pin: bool = True) -> Ingest:
    """Stages of loading a dump directory.

    With ``pin`` the typed record fields are computed once (the only JSON
    parse) and pinned; the per-batch profile (one small row per batch) is
    aggregated from them and pinned too, so the legs join it without
    re-reading records and the empty-input check costs nothing extra.
    """
    check_unit(unit)
    fields = record_fields(dump_records(d, merge_copies=False))
    if merge_copies:
        # The fields of a record are far smaller than its text.
        fields = fields.dropDuplicates(["source", "file_name", "key_pos", "record_pos"])
    if pin:
        fields = materialize(fields)
    profile = batch_profile(fields)
    if pin:
        profile = materialize(profile)
    return Ingest(fields, profile, unit)


class NoAcceptedBatch(RuntimeError):
    """A dump directory holds nothing that could be loaded."""


def require_batches(stages: Ingest) -> Ingest:
    """``stages``, or ``NoAcceptedBatch`` when every batch was rejected."""
    if stages.profile.where(F.col("reason").isNull()).isEmpty():
        raise NoAcceptedBatch("no valid transaction batch could be read from the dump directory")
    return stages


def load_transactions(d: DumpDirectory, unit: str = "auto") -> DataFrame:
    """Clean, deduplicated transactions with lower-case wallets.

    Columns: wallet, tx_hash, timestamp, action_type, amountUSD, asset,
    relation; one row per tx_hash. Fails when no batch is accepted.
    """
    return require_batches(ingest(d, unit, merge_copies=False)).transactions


def incomplete_legs(legs: DataFrame) -> DataFrame:
    """Legs that lack a needed value, and which ones they lack."""
    needed = {"no_wallet": "wallet", "no_hash": "tx_hash", "no_time": "timestamp", "no_amount": "amountUSD", "no_asset": "asset"}
    flags = [F.col(c).isNull().alias(name) for name, c in needed.items()]
    rows = legs.select("file_name", "key_pos", "action_key", "record_pos", "leg", *flags)
    return rows.where(" OR ".join(needed))


def duplicate_count(complete: DataFrame) -> DataFrame:
    """rows_before, rows_after (distinct hashes) and the duplicates between them."""
    return complete.agg(
        F.count("*").alias("rows_before"), F.count_distinct("tx_hash").alias("rows_after")
    ).withColumn("duplicates", F.col("rows_before") - F.col("rows_after"))


def wallet_spellings(kept: DataFrame) -> DataFrame:
    """Per lower-cased wallet: number of original spellings and of rows."""
    return kept.groupBy(F.lower("wallet").alias("wallet")).agg(
        F.count_distinct("wallet").alias("spellings"), F.count("*").alias("rows")
    )


def ingest_quality(d: DumpDirectory, stages: Ingest) -> DataFrame:
    """Per readable file: rejected batches, records, legs, incomplete, duplicates, kept."""
    files = scan_dump_directory(d).where("parsed").select("file_name", "source")
    rejected = stages.rejected_batches.groupBy("file_name").agg(F.count("*").cast("int").alias("rejected_batches"))
    accepted = stages.accepted.groupBy("file_name").agg(F.count("*").alias("records"))
    legs = stages.legs.groupBy("file_name").agg(
        F.count("*").alias("legs"),
        F.count_if(
            F.col("wallet").isNull() | F.col("tx_hash").isNull() | F.col("timestamp").isNull()
            | F.col("amountUSD").isNull() | F.col("asset").isNull()
        ).alias("incomplete"),
    )
    kept = stages.kept.groupBy("file_name").agg(F.count("*").alias("kept"))
    out = files
    for part in (rejected, accepted, legs, kept):
        out = out.join(part, "file_name", "left")
    def z(c: str, t: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)

    out = out.select(
        "file_name", "source", z("rejected_batches", "int"), z("records", "long"), z("legs", "long"),
        z("incomplete", "long"), z("kept", "long"),
    )
    return out.withColumn("duplicates", F.col("legs") - F.col("incomplete") - F.col("kept")).select(
        "file_name", "source", "rejected_batches", "records", "legs", "incomplete", "duplicates", "kept"
    )
