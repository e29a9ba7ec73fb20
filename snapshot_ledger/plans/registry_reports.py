"""Aircraft, owner and section reports over the snapshot history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_ledger.functions.dates import utc_date
from snapshot_ledger.functions.keys import code_key, name_key, party_key, reg_key, strip_ws
from snapshot_ledger.operators import registry as ops
from snapshot_ledger.operators.dedup import record_digest
from snapshot_ledger.operators.mapping import apply_mapping
from snapshot_ledger.plans.context import RegistryData


def _reps(reg: RegistryData) -> DataFrame:
    return ops.representatives(reg.keyed, reg.spec.targets)


def _latest_reps(reg: RegistryData) -> DataFrame:
    """Representatives of the latest snapshot only: other dates are dropped before rows are compared."""
    latest = reg.latest.select("snapshot_date")
    return ops.representatives(reg.keyed.join(F.broadcast(latest), "snapshot_date", "left_semi"), reg.spec.targets)


def current_registry_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state registry keyed by reg_key: the values of each aircraft's latest snapshot."""
    reg = RegistryData(spark, folder)
    return ops.merge_current(_reps(reg), reg.spec.targets)


def complete_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The registry as it stands, from each section's newest file that has rows.

    A section whose latest download failed is thus represented by an older file. An aircraft listed
    by several of these files is taken from the newest.
    """
    reg = RegistryData(spark, folder)
    cols = reg.spec.targets
    filled = reg.current.where(F.col("snapshot_date").isNotNull()).join(reg.rows.select("file_id"), "file_id", "left_semi")
    newest = filled.groupBy("section").agg(F.max(F.struct("snapshot_date", "landed_at", "file_id")).alias("f")).select("f.file_id")
    newest_first = [-F.unix_date("snapshot_date"), -F.unix_micros("landed_at"), -F.col("file_id")]
    order = F.struct(*[o.alias(f"_{k}") for k, o in enumerate(newest_first)], *cols, "section", "snapshot_date")
    listed = reg.keyed.where(F.col("reg_key") != "").join(newest, "file_id", "left_semi")
    return listed.groupBy("reg_key").agg(F.min(order).alias("r")).select("reg_key", *[f"r.{c}" for c in ("section", "snapshot_date", *cols)])


def version_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals per aircraft, one per run of unchanged values."""
    reg = RegistryData(spark, folder)
    return ops.version_intervals(_reps(reg), reg.spec.targets)


def ownership_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of normalised owner between consecutive appearances of an aircraft."""
    return ops.ownership_changes(_reps(RegistryData(spark, folder)))


def registry_as_of(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Each aircraft's latest record on or before ``as_of``."""
    reg = RegistryData(spark, folder)
    cols = reg.spec.targets
    r = _reps(reg).where(F.col("snapshot_date") <= F.lit(as_of))
    g = r.groupBy("reg_key").agg(F.max(F.struct("snapshot_date", *cols)).alias("x"))
    return g.select("reg_key", F.col("x.snapshot_date").alias("seen_on"), *[F.col(f"x.{c}").alias(c) for c in cols])


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per section, aircraft added, removed or changed between consecutive snapshot files."""
    reg = RegistryData(spark, folder)
    files = reg.current.where(F.col("snapshot_date").isNotNull()).select("file_id", "section", "snapshot_date")
    in_order = Window.partitionBy("section").orderBy("snapshot_date")
    dates = files.select("section", "snapshot_date").distinct().select(
        "section", "snapshot_date", F.lag("snapshot_date").over(in_order).alias("prev_date"), F.lead("snapshot_date").over(in_order).alias("next_date")
    )
    # A digest stands for each record, so its texts are not shuffled.
    records = apply_mapping(reg.rows, reg.spec, carry=("file_id",)).select(
        "file_id", reg_key(F.col("registration")).alias("reg_key"), record_digest(reg.spec.targets).alias("record")
    )
    found = records.where(F.col("reg_key") != "").join(files.join(dates, ["section", "snapshot_date"]), "file_id")
    # Dealt out by aircraft once, for the sets and for the comparison of neighbours.
    sets = found.repartition("section", "reg_key").groupBy("section", "reg_key", "snapshot_date", "prev_date", "next_date").agg(
        F.array_sort(F.collect_set("record")).alias("s")
    )
    w = Window.partitionBy("section", "reg_key").orderBy("snapshot_date")
    seen = sets.select("*", *[f("snapshot_date").over(w).alias(name) for f, name in ((F.lag, "before"), (F.lead, "after"))], F.lag("s").over(w).alias("ps"))
    stayed = F.col("before").eqNullSafe(F.col("prev_date"))
    came = F.when(~stayed, "added").when(F.col("s") != F.col("ps"), "changed")
    row = lambda date, prev, change: F.struct(F.col(date).alias("snapshot_date"), F.col(prev).alias("prev_date"), change.alias("change"))
    changes = F.array(
        F.when(F.col("prev_date").isNotNull() & came.isNotNull(), row("snapshot_date", "prev_date", came)),
        F.when(F.col("next_date").isNotNull() & ~F.col("after").eqNullSafe(F.col("next_date")), row("next_date", "snapshot_date", F.lit("removed"))),
    )
    listed = seen.select("section", "reg_key", F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c"))
    return listed.select("section", "c.snapshot_date", "c.prev_date", "reg_key", "c.change")


def registration_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per aircraft: first and last sighting, snapshots, distinct versions and distinct owners."""
    reg = RegistryData(spark, folder)
    cols = reg.spec.targets
    k = reg.keyed.where((F.col("reg_key") != "") & F.col("snapshot_date").isNotNull())
    # Repeated lines and rows seen in several files collapse first; the three counts then
    # aggregate that one shuffled result (the exchange is reused), each ending partitioned
    # by reg_key, so they join without another shuffle.
    d = k.select("reg_key", "snapshot_date", *cols).distinct()
    span = d.groupBy("reg_key").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.countDistinct("snapshot_date").alias("snapshots"),
    )
    versions = d.select("reg_key", *cols).distinct().groupBy("reg_key").agg(F.count(F.lit(1)).alias("versions"))
    owners = (
        d.select("reg_key", "owner_lessor").distinct()
        .select("reg_key", party_key(F.col("owner_lessor")).alias("owner_key")).distinct()
        .groupBy("reg_key").agg(F.count(F.lit(1)).alias("owners"))
    )
    return span.join(versions, "reg_key").join(owners, "reg_key").select(
        "reg_key", "first_seen", "last_seen", "snapshots", "versions", "owners"
    )


def fleet_by_manufacturer(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct aircraft per normalised manufacturer in every snapshot."""
    reg = RegistryData(spark, folder)
    k = reg.keyed.where(F.col("snapshot_date").isNotNull())
    return k.groupBy("snapshot_date", name_key(F.col("manufacturer")).alias("manufacturer")).agg(
        F.countDistinct(F.when(F.col("reg_key") != "", F.col("reg_key"))).alias("aircraft")
    )


def owner_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Owners of the latest snapshot ranked by aircraft held, with their share of the fleet."""
    reps = _latest_reps(RegistryData(spark, folder))
    counts = reps.groupBy(party_key(F.col("owner_lessor")).alias("owner_key")).agg(F.count(F.lit(1)).alias("aircraft"))
    total = reps.agg(F.count(F.lit(1)).alias("_total"))
    shared = ops.with_scalar(counts, total).withColumn("share", F.col("aircraft") / F.col("_total")).drop("_total")
    return ops.competition_rank(shared, "aircraft").select("owner_key", "aircraft", "share", "rank")


def encumbered_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft of the latest snapshot with a mortgage creditor or a seizure."""
    reps = _latest_reps(RegistryData(spark, folder))
    seized = ops.not_blank(F.col("seizing_entity"))
    return reps.where(ops.not_blank(F.col("creditor")) | seized).select(
        "reg_key", "manufacturer", "owner_lessor", "creditor", "seizing_entity", seized.alias("seized")
    )


def airfield_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft and distinct owners per home airfield in the latest snapshot."""
    reps = _latest_reps(RegistryData(spark, folder))
    return reps.groupBy(code_key(F.col("home_airfield")).alias("home_airfield")).agg(
        F.count(F.lit(1)).alias("aircraft"), F.countDistinct(party_key(F.col("owner_lessor"))).alias("owners")
    )


def creditor_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per creditor in the latest snapshot: aircraft secured, distinct owners, and how many are seized."""
    reps = _latest_reps(RegistryData(spark, folder))
    keyed = reps.select(
        party_key(F.col("creditor")).alias("creditor"),
        party_key(F.col("owner_lessor")).alias("owner_key"),
        ops.not_blank(F.col("seizing_entity")).alias("seized"),
    ).where(F.col("creditor") != "")
    return keyed.groupBy("creditor").agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.countDistinct(F.when(F.col("owner_key") != "", F.col("owner_key"))).alias("owners"),
        F.count_if(F.col("seized")).alias("seized"),
    )


def owner_fleet_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft held per normalised owner in every snapshot."""
    reps = _reps(RegistryData(spark, folder))
    o = reps.select("snapshot_date", party_key(F.col("owner_lessor")).alias("owner_key")).where(F.col("owner_key") != "")
    return o.groupBy("owner_key", "snapshot_date").agg(F.count(F.lit(1)).alias("aircraft"))


def reregistered_airframes(spark: SparkSession, folder: str) -> DataFrame:
    """Airframes (manufacturer, serial number as text) seen under two or more registrations."""
    rows = RegistryData(spark, folder).current_rows
    keyed = rows.select(
        name_key(F.col("constructeur")).alias("manufacturer"),
        strip_ws(F.col("numero_serie")).alias("serial"),
        reg_key(F.coalesce(F.col("immatriculation"), F.lit(""))).alias("rk"),
    ).where((F.col("manufacturer") != "") & (F.col("serial") != "") & (F.col("rk") != ""))
    g = keyed.distinct().groupBy("manufacturer", "serial").agg(
        F.array_sort(F.collect_list("rk")).alias("registrations"), F.count(F.lit(1)).alias("n")
    )
    return g.where(F.col("n") >= 2)


def duplicate_rows_in_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeated verbatim within one landed file, with their number of copies."""
    reg = RegistryData(spark, folder)
    g = reg.current_rows.groupBy("file_id", *reg.spec.sources).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select("file_id", "immatriculation", "copies")


def owner_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Owner names that differ only in case, spacing or accent composition."""
    rows = RegistryData(spark, folder).current_rows
    raw = rows.select(F.col("proprietaire").alias("raw")).where(ops.not_blank(F.col("raw"))).distinct()
    g = raw.groupBy(party_key(F.col("raw")).alias("owner_key")).agg(
        F.array_sort(F.collect_list("raw")).alias("variants"), F.count(F.lit(1)).alias("n_variants")
    )
    return g.where(F.col("n_variants") >= 2)


def section_snapshot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per section and snapshot file: rows, distinct aircraft and the change from the previous snapshot."""
    reg = RegistryData(spark, folder)
    per_file = reg.keyed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.when(F.col("reg_key") != "", F.col("reg_key"))).alias("registrations"),
    )
    files = reg.current.select("file_id", "section", "snapshot_date").join(per_file, "file_id", "left")
    files = files.select(
        "section",
        "snapshot_date",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("registrations", F.lit(0)).alias("registrations"),
    )
    w = Window.partitionBy("section").orderBy("snapshot_date")
    out = files.withColumn("prev_registrations", F.lag("registrations").over(w))
    pct = F.when(
        F.col("prev_registrations") != 0,
        F.lit(100.0) * (F.col("registrations") - F.col("prev_registrations")) / F.col("prev_registrations"),
    )
    return out.withColumn("change_pct", pct.cast("double"))


def new_registrations_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft first seen per calendar month, excluding those present in the first snapshot."""
    reg = RegistryData(spark, folder)
    k = reg.keyed.where((F.col("reg_key") != "") & F.col("snapshot_date").isNotNull())
    first = k.groupBy("reg_key").agg(F.min("snapshot_date").alias("first_seen"))
    start = reg.current.agg(F.min("snapshot_date").alias("_start"))
    fresh = ops.with_scalar(first, start).where(F.col("first_seen") != F.col("_start"))
    return fresh.groupBy(F.trunc("first_seen", "month").alias("month")).agg(F.count(F.lit(1)).alias("new_aircraft"))


def departures_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft that left the registry, by the month they were last seen in their section."""
    reg = RegistryData(spark, folder)
    k = reg.keyed.where((F.col("reg_key") != "") & F.col("snapshot_date").isNotNull())
    per_day = k.groupBy("reg_key", "snapshot_date").agg(F.min("section").alias("section"))
    last = per_day.groupBy("reg_key").agg(F.max(F.struct("snapshot_date", "section")).alias("x")).select(
        "reg_key", F.col("x.snapshot_date").alias("last_seen"), F.col("x.section").alias("section")
    )
    ends = reg.current.groupBy("section").agg(F.max("snapshot_date").alias("_end"))
    gone = last.join(ends, "section").where(F.col("last_seen") < F.col("_end"))
    return gone.groupBy(F.trunc("last_seen", "month").alias("month")).agg(F.count(F.lit(1)).alias("departed"))


def backfilled_files(spark: SparkSession, folder: str) -> DataFrame:
    """Current files that landed after a file with a later snapshot date had already landed."""
    cur = RegistryData(spark, folder).current.where(F.col("snapshot_date").isNotNull())
    # One row per snapshot date: the earliest landing among files of any later date.
    per_date = cur.groupBy("snapshot_date").agg(F.min("landed_at").alias("_first_landing"))
    later = Window.orderBy(F.col("snapshot_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bound = per_date.select("snapshot_date", F.min("_first_landing").over(later).alias("_later_first"))
    j = cur.join(F.broadcast(bound), "snapshot_date").where(F.col("_later_first") < F.col("landed_at"))
    return j.select(
        "file_id", "path", "snapshot_date", "landed_at",
        F.datediff(utc_date(F.col("landed_at")), F.col("snapshot_date")).alias("lag_days"),
    )


def landing_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date: files, files landed on a later day, and the greatest lag in hours."""
    cur = RegistryData(spark, folder).current.where(F.col("snapshot_date").isNotNull())
    lag_h = (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("snapshot_date").cast("timestamp"))) / F.lit(3.6e9)
    return cur.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(utc_date(F.col("landed_at")) > F.col("snapshot_date")).alias("late_files"),
        F.max(lag_h).cast("double").alias("max_lag_hours"),
    )


def missing_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Section and run days with a page fetch but no current snapshot file of that date."""
    reg = RegistryData(spark, folder)
    runs = reg.table("registry_pages").select("section", utc_date(F.col("fetched_at")).alias("run_date")).distinct()
    have = reg.current.select("section", F.col("snapshot_date").alias("run_date"))
    return runs.join(have, ["section", "run_date"], "left_anti")


def lessee_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Lessees (beneficiaries) of the latest snapshot ranked by aircraft leased, with their share of leased aircraft."""
    reps = _latest_reps(RegistryData(spark, folder))
    leased = reps.select(party_key(F.col("beneficiary")).alias("lessee_key")).where(F.col("lessee_key") != "")
    counts = leased.groupBy("lessee_key").agg(F.count(F.lit(1)).alias("aircraft"))
    total = leased.agg(F.count(F.lit(1)).alias("_total"))
    shared = ops.with_scalar(counts, total).withColumn("share", F.col("aircraft") / F.col("_total")).drop("_total")
    return ops.competition_rank(shared, "aircraft").select("lessee_key", "aircraft", "share", "rank")


def airfield_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of home airfield between consecutive appearances of an aircraft."""
    reps = _reps(RegistryData(spark, folder))
    w = Window.partitionBy("reg_key").orderBy("snapshot_date")
    a = reps.select("reg_key", "snapshot_date", code_key(F.col("home_airfield")).alias("to_airfield"))
    a = a.withColumn("from_airfield", F.lag("to_airfield").over(w)).withColumn("_had", F.lag("snapshot_date").over(w))
    return a.where(F.col("_had").isNotNull() & (F.col("from_airfield") != F.col("to_airfield"))).select(
        "reg_key", F.col("snapshot_date").alias("moved_on"), "from_airfield", "to_airfield"
    )


def seizure_events(spark: SparkSession, folder: str) -> DataFrame:
    """Seizures registered or lifted between consecutive appearances of an aircraft."""
    reps = _reps(RegistryData(spark, folder))
    w = Window.partitionBy("reg_key").orderBy("snapshot_date")
    s = reps.select(
        "reg_key", "snapshot_date", ops.not_blank(F.col("seizing_entity")).alias("_seized"),
        F.col("seizing_entity").alias("_now"),
    )
    s = s.withColumn("_was", F.lag("_seized").over(w)).withColumn("_before", F.lag("_now").over(w))
    event = F.when(F.col("_seized") & ~F.col("_was"), "seized").when(~F.col("_seized") & F.col("_was"), "lifted")
    return s.where(F.col("_was").isNotNull()).select(
        "reg_key", F.col("snapshot_date").alias("changed_on"), event.alias("event"),
        F.when(F.col("_seized"), F.col("_now")).otherwise(F.col("_before")).alias("seizing_entity"),
    ).where(F.col("event").isNotNull())
