"""Load jobs: the latest snapshot into history and versions, rebuilds, appends, ids and the JDBC sink."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.operators import dedup
from snapshot_ledger.operators.files import current_file_info
from snapshot_ledger.operators.ids import assign_ids as assign_ids_op
from snapshot_ledger.operators.mapping import apply_mapping, require_lengths, split_loadable
from snapshot_ledger.plans.context import RegistryData
from snapshot_ledger.operators.partitions import rows_in
from snapshot_ledger.plans.ledger import Ledger, append_partitions, batch_id_of
from snapshot_ledger.presets import PARTY_ADDRESSES
from snapshot_ledger.session import scratch_dir
from snapshot_ledger.sources import jdbc
from snapshot_ledger.spec import LoadSpec


def snapshot_batches(reg: RegistryData) -> tuple[DataFrame, DataFrame]:
    """(loadable rows with batch_id, one row per batch with its load time).

    A snapshot's load time is the latest landing among its current files,
    as UTC wall-clock time without zone.
    """
    rows = reg.loadable.where(F.col("snapshot_date").isNotNull()).withColumn("batch_id", batch_id_of(F.col("snapshot_date")))
    ats = (
        reg.current.where(F.col("snapshot_date").isNotNull())
        .groupBy(batch_id_of(F.col("snapshot_date")).alias("batch_id"))
        .agg(F.max("landed_at").cast("timestamp_ntz").alias("at"))
    )
    return rows, ats


def _out(df: DataFrame, cols) -> DataFrame:
    return df.select("id", "timestamp", *cols)


def open_ledger(reg: RegistryData, root: str | None) -> Ledger:
    """The registry's ledger stored at ``root``, or a new one in the scratch area."""
    return Ledger(reg.spark, root or scratch_dir(reg.spark, "ledger"), reg.spec.targets, reg.spec.nulls, PARTY_ADDRESSES)


def snapshot_files(current: DataFrame, dated: bool = True) -> DataFrame:
    """(file_id, batch_id, _at) of current files: a snapshot's load time is the latest landing among them.

    Files without a valid date are left out, or make batch 0 if ``dated`` is false.
    """
    files = (current.where("snapshot_date is not null") if dated else current).select("file_id", "landed_at", batch_id_of(F.col("snapshot_date")).alias("batch_id"))
    times = files.groupBy("batch_id").agg(F.max("landed_at").cast("timestamp_ntz").alias("_at"))
    return files.join(times, "batch_id").select("file_id", "batch_id", "_at")


#: Most landed files whose ids and times are sent to every task; the rows of more files are shuffled to them.
SENT_FILES = 2_000_000


def load_files(ledger: Ledger, rows: DataFrame, spec: LoadSpec, files: DataFrame, label: str = "", strict: bool = False) -> None:
    """Load the rows of those ``files`` that no job has loaded into this ledger yet, as one commit.

    Every load job ends here, so jobs, streams and catch-up runs can share a ledger in any order. ``files`` has ``file_id``,
    ``batch_id``, ``_at`` (load time) and maybe ``_order``. Rows too long to store, or without a required value, go to the quarantine,
    and with ``strict`` a value too long stops the load before anything is written.
    """
    spec = ledger.spec_of(spec)
    new = files.join(ledger.loaded_files(), "file_id", "left_anti").checkpoint()
    ids = new.agg(F.min("file_id").alias("low"), F.max("file_id").alias("high"), F.count("*").alias("files")).first()
    if ids.low is None:
        return
    # The range reaches the scan, which then skips row groups of other files.
    landed = rows.where(F.col("file_id").between(ids.low, ids.high)).join(F.broadcast(new) if ids.files <= SENT_FILES else new, "file_id")
    mapped = apply_mapping(landed, spec, carry=("file_id", "batch_id", "_at", "_order"))
    if strict:
        require_lengths(mapped, spec)
    loadable, too_long = split_loadable(mapped, spec)
    batches = [r.batch_id for r in new.select("batch_id").distinct().collect()]
    ledger.add(loadable, batches, new, too_long, label)


def _load_partitions(reg: RegistryData, parts: DataFrame, at: dt.datetime | None, strict: bool, root: str | None) -> DataFrame:
    """Load the current files of the chosen partitions as one batch; returns their rows in history."""
    ledger = open_ledger(reg, root)
    files = snapshot_files(rows_in(reg.current, parts))
    one = files.agg(F.max("batch_id").alias("batch_id"), F.max("_at").alias("_at")).first()
    if one.batch_id is not None:
        load_time = F.lit(at or one["_at"]).cast("timestamp_ntz")
        load_files(ledger, reg.rows, reg.spec, files.select("file_id", F.lit(one.batch_id).alias("batch_id"), load_time.alias("_at")), strict=strict)
    return _out(ledger.history().join(files, "file_id", "left_semi"), reg.spec.targets)


def load_latest_snapshot(spark: SparkSession, folder: str, at: dt.datetime | None = None, strict: bool = False,
                         ledger_root: str | None = None) -> DataFrame:
    """The load job: map the calendar-latest snapshot, quarantine over-long rows, load history and versions.

    Daily runs pass the same ``ledger_root``: each appends its snapshot to the tables stored there, and
    a snapshot loaded before is left as it is. Returns the snapshot's history rows.
    """
    reg = RegistryData(spark, folder)
    return _load_partitions(reg, reg.latest, at, strict, ledger_root)


def load_latest_snapshot_lexical(spark: SparkSession, folder: str, at: dt.datetime | None = None, ledger_root: str | None = None) -> DataFrame:
    """The load as a month-text sort picks 'latest': every year's greatest month name and day, one batch."""
    reg = RegistryData(spark, folder)
    reg = RegistryData(spark, folder, reg.spec.with_options(order="lexical"))
    return _load_partitions(reg, reg.latest_lexical, at, False, ledger_root)


#: Moments (UTC) up to which each run of ``continue_ledger`` sees landed files; the last run sees all.
RUNS = (dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1), None)


def landed_before(files: DataFrame, moment: dt.datetime | None) -> DataFrame:
    """The files that had landed before a moment (UTC); all without one."""
    return files if moment is None else files.where(F.col("landed_at") < F.lit(moment.replace(tzinfo=dt.UTC)))


def continue_ledger(spark: SparkSession, folder: str, runs: Sequence[dt.datetime | None] = RUNS, ledger_root: str | None = None) -> DataFrame:
    """Run the catch-up job once per entry of ``runs`` on one stored ledger; each adds what landed since the last, back-fills included.

    Returns history with the run of each row, and whether the row was also appended to versions: of
    equal rows of a run, that is the one with the least id.
    """
    reg = RegistryData(spark, folder)
    ledger = open_ledger(reg, ledger_root)
    for run, moment in enumerate(runs, 1):
        load_files(ledger, reg.rows, reg.spec, snapshot_files(current_file_info(landed_before(reg.files, moment))), str(run))
    cols = reg.spec.targets
    history = ledger.history()
    keyed = lambda df: df.where(~dedup.has_null(cols)).select("load_id", "id", dedup.record_digest(cols).alias("_key"))
    first = keyed(history).groupBy("load_id", "_key").agg(F.min("id").alias("id"))
    new = first.join(keyed(ledger.versions()), ["load_id", "_key"], "left_semi").select("id", F.lit(True).alias("_new"))
    return history.join(F.broadcast(ledger.labels()), "load_id").join(new, "id", "left").select(
        F.col("label").cast("int").alias("run"), "id", *cols, (dedup.has_null(cols) | F.col("_new").isNotNull()).alias("new_version")
    )


def rebuild(reg: RegistryData, root: str, per_pass: int | None = None, before: int | None = None) -> Ledger:
    """Load every snapshot in date order into the ledger at ``root``; what it holds already is left out.

    One pass gives the same tables as one load per snapshot: the first sighting of a record is that of
    the earliest batch. With ``per_pass`` so many snapshots make a commit.
    """
    ledger = open_ledger(reg, root)
    files = snapshot_files(reg.current)
    if before is not None:
        files = files.where(F.col("batch_id") < before)
    if per_pass is None:
        load_files(ledger, reg.rows, reg.spec, files)
        return ledger
    left = files.join(ledger.loaded_files(), "file_id", "left_anti").select("batch_id").distinct()
    batches = sorted(r.batch_id for r in left.collect())
    for i in range(0, len(batches), per_pass):
        load_files(ledger, reg.rows, reg.spec, files.where(F.col("batch_id").isin(batches[i : i + per_pass])))
    return ledger


def rebuild_ledger(spark: SparkSession, folder: str, per_pass: int | None = None, ledger_root: str | None = None) -> DataFrame:
    """Build history and versions from every landed snapshot in date order; returns versions.

    With the ``ledger_root`` of a stopped run, it goes on at the first snapshot not committed.
    """
    reg = RegistryData(spark, folder)
    ledger = rebuild(reg, ledger_root or scratch_dir(spark, "ledger"), per_pass=per_pass)
    return _out(ledger.versions(), reg.spec.targets)


def insert_with_unique(spark: SparkSession, folder: str, at: dt.datetime | None = None, ledger_root: str | None = None) -> DataFrame:
    """Load the latest snapshot onto a ledger holding every earlier one; returns the versions it added."""
    reg = RegistryData(spark, folder)
    root = ledger_root or scratch_dir(spark, "ledger")
    latest = reg.latest.first()
    if latest is None:
        return _out(open_ledger(reg, root).versions().limit(0), reg.spec.targets)
    latest_id = int(latest.snapshot_date.strftime("%Y%m%d"))
    ledger = rebuild(reg, root, before=latest_id)
    _load_partitions(reg, reg.latest, at, False, root)
    return _out(ledger.versions().where(F.col("batch_id") == latest_id), reg.spec.targets)


#: The daily load sees what landed before the first moment (UTC), the stream what landed before the second, the catch-up run all.
SHARED_UNTIL = (dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1))


def load_latest(reg: RegistryData, ledger: Ledger, files: DataFrame, label: str = "") -> None:
    """The daily load as of a moment: of the given landings, the current files of the latest snapshot that has rows."""
    current = current_file_info(files)
    with_rows = current.join(reg.rows.select("file_id").distinct(), "file_id", "left_semi")
    latest = with_rows.agg(F.max("snapshot_date").alias("snapshot_date"))
    load_files(ledger, reg.rows, reg.spec, snapshot_files(current.join(F.broadcast(latest), "snapshot_date", "left_semi")), label)


def job_rows(ledger: Ledger, cols: Iterable[str]) -> DataFrame:
    """History with the job (a number, its loads' label) and file of each row, and the first job that loaded an equal record.

    A row with a NULL equals nothing, so its own job counts.
    """
    cols = list(cols)
    # One row per load: sent to every task, as a load's rows would otherwise meet in one.
    rows = ledger.history().join(F.broadcast(ledger.labels()), "load_id").withColumn("job", F.col("label").cast("int"))
    rows = rows.withColumn("_key", ledger.record_key())
    first = rows.where("_key is not null").groupBy("_key").agg(F.min("job").alias("_first"))
    return rows.join(first, "_key", "left").select("job", "file_id", *cols, F.coalesce("_first", "job").alias("version_job"))


def append_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append every snapshot batch to a history table, replay two of them, and read the table back.

    Batches are partitions keyed by batch_id, so a replay replaces its rows.
    """
    reg = RegistryData(spark, folder)
    rows, _ = snapshot_batches(reg)
    table = scratch_dir(spark, "history")
    batch = rows.select("batch_id", *reg.spec.targets)
    append_partitions(batch, table)
    bounds = rows.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi"))
    replay = batch.join(F.broadcast(bounds), (F.col("batch_id") == F.col("lo")) | (F.col("batch_id") == F.col("hi")), "left_semi")
    append_partitions(replay, table)
    return spark.read.parquet(table).select("batch_id", *reg.spec.targets)


def assign_ids(spark: SparkSession, folder: str, start: int = 1000) -> DataFrame:
    """Ids above ``start`` for every row of the latest snapshot, dense and unique."""
    reg = RegistryData(spark, folder)
    cols = reg.spec.targets
    return assign_ids_op(reg.in_latest(reg.mapped).select(*cols), cols, start)


def query_tables(spark: SparkSession, folder: str, sql: str | None = None, ledger_root: str | None = None) -> DataFrame:
    """Expose ``history`` and ``versions`` as views and run analyst SQL over them.

    The ledger stored at ``ledger_root`` is opened as it is; without one, a ledger is first built
    from the landed snapshots.
    """
    reg = RegistryData(spark, folder)
    ledger = open_ledger(reg, ledger_root) if ledger_root else rebuild(reg, scratch_dir(spark, "ledger"))
    ledger.history().createOrReplaceTempView("history")
    ledger.versions().createOrReplaceTempView("versions")
    return spark.sql(sql or LOADS_PER_BATCH_SQL)


def record_load_history(spark: SparkSession, folder: str, ledger_root: str | None = None) -> DataFrame:
    """When each record without a NULL was first and last loaded, and by how many loads."""
    cols = RegistryData(spark, folder).spec.targets
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return query_tables(spark, folder, RECORD_LOADS_SQL.format(columns=", ".join(cols), complete=complete), ledger_root)


# History is summed up by a digest of each record, so its texts are not shuffled.
RECORD_LOADS_SQL = """
WITH loaded AS (
  SELECT unhex(md5(to_json(struct({columns})))) AS record, max(timestamp) AS last_loaded, count(DISTINCT timestamp) AS loads
  FROM history WHERE {complete} GROUP BY 1),
known AS (SELECT *, unhex(md5(to_json(struct({columns})))) AS record FROM versions WHERE {complete})
SELECT {columns}, timestamp AS first_loaded, last_loaded, loads FROM known JOIN loaded USING (record)
"""

# Default analyst query: per load, rows appended to history and new versions recorded.
LOADS_PER_BATCH_SQL = """
SELECT h.batch_id, h.timestamp, h.rows, coalesce(v.versions, 0) AS new_versions
FROM (SELECT batch_id, max(timestamp) AS timestamp, count(*) AS rows FROM history GROUP BY batch_id) h
LEFT JOIN (SELECT batch_id, count(*) AS versions FROM versions GROUP BY batch_id) v USING (batch_id)
"""


def write_jdbc(spark: SparkSession, folder: str, url: str | None = None, table: str = "registry_history") -> DataFrame:
    """Append the latest snapshot's loadable rows to a JDBC table of 255-character text columns; read it back.

    Without a URL the job uses an in-memory Derby database that only this
    process sees, created empty first.
    """
    reg = RegistryData(spark, folder)
    cols = reg.spec.targets
    batch = split_loadable(reg.in_latest(reg.mapped), reg.spec)[0].select(*cols)
    if url is None:
        url = f"jdbc:derby:memory:ledger_{uuid.uuid4().hex[:12]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby") else {}
    # Spark binds strings to Derby as CLOB, so the limit is declared on CLOB columns there.
    text = "CLOB" if url.startswith("jdbc:derby") else "VARCHAR"
    types = ", ".join(f"{c} {text}({r.max_length or 255})" for c, r in zip(cols, reg.spec.rules))
    jdbc.execute_ddl(spark, url, f"CREATE TABLE {table} ({types})", props)
    jdbc.write_jdbc(batch, url, table, props)
    back = jdbc.read_jdbc(spark, url, table, props)
    by_upper = {c.upper(): c for c in back.columns}
    return back.select(*[F.col(by_upper.get(c.upper(), c)).alias(c) for c in cols])


def ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the ledger and check it per batch: history rows against loadable rows, new versions,
    and versions that duplicate another version (zero when the uniqueness rule holds)."""
    reg = RegistryData(spark, folder)
    cols = reg.spec.targets
    ledger = rebuild(reg, scratch_dir(spark, "ledger"))
    rows, _ = snapshot_batches(reg)
    loadable = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("loadable_rows"))
    history = ledger.history().groupBy("batch_id").agg(F.count(F.lit(1)).alias("history_rows"))
    versions = ledger.versions()
    new = versions.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_versions"))
    complete = versions.where(~dedup.has_null(cols)).select("batch_id", dedup.record_digest(cols).alias("_key"))
    copies = complete.groupBy("_key").agg(F.min("batch_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    dups = (
        complete.join(copies.where(F.col("_n") > 1), "_key")
        .where(F.col("batch_id") != F.col("_first"))
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("duplicate_versions"))
    )
    out = loadable.join(history, "batch_id", "full_outer").join(new, "batch_id", "left").join(dups, "batch_id", "left")
    return out.select(
        "batch_id",
        F.coalesce("loadable_rows", F.lit(0)).alias("loadable_rows"),
        F.coalesce("history_rows", F.lit(0)).alias("history_rows"),
        F.coalesce("new_versions", F.lit(0)).alias("new_versions"),
        F.coalesce("duplicate_versions", F.lit(0)).alias("duplicate_versions"),
    )
