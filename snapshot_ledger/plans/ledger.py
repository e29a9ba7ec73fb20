"""The ledger: an append-only history table and a table of first-seen record versions.

Both are Parquet. A load writes new folders, then appends one file to the commit log that names them; readers
see only what the log names. So all tables change together or not at all, and what a stopped load left
behind is never read. A correction works the same way: it writes the changed rows anew and one commit
swaps the folders. One writer at a time is assumed.

Besides history and versions, a ledger keeps the rows that could not be stored (``quarantine``), the landed files that were
loaded (``files``, so that every job loads only what is missing) and digests of erased parties (``erased``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.functions.keys import party_key
from snapshot_ledger.operators import dedup
from snapshot_ledger.operators.ids import number_rows, rows_with_ids
from snapshot_ledger.session import path_exists, remove_folder, scratch_dir, session_setting
from snapshot_ledger.sources.tables import write_parts
from snapshot_ledger.spec import NULLS_DISTINCT, NULLS_EQUAL, LoadSpec

_LOG_SCHEMA = "seq long, load_id string, label string, table_name string, part string, batch_id long, rows long, last_id long, at timestamp_ntz, live boolean"
#: Rows of one file after compaction; a task can sort them in memory.
FILE_ROWS = 1_000_000


def batch_id_of(date_col: Column) -> Column:
    """Batch id of a snapshot date: the number yyyymmdd; 0 without a date."""
    return F.coalesce(F.date_format(date_col, "yyyyMMdd").cast("bigint"), F.lit(0))


def append_partitions(df: DataFrame, path: str, partition_col: str = "batch_id") -> None:
    """Append batches to a partitioned table; a batch already present is replaced, not added to."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


class Ledger:
    """The tables under ``root`` for records made of ``columns`` (names of text columns, or typed fields).

    ``parties`` names the columns that hold a party and, for each, the column of its address.
    """

    #: Loads written by this process. Only their folders may be removed.
    _made: set[str] = set()

    def __init__(self, spark: SparkSession, root: str, columns: Sequence[str | T.StructField], nulls: str = NULLS_DISTINCT,
                 parties: Mapping[str, str] | None = None):
        if nulls not in (NULLS_DISTINCT, NULLS_EQUAL):
            raise ValueError("nulls must be 'distinct' or 'equal'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fields = [c if isinstance(c, T.StructField) else T.StructField(c, T.StringType()) for c in columns]
        self.columns = [f.name for f in self.fields]
        self.nulls = nulls
        self.parties = dict(parties or {})

    # -- reads -----------------------------------------------------------
    def _schema(self, table: str) -> T.StructType:
        if table == "files":
            return T.StructType([T.StructField("file_id", T.LongType()), T.StructField("batch_id", T.LongType())])
        if table == "erased":
            return T.StructType([T.StructField("party", T.StringType()), T.StructField("batch_id", T.LongType())])
        key = [T.StructField("record_key", T.BinaryType())] if table == "versions" else []
        tail = [("batch_id", T.LongType()), ("file_id", T.LongType()), ("load_id", T.StringType())]
        head = [("id", T.LongType()), ("timestamp", T.TimestampNTZType())]
        return T.StructType([T.StructField(*f) for f in head] + self.fields + [T.StructField(*f) for f in tail] + key)

    def _log(self) -> DataFrame:
        """One row per written folder and batch, and one for each folder taken out again."""
        path = f"{self.root}/_commits"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], _LOG_SCHEMA)
        return self.spark.read.schema(_LOG_SCHEMA).parquet(path)

    def _live(self, table: str | None = None) -> list[Row]:
        """Log rows of the folders that readers see, in the order of their commits."""
        log = self._log().orderBy("seq", "batch_id").collect()
        gone = {r.part for r in log if not r.live}
        return [r for r in log if r.live and r.part not in gone and table in (None, r.table_name)]

    def _read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        found = sorted({r.part for r in self._live(table) if r.rows} if parts is None else set(parts))
        if not found:
            return self.spark.createDataFrame([], self._schema(table))
        return self.spark.read.schema(self._schema(table)).parquet(*[f"{self.root}/{p}" for p in found])

    def history(self) -> DataFrame:
        return self._read("history")

    def versions(self) -> DataFrame:
        return self._read("versions").drop("record_key")

    def quarantine(self) -> DataFrame:
        """Rows that were too long to be stored, with the load time of their batch."""
        return self._read("quarantine")

    def loaded_files(self) -> DataFrame:
        """``file_id`` of every landed file that was loaded, by whichever job."""
        return self._read("files").select("file_id")

    def erased(self) -> DataFrame:
        """``party``: the digest of every party that was erased."""
        return self._read("erased").select("party")

    def spec_of(self, spec: LoadSpec) -> LoadSpec:
        """The mapping as this ledger stores it: columns that were restored to their landed text stay text."""
        return spec.with_text(self.parts("as_text"))

    def commits(self) -> list[Row]:
        """The loaded batches in the order of their loads, with their rows in history."""
        return self._live("history")

    def has_batch(self, batch_id: int) -> bool:
        return any(r.batch_id == batch_id for r in self.commits())

    def labels(self) -> DataFrame:
        """(load_id, label) of every load: one row per load."""
        return self._log().select("load_id", "label").distinct()

    # -- loading ---------------------------------------------------------
    def load(self, batch: DataFrame, batch_id: int, at: dt.datetime) -> tuple[DataFrame, DataFrame]:
        """Load one batch: every row to history, unseen records to versions; returns the batch's rows of both.

        A batch already committed stays as it is.
        """
        self.load_batches(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), {batch_id: at})
        of_batch = F.col("batch_id") == batch_id
        return self.history().where(of_batch), self.versions().where(of_batch)

    def load_batches(self, rows: DataFrame, ats: dict[int, dt.datetime]) -> list[int]:
        """Load the batches of ``ats`` (load time by batch id) that are not committed yet, in one pass; returns their ids."""
        done = {r.batch_id for r in self.commits()}
        pending = {b: at for b, at in sorted(ats.items()) if b not in done}
        if pending:
            times = self.spark.createDataFrame([(b, at.isoformat(" ")) for b, at in pending.items()], "batch_id long, _at string")
            self.add(rows.join(F.broadcast(times.withColumn("_at", F.col("_at").cast("timestamp_ntz"))), "batch_id"), pending)
        return list(pending)

    def add(self, rows: DataFrame, batches: Iterable[int] = (), files: DataFrame | None = None, quarantined: DataFrame | None = None,
            label: str = "", emptied: Iterable[str] = ()) -> None:
        """Append rows as one commit: all to history, and to versions the first sighting of each record it lacks.

        ``rows`` has the record's columns, ``batch_id`` and ``_at`` (load time), and may have ``file_id`` and
        ``_order``: of equal records in a load, the one of least order, then earliest batch, counts. Ids
        rise from load to load and from batch to batch. ``files`` lists the landed files the rows came from, ``batches``
        names batches to record even if they have no rows, and ``label`` says which run this was. What the tables named in
        ``emptied`` held before leaves them in the same commit.
        """
        last = {r.table_name: r.last for r in self._log().groupBy("table_name").agg(F.max("last_id").alias("last")).collect()}
        load_id = self._new_load()
        gone = [(t, p) for t in emptied for p in sorted(self.parts(t))]
        rows = self._prepared(rows, load_id)
        # The numbered rows are stored once; both tables are made from that copy.
        staging = scratch_dir(self.spark, "load")
        numbered = number_rows(rows, last.get("history") or 0, "batch_id", f"{staging}/history").withColumn("record_key", self.record_key())
        first = numbered.where("record_key is not null").groupBy("record_key").agg(F.min(F.struct("_order", "batch_id", "id")).alias("first"))
        known = self._read("versions").where("record_key is not null").select("record_key")
        fresh = first.join(known, "record_key", "left_anti").select("first.id")
        entries = self._store("history", load_id, numbered, batches)
        new = rows_with_ids(numbered, fresh, sum(e[3] for e in entries)).unionByName(numbered.where("record_key is null"))
        entries += self._store("versions", load_id, number_rows(new.drop("id"), last.get("versions") or 0, "batch_id", f"{staging}/versions"))
        if quarantined is not None:
            entries += self._store("quarantine", load_id, self._prepared(quarantined, load_id).withColumn("id", F.lit(None).cast("long")))
        if files is not None:
            entries += self._store("files", load_id, files)
        self._commit(load_id, entries, gone, label)
        self._remove(gone)
        remove_folder(self.spark, staging)

    def record_key(self) -> Column:
        """Digest by which equal records are recognised; null for a record that equals nothing."""
        key = dedup.record_digest(self.columns)
        return key if self.nulls == NULLS_EQUAL else F.when(~dedup.has_null(self.columns), key)

    def _prepared(self, rows: DataFrame, load_id: str) -> DataFrame:
        spare = {"file_id": F.lit(None).cast("long"), "_order": F.lit(0)}
        for name, value in spare.items():
            rows = rows if name in rows.columns else rows.withColumn(name, value)
        rows = rows.select(F.col("batch_id").cast("long"), "_order", F.col("_at").alias("timestamp"), "file_id", *self.columns, F.lit(load_id).alias("load_id"))
        return self.without_parties(rows, self.erased()) if self._live("erased") else rows

    def without_parties(self, rows: DataFrame, digests: DataFrame) -> DataFrame:
        """Blank out each party whose digest is listed, and its address. Every task gets the list, which has a row per erased party."""
        for name, address in self.parties.items():
            listed = digests.distinct().select(F.col("party").alias("_party"), F.lit(True).alias("_listed"))
            rows = rows.withColumn("_party", party_digest(F.col(name))).join(F.broadcast(listed), "_party", "left")
            for c in (name, address):
                rows = rows.withColumn(c, F.when(F.col("_listed"), "").otherwise(F.col(c)))
            rows = rows.drop("_party", "_listed")
        return rows

    # -- corrections -----------------------------------------------------
    def replace(self, changes: Mapping[str, tuple[Iterable[str], DataFrame]], erased: DataFrame | None = None, whole: bool = False,
                as_text: Iterable[str] = ()) -> list[str]:
        """In one commit, swap folders of some tables for new rows: {table: (folders taken out, rows put in)}.

        Rows keep their ids. Later loads keep the text of the columns ``as_text``. With ``whole`` each table becomes one folder, with a file per partition of its rows. Afterwards the old
        folders are removed if this process wrote them; returns the others, which may be deleted once no reader uses them.
        """
        load_id, entries, gone = self._new_load(), [], []
        for table, (parts, rows) in changes.items():
            parts = sorted(parts)
            gone += [(table, p) for p in parts]
            if table == "versions":
                rows = rows.withColumn("record_key", self.record_key())
            batches = {r.batch_id for r in self._live(table) if r.part in parts and not r.rows}
            entries += self._store(table, load_id, rows, batches, whole)
        if erased is not None:
            entries += self._store("erased", load_id, erased.withColumn("batch_id", F.lit(0).cast("long")))
        entries += [("as_text", column, 0, 0, None, None, True) for column in as_text]
        self._commit(load_id, entries, gone)
        return self._remove(gone)

    def _remove(self, gone: Iterable[tuple[str, str]]) -> list[str]:
        """Delete folders that no reader sees any more, if this process wrote them; returns the others."""
        left = []
        for _, part in gone:
            if part.split("/")[1] in self._made:
                remove_folder(self.spark, f"{self.root}/{part}")
            else:
                left.append(f"{self.root}/{part}")
        return left

    def parts(self, table: str, batch_id: int | None = None) -> set[str]:
        """Folders of a table that readers see; only those with rows of a batch, if one is named."""
        return {r.part for r in self._live(table) if batch_id in (None, r.batch_id)}

    def read_parts(self, table: str, parts: Iterable[str]) -> DataFrame:
        return self._read(table, parts)

    def compact(self, file_rows: int = FILE_ROWS) -> list[str]:
        """Rewrite each table into few large files with the same rows, ordered by batch and id. Returns as ``replace`` does."""
        changes = {}
        for table in ("history", "versions", "quarantine", "files"):
            live = self._live(table)
            if len({r.part for r in live}) > 1:
                changes[table] = ({r.part for r in live}, self._in_order(table, live, file_rows))
        # Or Spark takes a union of single partitions for a single partition.
        with session_setting(self.spark, "spark.sql.unionOutputPartitioning", "false"):
            return self.replace(changes, whole=True) if changes else []

    def _in_order(self, table: str, live: Iterable[Row], file_rows: int) -> DataFrame:
        """Rows of a table ordered by batch and id across its partitions, each of about ``file_rows`` rows.

        Neighbouring folders are read by one task each time, without a shuffle. Only folders that share batches and together have more rows than a
        file are dealt out by range.
        """
        order = ["batch_id", *(["id"] if "id" in self._schema(table).names else [])]
        spans: dict[str, list[int]] = {}
        for r in live:
            low, high, rows = spans.get(r.part, (r.batch_id, r.batch_id, 0))
            spans[r.part] = [min(low, r.batch_id), max(high, r.batch_id), rows + r.rows]
        groups: list[list] = []  # [folders, last batch, rows]
        for part, (low, high, rows) in sorted(((p, s) for p, s in spans.items() if s[2]), key=lambda s: s[1]):
            if groups and low <= groups[-1][1]:
                groups[-1] = [groups[-1][0] + [part], max(high, groups[-1][1]), groups[-1][2] + rows]
            else:
                groups.append([[part], high, rows])
        files: list[list] = []  # [folders, rows]
        for parts, _, rows in groups:
            if files and files[-1][1] + rows <= file_rows:
                files[-1] = [files[-1][0] + parts, files[-1][1] + rows]
            else:
                files.append([parts, rows])
        deal = lambda df, rows: df.coalesce(1) if rows <= file_rows else df.repartitionByRange(-(-rows // file_rows), *order)
        frames = [deal(self._read(table, parts), rows) for parts, rows in files]
        return reduce(DataFrame.unionByName, frames or [self._read(table, ())]).sortWithinPartitions(*order)

    # -- writes ----------------------------------------------------------
    def _new_load(self) -> str:
        load_id = uuid.uuid4().hex
        self._made.add(load_id)
        return load_id

    def _store(self, table: str, load_id: str, rows: DataFrame, batches: Iterable[int] = (), whole: bool = False) -> list[tuple]:
        """Write a load's part of a table, a folder per batch or a ``whole`` one for all; returns its log rows."""
        names = self._schema(table).names
        folder = f"{table}/{load_id}"
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in self._schema(table)])
        if whole:
            out.write.parquet(f"{self.root}/{folder}")
        else:
            write_parts(out, "batch_id", f"{self.root}/{folder}")
        stored = self.spark.read.schema(self._schema(table)).parquet(f"{self.root}/{folder}")
        last, at = (F.max("id"), F.max("timestamp")) if "id" in names else (F.lit(None).cast("long"), F.lit(None).cast("timestamp_ntz"))
        counts = {r.batch_id: r for r in stored.groupBy("batch_id").agg(F.count("*").alias("n"), last.alias("last"), at.alias("at")).collect()}
        part = lambda b: folder if whole else f"{folder}/part={b}"
        entries = [(table, part(b), b, r.n, r.last, r.at, True) for b, r in counts.items()]
        return entries + [(table, part(b), b, 0, None, None, True) for b in set(batches) - set(counts)]

    def _commit(self, load_id: str, entries: list[tuple], gone: Iterable[tuple[str, str]] = (), label: str = "") -> None:
        seq = (self._log().agg(F.max("seq")).first()[0] or 0) + 1
        entries = entries + [(table, part, None, None, None, None, False) for table, part in gone]
        log = [(seq, load_id, label, *e) for e in entries]
        self.spark.createDataFrame(log, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")


def party_digest(name: Column) -> Column:
    """Digest by which an erased party is recognised without keeping its name."""
    return F.sha2(party_key(name), 256)
