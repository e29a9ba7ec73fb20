"""The party register: who owns, leases, finances or seized which aircraft, with lasting party ids."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.functions.keys import party_key
from snapshot_ledger.operators.ids import number_rows
from snapshot_ledger.operators.registry import representatives
from snapshot_ledger.plans.context import RegistryData
from snapshot_ledger.presets import PARTY_ADDRESSES
from snapshot_ledger.session import path_exists, remove_folder, scratch_dir

_SCHEMAS = {
    "parties": "party_id long, party_key string",
    "roles": "party_id long, role string, reg_key string, address string, first_seen date, last_seen date",
    "aircraft": "reg_key string, listed date",
}


def party_roles(reps: DataFrame) -> DataFrame:
    """One row per party, role and aircraft that occur together, from one row per aircraft and snapshot.

    ``address`` is that of the last snapshot in which they do.
    """
    named = F.array(*[F.struct(F.lit(c).alias("role"), F.col(c).alias("name"), F.col(a).alias("address")) for c, a in PARTY_ADDRESSES.items()])
    roles = reps.select("reg_key", "snapshot_date", F.inline(F.filter(named, lambda p: p["name"] != "")))
    keyed = roles.withColumn("party_key", party_key(F.col("name"))).where("party_key <> ''")
    return keyed.groupBy("party_key", "role", "reg_key").agg(
        F.max(F.struct("snapshot_date", "address"))["address"].alias("address"),
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
    )


class PartyRegister:
    """Parquet tables under ``root``: parties, their roles on aircraft, which refer to them by ``party_id``, and when each
    aircraft was last listed.

    Snapshots can be added in any order and more than once. An addition writes a new folder and then names it in a log, so a
    stopped one leaves nothing that is read. It rewrites the roles, not the snapshots. One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, table: str) -> DataFrame:
        """Each addition stored the parties that were new in it, and the other tables whole."""
        log = f"{self.root}/_additions"
        added = self.spark.read.schema("seq long, part string").parquet(log).orderBy("seq").collect() if path_exists(self.spark, log) else []
        parts = [f"{self.root}/{r.part}/{table}" for r in (added if table == "parties" else added[-1:])]
        return self.spark.read.schema(_SCHEMAS[table]).parquet(*parts) if parts else self.spark.createDataFrame([], _SCHEMAS[table])

    def parties(self) -> DataFrame:
        return self._read("parties")

    def roles(self) -> DataFrame:
        """One row per party, role and aircraft; ``current``: the aircraft's latest record still names the party in this role."""
        return self._read("roles").join(self._read("aircraft"), "reg_key").withColumn("current", F.col("last_seen") == F.col("listed")).drop("listed")

    def add(self, reps: DataFrame) -> None:
        """Add snapshots (one row per aircraft and snapshot). Known parties keep their ids."""
        seq, part = time.time_ns(), uuid.uuid4().hex
        staging = scratch_dir(self.spark, "parties")
        reps = reps.checkpoint()
        new = party_roles(reps).checkpoint()
        known = self.parties()
        unknown = new.select("party_key").distinct().join(known, "party_key", "left_anti").withColumn("_by", F.lit(0).cast("long"))
        last = known.agg(F.max("party_id")).first()[0] or 0
        self._write(part, "parties", number_rows(unknown, last, "_by", f"{staging}/new", "party_id"))
        ids = known.unionByName(self.spark.read.schema(_SCHEMAS["parties"]).parquet(f"{self.root}/{part}/parties"))
        both = self._read("roles").unionByName(new.join(ids, "party_key").drop("party_key"))
        self._write(part, "roles", both.groupBy("party_id", "role", "reg_key").agg(
            F.max(F.struct("last_seen", "address"))["address"].alias("address"),
            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        ))
        listed = self._read("aircraft").unionByName(reps.select("reg_key", F.col("snapshot_date").alias("listed")))
        self._write(part, "aircraft", listed.groupBy("reg_key").agg(F.max("listed").alias("listed")))
        self.spark.createDataFrame([(seq, part)], "seq long, part string").coalesce(1).write.mode("append").parquet(f"{self.root}/_additions")
        remove_folder(self.spark, staging)

    def _write(self, part: str, table: str, rows: DataFrame) -> None:
        names = [c.split()[0] for c in _SCHEMAS[table].split(", ")]
        rows.select(*names).write.parquet(f"{self.root}/{part}/{table}")


def party_register(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Split the flat registry into parties and their roles on aircraft; returns every role with its party.

    Names that differ only in case, spacing or Unicode composition are one party. With the ``root`` of an
    earlier run the register stored there is extended, and its party ids stay the same.
    """
    reg = RegistryData(spark, folder)
    register = PartyRegister(spark, root or scratch_dir(spark, "register"))
    register.add(representatives(reg.keyed, reg.spec.targets))
    return register.roles().join(register.parties(), "party_id").select(
        "party_id", "party_key", "role", "reg_key", "address", "first_seen", "last_seen", "current")
