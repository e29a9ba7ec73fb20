"""Landing-area jobs: write and re-read snapshots, infer the table schema, list partitions, report drift."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.functions.casts import is_int64_text
from snapshot_ledger.plans.context import RegistryData
from snapshot_ledger.session import scratch_dir
from snapshot_ledger.sources import landing


def land_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Land every current file's rows as dated CSV folders, rewrite the latest day, and read the area back."""
    reg = RegistryData(spark, folder)
    cols = reg.spec.sources
    rows = reg.current_rows.select(*cols, "year", "month", "day")
    root = scratch_dir(spark, "landing")
    landing.write_snapshots(rows, root, cols)
    # A same-day rerun: the latest day is written again and replaces only its own folder.
    landing.write_snapshots(reg.in_latest(rows), root, cols)
    return landing.read_snapshots(spark, root, cols)


def header_fields() -> Column:
    """The header split on its file's delimiter, taken literally and not as a pattern."""
    return F.split("header", F.concat(F.lit(r"\Q"), "delimiter", F.lit(r"\E")))


def header_names(files: DataFrame) -> DataFrame:
    """(file_id, landed_at, pos, column_name): each file's header split on its delimiter, trimmed, lower-cased."""
    split = files.select("file_id", "landed_at", F.posexplode(header_fields()).alias("p", "raw"))
    return split.select("file_id", "landed_at", (F.col("p") + 1).cast("int").alias("pos"), F.lower(F.trim("raw")).alias("column_name"))


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column names of the landed files with a position and an inferred type, as a crawler derives them."""
    reg = RegistryData(spark, folder)
    names = header_names(reg.current_with_dialect.select("file_id", "landed_at", "header", "delimiter"))
    first = names.groupBy("column_name").agg(F.min(F.struct("landed_at", "file_id", "pos")).alias("f")).select(
        "column_name", F.col("f.pos").alias("pos")
    )
    data_cols = [c for c in reg.rows.columns if c not in ("file_id", "year", "month", "day")]
    checks = []
    for c in data_cols:
        v = F.col(c)
        filled = v.isNotNull() & (F.trim(v) != "")
        checks += [F.count_if(filled).alias(f"{c}__n"), F.count_if(filled & ~is_int64_text(v)).alias(f"{c}__bad")]
    stats = reg.current_rows.agg(*checks)
    typed = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c.lower()).alias("column_name"),
                        F.when((F.col(f"{c}__n") > 0) & (F.col(f"{c}__bad") == 0), "bigint").otherwise("string").alias("t"),
                    )
                    for c in data_cols
                ]
            )
        ).alias("x")
    ).select("x.column_name", "x.t")
    return first.join(F.broadcast(typed), "column_name", "left").select(
        "column_name", "pos", F.coalesce("t", F.lit("string")).alias("data_type")
    )


def register_partitions(spark: SparkSession, folder: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """Register every landed day in the catalog table over ``root``, and return the registered days with their file counts.

    Daily runs pass the same ``table`` and ``root``, the folder above the files' paths: each adds the days that landed since. Without a
    name the table lasts only as long as the job.
    """
    reg = RegistryData(spark, folder)
    loc = F.regexp_replace(F.col("path"), "/[^/]*$", "")
    days = reg.current.groupBy("year", "month", "day").agg(F.min(loc).alias("location"), F.count(F.lit(1)).alias("files"))
    name = table or f"landed_{uuid.uuid4().hex[:12]}"
    landing.add_partitions(spark, name, root or scratch_dir(spark, "catalog"), reg.spec.sources, days)
    listed = spark.sql(f"SHOW PARTITIONS {name}")
    if table is None:
        spark.sql(f"DROP TABLE {name}")
    held = listed.select(F.str_to_map("partition", F.lit("/"), F.lit("=")).alias("p"))
    held = held.select(F.col("p.year").cast("int").alias("year"), F.col("p.month").alias("month"), F.col("p.day").cast("int").alias("day"))
    return days.join(held, ["year", "month", "day"], "left_semi")


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, header columns added, missing or moved against the pinned mapping."""
    reg = RegistryData(spark, folder)
    pinned = {r.source.strip().lower(): r.position for r in reg.spec.rules}
    pin_map = F.create_map(*[x for k, v in pinned.items() for x in (F.lit(k), F.lit(v))])
    files = reg.current_with_dialect.select("file_id", F.transform(header_fields(), lambda s: F.lower(F.trim(s))).alias("names"))
    seen = files.select("file_id", F.posexplode("names").alias("p", "column_name")).select(
        "file_id", "column_name", (F.col("p") + 1).cast("int").alias("position"), F.element_at(pin_map, F.col("column_name")).alias("_pin")
    )
    present = seen.select(
        "file_id", "column_name",
        F.when(F.col("_pin").isNull(), "added").when(F.col("_pin") != F.col("position"), "moved").alias("change"),
        "position",
    ).where(F.col("change").isNotNull())
    pinned_names = F.array(*[F.lit(k) for k in pinned])
    missing = files.select(
        "file_id", F.explode(F.filter(pinned_names, lambda p: ~F.array_contains(F.col("names"), p))).alias("column_name")
    ).select("file_id", "column_name", F.lit("missing").alias("change"), F.lit(None).cast("int").alias("position"))
    return present.unionByName(missing)
