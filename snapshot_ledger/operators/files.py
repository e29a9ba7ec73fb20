"""Landed files: which file is on disk per path, and the rows that belong to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_ledger.functions.dates import snapshot_date
from snapshot_ledger.functions.keys import section_of

_PARTS = ("year", "month", "day")


def current_files(files: DataFrame) -> DataFrame:
    """(path, file_id, landed_at, replaced): the latest landing of each path wins, ties to the larger id.

    One hash aggregate on ``path``; the partial aggregate runs before the
    shuffle, so a path landed many times costs one row per map task.
    """
    g = files.groupBy("path").agg(
        F.max(F.struct("landed_at", "file_id")).alias("cur"), F.count(F.lit(1)).alias("n")
    )
    return g.select(
        "path",
        F.col("cur.file_id").alias("file_id"),
        F.col("cur.landed_at").alias("landed_at"),
        (F.col("n") - 1).alias("replaced"),
    )


def current_file_info(files: DataFrame, extra=()) -> DataFrame:
    """Current files with their partition values, snapshot_date and section.

    Only the pick's own columns (and ``extra`` ones, such as the header) ride
    through the aggregate, so the common path stays narrow.
    """
    present = [c for c in (*_PARTS, *extra) if c in files.columns]
    g = files.groupBy("path").agg(F.max(F.struct("landed_at", "file_id", *present)).alias("cur"))
    out = g.select("path", *[F.col(f"cur.{c}").alias(c) for c in ("file_id", "landed_at", *present)])
    return out.withColumn("snapshot_date", snapshot_date(F.col("year"), F.col("month"), F.col("day"))).withColumn(
        "section", section_of(F.col("path"))
    )


def rows_of_current_files(rows: DataFrame, info: DataFrame, carry=("snapshot_date", "landed_at", "section", "path")) -> DataFrame:
    """Rows whose file is current, with the file's metadata attached.

    The file table has one row per file, so the planner (with AQE) turns this
    into a broadcast hash join when it is small and a shuffle join otherwise.
    """
    return rows.join(info.select("file_id", *carry), "file_id", "inner")
