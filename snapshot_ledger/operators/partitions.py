"""Snapshot partitions: listing, picking the latest, and filtering by partition values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = ["year", "month", "day"]


def snapshot_partitions(rows: DataFrame) -> DataFrame:
    """(year, month, day, snapshot_date, rows) of partitions holding at least one row."""
    return rows.groupBy(*PARTS, "snapshot_date").agg(F.count(F.lit(1)).alias("rows"))


def list_partitions(rows: DataFrame, cols=("month", "day")) -> DataFrame:
    """Distinct partition values that hold rows (partial + final hash aggregate)."""
    return rows.select(*cols).distinct()


def latest_partition(parts: DataFrame) -> DataFrame:
    """The partition with the greatest calendar date; no row when there are none."""
    return parts.where(F.col("snapshot_date").isNotNull()).orderBy(F.col("snapshot_date").desc()).limit(1)


def latest_partition_lexical(parts: DataFrame) -> DataFrame:
    """Partitions chosen the way a sort of partition strings chooses: greatest month text, then day, any year."""
    best = parts.agg(F.max(F.struct("month", "day")).alias("b")).select(
        F.col("b.month").alias("month"), F.col("b.day").alias("day")
    )
    return parts.join(F.broadcast(best), ["month", "day"], "left_semi")


def filter_partition(df: DataFrame, **values) -> DataFrame:
    """Rows whose partition columns equal the given values; columns not named are not tested."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def rows_in(rows: DataFrame, parts: DataFrame, cols=PARTS) -> DataFrame:
    """Rows of the chosen partitions.

    ``parts`` is a pick of a few partitions (one date, or one date per year),
    so it is broadcast; on a table partitioned by these columns the join also
    prunes partitions dynamically.
    """
    return rows.join(F.broadcast(parts.select(*cols)), list(cols), "left_semi")
