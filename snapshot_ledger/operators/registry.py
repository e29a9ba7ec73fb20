"""Aircraft-level views of the snapshot history.

An aircraft is identified by ``reg_key`` (registration trimmed, upper-cased,
hyphens removed). In each snapshot an aircraft has one representative row:
the row from the latest-landed file, ties broken by the smallest 13-tuple.
All operators here group by reg_key (one aircraft's history is bounded by the
number of snapshots) or aggregate with partial aggregation first, so a hot
owner or manufacturer does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshot_ledger.functions.keys import party_key, strip_ws


def representatives(keyed: DataFrame, cols) -> DataFrame:
    """(snapshot_date, reg_key, cols...): one row per aircraft and snapshot."""
    cols = list(cols)
    k = keyed.where((F.col("reg_key") != "") & F.col("snapshot_date").isNotNull())
    order = F.struct((-F.unix_micros(F.col("landed_at"))).alias("_o"), *[F.col(c) for c in cols])
    picked = k.groupBy("snapshot_date", "reg_key").agg(F.min(order).alias("r"))
    return picked.select("snapshot_date", "reg_key", *[F.col(f"r.{c}").alias(c) for c in cols])


def merge_current(reps: DataFrame, cols) -> DataFrame:
    """Current state per aircraft after upserting every snapshot in date order (never deleting)."""
    cols = list(cols)
    g = reps.groupBy("reg_key").agg(
        F.max(F.struct("snapshot_date", *cols)).alias("last"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )
    return g.select("reg_key", *[F.col(f"last.{c}").alias(c) for c in cols], "first_seen", "last_seen")


def upsert_current(current: DataFrame, snapshot_reps: DataFrame, cols) -> DataFrame:
    """Upsert one snapshot's representatives into a current-state table keyed by reg_key.

    Keys in the snapshot take its values and extend last_seen; keys absent from
    it keep theirs. Folding this over snapshots in date order gives
    ``merge_current`` of all of them.
    """
    cols = list(cols)
    new = snapshot_reps.select(
        "reg_key", *[F.col(c).alias(f"_n_{c}") for c in cols], F.col("snapshot_date").alias("_n_date")
    )
    j = current.join(new, "reg_key", "full_outer")
    has_new = F.col("_n_date").isNotNull()
    return j.select(
        "reg_key",
        *[F.when(has_new, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in cols],
        F.coalesce(F.col("first_seen"), F.col("_n_date")).alias("first_seen"),
        F.when(has_new, F.col("_n_date")).otherwise(F.col("last_seen")).alias("last_seen"),
    )


def version_intervals(reps: DataFrame, cols) -> DataFrame:
    """Validity intervals: consecutive representatives with equal values form one version."""
    cols = list(cols)
    w = Window.partitionBy("reg_key").orderBy("snapshot_date")
    rec = F.struct(*cols)
    starts = reps.withColumn("_prev", F.lag(rec).over(w)).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(rec)
    )
    return starts.select(
        "reg_key",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(w).alias("valid_to"),
        *cols,
    )


def ownership_changes(reps: DataFrame) -> DataFrame:
    """Consecutive appearances of an aircraft whose normalised owner differs."""
    w = Window.partitionBy("reg_key").orderBy("snapshot_date")
    o = reps.select("reg_key", "snapshot_date", party_key(F.col("owner_lessor")).alias("owner_key"))
    o = o.withColumn("from_owner", F.lag("owner_key").over(w)).withColumn("_had", F.lag("snapshot_date").over(w))
    return o.where(F.col("_had").isNotNull() & ~F.col("from_owner").eqNullSafe(F.col("owner_key"))).select(
        "reg_key", F.col("snapshot_date").alias("changed_on"), "from_owner", F.col("owner_key").alias("to_owner")
    )


def competition_rank(df: DataFrame, value_col: str, out_col: str = "rank") -> DataFrame:
    """rank = 1 + number of rows with a greater value, without a global sort.

    Ranks come from a histogram of the values: there are at most sqrt(2N)
    distinct counts among N counted items, so the histogram is small enough to
    rank in one task and broadcast back.
    """
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(value_col, (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias(out_col))
    return df.join(F.broadcast(hist), value_col)


def not_blank(col: Column) -> Column:
    return F.coalesce(strip_ws(col), F.lit("")) != ""


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (an aggregate) to every row, as scalar subqueries.

    Each subquery runs once and its value is used like a literal, so no join
    is planned; an empty frame gives NULL.
    """
    return df.withColumns({c: scalar.select(c).scalar() for c in scalar.columns})
