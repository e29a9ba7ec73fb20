"""Bounded-memory summaries: heavy hitters and exact-quota sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Random numbers of a group's rows are counted in so many bins to find where its quota ends.
BINS = 4096


def heavy_hitters(df: DataFrame, key: str, top: int = 20, counters: int = 20_000, min_share: float = 0.0) -> DataFrame:
    """The ``top`` most frequent non-NULL values of ``key`` with estimated counts, in one pass and bounded memory.

    ``counters`` values are tracked at once. Values below ``min_share`` of all rows, NULLs
    included, are left out.
    """
    found = df.agg(F.count(F.lit(1)).alias("_rows"), F.expr(f"approx_top_k(`{key}`, {top + 1}, {counters})").alias("_top"))
    items = found.select("_rows", F.inline("_top")).where(F.col("item").isNotNull() & (F.col("count") >= min_share * F.col("_rows")))
    return items.orderBy(F.col("count").desc(), "item").limit(top).select(F.col("item").alias(key), "count")


def sample_per_group(df: DataFrame, group: str, fraction: float, seed: int) -> DataFrame:
    """Exactly ceil(fraction * n) rows per group, uniformly without replacement.

    A row's random number is a hash of the seed, its values and its number among equal rows, so the
    sample depends on nothing but the data and the seed. The rows with a group's least numbers are
    drawn. Counts per bin of these numbers show in which bin the quota ends; rows are ranked within
    bins only, so a large group is spread over many tasks.
    """
    columns = df.columns
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    rows = copies.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
    rows = rows.withColumn("_u", F.xxhash64(F.lit(seed), *columns, "_copy")).withColumn("_bin", F.pmod("_u", F.lit(BINS)))
    of_group = Window.partitionBy(group)
    earlier = of_group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = rows.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_bin", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.ceil(F.sum("_n").over(of_group) * F.lit(fraction)).alias("_quota")
    )
    near = rows.join(bins.where("_before < _quota"), [group, "_bin"])
    rank = F.row_number().over(Window.partitionBy(group, "_bin").orderBy("_u", *columns, "_copy"))
    return near.withColumn("_rank", rank).where("_before + _rank <= _quota").select(*columns)
