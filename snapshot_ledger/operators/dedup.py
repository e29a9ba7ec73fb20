"""First sightings and unseen records, under either NULL rule.

``nulls='distinct'`` is a SQL UNIQUE constraint on nullable columns: a row with
any NULL never equals another row, so it is always new. ``nulls='equal'``
treats NULL as one value, as ``dropDuplicates`` does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_ledger.spec import NULLS_DISTINCT, NULLS_EQUAL


def has_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def first_seen(df: DataFrame, keys, order_col: str, nulls: str = NULLS_DISTINCT, out_col: str | None = None) -> DataFrame:
    """One row per distinct key tuple with the least ``order_col``; rows with a NULL key stay whole when nulls are distinct."""
    out_col = out_col or order_col
    keys = list(keys)
    if nulls == NULLS_EQUAL:
        return df.groupBy(*keys).agg(F.min(order_col).alias(out_col))
    if nulls != NULLS_DISTINCT:
        raise ValueError(f"nulls must be '{NULLS_DISTINCT}' or '{NULLS_EQUAL}'")
    nn = df.where(~has_null(keys)).groupBy(*keys).agg(F.min(order_col).alias(out_col))
    wn = df.where(has_null(keys)).select(*keys, F.col(order_col).alias(out_col))
    return nn.unionByName(wn)


def distinct_records(df: DataFrame, keys, nulls: str = NULLS_DISTINCT) -> DataFrame:
    """Distinct key tuples; under 'distinct' nulls every row with a NULL is kept, repeats included."""
    keys = list(keys)
    if nulls == NULLS_EQUAL:
        return df.select(*keys).distinct()
    return df.where(~has_null(keys)).select(*keys).distinct().unionByName(df.where(has_null(keys)).select(*keys))


def record_digest(keys) -> Column:
    """128-bit digest that equal key tuples share, NULLs being equal to each other.

    Each value goes in with its length, so neither a NULL and an empty text nor shifted values can be confused.
    """
    texts = [F.col(k).cast("string") for k in keys]
    parts = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.md5(F.concat(*parts)))


def new_records(batch: DataFrame, existing: DataFrame, keys, nulls: str = NULLS_DISTINCT) -> DataFrame:
    """Batch rows that equal no existing row.

    Of the existing side only 16-byte digests are shuffled, each once per task that holds it, however
    wide its rows are and however many the batch has.
    """
    digest = record_digest(keys)
    if nulls != NULLS_EQUAL:
        digest = F.when(~has_null(keys), digest)
    known = existing.select(digest.alias("_digest")).where("_digest is not null").distinct()
    return batch.withColumn("_digest", digest).join(known, "_digest", "left_anti").drop("_digest")
