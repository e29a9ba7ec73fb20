"""Bounded samples of labelled documents, split into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id: Column | str, folds: int, fold: int) -> Column:
    """True for the rows that no model may learn from: one fold of the id's checksum."""
    return F.crc32(F.coalesce((F.col(id) if isinstance(id, str) else id).cast("string"), F.lit("")).cast("binary")) % folds == fold


def sample(docs: DataFrame, labels: DataFrame, id: str, text: str, label: str, most: int) -> DataFrame:
    """(label, weight, text) of at most ``most`` documents of each class, chosen by a hash of the id.

    ``weight`` is the number of labelled documents that one of the sample stands for. The chosen
    ids are few enough to broadcast; the texts stay distributed.
    """
    texts = docs.select(F.col(id).alias("_id"), F.col(text).alias("text"))
    known = labels.select(F.col(id).alias("_id"), F.col(label).cast("int").alias("label")).dropna().distinct()
    counts = {r["label"]: r["count"] for r in known.where(F.col("label").isin(0, 1)).groupBy("label").count().collect()}
    parts = [
        known.where(F.col("label") == k).orderBy(F.xxhash64("_id"), "_id").limit(most).withColumn("weight", F.lit(max(1.0, n / most)))
        for k, n in sorted(counts.items())
    ]
    if not parts:
        return texts.select(F.lit(0).alias("label"), F.lit(1.0).alias("weight"), "text").limit(0)
    chosen = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return texts.join(F.broadcast(chosen), "_id").select("label", "weight", "text")
