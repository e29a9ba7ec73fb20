"""Exact set-similarity join on character trigrams (Jaccard), by prefix filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshot_ledger.session import checkpoint_root


def trigrams(text: Column) -> Column:
    """Distinct character 3-grams of the text padded with one space at both ends."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))), lambda i: F.substring(padded, i, 3))
    )


def jaccard(a: Column, b: Column) -> Column:
    return (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).cast("double")


def gram_bits(grams: Column) -> list[Column]:
    """128 bits in two numbers: each gram sets one. Sets differ in at least as many grams as their bits."""
    spot = lambda g: F.pmod(F.xxhash64(g), F.lit(128)).cast("int")

    def word(low: int) -> Column:
        bit = lambda g: F.when(spot(g).between(low, low + 63), F.call_function("shiftleft", F.lit(1).cast("bigint"), spot(g) - F.lit(low))).otherwise(F.lit(0).cast("bigint"))
        return F.aggregate(grams, F.lit(0).cast("bigint"), lambda bits, g: bits.bitwiseOR(bit(g)))

    return [word(0), word(64)]


def candidate_pairs(sets: DataFrame, t_num: int, scale: int) -> DataFrame:
    """Pairs (a < b) of ``sets`` (k, g: its grams, n: their number) that may have a Jaccard similarity of t_num/scale or more.

    Names that share a rare gram are compared by their sizes and bits inside the join, so only pairs
    that are nearly alike leave it, however many names share the gram.
    """
    sets = sets.select("k", "g", "n", *[c.alias(f"w{i}") for i, c in enumerate(gram_bits(F.col("g")))])
    freq = sets.select(F.explode("g").alias("tok")).groupBy("tok").agg(F.count(F.lit(1)).alias("f"))
    toks = sets.select("k", "n", "w0", "w1", F.explode("g").alias("tok")).join(freq, "tok")
    need = ((F.col("n") * F.lit(t_num) + F.lit(scale - 1)) / F.lit(scale)).cast("int")  # ceil(t * n)
    rarest_first = Window.partitionBy("k").orderBy("f", "tok")
    ranked = toks.withColumn("_rk", F.row_number().over(rarest_first)).where(F.col("_rk") <= F.col("n") - need + 1)
    a, b = (ranked.select("tok", F.col("k").alias(x), *[F.col(c).alias(c + x) for c in ("n", "w0", "w1")]) for x in "ab")
    band = (F.col("a") < F.col("b")) & (F.col("na") * F.lit(scale) >= F.col("nb") * F.lit(t_num)) & (
        F.col("nb") * F.lit(scale) >= F.col("na") * F.lit(t_num)
    )
    apart = F.bit_count(F.col("w0a").bitwiseXOR(F.col("w0b"))) + F.bit_count(F.col("w1a").bitwiseXOR(F.col("w1b")))
    # Jaccard >= t means that at most (1 - t) / (1 + t) of all grams of both sets are in one only.
    near = apart * F.lit(scale + t_num) <= (F.col("na") + F.col("nb")) * F.lit(scale - t_num)
    return a.join(b, (a["tok"] == b["tok"]) & band & near).select("a", "b").distinct()


def similar_pairs(keys: DataFrame, key: str, threshold: float, scale: int = 1000) -> DataFrame:
    """All pairs (a < b) whose trigram Jaccard similarity is at least ``threshold``, with the exact value.

    Prefix filtering: tokens are ordered rarest first; two sets with Jaccard >= t
    must share a token among the first |x| - ceil(t*|x|) + 1 tokens of each, and
    their sizes lie within a factor t. Candidates are pairs sharing a prefix
    token inside that size band whose bits don't rule them out; each is then scored exactly. No pair at or
    above the threshold is missed.
    """
    t_num = int(round(threshold * scale))
    sets = keys.select(F.col(key).alias("k")).distinct().select("k", trigrams(F.col("k")).alias("g"))
    # One row per distinct key, read four times below: materialise it once.
    checkpoint_root(keys.sparkSession)
    sets = sets.withColumn("n", F.size("g")).checkpoint()
    cand = candidate_pairs(sets, t_num, scale)
    ga = sets.select(F.col("k").alias("a"), F.col("g").alias("ga"))
    gb = sets.select(F.col("k").alias("b"), F.col("g").alias("gb"))
    scored = cand.join(ga, "a").join(gb, "b").select("a", "b", jaccard(F.col("ga"), F.col("gb")).alias("similarity"))
    return scored.where(F.col("similarity") >= F.lit(threshold))

