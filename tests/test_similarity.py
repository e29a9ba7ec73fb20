"""Candidates of the trigram similarity join."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from snapshot_ledger.operators.similarity import candidate_pairs, trigrams


def test_names_that_share_only_a_rare_part_are_no_candidates(spark):
    # Made-up names: the common code is the rarest part of each.
    words = [f"{chr(65 + i) * 3}{chr(66 + i) * 3}{chr(75 - i % 9) * 4}" for i in range(20)]
    names = spark.createDataFrame([(f"{w} {w[::-1]} Q7Q",) for w in words] + [(f"{words[0]} {words[0][::-1]} Q7Q",)], "k string").distinct()
    sets = names.select("k", trigrams(F.col("k")).alias("g")).withColumn("n", F.size("g"))
    pairs = {(r.a, r.b) for r in candidate_pairs(sets, 850, 1000).collect()}
    grams = {r.k: set(r.g) for r in sets.collect()}
    assert len(pairs) < 19
    for a, b in itertools.combinations(sorted(grams), 2):
        assert (a, b) in pairs or len(grams[a] & grams[b]) < 0.85 * len(grams[a] | grams[b])
