"""Approximate counts, samples, clusters, name matching and models: checked against exact or brute-force answers."""

from __future__ import annotations

import itertools
import math
import os
import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from snapshot_ledger.operators.similarity import similar_pairs
from snapshot_ledger.plans import insights
from snapshot_ledger.plans.context import RegistryData
from snapshot_ledger.session import scratch_dir
from snapshot_ledger.sources.fetch import fetch_urls
from tests.conftest import duck

CURRENT = """
WITH ranked AS (SELECT f.*, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn FROM registry_files f)
SELECT r.* FROM registry_rows r JOIN ranked c ON r.file_id = c.file_id AND c.rn = 1
"""


def owner_key(v: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", v)).strip().upper()


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {r.snapshot_date: r.est_registrations for r in insights.approx_distinct_registrations(spark, sf001).collect()}
    exact = duck(sf001).sql(
        "WITH c AS (" + CURRENT + "), f AS (SELECT * FROM registry_files) "
        "SELECT make_date(c.year, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(c.month)), c.day) d, "
        "count(DISTINCT nullif(replace(upper(trim(coalesce(immatriculation, ''))), '-', ''), '')) FROM c GROUP BY 1"
    ).fetchall()
    assert len(exact) == len(est)
    for d, n in exact:
        assert abs(est[d] - n) <= 0.05 * n


def test_top_owners_guarantees(spark, sf001):
    got = {r.owner_key: r.est_rows for r in insights.approx_top_owners(spark, sf001).collect()}
    rows = duck(sf001).sql(CURRENT).df()
    truth = rows["proprietaire"].dropna().map(owner_key).value_counts()
    total = int(rows["proprietaire"].notna().sum())
    assert len(got) <= 20
    for k, n in truth.items():
        if n >= 0.05 * total:
            assert k in got
    for k, est in got.items():
        assert truth[k] >= 0.005 * total and abs(est - truth[k]) <= 0.02 * truth[k]


def test_audit_sample_quota_subset_and_reproducible(spark, sf001):
    a = insights.audit_sample(spark, sf001).toPandas()
    b = insights.audit_sample(spark, sf001).toPandas()
    rows = duck(sf001).sql(CURRENT).df()
    sizes = rows.groupby("file_id").size()
    drawn = a.groupby("file_id").size()
    assert set(drawn.index) == set(sizes.index)
    for fid, n in sizes.items():
        assert drawn[fid] == math.ceil(0.01 * n)
    cols = list(a.columns)

    def key(df):
        return sorted(map(str, df[cols].itertuples(index=False)))

    assert key(a) == key(b)
    pool = pd.Series(map(str, rows[cols].itertuples(index=False))).value_counts()
    for val, n in pd.Series(map(str, a[cols].itertuples(index=False))).value_counts().items():
        assert pool[val] >= n


def test_owner_clusters_match_union_find(spark, sf001):
    got = {r.party: (r.cluster, r.size) for r in insights.owner_clusters(spark, sf001).collect()}
    rows = duck(sf001).sql(CURRENT).df()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for rec in rows[["proprietaire", "locataire", "creancier_hypotheque"]].itertuples(index=False):
        ps = [owner_key(v) for v in rec if v is not None and owner_key(v) != ""]
        for p in ps:
            parent.setdefault(p, p)
        for x, y in zip(ps, ps[1:]):
            rx, ry = find(x), find(y)
            if rx != ry:
                parent[max(rx, ry)] = min(rx, ry)
    comps: dict[str, list[str]] = {}
    for p in parent:
        comps.setdefault(find(p), []).append(p)
    want = {p: (min(ms), len(ms)) for ms in comps.values() for p in ms}
    assert got == want


def test_similar_pairs_match_brute_force(spark, sf001):
    keys = sorted({owner_key(v) for v in duck(sf001).sql(CURRENT).df()["proprietaire"].dropna()} - {""})

    def grams(s):
        p = f" {s} "
        return {p[i:i + 3] for i in range(len(p) - 2)}

    g = {k: grams(k) for k in keys}
    want = {(a, b): len(g[a] & g[b]) / len(g[a] | g[b]) for a, b in itertools.combinations(keys, 2)}
    want = {k: v for k, v in want.items() if v >= 0.7}
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {(r.a, r.b): r.similarity for r in similar_pairs(df, "k", 0.7).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in got)


def test_fuzzy_owner_matching_threshold(spark, sf001):
    out = insights.fuzzy_owner_matching(spark, sf001)
    assert out.where((F.col("similarity") < 0.85) | (F.col("owner_a") >= F.col("owner_b"))).count() == 0


def test_deregistration_model_held_out(spark, sf0001):
    model, auc, feats = insights.deregistration_model(RegistryData(spark, sf0001))
    assert 0.0 <= auc <= 1.0
    risk = insights.deregistration_risk(spark, sf0001)
    assert risk.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    assert risk.count() == risk.select("reg_key").distinct().count() > 0


def test_fetch_urls_keeps_failures(spark):
    root = scratch_dir(spark, "t-fetch")
    page = os.path.join(root, "p.html")
    with open(page, "wb") as fh:
        fh.write(b"<a href='x.csv'>x</a>")
    df = spark.createDataFrame([(1, "file://" + page), (2, "file://" + root + "/missing.html"), (3, "ftp://x/y"), (4, None)],
                               "id long, url string")
    got = {r.id: r for r in fetch_urls(df, "url", timeout=2, schemes=("file",)).collect()}
    assert got[1].content == b"<a href='x.csv'>x</a>" and got[1].error is None
    assert got[2].content is None and got[2].error
    assert got[3].error.startswith("scheme not allowed") and got[4].error == "no url"


def test_audit_sample_depends_on_rows_and_seed_only(spark, sf0001, tmp_path):
    for table in ("registry_rows", "registry_files"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(5).write.parquet(f"{tmp_path}/{table}.parquet")
    a, b = (sorted(map(str, insights.audit_sample(spark, folder).collect())) for folder in (sf0001, str(tmp_path)))
    assert a == b


def test_risk_features_are_stored_once(spark, sf0001):
    _, _, feats = insights.deregistration_model(RegistryData(spark, sf0001))
    assert feats.inputFiles() and all("/features/" in f for f in feats.inputFiles())
