"""Approximate counts, audit samples, party clusters, name matching and risk models over the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_ledger.functions.keys import party_key
from snapshot_ledger.operators import registry as ops
from snapshot_ledger.operators.dedup import record_digest
from snapshot_ledger.operators.graph import connected_components
from snapshot_ledger.operators.similarity import similar_pairs
from snapshot_ledger.operators.sketches import heavy_hitters, sample_per_group
from snapshot_ledger.plans.context import RegistryData
from snapshot_ledger.session import checkpoint_root, scratch_dir


def approx_distinct_registrations(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per snapshot (relative standard deviation ``rsd``)."""
    k = RegistryData(spark, folder).keyed.where(F.col("snapshot_date").isNotNull())
    return k.groupBy("snapshot_date").agg(
        F.approx_count_distinct(F.when(F.col("reg_key") != "", F.col("reg_key")), rsd).cast("double").alias("est_registrations")
    )


def approx_top_owners(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The heaviest owners by rows across all snapshots, found with bounded-memory summaries."""
    rows = RegistryData(spark, folder).current_rows
    owners = rows.select(party_key(F.col("proprietaire")).alias("owner_key"))
    hh = heavy_hitters(owners, "owner_key", top=top, min_share=0.02)
    return hh.select("owner_key", F.col("count").cast("double").alias("est_rows"))


def audit_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 20240930) -> DataFrame:
    """Exactly ceil(fraction * n) rows of each current file, drawn reproducibly without replacement."""
    reg = RegistryData(spark, folder)
    current = reg.rows.join(reg.current.select("file_id"), "file_id", "left_semi")
    drawn = sample_per_group(current, "file_id", fraction, seed)
    return drawn.select("file_id", "immatriculation", "constructeur", "modele", "numero_serie", "proprietaire", "year", "month", "day")


def owner_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Owners, lessees and creditors grouped into connected clusters of parties sharing records."""
    m = RegistryData(spark, folder).mapped
    # Distinct raw triples first, so each spelling is normalised once.
    raw = m.select("owner_lessor", "beneficiary", "creditor").distinct()
    parties = raw.select(
        party_key(F.col("owner_lessor")).alias("o"), party_key(F.col("beneficiary")).alias("b"), party_key(F.col("creditor")).alias("c")
    ).distinct()
    # Read once for the nodes and three times for the edges: materialise it once.
    checkpoint_root(spark)
    parties = parties.checkpoint()
    nodes = parties.select(F.explode(F.array("o", "b", "c")).alias("node")).where(F.col("node") != "").distinct()
    pairs = [("o", "b"), ("o", "c"), ("b", "c")]
    edges = None
    for x, y in pairs:
        e = parties.where((F.col(x) != "") & (F.col(y) != "")).select(F.col(x).alias("src"), F.col(y).alias("dst"))
        edges = e if edges is None else edges.unionByName(e)
    comp = connected_components(nodes, edges.distinct())
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("party"), F.col("component").alias("cluster"), "size")


def fuzzy_owner_matching(spark: SparkSession, folder: str, threshold: float = 0.85) -> DataFrame:
    """Pairs of owner names whose trigram Jaccard similarity reaches ``threshold`` (exact join, no misses)."""
    rows = RegistryData(spark, folder).current_rows
    # Normalise each distinct spelling once, not once per row.
    raw = rows.select("proprietaire").distinct()
    keys = raw.select(party_key(F.col("proprietaire")).alias("owner_key")).where(F.col("owner_key") != "")
    pairs = similar_pairs(keys, "owner_key", threshold)
    return pairs.select(F.col("a").alias("owner_a"), F.col("b").alias("owner_b"), "similarity")


def _robust_scale(mad):
    """MAD scaled to a normal standard deviation, floored at one row."""
    return F.greatest(F.lit(1.4826) * mad, F.lit(1.0))


def snapshot_volume_anomaly(spark: SparkSession, folder: str, z: float = 3.5, min_history: int = 5) -> DataFrame:
    """Flag section snapshots whose size or change rate departs from that section's earlier snapshots.

    Per section, each snapshot is compared with the median and median absolute
    deviation of the snapshots before it (so a snapshot can be checked before it
    is loaded); a robust z-score above ``z`` on rows or on the change in rows
    flags it.
    """
    reg = RegistryData(spark, folder)
    per_file = reg.current_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    f = reg.current.where(F.col("snapshot_date").isNotNull()).select("file_id", "section", "snapshot_date").join(per_file, "file_id", "left")
    f = f.withColumn("rows", F.coalesce("rows", F.lit(0)))
    w = Window.partitionBy("section").orderBy("snapshot_date")
    f = f.withColumn("change", F.col("rows") - F.lag("rows").over(w))
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    f = (
        f.withColumn("n_prior", F.count(F.lit(1)).over(prior))
        .withColumn("med_rows", F.percentile_approx("rows", 0.5, 10000).over(prior))
        .withColumn("med_change", F.percentile_approx("change", 0.5, 10000).over(prior))
    )
    f = f.withColumn("_dev_rows", F.abs(F.col("rows") - F.col("med_rows"))).withColumn(
        "_dev_change", F.abs(F.col("change") - F.col("med_change"))
    )
    f = f.withColumn("mad_rows", F.percentile_approx(F.abs(F.col("rows") - F.col("med_rows")), 0.5, 10000).over(prior))
    f = f.withColumn("score_rows", F.col("_dev_rows") / _robust_scale(F.col("mad_rows")))
    f = f.withColumn("mad_change", F.percentile_approx(F.abs(F.col("change") - F.col("med_change")), 0.5, 10000).over(prior))
    f = f.withColumn("score_change", F.col("_dev_change") / _robust_scale(F.col("mad_change")))
    flag = (F.col("n_prior") >= min_history) & ((F.col("score_rows") > z) | (F.coalesce(F.col("score_change"), F.lit(0.0)) > z))
    return f.select(
        "section", "snapshot_date", "file_id", "rows", "change",
        F.col("med_rows").alias("expected_rows"),
        F.round("score_rows", 3).alias("score_rows"), F.round("score_change", 3).alias("score_change"),
        flag.alias("anomaly"),
    )


RISK_FEATURES = ["tenure_days", "appearances", "owner_changes", "versions", "has_creditor", "seized", "has_lessee", "gap_before"]


def risk_features(reg: RegistryData, horizon: int = 3) -> DataFrame:
    """One row per aircraft and snapshot: history-only features and whether it left within ``horizon`` snapshots.

    ``left`` is NULL where fewer than ``horizon`` later snapshots exist (no label yet).
    """
    reps = ops.representatives(reg.keyed, reg.spec.targets)
    dates = reg.current.where(F.col("snapshot_date").isNotNull()).select("snapshot_date").distinct()
    # Snapshot dates are one per run day, so numbering them is a small, calendar-bounded step.
    idx = dates.withColumn("t", F.row_number().over(Window.orderBy("snapshot_date")))
    last_t = idx.agg(F.max("t").alias("_last"))
    r = reps.join(F.broadcast(idx), "snapshot_date")
    w = Window.partitionBy("reg_key").orderBy("t")
    # Histories are compared by digests, so no text is shuffled a second time.
    r = r.select(
        "reg_key", "snapshot_date", "t",
        F.unhex(F.md5(party_key(F.col("owner_lessor")))).alias("_owner"),
        record_digest(reg.spec.targets).alias("_record"),
        ops.not_blank(F.col("creditor")).cast("double").alias("has_creditor"),
        ops.not_blank(F.col("seizing_entity")).cast("double").alias("seized"),
        ops.not_blank(F.col("beneficiary")).cast("double").alias("has_lessee"),
    )
    r = (
        r.withColumn("_first", F.min("snapshot_date").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("appearances", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double"))
        .withColumn("_oc", F.when(F.lag("_owner").over(w).isNotNull() & (F.lag("_owner").over(w) != F.col("_owner")), 1).otherwise(0))
        .withColumn("_vc", F.when(~F.lag("_record").over(w).eqNullSafe(F.col("_record")), 1).otherwise(0))
        .withColumn("owner_changes", F.sum("_oc").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double"))
        .withColumn("versions", (F.lit(1) + F.sum("_vc").over(w.rowsBetween(Window.unboundedPreceding, 0))).cast("double"))
        .withColumn("gap_before", F.coalesce(F.col("t") - F.lag("t").over(w), F.lit(0)).cast("double"))
        .withColumn("_next", F.lead("t").over(w))
    )
    r = ops.with_scalar(r, last_t)
    left = F.when(F.col("t") + F.lit(horizon) <= F.col("_last"), (F.col("_next").isNull() | (F.col("_next") - F.col("t") > horizon)).cast("double"))
    return r.select(
        "reg_key", "snapshot_date", "t", "_last",
        F.datediff("snapshot_date", "_first").cast("double").alias("tenure_days"),
        "appearances", "owner_changes", "versions", "has_creditor", "seized", "has_lessee", "gap_before",
        left.alias("left"),
    )


def deregistration_model(reg: RegistryData, horizon: int = 3, holdout: int = 6):
    """Fit a logistic regression on labelled snapshots before the last ``holdout`` labelled ones.

    Returns (fitted pipeline, held-out area under ROC, feature frame).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # The fit, its evaluation and the scoring read the features several times: store the few numbers once.
    stored = f"{scratch_dir(reg.spark, 'risk')}/features"
    risk_features(reg, horizon).write.parquet(stored)
    feats = reg.spark.read.parquet(stored)
    labelled = feats.where(F.col("left").isNotNull())
    cut = F.col("_last") - F.lit(horizon + holdout)
    train, test = labelled.where(F.col("t") <= cut), labelled.where(F.col("t") > cut)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="left", maxIter=50, regParam=0.01),
        ]
    )
    model = pipe.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="left", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    return model, auc, feats


def deregistration_risk(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Probability that each aircraft of the latest snapshot is gone within ``horizon`` snapshots."""
    from pyspark.ml.functions import vector_to_array

    reg = RegistryData(spark, folder)
    model, _, feats = deregistration_model(reg, horizon)
    latest = feats.where(F.col("t") == F.col("_last"))
    scored = model.transform(latest)
    return scored.select(
        "reg_key", "snapshot_date", *RISK_FEATURES, vector_to_array("probability")[1].alias("risk")
    )
