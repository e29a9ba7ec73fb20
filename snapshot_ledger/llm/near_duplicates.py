"""Near-duplicate documents by probability Jaccard similarity of weighted word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.llm.columns import spare
from snapshot_ledger.llm.text import Chunk, chunks, mix, shingles, words
from snapshot_ledger.operators.graph import connected_components
from snapshot_ledger.session import checkpoint_root
from snapshot_ledger.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Pairs of similarity 0.8 share a band with a chance of 0.99993, pairs of 0.3 with one of 0.06.
BANDS, ROWS = 24, 5
#: A shingle of at most so many texts is rare: the pairs that have it in common are listed.
RARE = 8
_LOW = np.uint64(0xFFFF)


def weighted_shingles(chunk: Chunk, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and the text of each.

    A shingle is 48 bits of its fingerprint and, in the low 16 bits, how often it occurs.
    """
    found, text = shingles(words(chunk), size)
    keys, counts = np.unique((text.astype(np.uint64) << np.uint64(48)) | (found >> np.uint64(16)), return_counts=True)
    return (keys << np.uint64(16)) | np.minimum(counts, 0xFFFF).astype(np.uint64), (keys >> np.uint64(48)).astype(np.int64)


def weights(shingle: np.ndarray) -> np.ndarray:
    """A shingle that occurs n times weighs 1 + log2(n), so a repeated line can't outweigh the rest of its text."""
    return 1 + np.log2((shingle & _LOW).astype(np.float64))


def sketch(shingle: np.ndarray, text: np.ndarray, texts: int, registers: int = BANDS * ROWS) -> np.ndarray:
    """Signatures (texts x registers): two texts agree in a register with their probability Jaccard similarity.

    Each shingle is a Poisson process whose rate is its weight. Its arrivals fall into random
    registers, and a register keeps the shingle that arrives first. A shingle is followed only as
    long as its next arrival could still come before the latest time kept for its text.
    """
    latest = np.full(texts, np.inf)
    times = np.full(texts * registers, np.inf)
    kept = np.zeros(texts * registers, np.uint64)
    name, rate = shingle >> np.uint64(16), weights(shingle)
    now, drawn = np.zeros(len(name)), 0
    step = 1
    while len(name):
        draws = np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
        bits = mix(name[:, None] + draws[None])
        gaps = -np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rate[:, None]
        arrivals = now[:, None] + np.cumsum(gaps, 1)
        soon = arrivals < latest[text][:, None]
        place = (text[:, None] * registers + (mix(bits) % np.uint64(registers)).astype(np.int64))[soon]
        at = arrivals[soon]
        np.minimum.at(times, place, at)
        first = times[place] == at
        kept[place[first]] = np.broadcast_to(name[:, None], soon.shape)[soon][first]
        latest = times.reshape(texts, registers).max(1)
        now, drawn = arrivals[:, -1], drawn + step
        going = now < latest[text]
        name, rate, text, now = name[going], rate[going], text[going], now[going]
        step = min(step * 2, max(1, (1 << 18) // max(1, len(name))))
    return kept.reshape(texts, registers)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact similarity of two texts' weighted shingles; the plain Jaccard similarity if none repeats."""
    if not len(a) or not len(b):
        return 0.0
    union, at = np.unique(np.concatenate([a, b]) >> np.uint64(16), return_inverse=True)
    x, y = np.zeros(len(union)), np.zeros(len(union))
    x[at[: len(a)]], y[at[len(a) :]] = weights(a), weights(b)
    both = (x > 0) & (y > 0)
    if x.max() == 1 and y.max() == 1:
        return both.sum() / len(union)
    with np.errstate(divide="ignore"):
        ratio = x / y
    order = np.argsort(ratio, kind="stable")
    ordered = ratio[order]
    first = np.searchsorted(ordered, ratio[both], "left")
    over = np.concatenate([np.cumsum(x[order][::-1])[::-1], [0]])[first]
    under = np.concatenate([[0], np.cumsum(y[order])])[first]
    return float((1 / (over / x[both] + under / y[both])).sum())


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch.column(2)):
            n = part.last - part.first
            shingle, text = weighted_shingles(part)
            signature = sketch(shingle, text, n).reshape(n, BANDS, ROWS)
            salt = np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
            bands = mix((signature * salt).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            has = np.bincount(text, minlength=n) > 0
            offsets = np.concatenate([[0], np.cumsum(has * BANDS)])
            values = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bands[has].ravel()))
            rows = batch.slice(part.first, n)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), values], ["id", "key", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch.column(1)):
            n = part.last - part.first
            shingle, text = weighted_shingles(part)
            bounds = np.searchsorted(text, np.arange(n + 1))
            sets = [shingle[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            weight = np.bincount(text, weights(shingle), n)
            columns = [batch.column(0).slice(part.first, n), pa.array(sets, pa.binary()), pa.array(weight), pa.array(weight == np.diff(bounds))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "shingles", "weight", "plain"])


def _similar(threshold: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch.column(2), batch.column(3), strict=True)
            near = [probability_jaccard(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair)) >= threshold for pair in sets]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    return keep


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (src, dst) whose shingle sets are similar enough."""
    of = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_shingles"))
    compared = pairs.join(of("src"), "src").join(of("dst"), "dst").select("src", "dst", "src_shingles", "dst_shingles")
    return compared.mapInArrow(_similar(threshold), "src long, dst long")


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, found in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            names = (np.frombuffer(found.as_buffer(), np.uint64) >> np.uint64(16)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(names), node, np.int64)), pa.array(names)], ["node", "name"])


def _rare_groups(sets: DataFrame) -> DataFrame:
    """Texts that have shingles of at most RARE texts in common (``nodes``), and how many such shingles (``n``)."""
    names = sets.select("node", "shingles").mapInArrow(_names, "node long, name long")
    rare = names.groupBy("name").agg(F.count("node").alias("n")).where(F.col("n") <= RARE).select("name")
    groups = names.join(rare, "name").groupBy("name").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    return groups.groupBy("nodes").agg(F.count("name").alias("n"))


def _can_match(a: str, b: str, common: Column, threshold: float) -> Column:
    """Whether the similarity of two texts can reach the threshold if they have only ``common`` rare shingles in common.

    The other rare shingles of each are missing from its partner. Let p and q be what is left of the
    weights x and y without them: then the similarity is at most 1 / (x/p + y/q - 1), and without
    repeated shingles at most min(p, q) / (x + y - min(p, q)).
    """
    x, y = F.col(f"{a}.weight"), F.col(f"{b}.weight")
    p, q = x - F.col(f"{a}.rare") + common, y - F.col(f"{b}.rare") + common
    least = F.least(p, q)
    plain = F.col(f"{a}.plain") & F.col(f"{b}.plain")
    limit = threshold - 1e-9
    return (least > 0) & (p * q >= limit * (x * q + y * p - p * q)) & (~plain | (least >= limit * (x + y - least)))


def _linked(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between texts of a common bucket, enough of them to connect all that are similar.

    First every text is compared with one other: of those it shares a bucket with, the one whose
    buckets are fullest. In a group of copies that is the text they all stem from, so even a large
    group joins up in linear work. What buckets still hold of several classes is compared pair by
    pair, but for pairs that their rare shingles rule out: an edited copy has shingles that hardly
    any other text has, and these bound its similarity to all texts that lack them. The bound is
    exact, so no similar pair that shares a bucket is left out, however large the bucket.
    """
    sizes = members.groupBy("bucket").agg(F.count("node").alias("n"))
    central = members.join(sizes, "bucket").groupBy("node").agg(F.struct(F.sum("n").alias("n"), (-F.col("node")).alias("minus")).alias("rank"))
    heads = members.join(central, "node").groupBy("bucket").agg(F.max("rank").alias("rank"))
    nearest = members.join(heads, "bucket").groupBy(F.col("node").alias("src")).agg((-F.max("rank")["minus"]).alias("dst"))
    links = _verified(nearest.where("src <> dst"), sets, threshold).checkpoint()

    at = members.join(connected_components(members.select("node"), links), "node").withColumnRenamed("component", "class")
    classes = at.groupBy("bucket", "class").agg(F.count("node").alias("n"))
    mixed = classes.groupBy("bucket").agg(F.count("n").alias("kinds"), F.max_by("class", "n").alias("main")).where("kinds > 1").drop("kinds")
    at = at.join(mixed, "bucket").checkpoint()
    texts = at.select("node", "class").distinct()
    groups = _rare_groups(sets.join(texts, "node")).checkpoint()
    rare = groups.select(F.explode("nodes").alias("node"), "n").groupBy("node").agg(F.sum("n").alias("rare"))
    measured = texts.join(sets.select("node", "weight", "plain"), "node").join(rare, "node", "left").fillna(0, ["rare"]).checkpoint()

    pairs = groups.where(F.size("nodes") > 1).select("nodes", "n", F.explode("nodes").alias("src")).select("src", "n", F.explode("nodes").alias("dst"))
    pairs = pairs.where("src > dst").groupBy("src", "dst").agg(F.sum("n").alias("common"))
    close = pairs.join(measured.alias("a"), F.col("src") == F.col("a.node")).join(measured.alias("b"), F.col("dst") == F.col("b.node"))
    close = close.where((F.col("a.class") != F.col("b.class")) & _can_match("a", "b", F.col("common"), threshold)).select("src", "dst")

    sided = at.select("bucket", "node", "main").join(measured, "node").where(F.col("weight") - F.col("rare") >= (threshold - 1e-9) * F.col("weight"))
    a, b = sided.where(F.col("class") != F.col("main")).alias("a"), sided.alias("b")
    rest = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.class") != F.col("b.class")) & _can_match("a", "b", F.lit(0), threshold))
    rest = rest.select(F.greatest("a.node", "b.node").alias("src"), F.least("a.node", "b.node").alias("dst"))
    return links.unionByName(_verified(close.unionByName(rest).distinct(), sets, threshold)).checkpoint()


def _text_classes(docs: DataFrame, id: str, text: str, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The rows as (id, key of the text), and per distinct text its key, class, and its first id."""
    checkpoint_root(docs.sparkSession)
    keyed = docs.select(F.col(id).alias("id"), F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))).alias("key"), F.col(text).alias("text"))
    kind = keyed.schema["id"].dataType.simpleString()
    rows = keyed.mapInArrow(_sketches, f"id {kind}, key binary, bands array<long>").checkpoint()
    texts = rows.groupBy("key").agg(F.min("id").alias("id"), F.first("bands").alias("bands")).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    banded = texts.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("node").alias("n")).where("n > 1").select("bucket")
    members = banded.join(shared, "bucket").checkpoint()
    wanted = members.select("node").distinct().join(texts, "node").select("node", "key", "id")
    whole = keyed.alias("k").join(wanted.alias("w"), (F.col("k.key") == F.col("w.key")) & F.col("k.id").eqNullSafe(F.col("w.id")))
    sets = whole.select("w.node", "k.text").mapInArrow(_shingle_sets, "node long, shingles binary, weight double, plain boolean").dropDuplicates(["node"]).checkpoint()
    links = _linked(members, sets, threshold)
    found = connected_components(texts.select("node"), links).withColumnRenamed("component", "class")
    return rows, texts.join(found, "node").select("key", "node", "id", "class")


def near_duplicate_classes(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """For every row: ``id``, ``class_id`` (the least id of its class) and ``class_size`` (rows in it).

    Two documents are linked if their texts are equal or if the probability Jaccard similarity of
    their five-word shingles is at least ``threshold``; a class is a connected component of links.
    Candidates come from sketches cut into bands, and each link is verified on the full sets.
    Equal texts are handled as one from the start. Null and empty texts are equal to each other;
    texts without words are linked to equal ones only. Repeated rows and null ids are kept as they are.
    """
    rows, texts = _text_classes(docs, id, text, threshold)
    sizes = rows.groupBy("key").agg(F.count("*").alias("copies"))
    classes = texts.join(sizes, "key").groupBy("class").agg(F.min("id").alias("class_id"), F.sum("copies").alias("class_size"))
    return rows.select("id", "key").join(texts.join(classes, "class").select("key", "class_id", "class_size"), "key").select(F.col("id").alias(id), "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate class: that with the least id."""
    key, own = spare(docs, "key"), spare(docs, "own")
    _, texts = _text_classes(docs, id, text, threshold)
    first = texts.groupBy("class").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first")).select(F.col("first.key").alias(key), F.col("first.id").alias(own))
    keyed = docs.withColumn(key, F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))))
    kept = keyed.join(first, key).where(F.col(id).eqNullSafe(F.col(own)))
    return kept.dropDuplicates([key]).select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
