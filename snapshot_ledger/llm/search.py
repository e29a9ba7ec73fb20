"""Exact top-k search by inner product, block by block, with bounds that skip hopeless blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_ledger.sources.tables import read_table

BLOCK_ROWS = 256
GROUP_ROWS = 16_384
GROUP_QUERIES = 4_096
#: No score; its negative is a 64-bit integer too.
EMPTY = np.iinfo(np.int64).min + 1


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    values = column.combine_chunks()
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.int64)


def _cluster(vectors: np.ndarray) -> np.ndarray:
    """Order in which vectors that point the same way lie together, so that a block's maxima are tight."""
    directions = np.random.default_rng(7).standard_normal((vectors.shape[1], 10))
    code = ((vectors @ directions) > 0) @ (1 << np.arange(10))
    return np.argsort(code, kind="stable")


def block_search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (score, id) of each query, best first; ties go to the smaller id. ``EMPTY`` fills up.

    A block's bound is the sum, over the components, of the most that any of its vectors can add.
    Each query scores its blocks from the highest bound down and stops at the first bound below
    its k-th best score.
    """
    order = _cluster(vectors)
    starts = range(0, len(order), BLOCK_ROWS)
    blocks = [np.sort(order[s : s + BLOCK_ROWS]) for s in starts]
    blocks = [b[np.argsort(ids[b], kind="stable")] for b in blocks]
    most = int(np.abs(vectors).max(initial=0)) * int(np.abs(queries).max(initial=0)) * max(1, vectors.shape[1])
    # Sums are exact in each: bounds that pass 64 bits are added up as Python's own integers.
    kind = np.float64 if most < 1 << 52 else np.int64 if most < 1 << 62 else object
    order_by = np.float64 if kind is np.float64 else np.int64
    queries, forward = queries.astype(kind), [vectors[b].T.astype(kind) for b in blocks]
    high, low = (np.stack([f(b, axis=1) for b in forward], 1) for f in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low
    ranked = np.argsort(-bounds, 1, kind="stable")
    scores, found = np.full((len(queries), k), EMPTY, np.int64), np.full((len(queries), k), EMPTY, np.int64)
    open_ = np.arange(len(queries))
    for turn in range(len(blocks)):
        nearest = ranked[open_, turn]
        worth = (bounds[open_, nearest] >= scores[open_, -1]) | (found[open_, -1] == EMPTY)
        open_, nearest = open_[worth], nearest[worth]
        if not len(open_):
            break
        for b in np.unique(nearest):
            rows = open_[nearest == b]
            own = (queries[rows] @ forward[b]).astype(np.int64)
            names = np.broadcast_to(ids[blocks[b]], own.shape)
            own = np.where(names == query_ids[rows, None], EMPTY, own)
            best = np.argsort(-own.astype(order_by), 1, kind="stable")[:, :k]  # columns are in order of id
            all_scores = np.concatenate([scores[rows], np.take_along_axis(own, best, 1)], 1)
            all_names = np.concatenate([found[rows], np.where(np.take_along_axis(own, best, 1) == EMPTY, EMPTY, np.take_along_axis(names, best, 1))], 1)
            best = np.lexsort((all_names, -all_scores.astype(order_by), all_names == EMPTY), axis=-1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_names, best, 1)
    return scores, found


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For every row that ``is_query`` picks, its ``k`` best other rows by integer inner product.

    ``vector`` is an array of integers and ``id`` an integer key. Returns ``query_id``, ``rank`` from
    1, ``id`` and ``score``; ties go to the smaller id, and a query with fewer partners gets all.
    Rows with a null id, vector or component take no part. Scores must fit 64 bits. Vectors are compared only with vectors
    of the same length. Rows of a query's own id are left out.

    Rows and queries are dealt out into groups of bounded size, each pair of groups is searched by
    itself, and the best of all groups are merged. Every query meets every row: work grows with
    queries times rows, less the blocks skipped.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"), is_query.alias("q"))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull())).withColumn("size", F.size("v"))
    n, asked = rows.agg(F.count("id"), F.count_if("q")).first()
    groups, askers = -(-n // GROUP_ROWS) or 1, -(-asked // GROUP_QUERIES) or 1
    deal = F.xxhash64("id")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    held = rows.select("id", "v", "size", F.pmod(deal, F.lit(groups)).cast("int").alias("g"), every(askers).alias("a"))
    asks = rows.where("q").select("id", "v", "size", F.pmod(deal, F.lit(askers)).cast("int").alias("a"), every(groups).alias("g"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        if not len(left) or not len(right):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        query_ids = right["id"].to_numpy()
        scores, found = block_search(left["id"].to_numpy(), _matrix(left["v"], len(left)), query_ids, _matrix(right["v"], len(right)), k)
        kept = found != EMPTY
        return pa.table([np.repeat(query_ids, kept.sum(1)), found[kept], scores[kept]], names=names)

    keys = ("size", "g", "a")
    best = held.groupBy(*keys).cogroup(asks.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 embeddings with the highest inner product for every 50th embedding, in steps of 1/256."""
    rows = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return exact_top_k(rows.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0)
