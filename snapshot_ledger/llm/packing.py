"""Packing of documents into fixed-length token sequences that each follow a source mixture."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.llm.bpe import PieceEncoder, tokenizer_file
from snapshot_ledger.llm.text import chunks
from snapshot_ledger.session import checkpoint_root
from snapshot_ledger.sources.tables import read_table

SEQUENCE_TOKENS = 1024
SEPARATOR = 0
#: Sources with a queue of their own. All smaller ones share one more queue, so the state of a task is bounded.
OWN_QUEUES = 255
#: Tokens that a task holds back while a source waits for more text.
RESERVE = 3_000_000
#: Sequences that are worth a task of their own; the last one of each task can be short.
TASK_SEQUENCES = 256


class _Queue:
    """Tokens of one source that wait to be packed: whole documents, the first perhaps begun."""

    def __init__(self):
        self.tokens: list[np.ndarray] = []
        self.rows: list[int] = []
        self.starts: list[int] = []
        self.waiting = 0

    def add(self, row: int, tokens: np.ndarray) -> None:
        self.tokens.append(tokens)
        self.rows.append(row)
        self.starts.append(0)
        self.waiting += len(tokens)

    def take(self, takes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut the next ``takes[w]`` tokens for every window w: row, start, length, checksum, window and place there."""
        lengths = np.array([len(t) for t in self.tokens], np.int64)
        ends, cuts = np.cumsum(lengths), np.cumsum(takes)
        total = int(cuts[-1])
        edges = np.unique(np.concatenate([[0, total], ends[ends < total], cuts]))
        begin, end = edges[:-1], edges[1:]
        doc = np.searchsorted(ends, begin, "right")
        window = np.searchsorted(cuts, begin, "right")
        inside = begin - (ends - lengths)[doc]
        stream = memoryview(np.concatenate(self.tokens).astype("<u4").tobytes()) if total else memoryview(b"")
        sums = np.fromiter((zlib.crc32(stream[4 * a : 4 * b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)), np.int64, len(begin))
        out = (np.array(self.rows, np.int64)[doc], np.array(self.starts, np.int64)[doc] + inside, end - begin, sums, window, begin - (cuts - takes)[window])
        done = int(np.searchsorted(ends, total, "right"))
        left = total - (int(ends[done - 1]) if done else 0)
        self.tokens, self.rows, self.starts = self.tokens[done:], self.rows[done:], self.starts[done:]
        if left:
            self.tokens[0] = self.tokens[0][left:]
            self.starts[0] += left
        self.waiting -= total
        return out


def round_robin(waiting: np.ndarray, shares: np.ndarray, deficits: np.ndarray, size: int, spare: int) -> np.ndarray:
    """Tokens that each window takes from each queue (windows x queues); updates ``deficits``.

    In every window each source earns its share of ``size`` tokens and takes what it has earned.
    Tokens still free go to the sources that are owed most. What a source took too much or too
    little stays in its deficit and is settled in later windows. Windows are made as long as every
    source can pay its share, or more than ``spare`` tokens wait in total.
    """
    waiting, earned, takes = waiting.astype(np.int64), shares * size, []
    total = int(waiting.sum())
    while total >= size and (total > spare or (waiting >= earned).all()):
        deficits += earned
        take = np.clip(np.floor(deficits), 0, waiting).astype(np.int64)
        free = size - int(take.sum())
        if free:
            owed = np.argsort(take - deficits, kind="stable")
            if free < 0:  # older debts add up to more than a window
                owed, room = owed[::-1], take
            else:
                room = waiting - take
            owed = owed[room[owed] > 0]
            if abs(free) <= len(owed):
                take[owed[: abs(free)]] += np.sign(free)
            else:
                given = np.minimum(room[owed], -(-abs(free) // len(owed)))
                given = np.diff(np.minimum(np.cumsum(given), abs(free)), prepend=0)
                rest = abs(free) - int(given.sum())
                more = np.diff(np.minimum(np.cumsum(room[owed] - given), rest), prepend=0)
                take[owed] += np.sign(free) * (given + more)
        deficits -= take
        waiting -= take
        total -= size
        takes.append(take)
    return np.array(takes, np.int64).reshape(-1, len(shares))


def count_tokens(rows: DataFrame, tokenizer: str) -> DataFrame:
    """(bucket, source, tokens): tokens of all texts with their separators, from (bucket, source, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PieceEncoder(tokenizer)
        for batch in batches:
            for part in chunks(batch.column(2)):
                kept = batch.slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), pa.array(np.diff(own.ids(part)[1]) + 1, pa.int64())], ["bucket", "source", "tokens"])

    schema = T.StructType([*rows.schema.fields[:2], T.StructField("tokens", T.LongType())])
    return rows.mapInArrow(count, schema).groupBy("bucket", "source").agg(F.sum("tokens").alias("tokens"))


def deal(counts: np.ndarray, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """Task of each bucket of each queue, and what every task owes each queue at its start.

    ``counts`` has the tokens of each bucket (rows) and queue (columns). Every queue is cut into
    equal parts, as near as whole buckets allow, so each task gets its share of all sources. What a
    task gets too much or too little all the same, the next one starts with.
    """
    total = counts.sum(0)
    place = (np.cumsum(counts, 0) - counts / 2) / np.maximum(total, 1)
    turned = (place + np.arange(len(total)) * 0.618034) % 1.0  # or the odd buckets of all queues would meet in the same tasks
    task = np.minimum((turned * tasks).astype(np.int64), tasks - 1)
    packed = np.stack([np.bincount(task[:, k], counts[:, k], tasks) for k in range(len(total))], 1)
    owed = np.cumsum(packed.sum(1))[:, None] * (total / max(1, total.sum())) - np.cumsum(packed, 0)
    return task, np.concatenate([np.zeros((1, len(total))), owed[:-1]])


def pack_mixture(
    docs: DataFrame,
    tokenizer: str,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    shares: Mapping | None = None,
    size: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack all documents into sequences of ``size`` tokens, each mixed from the sources in given shares.

    Every document becomes its tokens plus one separator and is cut wherever a sequence needs it;
    no token is lost or repeated. ``shares`` maps sources to their target share of every sequence
    and defaults to their share of all tokens. Returns a row for each piece: ``id``, ``source``,
    ``start`` and ``length`` in the document, ``ids_crc32`` of its ids as little-endian 32-bit
    integers, ``doc_tokens``, ``sequence_id`` and ``offset`` there.

    A first pass counts the tokens of each source in buckets that a hash gives. They are dealt out so
    that every task sees all sources in proportion and none holds a whole source. A task packs its
    rows as they stream by. Deficits carry over from window to window, and a task starts with what
    all tasks before it left over. Only the last sequence of a task can be short. Null texts are empty documents, a null source is a source of
    its own, repeated rows are packed as often as they occur, and an empty table gives no pieces.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(source).alias("source"), F.col(text).alias("text"))
    most = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(most, min(8 * most, 8_192))
    rows = rows.withColumn("deal", F.xxhash64("id", "text")).withColumn("bucket", F.pmod("deal", F.lit(buckets)).cast("int"))
    checkpoint_root(docs.sparkSession)
    counts = count_tokens(rows.select("bucket", "source", "text"), tokenizer).checkpoint()
    if shares is None:
        sizes = counts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
        wanted = {r["source"]: r["tokens"] for r in sizes.orderBy(F.desc("tokens"), "source").limit(OWN_QUEUES).collect()}
        wanted[(None,)] = (counts.agg(F.sum("tokens")).first()[0] or 0) - sum(wanted.values())
    else:
        wanted = dict(shares)
    names = [k for k in wanted if k != (None,)]
    target = np.array([*(wanted[k] for k in names), wanted.get((None,), 0.0)], float)
    target = target / target.sum() if target.sum() > 0 else np.full(len(target), 1 / len(target))
    queue_of = {k: i for i, k in enumerate(names)}

    def with_queue(frame: DataFrame, column: str, kind: T.DataType, values: list) -> DataFrame:
        """Add a value for each source with a queue of its own, null for the others."""
        known = T.StructType([T.StructField("name", rows.schema["source"].dataType), T.StructField(column, kind)])
        table = docs.sparkSession.createDataFrame(list(zip(names, values, strict=True)), known)
        return frame.join(F.broadcast(table), frame["source"].eqNullSafe(table["name"]), "left")

    found = with_queue(counts, "queue", T.IntegerType(), list(range(len(names)))).groupBy("bucket", F.coalesce("queue", F.lit(len(names))).alias("queue")).agg(F.sum("tokens").alias("tokens")).toArrow()
    tokens = np.zeros((buckets, len(target)), np.int64)
    tokens[found["bucket"].to_numpy(), found["queue"].to_numpy()] = found["tokens"].to_numpy()
    tasks = int(max(1, min(most, tokens.sum() // (TASK_SEQUENCES * size))))
    task_of, owed = deal(tokens, tasks)
    starts = docs.sparkSession.sparkContext.broadcast(owed)
    at = F.col("bucket") + 1
    dealt = with_queue(rows, "tasks", T.ArrayType(T.IntegerType()), task_of[:, :-1].T.tolist())
    dealt = dealt.withColumn("task", F.coalesce(F.element_at("tasks", at), F.element_at(F.lit(task_of[:, -1].tolist()), at)))
    dealt = dealt.select("id", "source", "text", "deal", "task").repartitionById(tasks, "task").sortWithinPartitions("deal", "id", "source")
    kinds = {f.name: f.dataType for f in rows.schema.fields}
    numbers = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    schema = T.StructType([T.StructField(id, kinds["id"]), T.StructField("source", kinds["source"]), *(T.StructField(n, T.LongType()) for n in numbers)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PieceEncoder(tokenizer)
        queues = [_Queue() for _ in target]
        task = TaskContext.get().partitionId()
        deficits = starts.value[task].copy()
        made = 0
        ids: list[pa.Array] = []  # of the rows since the last emptying, and before them those still in a queue
        sources: list[pa.Array] = []
        tokens_in: list[int] = []

        def emit(spare: int, last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal made, ids, sources, tokens_in
            takes = round_robin(np.array([q.waiting for q in queues]), target, deficits, size, spare)
            if last and (rest := np.array([q.waiting for q in queues]) - takes.sum(0)).any():
                takes = np.concatenate([takes, rest[None]])
            if not len(takes):
                return
            before = np.cumsum(takes, 1) - takes
            parts = []
            for k, q in enumerate(queues):
                if takes[:, k].any():
                    row, start, length, crc, window, place = q.take(takes[:, k])
                    parts.append((row, start, length, crc, window + made, before[window, k] + place))
            row, start, length, crc, window, place = map(np.concatenate, zip(*parts, strict=True))
            made += len(takes)
            all_ids, all_sources = pa.concat_arrays(ids), pa.concat_arrays(sources)
            counts = np.array(tokens_in, np.int64)
            for i in range(0, len(row), 50_000):
                s = slice(i, i + 50_000)
                columns = (start[s], length[s], crc[s], counts[row[s]], (task << 40) + window[s], place[s])
                yield pa.RecordBatch.from_arrays([all_ids.take(pa.array(row[s])), all_sources.take(pa.array(row[s])), *map(pa.array, columns)], [id, "source", *numbers])
            left = sorted({r for q in queues for r in q.rows})
            moved = {r: i for i, r in enumerate(left)}
            for q in queues:
                q.rows = [moved[r] for r in q.rows]
            ids, sources, tokens_in = [all_ids.take(pa.array(left, pa.int64()))], [all_sources.take(pa.array(left, pa.int64()))], [tokens_in[r] for r in left]

        for batch in batches:
            for part in chunks(batch.column(2)):
                n = part.last - part.first
                found, bounds = own.ids(part)
                base = len(tokens_in)
                ids.append(batch.column(0).slice(part.first, n))
                sources.append(batch.column(1).slice(part.first, n))
                for i, name in enumerate(sources[-1].to_pylist()):
                    tokens = np.append(found[bounds[i] : bounds[i + 1]], SEPARATOR).astype(np.int32)
                    tokens_in.append(len(tokens))
                    queues[queue_of.get(name, len(names))].add(base + i, tokens)
                if sum(q.waiting for q in queues) > RESERVE // 2:
                    yield from emit(RESERVE, False)
        yield from emit(0, True)

    return dealt.select("id", "source", "text").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 1024-token sequences mixed from the sources in their natural shares."""
    return pack_mixture(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
