"""Find stretches of words that repeat with a fixed period, such as loops in generated or scraped text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from snapshot_ledger.llm.text import chunks

#: A repetition of fewer words is ordinary language.
SHORTEST = 12

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position, under the order of ``ranks``.

    This is the first phase of a suffix sorter that works by groups. Suffixes begin in groups of equal
    first symbols. From the highest group down, each suffix hands its Lyndon word to the nearest
    suffix before it that lies in a lower group. Those that got more of them move up, into a new group just above
    their old one. When all groups are done, what a suffix has gathered is its longest Lyndon word.
    """
    n = len(ranks)
    order = sorted(range(n), key=ranks.__getitem__)
    place, head, held = [0] * n, [0] * n, {}
    start = 0
    for k, i in enumerate(order):
        if ranks[i] != ranks[order[start]]:
            start = k
        place[i], head[i] = k, start
        held[start] = k - start + 1
    lengths, before = [1] * n, [-1] * n
    end = n
    while end:
        start = head[order[end - 1]]
        group = sorted(order[start:end])
        word = lengths[group[0]]
        given: dict[int, int] = {}
        for i in group:
            j, passed = i - 1, []
            while j >= 0 and head[j] >= start:
                passed.append(j)
                j = before[j]
            for p in passed:  # all between p and j stays above every group still to come
                before[p] = j
            before[i] = j
            if j >= 0:
                given[j] = given.get(j, 0) + 1
        movers = defaultdict(list)
        for j, times in given.items():
            lengths[j] += times * word
            movers[times, head[j]].append(j)
        for times, old in sorted(movers, reverse=True):
            moving = movers[times, old]
            top = old + held[old]
            held[old] -= len(moving)
            new = top - len(moving)
            held[new] = len(moving)
            for j in moving:
                top -= 1
                other, hole = order[top], place[j]
                order[top], order[hole] = j, other
                place[j], place[other] = top, hole
                head[j] = new
        end = start
    return lengths


class Extensions:
    """Longest common extensions in one sequence, from exact names of all its strings of 1, 2, 4, ... symbols."""

    def __init__(self, symbols: np.ndarray):
        self.n = len(symbols)
        self.names = [symbols.astype(np.int64)]
        width = 1
        while 2 * width <= self.n and len(np.unique(self.names[-1])) < len(self.names[-1]):
            left, right = self.names[-1][:-width], self.names[-1][width:]
            self.names.append(np.unique(left * (self.n + 1) + right, return_inverse=True)[1])
            width *= 2

    def right(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols agree from positions i < j onwards."""
        total = np.zeros(len(i), np.int64)
        # The longest names can fit more than once where none longer occurs twice.
        for k in [len(self.names) - 1, *range(len(self.names) - 1, -1, -1)]:
            total += self._agree(k, i + total, j + total) << k
        return total

    def left(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols agree up to positions i < j, both left out."""
        total = np.zeros(len(i), np.int64)
        for k in [len(self.names) - 1, *range(len(self.names) - 1, -1, -1)]:
            total += self._agree(k, i - total - (1 << k), j - total - (1 << k)) << k
        return total

    def _agree(self, k: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        names = self.names[k]
        inside = (i >= 0) & (j < len(names))
        return (inside & (names[np.where(inside, i, 0)] == names[np.where(inside, j, 0)])).astype(np.int64)


def runs_of(symbols: np.ndarray) -> np.ndarray:
    """(start, end, period) of every maximal run that holds its period at least twice.

    The root of each run is the longest Lyndon word at one of its positions, under the order of the
    symbols or its reverse. So both orders' Lyndon words, extended both ways, give all runs.
    """
    if len(symbols) < 2:
        return np.zeros((0, 3), np.int64)
    extensions = Extensions(symbols)
    at = np.arange(len(symbols))
    found = []
    for ranks in (symbols, -symbols):
        period = np.array(lyndon_lengths(ranks.tolist()), np.int64)
        ends = at + period + extensions.right(at, at + period)
        starts = at - extensions.left(at, at + period)
        whole = ends - starts >= 2 * period
        found.append(np.stack([starts, ends, period], 1)[whole])
    return np.unique(np.concatenate(found), axis=0)


def stretches(symbols: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    """Parts of a sequence that together hold every run of ``shortest`` symbols and more whole.

    Inside a run, strings of k symbols recur one period on or back, but for k - 1 in its middle. So no run spans k
    consecutive strings that each occur only once. Ordinary prose is ruled out this way without a search.
    What is left is cut again until no part has such strings, so a passage that returns far away is ruled out too.
    """
    todo = [(0, len(symbols))]
    while todo:
        start, end = todo.pop()
        parts = [(start + a, start + b) for a, b in _split(symbols[start:end], shortest)]
        if parts == [(start, end)]:
            yield start, end
        else:
            todo += parts


def _split(symbols: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    k = max(1, shortest // 2)
    n = len(symbols)
    if n < max(2, shortest):
        return []
    keys = np.zeros(n - k + 1, np.uint64)
    for i in range(k):  # equal strings have equal keys; a chance match only rules out less
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + symbols[i : n - k + 1 + i].astype(np.uint64)
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    single = np.empty(len(keys), bool)
    single[order] = ~(same[1:] | same[:-1])
    in_a_row = np.cumsum(single)
    in_a_row[k:] = in_a_row[k:] - in_a_row[:-k]
    barriers = np.flatnonzero(in_a_row[k - 1 :] == k)
    first = np.concatenate([[0], barriers + 1])
    last = np.concatenate([barriers + 2 * k - 2, [n]])
    wide = last - first >= max(2, shortest)
    return list(zip(first[wide].tolist(), last[wide].tolist()))


def runs_of_words(words: list[bytes], shortest: int = SHORTEST) -> np.ndarray:
    """(start, end, period) of the runs of a list of words that are ``shortest`` words or longer, in order."""
    names = dict(zip(dict.fromkeys(words), range(len(words))))
    symbols = np.fromiter(map(names.__getitem__, words), np.int64, len(words))
    found = [np.zeros((0, 3), np.int64)]
    for first, last in stretches(symbols, shortest):
        own = runs_of(np.unique(symbols[first:last], return_inverse=True)[1])
        found.append(own[own[:, 1] - own[:, 0] >= shortest] + (first, first, 0))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, without those that only repeat a run's first period."""
    if not len(runs):
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def find_runs(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, columns: tuple[str, str, str] = ("n_words", "runs", "collapsed")) -> DataFrame:
    """Replace ``text`` by its number of words, its periodic runs, and the text with each run cut to one period.

    Words are separated by ASCII white space. A run is a stretch of at least ``shortest`` words in which words one
    period apart are equal, that holds its period twice or more, and that no neighbouring word extends.
    Each has its first word's number, its length and its smallest period, ordered by start and
    period. Null and empty texts have no words. Each row stands for itself, so repeated rows are fine;
    other columns pass through, and existing ``columns`` are replaced. Memory grows with the longest text.
    """
    kept = docs.drop(*[c for c in columns if c != text])
    rest = [f for f in kept.schema.fields if f.name != text]
    schema = T.StructType([*rest, T.StructField(columns[0], T.LongType()), T.StructField(columns[1], RUNS), T.StructField(columns[2], T.StringType())])
    names = schema.names

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for part in chunks(batch.column(at)):
                data, ends = part.data.tobytes(), part.offsets.tolist()
                counts, found, texts = [], [], []
                for start, end in zip(ends, ends[1:]):
                    words = data[start:end].split()
                    runs = runs_of_words(words, shortest)
                    counts.append(len(words))
                    found.append(runs)
                    texts.append(collapse(words, runs))
                every = np.concatenate(found)
                offsets = np.concatenate([[0], np.cumsum([len(r) for r in found])]).astype(np.int32)
                values = [pa.array(v) for v in (every[:, 0], every[:, 1] - every[:, 0], every[:, 2])]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(values, ["start", "length", "period"]))
                rows = batch.slice(part.first, part.last - part.first)
                others = [c for i, c in enumerate(rows.columns) if i != at]
                yield pa.RecordBatch.from_arrays([*others, pa.array(counts, pa.int64()), lists, pa.array(texts, pa.binary()).cast(pa.string())], names)

    return kept.mapInArrow(search, schema)
