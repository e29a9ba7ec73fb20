"""Periodic runs against comparing every period, on small made-up sequences."""

from __future__ import annotations

import random

from snapshot_ledger.llm.periodic_runs import find_runs, lyndon_lengths, runs_of_words


def plain_runs(words, shortest):
    found = set()
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            run = words[i : j + p]
            if len(run) >= max(shortest, 2 * p) and all(run[q:] != run[:-q] for q in range(1, p)):
                found.add((i, len(run), p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_words(rng):
    """Made-up words of a small vocabulary, half of the time with a loop somewhere."""
    words = [str(rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.randint(0, 60))]
    if words and rng.random() < 0.5:
        at, p = rng.randrange(len(words)), rng.randint(1, 9)
        words[at:] = ((words[at : at + p]) * 60)[: len(words) - at + rng.randint(0, 20)]
    return words


def test_lyndon_words_equal_comparing_suffixes():
    rng = random.Random(3)
    for _ in range(500):
        s = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 30))]
        want = [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) - i for i in range(len(s))]
        assert lyndon_lengths(s) == want


def test_runs_equal_comparing_every_period():
    rng = random.Random(4)
    for _ in range(1_000):
        words = made_words(rng)
        for shortest in (2, 12):
            runs = runs_of_words([w.encode() for w in words], shortest)
            assert [(s, e - s, p) for s, e, p in runs.tolist()] == plain_runs(words, shortest)


def test_documents_lose_the_repeats_of_each_run(spark):
    rng = random.Random(5)
    texts = [" ".join(made_words(rng)) for _ in range(200)]
    texts += [None, "", " \t\n", "é é " * 30, "once\x0btwice\r" * 9 + "end", "word " * 20_000, "a " * 15 + "b c " * 9]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a " * 12, "x"), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = find_runs(docs).collect()
    assert len(got) == len(rows)
    source = {i: t for i, t, *_ in rows}
    for r in got:
        words = [w.decode() for w in (source[r.doc_id] or "").encode().split()]
        runs = [tuple(x) for x in r.runs]
        assert r.n_words == len(words) and (len(words) > 1_000 or runs == plain_runs(words, 12))
        repeats = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)
    assert max(len(r.runs) for r in got) > 1 and find_runs(docs.limit(0)).count() == 0
