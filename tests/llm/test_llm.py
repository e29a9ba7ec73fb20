"""Training-data operators against brute-force versions, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from snapshot_ledger.llm import decontamination, near_duplicates, packing, quality, repeats, search, token_counts, toxicity, url_filters
from snapshot_ledger.llm.bpe import tokenizer_file
from snapshot_ledger.llm.text import chunks
from snapshot_ledger.session import ensure_utc
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, score string, n_hit string"


@pytest.fixture(scope="module")
def made(spark):
    """Made-up documents: random words, copies, near copies, a shared passage, and odd rows; two columns clash with results."""
    ensure_utc(spark)
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = text(70)
    texts = [text(rng.randint(1, 120)) for _ in range(40)] + [f"{text(30)} {passage} {text(20)}" for _ in range(6)]
    base = text(200).split()
    for _ in range(6):
        copy = list(base)
        copy[rng.randrange(200)] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[0]] * 3 + [None, None, "", "  ", "!?", "it's <|endoftext|> ok", text(9000)]
    rows = [(i, t, rng.choice(["a", "a", "a", "b", None]), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "a", "x", "y"), rows[1], rows[1]], SCHEMA).cache()


def test_prefix_counts_equal_encoding_each_prefix(made):
    path = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    for r in token_counts.prefix_token_counts(made.where("length(text) < 300 or text is null"), path).collect():
        text = (r.text or "").lower()
        assert r.prefix_tokens == [len(whole.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))]


def test_budget_and_truncation(made):
    counted = token_counts.prefix_token_counts(made.where("doc_id = 0"), tokenizer_file("word_bpe_49k.json"))
    r = counted.select("prefix_tokens", token_counts.characters_within("prefix_tokens", 5).alias("fit"), token_counts.tokens_of("prefix_tokens", F.lit(3)).alias("three")).first()
    assert r.fit == max(i + 1 for i, n in enumerate(r.prefix_tokens) if n <= 5) and r.three == r.prefix_tokens[2]


def test_packing_keeps_every_token_once(made):
    path = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    want = collections.Counter()
    pieces = packing.pack_mixture(made, path).collect()
    by_doc = collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
    for r in made.dropDuplicates(["doc_id", "text"]).collect():
        ids = np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        copies = 3 if r.doc_id == 1 else 1
        assert sum(p.length for p in by_doc[r.doc_id]) == copies * len(ids)
        for p in by_doc[r.doc_id]:
            assert p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == want[p.sequence_id]
        want[p.sequence_id] += p.length
    assert max(want.values()) <= 1024


def test_the_mixture_holds_across_tasks(spark):
    """Made-up documents, long ones in a small source: after every sequence each source has its share of all tokens so far."""
    rng = random.Random(4)
    rows = [(i, "word " * (rng.randint(300, 900) if i % 20 == 0 else rng.randint(5, 60)), "long" if i % 20 == 0 else "ab"[i % 2]) for i in range(6_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    pieces = packing.pack_mixture(docs, tokenizer_file("byte_bpe_50k.json"), size=128).toPandas()
    table = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0).sort_index().to_numpy()
    so_far = table.cumsum(0)
    off = np.abs(so_far - so_far.sum(1)[:, None] * table.sum(0) / table.sum())
    assert len(set(pieces.sequence_id // 2**40)) > 4 and off.max() < 3_000


def test_round_robin_keeps_to_the_shares():
    shares = np.array([0.7, 0.29, 0.01])
    takes = packing.round_robin(np.array([70_000, 29_000, 1_000]), shares, np.zeros(3), 100, 0)
    assert (takes.sum(1) == 100).all() and (np.abs(takes[:900] - 100 * shares) <= 1).all() and takes.sum() == 100_000


def test_phrases_equal_a_plain_search(spark, made):
    body = made.where("doc_id = 45").first().text.split()
    items = [("1", " ".join(body[32:60])), ("2", body[5].upper() + " " + body[6]), ("3", None), (None, "zzz"), ("5", "")]
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    got = decontamination.find_phrases(made, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(got) == made.count()
    for r in got:
        own, hit, found = words(r.text), set(), set()
        for item, text in items:
            w = words(text)
            for i in range(max(1, len(w) - 9) if w else 0):
                window = w[i : i + 10]
                for j in range(len(own) - len(window) + 1):
                    if own[j : j + len(window)] == window:
                        hit.update(range(j, j + len(window)))
                        found.add(item)
        assert (r.n_words, r.n_hit, set(r.hit_items)) == (len(own), len(hit), found)


def test_repeats_equal_counting_all_strings(made, monkeypatch):
    rows = [(r.doc_id, (r.text or "").encode()) for r in made.collect()]
    times = collections.Counter(t[i : i + 200] for _, t in rows for i in range(len(t) - 199))
    want = collections.Counter()
    for d, t in rows:
        hit = {k for i in range(len(t) - 199) if times[t[i : i + 200]] > 1 for k in range(i, i + 200)}
        want[d, len(t), len(hit), len([k for k in hit if k - 1 not in hit])] += 1
    for crowded in (repeats.CROWDED, 2):
        monkeypatch.setattr(repeats, "CROWDED", crowded)
        got = repeats.repeat_digests(made).collect()
        assert collections.Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in got) == want


def test_near_duplicates_link_all_similar_pairs(made):
    classes = near_duplicates.near_duplicate_classes(made).collect()
    assert len(classes) == made.count()
    of = {r.doc_id: r.class_id for r in classes}
    sets = {r.doc_id: {tuple(w[i : i + 5]) for w in [(r.text or "").split()] for i in range(len(w) - 4)} for r in made.collect()}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.85 * len(sets[a] | sets[b]):
                assert of[a] == of[b]
    assert of[2] == 2 and of[40] == 40  # a shared passage alone doesn't link
    assert near_duplicates.drop_near_duplicates(made).count() == len({r.class_id for r in classes})


def test_search_equals_full_products(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(300)] + [(300, None), (301, [1, None, 1, 1, 1, 1]), (302, [1, 2])]
    got = search.exact_top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0).collect()
    for q in range(0, 300, 50):
        best = sorted((-int(np.dot(v, rows[q][1])), i) for i, v in rows[:300] if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == best


@pytest.mark.parametrize("size", [1 << 20, 1 << 28, 350_000_001])
def test_search_is_exact_for_large_values(spark, size):
    rng = np.random.default_rng(4)
    rows = [(i, [int(x) * size for x in rng.integers(-3, 4, 5)]) for i in range(60)]
    got = search.exact_top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0).collect()
    for q in range(0, 60, 20):
        best = sorted((-sum(a * b for a, b in zip(v, rows[q][1])), i) for i, v in rows if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == best


def test_captures_follow_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    entries = [("bad.org", "block", day(10), True), ("bad.org", "block", day(50), False), ("bad.org/ok", "allow", day(0), True), (None, "block", day(1), True)]
    captures = [("http://www.BAD.org/x", day(n), "old") for n in (9, 10, 49, 50)] + [("//a.bad.org:80/ok/1", day(20), "old"), ("http://bad.org/ok/1?q", day(20), "old"), (None, day(1), "old"), ("no host", None, "old")]
    out = url_filters.filter_captures(spark.createDataFrame(captures, "url string, fetched_at timestamp, rule string"), spark.createDataFrame(entries, "pattern string, verdict string, changed_at timestamp, listed boolean"))
    assert "Python" not in out._jdf.queryExecution().toString()
    got = {(r.url, r.fetched_at): r.blocked for r in out.collect()}
    assert [got[c[0], c[1]] for c in captures] == [False, True, True, False, True, False, False, False]


def test_columns_with_names_of_our_own_pass_through(spark):
    """Made-up documents whose extra columns are named like those that operators add for themselves."""
    names = ("_id", "_key", "key", "own", "spans", "label", "weight", "_text", "_url", "_at")
    text = "one two three four five six seven eight nine ten " * 8
    docs = spark.createDataFrame([(i, text if i < 2 else f"clean {i}", *names) for i in range(6)], "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(6)], "doc_id long, quality int, toxic int")
    captures = docs.withColumn("url", F.lit("http://a.org/")).withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp"))
    entries = spark.createDataFrame([("a.org", "block", dt.datetime(2023, 1, 1), True)], "pattern string, verdict string, changed_at timestamp, listed boolean")
    for out, n in (
        (quality.quality_scores(docs, labels), 6),
        (toxicity.toxicity_scores(docs, labels), 6),
        (near_duplicates.drop_near_duplicates(docs), 5),
        (repeats.drop_repeats(docs), 6),
        (url_filters.filter_captures(captures, entries), 6),
    ):
        kept = out.select(*names).collect()
        assert len(kept) == n and all(tuple(r) == names for r in kept)


@pytest.mark.parametrize("job, label", [(quality.scored_documents, "quality"), (toxicity.scored_documents, "toxic")])
def test_scores_hold_on_held_out_documents(spark, job, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = job(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = [np.mean([r.predicted == k for r in rows if r[label] == k]) for k in (0, 1)]
    assert min(right) > 0.7 and max(right) > 0.97


def test_toxic_words_are_chosen_alike_at_every_weight(spark):
    """Made-up documents: one word in all toxic ones, and in each a word of its own."""
    rows = [(k, f"{'zork' if k else 'fine'} own{k}{i:02}") for k in (0, 1) for i in range(12)]
    known = spark.createDataFrame(rows, "label int, text string")
    names = [toxicity.learn(known.select("label", F.lit(w).alias("weight"), "text")).names.tolist() for w in (1.0, 400.0)]
    assert names[0] == names[1] and 0 < len(names[0]) < 12


def test_a_large_group_of_edited_copies_loses_no_link(spark):
    """Made-up copies of one text with few to many edits, some edited again, so that many pairs lie just under the threshold."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=7))
    base, texts = [word() for _ in range(150)], []
    for i in range(160):
        copy = list(rng.choice(texts) if i % 3 == 2 else base)
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(copy + copy[:20] if i % 10 == 0 else copy)
    column = pa.array([" ".join(t) for t in texts], pa.large_string())
    found = [near_duplicates.weighted_shingles(c) for c in chunks(column)]
    sets = [s[t == i] for s, t in found for i in range(len(texts))]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and near_duplicates.probability_jaccard(sets[i], sets[j]) >= 0.8:
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(column.to_pylist())), "doc_id long, text string"))
    assert len(set(root)) > 1 and {r.doc_id: r.class_id for r in classes.collect()} == dict(enumerate(root))
