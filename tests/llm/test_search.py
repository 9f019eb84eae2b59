"""Hard negatives, ranked search and benchmark passages on small invented rows, against plain computations."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxarchive.llm import contamination, hard_negatives, ranked_search

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
TEXTS = "doc_id long, text string, item_id string, Text2 string"


def words(text):
    return WORD.findall((text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)))


@pytest.fixture(scope="module")
def items(spark):
    rows = [("a", "The quick brown fox jumps over the lazy dog, then sleeps all day long."), ("b", "Tiny É item"), ("c", None), ("d", "..."),
            (None, "the the the the the the the the the the"), ("b", "Tiny É item"), ("e", "word")]
    return spark.createDataFrame(rows, "item_id string, text string")


@pytest.fixture(scope="module")
def documents(spark, items):
    r = random.Random(5)
    vocabulary = sorted({w for i in items.collect() for w in words(i.text)}) + ["é", "other", "漢字"]
    texts = [" ".join(r.choice(vocabulary) for _ in range(r.choice([3, 30, 400]))) for _ in range(60)]
    passage = "QUICK brown-fox jumps over the lazy dog then sleeps all DAY long"
    texts += [None, "", " .,", passage, f"x {passage} {passage} y", "tiny É", "a tiny É item É", "tiny é item", "the " * 25, *[texts[0]] * 30]
    rows = [(None if i == 7 else i // 2 if i > 80 else i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TEXTS)


def plain_leaks(text, items, length=10):
    own, hit, names = words(text), set(), set()
    for item in items:
        asked = words(item.text)
        n = min(length, len(asked))
        for i in range(len(asked) - n + 1 if asked else 0):
            for k in range(len(own) - n + 1):
                if own[k : k + n] == asked[i : i + n]:
                    hit |= set(range(k, k + n))
                    names |= {item.item_id} - {None}
    return len(own), len(hit), tuple(sorted(names))


def test_passages_equal_a_plain_search(documents, items):
    found = contamination.find_leaks(documents, items)
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found.collect())
    assert got == Counter((d.doc_id, *plain_leaks(d.text, items.collect())) for d in documents.collect())
    assert contamination.find_leaks(documents, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert contamination.find_leaks(documents.limit(0), items).count() == 0


def test_slack_finds_passages_with_a_word_put_in(spark, items):
    changed = "the quick brown fox jumps over the very lazy dog then sleeps all"
    docs = spark.createDataFrame([(1, changed), (2, "fox the dog")], "doc_id long, text string")
    some = items.filter("item_id = 'a'")
    hits = lambda slack: {r.doc_id for r in contamination.find_leaks(docs, some, slack=slack).filter("n_hit > 0").collect()}
    assert (hits(0), hits(1)) == (set(), {1})


def test_the_index_is_searched_without_python(documents, items):
    plan = contamination.find_leaks(documents, items)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "CartesianProduct" not in plan


def test_ranking_equals_a_plain_one(documents, items):
    docs = [(d.doc_id, words(d.text)) for d in documents.collect()]
    n, total = sum(1 for _, w in docs if w), sum(len(w) for _, w in docs)
    holders = Counter(t for _, w in docs for t in set(w))
    expected = Counter()
    for item in items.collect():
        scores = []
        for key, own in docs:
            counts, m = Counter(own), 75 + 25 * len(own) * n // total
            parts = [floor(1000 * log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in words(item.text)]
            scores += [(-sum(parts), -1 if key is None else key)] if sum(parts) > 0 else []
        expected.update((item.item_id, i + 1, k, -s) for i, (s, k) in enumerate(sorted(scores)[:20]))
    found = ranked_search.search(documents, items).collect()
    assert Counter((r.item_id, r["rank"], -1 if r.doc_id is None else r.doc_id, r.score) for r in found) == expected
    assert ranked_search.search(documents, items.limit(0)).count() == ranked_search.search(documents.limit(0), items).count() == 0


def test_many_buckets_give_the_same_ranking(documents, items, monkeypatch):
    whole = Counter(map(tuple, ranked_search.search(documents, items).collect()))
    monkeypatch.setattr(ranked_search, "BLOCK_CHARACTERS", 40)
    assert Counter(map(tuple, ranked_search.search(documents, items).collect())) == whole


def plain_negatives(rows):
    rows = [(k, np.array(v, float), c) for k, v, c in rows if k is not None and c is not None and v is not None and None not in v and np.isfinite(v).all()]
    wide = max(len(v) for _, v, _ in rows)
    rows = [(k, np.pad(v, (0, wide - len(v))), c) for k, v, c in rows]
    out = Counter()
    for key, v, label in rows:
        if key % 5 == 0:
            ranked = sorted((-int(v @ x), k, c) for k, x, c in rows if k != key)
            for s, k, _ in [x for x in ranked if x[2] == label][:5]:
                some = [x for x in ranked if x[2] != label and -80 * s <= -100 * x[0] <= -100 * s][:5]
                out.update((key, k, i + 1, other, -s, -t) for i, (t, other, _) in enumerate(some))
    return out


@pytest.mark.parametrize("spread", [3, 40])
def test_negatives_equal_a_plain_search(spark, spread):
    r = np.random.default_rng(spread)
    rows = [(i, [float(x) for x in r.integers(-spread, spread + 1, 6)], int(r.integers(0, 4))) for i in range(900)]
    rows += [(i, rows[10][1], i % 2) for i in range(900, 1100)]  # a large group of equal vectors
    rows += [(1100, None, 1), (1105, [1.0, None], 1), (1110, [float("nan")] * 6, 1), (1115, [0.0] * 6, 1), (1120, [9.0, 9.0], 0), (1125, [1.0] * 6, None), (None, [1.0] * 6, 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives.mine(df, F.col("vec_id") % 5 == 0)
    assert Counter(map(tuple, found.collect())) == plain_negatives(rows)
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0


def test_a_tree_covers_its_rows_within_each_radius():
    vectors = np.random.default_rng(1).integers(-50, 50, (700, 3)).astype(float)
    tree = hard_negatives.grow(vectors, np.arange(700))
    points = hard_negatives.equal_lengths(tree.vectors)
    for centre, radius, first, last in zip(tree.centre, tree.radius, tree.first, tree.last):
        assert first <= centre < last
        assert np.linalg.norm(points[first:last] - points[centre], axis=1).max() <= radius + 1e-9
    assert sorted(tree.keys) == list(range(700))
