"""Ranked search and hard-negative mining against plain-Python versions, over rows made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from mentionlens.llm import hardnegatives, rankedsearch

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def ranked(docs, items, k):
    held = [(i, c, sum(c.values())) for i, t in docs if (c := terms(t))]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c, n in held:
            slowed = 12 * (75 + 25 * n * n_docs // n_terms)
            score = sum(q * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + slowed)) for t, q in terms(text).items() if t in c)
            if score:
                scores.append((-score, i))
        found += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch):
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.6)) % 400}" for _ in range(6000)] + ["Élan", "ÉLAN", "x-y", "東京"] * 20
    docs = [(i, " ".join(draw.choices(words, k=draw.randrange(60)))) for i in range(700)]
    docs += [(1000 + i, "same words w1 w5") for i in range(90)] + [(2000, None), (2001, ""), (2002, "--- ...")]
    docs += [(2003, " ".join(draw.choices(words, k=60_000))), (2004, "w1 w7 rare"), (2004, "w1 w7 rare")]
    items = [(1, "w1 w5 w5 same"), (2, "élan W7! 東京"), (3, "absent"), (4, None), (5, "rare"), (6, " ".join(words[:300]))]
    monkeypatch.setattr(rankedsearch, "BLOCK_CELLS", 2000)
    monkeypatch.setattr(rankedsearch, "QUERIES_AT_ONCE", 2)
    monkeypatch.setattr(rankedsearch, "RANGES_AT_ONCE", 8)
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, id int, block int").repartition(3)
    queries = spark.createDataFrame([(*q, "x") for q in [*items, items[0], (None, "w1")]], "item_id long, text string, term string")
    got = rankedsearch.search(rankedsearch.build_index(table), queries, k=7)
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, 7)


def test_every_character_splits_terms_alike_when_counted_and_when_indexed(spark):
    characters = [chr(c) for c in [*range(1, 0x250), 0x2003, 0x6771, 0xE000, 0xFFFD, 0xFFFF, 0x1F600, 0x10FFFF]]
    texts = [f"a{c}b" for c in characters] + ["".join(characters), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = rankedsearch.build_index(docs)
    assert index.terms == sum(sum(terms(t).values()) for t in texts)
    assert index.documents == len(texts) - 2


def test_queries_share_their_way_down_a_tree(monkeypatch):
    draw = np.random.default_rng(8)
    grid = draw.integers(1, 50, (40, 300)) * (draw.random((40, 300)) < 0.3)
    row, column = np.nonzero(grid)
    height, masks, drops = rankedsearch.build_tree(row, column, grid[row, column])
    pack = rankedsearch.zstandard.ZstdCompressor().compress
    tree = rankedsearch.Tree(np.arange(40) * 10, np.count_nonzero(grid, axis=1), height, pack(masks.tobytes()), pack(drops.tobytes()))
    # The last query has no known term, the one before it only weights that don't count.
    asked = [np.sort(draw.choice(40, 6, replace=False)) * 10 for _ in range(30)] + [np.array([0, 10]), np.array([5, 999])]
    weights = [draw.integers(1, 9, len(a)) for a in asked[:30]] + [np.zeros(2, int), np.ones(2, int)]
    want = []
    for i, (a, w) in enumerate(zip(asked[:30], weights)):
        scores = w @ grid[a // 10]
        want += [(i, d, scores[d]) for d in np.lexsort((np.arange(300), -scores))[:5]]
    ways = []
    descend = rankedsearch.Tree._descend
    monkeypatch.setattr(rankedsearch.Tree, "_descend", lambda *a: ways.append(1) or descend(*a))
    monkeypatch.setattr(rankedsearch, "RANGES_AT_ONCE", 16)
    query = np.repeat(np.arange(32), [len(a) for a in asked])
    for cells, most in ((100_000, 1), (1500, 15), (1, 30)):
        ways.clear()
        monkeypatch.setattr(rankedsearch, "CELLS_AT_ONCE", cells)
        found = tree.top(query, np.concatenate(asked), np.concatenate(weights), 5)
        assert list(zip(*found)) == want and len(ways) <= most
    assert all(len(x) == 0 for x in tree.top(np.zeros(1, int), np.array([5]), np.ones(1, int), 5))


def test_search_of_empty_tables_finds_nothing(spark):
    docs = spark.createDataFrame([("a", "one two")], "doc_id string, text string")
    items = spark.createDataFrame([(1, "two")], "item_id int, text string")
    assert rankedsearch.search(rankedsearch.build_index(docs), items).first().doc_id == "a"
    assert rankedsearch.search(rankedsearch.build_index(docs.limit(0)), items).count() == 0
    assert rankedsearch.search(rankedsearch.build_index(docs), items.limit(0)).count() == 0


def mined(rows):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    width = max(len(r[2]) for r in rows)
    vectors = np.array([[math.floor(256 * x) for x in r[2]] + [0] * (width - len(r[2])) for r in rows])
    found = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[a]
        order = [j for j in np.lexsort((ids, -scores)) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            fit = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            found += [tuple(map(int, (ids[a], ids[p], r, ids[j], scores[p], scores[j]))) for r, j in enumerate(fit[:3], 1)]
    return sorted(found)


def test_hard_negatives_equal_a_search_over_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 20))
    rows = [(i, i % 3, (centres[i % 6] * 0.2 + draw.normal(size=20) * 0.2).tolist()) for i in range(600)]
    # Ties: a third of the rows are one vector; others are all zeros or shorter.
    rows += [(i, i % 4, rows[0][2]) for i in range(600, 900)] + [(i, i % 2, [0.0] * 20) for i in range(900, 920)]
    rows += [(i, 1, [0.5] * 7) for i in range(920, 932)]
    odd = [(940, None, [0.1]), (950, 1, None), (960, 1, [0.1, None]), (970, 1, [float("nan")]), (980, 1, [float("inf")]),
           (None, 1, [0.1]), rows[10], rows[10]]
    monkeypatch.setattr(hardnegatives, "ROW_VALUES", 5000)
    monkeypatch.setattr(hardnegatives, "ANCHOR_VALUES", 1000)
    monkeypatch.setattr(hardnegatives, "ANCHORS_AT_ONCE", 16)
    table = spark.createDataFrame([(*r, 0, 0) for r in rows + odd],
                                  "vec_id long, label int, embedding array<double>, id int, window int")
    got = hardnegatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = mined(rows)
    assert len(want) > 500
    assert sorted(map(tuple, got.collect())) == want
    assert hardnegatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_pruned_lists_leave_dimensions_out_but_lose_no_pair():
    vectors = np.random.default_rng(1).normal(size=(400, 32)) * np.geomspace(1, 0.01, 32)
    tails = hardnegatives._tails(vectors)
    index = hardnegatives.SuffixIndex(vectors, tails, 2.0)
    assert 0 < np.count_nonzero(index.lists) < 0.5 * vectors.size
    seekers = vectors[:50] / np.linalg.norm(vectors[:50], axis=1)[:, None]
    pairs = set(zip(*index.join(seekers, hardnegatives._tails(seekers), np.full(50, 2.0))))
    wanted = set(zip(*np.nonzero(seekers @ vectors.T >= 2.0)))
    assert wanted <= pairs and len(pairs) < 50 * 400 / 2
