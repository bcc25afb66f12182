"""Exact, line and near duplicates against plain-Python versions over rows made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from mentionlens.llm import exactdedup, jaccardjoin, linededup

SCHEMA = "doc_id long, text string, key string, id string, size int"


def table(spark, rows):
    """Rows of ``(doc_id, text)`` with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "k", "i", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdeéß", k=4))
    texts = []
    for _ in range(40):
        words = [word() for _ in range(draw.choice([6, 30, 120, 400]))]
        for _ in range(draw.choice([1, 2, 5])):
            copy = list(words)
            for _ in range(draw.randrange(0, max(2, len(words) // 25))):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy) + "\nA shared closing line. \n" + word())
    texts += [None, "", "   ", "one", "One ", "two words", "a shared CLOSING line.", texts[0], texts[0].replace(" ", "\t")]
    return list(enumerate(texts))


def test_exact_duplicates(spark, rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub("[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exactdedup.mark_exact_duplicates(table(spark, rows)).collect()} == want


def test_exact_duplicates_keep_one_of_repeated_rows_and_prefer_named_ones(spark):
    found = exactdedup.mark_exact_duplicates(table(spark, [(3, "a b"), (3, "a b"), (None, "a b")])).collect()
    assert [r.keep_id for r in found] == [3, 3, 3] and sum(r.kept for r in found) == 1


@pytest.mark.parametrize("n_runs, rounds", [(1, 1), (2, 1), (5, 2), (33, 2), (300, 2)])
def test_runs_are_merged_in_two_rounds_however_many_there_are(spark, n_runs, rounds):
    rows = [(run, f"text {i}", i, i, 100 * i + run, 1) for run in range(n_runs) for i in (0, 1, 2 + run)]
    runs = spark.createDataFrame(rows, "run int, text_sha256 string, check long, chars int, best long, copies long")
    merged = exactdedup.merge_runs(runs, n_runs - 1)
    found = {r.check: (r.best, r.copies) for r in merged.collect()}
    assert merged.count() == len(found) == n_runs + 2
    assert found == {0: (0, n_runs), 1: (100, n_runs), **{2 + r: (200 + 101 * r, 1) for r in range(n_runs)}}
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    assert len(re.findall(r"Aggregate\(.*partial_sum", plan)) == rounds


def test_shared_lines(spark, rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    found = linededup.drop_repeated_lines(table(spark, rows))
    assert found.columns == ["doc_id", "text", "key", "id", "size", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == want


def test_near_duplicates(spark, rows):
    sets = {}
    for i, t in rows:
        words = re.findall("[^\x20\x09-\x0D]+", (t or "").encode().lower().decode())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
        if all(least[least[i]] == least[i] for i in least):
            break
    found = jaccardjoin.near_duplicates(table(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), least[i]) for i, s in sets.items()}
    assert len(set(least.values())) < len(rows) - 20


def test_empty_tables(spark):
    none = table(spark, [])
    assert exactdedup.mark_exact_duplicates(none).count() == 0
    assert linededup.drop_repeated_lines(none).count() == 0
    assert jaccardjoin.near_duplicates(none).count() == 0


def test_similar_sets_share_the_signatures_they_must():
    """No pair of sets at the threshold may miss the number of common signatures that the search asks for."""
    draw = np.random.default_rng(7)
    for size in [*range(1, 70), *range(70, 400, 7)] * 20:
        union = draw.permutation(np.unique(draw.integers(0, 2 ** 64, int(size / 0.75 + 1e-9), dtype=np.uint64)))
        differing = len(union) - size
        own = int(draw.integers(0, differing + 1))
        one = np.sort(union[:size + own])
        other = np.sort(np.concatenate([union[:size], union[size + own:]]))
        (signed, common), (other_signed, other_common) = (jaccardjoin.signatures(s, 0.75) for s in (one, other))
        assert len(np.intersect1d(signed, other_signed)) >= max(common, other_common)


def test_signatures_are_made_and_shuffled_once(spark):
    made = spark.sparkContext.accumulator(0)

    def sign(batches):
        for batch in batches:
            made.add(len(batch))
            batch["signatures"] = [[key >> 60, key] for key in batch["key"]]
            yield batch[["key", "signatures"]]

    described = spark.createDataFrame([((i % 3 + 1 << 60) + (i << 30), 1) for i in range(9)], "key long, common int").coalesce(1)
    families = jaccardjoin._families(described, described.mapInPandas(sign, "key long, signatures array<long>")).collect()
    assert made.value == len(families) == 9
    assert len({(r.key >> 60, r.family) for r in families}) == 3
