"""Word lists, keyword tracking and lexicon scores against the plain-Python rules."""

import collections

import pytest

from mentionlens.plans import core, ingest, metrics
from tests import bruteforce as bf
from tests.conftest import folder

CASES = ["odd", "sf0.01"]


@pytest.mark.parametrize("name", CASES)
def test_lexicon_entries(spark, name):
    got = {(r["list_name"], r["word"]): (r["occurrences"], r["first_line"])
           for r in core.lexicon_entries(spark, folder(name)).collect()}
    want = {(lst, w): (len(set(lines)), min(lines))
            for lst, entries in bf.lexicon(folder(name)).items() for w, lines in entries.items()}
    assert got == want


def test_lexicon_conflicts(spark, odd):
    lex = bf.lexicon(odd)
    want = {w: (len(lex["positive"][w]), len(lex["negative"][w]))
            for w in set(lex["positive"]) & set(lex["negative"])}
    got = {r["word"]: (r["positive_lines"], r["negative_lines"]) for r in core.lexicon_conflicts(spark, odd).collect()}
    assert got == want


@pytest.mark.parametrize("name", CASES)
def test_tracked_post_filter(spark, name):
    got = {r["seq"]: r["keyword"] for r in core.tracked_post_filter(spark, folder(name)).collect()}
    want = {p["seq"]: p["keyword"] for p in bf.tracked(folder(name))}
    assert got == want


def test_tracked_terms_normalized(spark, odd):
    groups = collections.defaultdict(list)
    for t in bf.terms(odd):
        groups[(t["topic"], t["keyword"])].append(t)
    want = {}
    for key, ts in groups.items():
        removed = [t["removed_at"] for t in ts]
        want[key] = (len(ts), min(bf.utc(t["added_at"]) for t in ts),
                     None if any(r is None for r in removed) else max(bf.utc(r) for r in removed))
    got = {(r["topic"], r["keyword"]): (r["term_count"], bf.utc(r["first_added"]),
                                         bf.utc(r["last_removed"]) if r["last_removed"] else None)
           for r in core.tracked_terms_normalized(spark, odd).collect()}
    assert got == want


@pytest.mark.parametrize("name", CASES)
def test_post_sentiment_scores(spark, name):
    lex = bf.lexicon(folder(name))
    want = {p["seq"]: bf.score(p["text"], lex) for p in bf.accepted(folder(name))}
    got = {r["seq"]: (r["tokens"], r["positive_hits"], r["negative_hits"], r["score"])
           for r in core.post_sentiment_scores(spark, folder(name)).collect()}
    assert set(got) == set(want)
    for seq, (n, p, q) in want.items():
        assert got[seq] == (n, p, q, p - q), seq


def test_token_scores(spark, odd):
    lex = bf.lexicon(odd)
    want = {}
    for p in bf.accepted(odd):
        for i, tok in enumerate(p["text"].split(" ")):
            pos = 1 if tok in lex["positive"] else 0
            neg = -1 if tok in lex["negative"] else 0
            want[(p["seq"], i)] = (tok, pos, neg, pos + neg)
    got = {(r["seq"], r["pos"]): (r["token"], r["positive"], r["negative"], r["net"])
           for r in core.token_scores(spark, odd).collect()}
    assert got == want


def _minute_totals(name):
    lex = bf.lexicon(folder(name))
    out = collections.defaultdict(lambda: [0, 0])
    for p in bf.tracked(folder(name)):
        _, pos, neg = bf.score(p["text"], lex)
        cell = out[bf.minute(p["ingest_ts"])]
        cell[0] += 1
        cell[1] += pos - neg
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("name", CASES)
def test_minute_totals_full(spark, name):
    got = {r["dtt"]: (r["volume"], r["sentiment"]) for r in metrics.minute_totals_full(spark, folder(name)).collect()}
    assert got == _minute_totals(name)


def test_ingest_batch_windows_add_up_to_minutes(spark, odd):
    rows = ingest.ingest_mentions_batch(spark, odd).collect()
    per_minute = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        assert r["window_start"].second % 10 == 0 and r["window_start"].microsecond == 0
        assert r["dtt"] == r["window_start"].strftime("%Y-%m-%d %H:%M")
        per_minute[r["dtt"]][0] += r["volume"]
        per_minute[r["dtt"]][1] += r["sentiment"]
    assert {k: tuple(v) for k, v in per_minute.items()} == _minute_totals("odd")
