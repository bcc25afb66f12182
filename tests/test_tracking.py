"""Keyword matching with many terms per topic, against a plain-Python version over rows made up for the test."""

import datetime as dt
import random
import re

from mentionlens.operators.tracking import track_posts

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def hour(n):
    return START + dt.timedelta(hours=n)


def test_least_tracked_keyword_among_thousands(spark):
    draw = random.Random(4)
    terms = [(i, f"t{i % 3}", draw.choice(["", "#", " "]) + f"W{draw.randrange(4000)}", hour(draw.randrange(20)),
              hour(draw.randrange(40)) if i % 2 else None) for i in range(5000)]
    terms += [(9000, "t0", "#", hour(0), None), (9001, "none", "w1", hour(0), None)]
    posts = [(i, f"t{i % 4}", hour(draw.randrange(45)),
              " ".join(f"#W{draw.randrange(9000)}!" for _ in range(draw.randrange(12)))) for i in range(400)]
    found = track_posts(spark.createDataFrame(posts, "seq long, topic string, ingest_ts timestamp, text string"),
                        spark.createDataFrame(terms, "term_id long, topic string, term string, added_at timestamp, "
                                                     "removed_at timestamp"), keep_untracked=True)

    def expected(topic, ts, text):
        words = set(re.split(r"\W+", text.lower()))
        return min((k for _, t, term, added, removed in terms if t == topic and (k := term.strip().removeprefix("#").lower())
                    and k in words and added <= ts and (removed is None or ts < removed)), default=None)

    want = {seq: expected(topic, ts, text) for seq, topic, ts, text in posts}
    assert {r.seq: r.keyword for r in found.collect()} == want
    assert 50 < sum(k is not None for k in want.values()) < 390
