"""Jobs without exact SQL: estimates within their bounds, samples by their laws,
graph ranks and components against plain-Python versions, and the classifier."""

import collections
import json
import os
import random

import numpy as np
import pytest

from mentionlens.operators.graph import connected_components
from mentionlens.plans import graph, health, labels, sketches
from tests import bruteforce as bf
from tests.conftest import folder


def test_approx_distinct_authors_within_five_percent(spark, small):
    exact = collections.defaultdict(set)
    posts = collections.Counter()
    for p in bf.tracked(small):
        hour = bf.utc(p["ingest_ts"]).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        posts[hour] += 1
        if p["user_id"] is not None:
            exact[hour].add(p["user_id"])
    rows = sketches.approx_distinct_authors_hourly(spark, small).collect()
    assert {r["hour"] for r in rows} == set(posts)
    for r in rows:
        n = len(exact[r["hour"]])
        assert r["posts"] == posts[r["hour"]]
        assert abs(r["approx_authors"] - n) <= 0.05 * n


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_approx_lag_quantiles_within_bound(spark, name):
    exact = {r["hour"]: r for r in health.ingest_lag_stats(spark, folder(name)).collect()}
    approx = health.approx_lag_quantiles(spark, folder(name)).collect()
    assert {r["hour"] for r in approx} == set(exact)
    for r in approx:
        e = exact[r["hour"]]
        assert r["posts"] == e["posts"]
        for a, x in ((r["approx_median"], e["median_lag"]), (r["approx_p95"], e["p95_lag"])):
            assert abs(a - x) <= max(0.01 * abs(x), 0.01), (r, e)


def test_sample_posts_per_topic_hour_laws(spark, small):
    groups = collections.defaultdict(set)
    for p in bf.tracked(small):
        hour = bf.utc(p["ingest_ts"]).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        groups[(p["topic"], hour)].add((p["seq"], p["text"]))
    rows = sketches.sample_posts_per_topic_hour(spark, small).collect()
    picked = collections.defaultdict(set)
    for r in rows:
        assert (r["seq"], r["text"]) in groups[(r["topic"], r["hour"])]
        picked[(r["topic"], r["hour"])].add(r["seq"])
    assert len(rows) == sum(len(v) for v in picked.values())
    for key, members in groups.items():
        assert len(picked[key]) == min(5, len(members))
    again = {r["seq"] for r in sketches.sample_posts_per_topic_hour(spark, small).collect()}
    other = {r["seq"] for r in sketches.sample_posts_per_topic_hour(spark, small, seed=7).collect()}
    assert again == {r["seq"] for r in rows} and other != again


def _edges(spark, name):
    return [(r["src_user_id"], r["dst_user_id"], r["posts"]) for r in graph.mention_graph_edges(spark, folder(name)).collect()]


def test_influence_rank_solves_the_rank_equation(spark, small):
    weights = collections.Counter()
    for s, d, w in _edges(spark, "sf0.01"):
        if s != d:
            weights[(s, d)] += w
    nodes = sorted({u for e in weights for u in e})
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for (s, d), w in weights.items():
        m[idx[d], idx[s]] += w
        out[idx[s]] += w
    dangling = out == 0
    cols = np.where(dangling, 1.0, out)
    p = m / cols
    p[:, dangling] = 1.0 / n
    a = np.eye(n) - 0.85 * p
    rank = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = {r["user_id"]: r for r in graph.author_influence_rank(spark, small).collect()}
    assert set(got) == set(nodes)
    for u in nodes:
        assert abs(got[u]["rank"] - rank[idx[u]]) <= 1e-4 * rank[idx[u]]
        assert got[u]["out_weight"] == out[idx[u]]
    assert abs(sum(r["rank"] for r in got.values()) - 1) < 1e-6


def test_communities_match_union_find(spark, small):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in _edges(spark, "sf0.01"):
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for u in list(parent):
        members[find(u)].append(u)
    want = {u: (min(ms), len(ms)) for ms in members.values() for u in ms}
    got = {r["user_id"]: (r["community"], r["size"]) for r in graph.author_communities(spark, small).collect()}
    assert got == want


def test_sentiment_classifier_predicts_every_post_and_reports(spark, small, tmp_path):
    model_dir = str(tmp_path / "model")
    rows = labels.sentiment_classifier(spark, small, model_dir=model_dir).collect()
    post_ids = {p["post_id"] for p in bf.accepted(small) if p["post_id"] is not None}
    assert {r["post_id"] for r in rows} == post_ids and len(rows) == len(post_ids)
    assert all(r["predicted"] in (-1, 0, 1) and 0.0 <= r["confidence"] <= 1.0 for r in rows)
    assert os.path.isdir(os.path.join(model_dir, "model"))
    report = json.loads(spark.read.text(os.path.join(model_dir, "report")).first()[0])
    assert {"held_out", "accuracy", "lexicon_baseline"} <= set(report)
    if report["held_out"] >= 1000:
        assert report["accuracy"] >= report["lexicon_baseline"]


def test_near_duplicates_group_identical_templates(spark, small):
    from pyspark.sql import functions as F

    from mentionlens.functions.text import normalised_text
    from mentionlens.operators import posts as P
    from mentionlens.sources import read_message_log

    rows = sketches.near_duplicate_posts(spark, small).collect()
    group = {r["post_id"]: r["group_id"] for r in rows}
    sizes = collections.Counter(group.values())
    assert all(r["size"] == sizes[r["group_id"]] and r["group_id"] <= r["post_id"] for r in rows)
    # Posts whose normalised texts are equal (and long enough to shingle) must share one group.
    log = read_message_log(spark, f"{small}/feed_messages.parquet")
    posts = P.dedup_posts_by_id(log, extra_fields=["is_repost"]).where(~F.col("is_repost"))
    same = (posts.groupBy(normalised_text(F.col("text")).alias("t")).agg(F.collect_set("post_id").alias("ids"))
            .where((F.size("ids") >= 2) & (F.size(F.split("t", " ")) >= 6)).collect())
    assert same
    for r in same:
        assert len({group.get(i) for i in r["ids"]}) == 1 and group.get(r["ids"][0]) is not None


def test_components_of_a_long_path(spark):
    nodes = list(range(5000))
    random.Random(1).shuffle(nodes)
    edges = spark.createDataFrame([*zip(nodes, nodes[1:]), (9000, 9000)], "src long, dst long")
    found = connected_components(edges).collect()
    assert len(found) == 5001 and {r.component for r in found} == {0, 9000}


def test_rank_rounds_send_no_ranks_through_the_driver(spark, monkeypatch):
    from mentionlens.operators.graph import weighted_pagerank
    frame, plans = type(spark.range(0)), []
    real = frame.checkpoint

    def note(self, eager=True):
        saved = real(self, eager)
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return saved

    monkeypatch.setattr(frame, "checkpoint", note)
    edges = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (3, 1, 1), (3, 4, 2)], "src long, dst long, w long")
    ranks = {r.id: r["rank"] for r in weighted_pagerank(edges).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9 and len(ranks) == 4
    rounds = plans[3:]
    assert rounds and not any("BroadcastExchange" in plan for plan in rounds)
