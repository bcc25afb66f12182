"""The searches for posts to show decode little of the log and still find the right post."""

import datetime as dt
import json

from pyspark.sql import functions as F

from mentionlens import schemas
from mentionlens.operators import display

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def log(spark, shown):
    """A made-up log of 3,000 messages, one a minute; only those in ``shown`` can be displayed."""
    rows = []
    for i in range(3000):
        post = {"id": i, "text": f"post {i}"} | ({"user": {"screen_name": "bo"}} if i in shown else {})
        rows.append((i, "beer", i % 2, i // 2, START + dt.timedelta(minutes=i), None, json.dumps(post).encode()))
    return spark.createDataFrame(rows, schemas.MESSAGE_LOG)


def test_newest_post_is_found_however_far_back(spark):
    for shown, want in (({5, 2998}, 2998), ({5, 40}, 40), (set(), None)):
        posts = display.newest_posts(log(spark, shown))
        assert display.latest_post_line(posts, START).first().seq == want
        assert posts.count() == (1 if want == 2998 else len(shown))


def test_next_post_behind_each_cursor(spark):
    table = log(spark, {20, 22, 24, 2000, 2001})
    cursors = [("a", 0, 0, 10), ("b", 0, 11, 11), ("c", 0, 13, 1000), ("d", 0, 1001, None), ("e", 1, 3, 1000), ("f", 1, 5000, None),
               ("g", 7, 0, None)]
    at = spark.createDataFrame([(g, "beer", p, c) for g, p, c, _ in cursors],
                               "group_id string, topic string, log_partition int, cursor long")
    found = display.next_unread_lines(display.posts_after_cursors(table, at), at, START).collect()
    assert {r.group_id: r.read_offset for r in found} == {g: want for g, _, _, want in cursors}
    # A cursor with a post close behind it leaves the rest of the log alone.
    near = display.posts_after_cursors(table.withColumn("value", F.when(F.col("seq") < 100, F.col("value"))), at.where("group_id = 'a'"))
    assert near.agg(F.max("log_offset")).first()[0] == 12
