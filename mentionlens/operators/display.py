"""Display lines for the live panel: the newest post and each reader's next unread post."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.functions.display import NO_POST, post_line
from mentionlens.operators import messages as msg
from mentionlens.operators.small_tables import materialize, maybe_broadcast


#: How far the searches for posts to show look at first, and how much farther each time they find none.
FIRST_SLICE = dt.timedelta(minutes=10)
FIRST_MESSAGES = 32
WIDER = 8


def _shown(log: DataFrame) -> DataFrame:
    """The displayable posts of a small part of the log.

    Decoded rows are saved before they are filtered: the optimizer would move the filter,
    and the decoding with it, in front of whatever chose the part.
    """
    decoded = msg.decode_messages(log).select("seq", "topic", "log_partition", "log_offset", "ingest_ts", "screen_name",
                                              "text", "status")
    return materialize(decoded).where((F.col("status") == msg.ACCEPTED) & F.col("screen_name").isNotNull()).drop("status")


def newest_posts(log: DataFrame) -> DataFrame:
    """Displayable posts of the newest slice of time that has any; copies of a message may repeat.

    Time stamps alone are read of the whole log.  Payloads are decoded from the newest
    ``FIRST_SLICE`` backwards, and farther back only while nothing in it can be shown.
    """
    ends = log.agg(F.min("ingest_ts").alias("oldest"), F.max("ingest_ts").alias("newest"))
    reach = FIRST_SLICE
    while True:
        since = ends.select(F.greatest("oldest", F.col("newest") - F.lit(reach)).alias("since"), "oldest").first()
        posts = _shown(log.where(F.col("ingest_ts") >= F.lit(since.since)))
        if since.since == since.oldest or not posts.isEmpty():
            return posts
        reach *= WIDER


def posts_after_cursors(log: DataFrame, cursors: DataFrame) -> DataFrame:
    """Displayable posts that hold the first one at or after each cursor; copies of a message may repeat.

    The messages behind each cursor are searched in stretches, each ``WIDER`` times as
    long as the one before, until a post is found or the log ends.  Messages before
    the cursors, and far behind them, are never decoded.
    """
    place = ["topic", "log_partition"]
    ends = log.groupBy(*place).agg(F.max("log_offset").alias("end"))
    waiting = materialize(cursors.select(*place, "cursor").distinct().join(ends, place).where("end >= cursor"))
    start, stop, found = 0, FIRST_MESSAGES, None
    while (span := waiting.agg(F.min("cursor").alias("least"), F.max("cursor").alias("most")).first()).least is not None:
        near = log.where((F.col("log_offset") >= span.least + start) & (F.col("log_offset") < span.most + stop))
        stretch = maybe_broadcast(waiting.select(*[F.col(c).alias(f"at_{c}") for c in place], "cursor"))
        here = F.expr("topic = at_topic AND log_partition = at_log_partition")
        inside = (F.col("log_offset") >= F.col("cursor") + start) & (F.col("log_offset") < F.col("cursor") + stop)
        posts = _shown(near.join(stretch, here & inside, "left_semi"))
        found = posts if found is None else found.unionByName(posts)
        seen = posts.select(*[F.col(c).alias(f"at_{c}") for c in place], "log_offset")
        waiting = materialize(waiting.where(F.col("end") >= F.col("cursor") + stop).join(seen, here & inside, "left_anti"))
        start, stop = stop, stop * WIDER
    return _shown(log.limit(0)) if found is None else found


def latest_post_line(posts: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Exactly one row ``(line, seq)``: the newest displayable post, or 'no tweet'.

    Newest is the greatest ``(ingest_ts, seq)``.  A global ``max_by`` is computed
    partially per task, so only one candidate per task reaches the final step.
    """
    shown = posts.where(F.col("screen_name").isNotNull())
    best = F.max_by(F.struct("seq", "screen_name", "text"), F.struct("ingest_ts", "seq"))
    one = shown.agg(best.alias("b"))
    line = F.coalesce(post_line(F.col("b.screen_name"), F.col("b.text"), as_of), F.lit(NO_POST))
    return one.select(line.alias("line"), F.col("b.seq").alias("seq"))


def reader_cursors(commits: DataFrame) -> DataFrame:
    """Per (group_id, topic, log_partition): the latest commit's offset and the commit history.

    Repeated commit rows count once and rows without a commit time are ignored.
    ``rewinds`` counts commits whose offset is below that of the commit just before
    them in (committed_at, next_offset) order; the previous commit is found with a
    window that streams through each position's sorted commits.
    """
    key = ["group_id", "topic", "log_partition"]
    distinct = commits.where(F.col("committed_at").isNotNull()).distinct()
    order = Window.partitionBy(*key).orderBy("committed_at", "next_offset")
    flagged = distinct.withColumn(
        "_rewind", F.coalesce(F.col("next_offset") < F.lag("next_offset").over(order), F.lit(False)))
    return (flagged.groupBy(*key)
            .agg(F.max_by(F.struct("next_offset", "committed_at"), F.struct("committed_at", "next_offset")).alias("last"),
                 F.count("*").alias("commits"), F.count_if("_rewind").alias("rewinds"))
            .select(*key, F.col("last.next_offset").alias("cursor"), F.col("last.committed_at").alias("committed_at"),
                    "commits", "rewinds"))


def next_unread_lines(posts: DataFrame, cursors: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per reader position, the first displayable post at or after its cursor.

    Cursors are few (groups x log partitions) and are broadcast after a size check;
    each post meets only the cursors of its own (topic, log_partition), and the
    least offset per position is found with a partial ``min_by`` before any shuffle.
    """
    key = ["group_id", "topic", "log_partition"]
    shown = posts.where(F.col("screen_name").isNotNull()).select(
        "topic", "log_partition", "log_offset", "screen_name", "text")
    cur = maybe_broadcast(cursors.select(*key, "cursor"))
    hits = (shown.join(cur, ["topic", "log_partition"])
            .where(F.col("log_offset") >= F.col("cursor"))
            .groupBy(*key)
            .agg(F.min_by(F.struct("log_offset", "screen_name", "text"), F.col("log_offset")).alias("first")))
    out = cursors.select(*key, "cursor").join(hits, key, "left")
    line = F.when(F.col("first").isNotNull(),
                  post_line(F.col("first.screen_name"), F.col("first.text"), as_of)).otherwise(F.lit(NO_POST))
    return out.select(*key, "cursor", F.col("first.log_offset").alias("read_offset"), line.alias("line"))
