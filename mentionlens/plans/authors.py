"""Account-level jobs: top authors, activity summaries and activity sessions.

One promotional account may write a large share of all posts.  Grouped counts
are computed partially per task before the shuffle, top-k rankings use a window
whose row limit Spark applies per task before the shuffle too, and sessions are
built with a session window whose sessions are merged inside each task first,
so the hot account never sends all its raw posts to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionlens.operators import messages as msg
from mentionlens.operators import posts as P
from mentionlens.operators.graph import tree_roots
from mentionlens.operators.small_tables import materialize
from mentionlens.operators.sessions import sessions
from mentionlens.plans.inputs import Inputs
from mentionlens.plans.sql_common import DEDUP_POSTS_CTE, MESSAGES_CTE, TRACKED_CTE, with_ctes

def top_k(df: DataFrame, group: list[str], order: list, k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group (row_number).

    With groups, Spark applies the rank limit per task before the shuffle (window
    group limit), so a hot group sends at most k rows per task.  Without groups,
    a top-k sort keeps k rows per task and numbers only the final k.
    """
    if not group:
        top = df.orderBy(*order).limit(k)
        return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def top_authors_by_posts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most tracked posts, with their latest screen name."""
    t = Inputs(spark, folder)
    posts = P.tracked_posts(t.messages(), t.terms(), ["user_id", "screen_name", "ingest_ts"])
    per_user = (posts.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count("*").alias("posts"),
                     F.max_by("screen_name", F.struct("ingest_ts", "seq")).alias("screen_name")))
    top = per_user.orderBy(F.col("posts").desc(), F.col("user_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("posts").desc(), F.col("user_id"))).cast("int"))
    return ranked.select("rank", "user_id", "screen_name", "posts")


def top_authors_per_topic(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per topic, the ``k`` accounts with the most tracked posts and their share."""
    t = Inputs(spark, folder)
    posts = P.tracked_posts(t.messages(), t.terms(), ["topic", "user_id"])
    # The per-author counts feed both the ranking and the topic totals; writing
    # them once keeps the log to a single decoding pass.
    per_user = materialize(posts.groupBy("topic", "user_id").agg(F.count("*").alias("posts")))
    totals = per_user.groupBy("topic").agg(F.sum("posts").alias("topic_posts"))
    ranked = top_k(per_user.where(F.col("user_id").isNotNull()), ["topic"],
                   [F.col("posts").desc(), F.col("user_id")], k)
    return (ranked.join(totals, "topic")
            .select("topic", "rank", "user_id", "posts", (F.col("posts") / F.col("topic_posts")).alias("share")))


def author_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: accepted posts, distinct post ids, topics, first and last activity, names."""
    log = Inputs(spark, folder).messages()
    posts = msg.accepted_posts(log, columns=["seq", "user_id", "post_id", "topic", "ingest_ts", "screen_name"])
    return (posts.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count("*").alias("posts"), F.count_distinct("post_id").alias("distinct_posts"),
                 F.count_distinct("topic").alias("topics"), F.min("ingest_ts").alias("first_seen"),
                 F.max("ingest_ts").alias("last_seen"), F.count_distinct("screen_name").alias("names")))


def author_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of tracked posts per account, separated by more than 30 minutes of silence."""
    t = Inputs(spark, folder)
    posts = P.tracked_posts(t.messages(), t.terms(), ["user_id", "ingest_ts", "topic"])
    return sessions(posts.where(F.col("user_id").isNotNull()))


def author_burst_detection(spark: SparkSession, folder: str, sigmas: float = 3.0, least_posts: int = 5,
                           least_history: int = 24) -> DataFrame:
    """Hours in which an account posted far more than in all hours since its first post.

    An hour is listed when its posts exceed the mean of the hours before it by more than
    ``sigmas`` standard deviations, empty hours counting as zeros.  These add nothing to
    sums and sums of squares, so running totals over the hours with posts suffice,
    and an account never has more rows than there are hours.
    """
    posts = P.dedup_posts_by_id(Inputs(spark, folder).messages()).where(F.col("user_id").isNotNull())
    hours = (posts.groupBy("user_id", F.floor(F.unix_seconds("ingest_ts") / 3600).alias("h"))
             .agg(F.count("*").alias("posts")))
    own = Window.partitionBy("user_id").orderBy("h")
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    n, total = F.col("history_hours"), F.col("total")
    judged = (hours.withColumn("history_hours", F.col("h") - F.min("h").over(own))
              .withColumn("total", F.sum("posts").over(before))
              .withColumn("squares", F.sum(F.col("posts") * F.col("posts")).over(before))
              .where((n >= least_history) & (F.col("posts") >= least_posts))
              .withColumn("baseline", total / n)
              .withColumn("sd", F.sqrt((n * F.col("squares") - total * total).cast("double")) / n))
    return (judged.where(F.col("posts") > F.col("baseline") + sigmas * F.col("sd"))
            .select("user_id", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "posts", "history_hours", "baseline", "sd"))


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Per thread of replies: its root, whether the log holds it, replies, depth, authors and time span.

    A reply whose chain of parents runs into a circle belongs to no thread.
    """
    posts = materialize(P.dedup_posts_by_id(Inputs(spark, folder).messages(), ["reply_to"])
                        .select("post_id", "reply_to", "user_id", "ingest_ts"))
    replies = posts.where(F.col("reply_to") != F.col("post_id"))
    roots = tree_roots(replies.select(F.col("post_id").alias("id"), F.col("reply_to").alias("parent")))
    threads = (replies.join(roots.withColumnRenamed("id", "post_id"), "post_id").groupBy("root")
               .agg(F.count("*").alias("replies"), F.max("depth").alias("depth"), F.count_distinct("user_id").alias("authors"),
                    F.min("ingest_ts").alias("first_reply_at"), F.max("ingest_ts").alias("last_reply_at")))
    held = posts.select(F.col("post_id").alias("root"), F.lit(True).alias("held"))
    return (threads.join(held, "root", "left")
            .select(F.col("root").alias("root_post_id"), F.coalesce("held", F.lit(False)).alias("root_in_log"), "replies",
                    "depth", "authors", "first_reply_at", "last_reply_at"))


# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.

TOP_AUTHORS_BY_POSTS_SQL = with_ctes(MESSAGES_CTE, TRACKED_CTE) + """,
per AS (
  SELECT user_id, count(*) AS posts, arg_max(screen_name, (ingest_ts, seq)) AS screen_name
  FROM tracked WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank, user_id, screen_name, posts
FROM per ORDER BY posts DESC, user_id LIMIT 20
"""

TOP_AUTHORS_PER_TOPIC_SQL = with_ctes(MESSAGES_CTE, TRACKED_CTE) + """,
per AS (SELECT topic, user_id, count(*) AS posts FROM tracked GROUP BY 1, 2),
totals AS (SELECT topic, sum(posts) AS total FROM per GROUP BY topic),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY posts DESC, user_id) AS rank
           FROM per WHERE user_id IS NOT NULL)
SELECT r.topic, CAST(r.rank AS INTEGER) AS rank, r.user_id, r.posts, r.posts / t.total AS share
FROM ranked r JOIN totals t USING (topic) WHERE r.rank <= 5
"""

AUTHOR_ACTIVITY_SUMMARY_SQL = with_ctes(MESSAGES_CTE) + """
SELECT user_id, count(*) AS posts, count(DISTINCT post_id) AS distinct_posts, count(DISTINCT topic) AS topics,
       min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen, count(DISTINCT screen_name) AS names
FROM posts WHERE user_id IS NOT NULL GROUP BY user_id
"""

AUTHOR_SESSIONS_SQL = with_ctes(MESSAGES_CTE, TRACKED_CTE) + """,
ordered AS (
  SELECT user_id, ingest_ts, topic,
         CASE WHEN lag(ingest_ts) OVER (PARTITION BY user_id ORDER BY ingest_ts, seq) IS NULL
                OR ingest_ts - lag(ingest_ts) OVER (PARTITION BY user_id ORDER BY ingest_ts, seq) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM tracked WHERE user_id IS NOT NULL),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ingest_ts ROWS UNBOUNDED PRECEDING) AS sid
             FROM ordered)
SELECT user_id, min(ingest_ts) AS session_start, max(ingest_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS posts, count(DISTINCT topic) AS topics
FROM numbered GROUP BY user_id, sid
"""

AUTHOR_BURST_DETECTION_SQL = with_ctes(MESSAGES_CTE, DEDUP_POSTS_CTE) + """,
v AS (SELECT user_id, date_trunc('hour', ingest_ts) AS hour, count(*) AS posts
      FROM dedup WHERE user_id IS NOT NULL GROUP BY 1, 2),
span AS (SELECT user_id, unnest(range(min(hour), (SELECT max(hour) FROM v) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour
         FROM v GROUP BY user_id),
dense AS (SELECT user_id, hour, coalesce(posts, 0) AS posts FROM span LEFT JOIN v USING (user_id, hour)),
h AS (SELECT *, count(*) OVER w AS history_hours, avg(posts) OVER w AS baseline, stddev_pop(posts) OVER w AS sd
      FROM dense WINDOW w AS (PARTITION BY user_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT user_id, hour, posts, history_hours, baseline, sd
FROM h WHERE history_hours >= 24 AND posts >= 5 AND posts > baseline + 3 * sd
"""

REPLY_THREADS_SQL = with_ctes(MESSAGES_CTE, DEDUP_POSTS_CTE).replace("WITH", "WITH RECURSIVE", 1) + """,
r AS (SELECT post_id, user_id, ingest_ts, TRY_CAST(json_extract(s, '$.in_reply_to_status_id') AS BIGINT) AS parent
      FROM dedup WHERE json_type(s, '$.in_reply_to_status_id') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract(s, '$.in_reply_to_status_id') AS BIGINT) <> post_id),
down AS (SELECT r.*, parent AS root, 1 AS depth FROM r WHERE parent NOT IN (SELECT post_id FROM r)
         UNION ALL SELECT r.*, d.root, d.depth + 1 FROM down d JOIN r ON r.parent = d.post_id)
SELECT root AS root_post_id, root IN (SELECT post_id FROM dedup) AS root_in_log, count(*) AS replies,
       CAST(max(depth) AS INTEGER) AS depth, count(DISTINCT user_id) AS authors,
       min(ingest_ts) AS first_reply_at, max(ingest_ts) AS last_reply_at
FROM down GROUP BY root
"""
