"""Series and display jobs: the panel's volume and sentiment series, the newest
post, each reader's next unread post, and audits of the older consumer's folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.operators import display as D
from mentionlens.operators import legacy as L
from mentionlens.operators import messages as msg
from mentionlens.functions.display import as_of_text
from mentionlens.operators.small_tables import materialize, maybe_broadcast
from mentionlens.plans.inputs import Inputs
from mentionlens.plans.sql_common import MESSAGES_CTE, with_ctes

DEFAULT_AS_OF = dt.datetime(2026, 3, 9, 0, 0, tzinfo=dt.timezone.utc)


def volume_series_report(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """Posts per minute from the count folder: newest ``n`` minutes with data, oldest first."""
    return L.series_report(Inputs(spark, folder).count_batches(), n)


def sentiment_series_report(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Sentiment index per minute from the sentiment folder: newest ``n`` minutes, oldest first."""
    return L.series_report(Inputs(spark, folder).sentiment_batches(), n)


def latest_post_line(spark: SparkSession, folder: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The newest displayable post as one display line, or 'no tweet'."""
    return D.latest_post_line(D.newest_posts(Inputs(spark, folder).log()), as_of)


def next_unread_posts(spark: SparkSession, folder: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Per reader group and log partition, the next displayable post at or after its cursor."""
    t = Inputs(spark, folder)
    cursors = materialize(D.reader_cursors(t.reader_commits()))
    return D.next_unread_lines(D.posts_after_cursors(t.log(), cursors), cursors, as_of)


def reader_latest_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Each reader group's committed position per log partition, with commits and rewinds."""
    return D.reader_cursors(Inputs(spark, folder).reader_commits())


def reader_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Unread messages and unread accepted posts per reader group and log partition."""
    t = Inputs(spark, folder)
    key = ["group_id", "topic", "log_partition"]
    cursors = D.reader_cursors(t.reader_commits()).select(*key, "cursor")
    log = t.messages()
    ends = log.groupBy("topic", "log_partition").agg((F.max("log_offset") + 1).alias("end_offset"))
    posts = msg.accepted_posts(log, columns=["seq", "topic", "log_partition", "log_offset"])
    unread = (posts.join(maybe_broadcast(cursors), ["topic", "log_partition"])
              .where(F.col("log_offset") >= F.col("cursor"))
              .groupBy(*key).agg(F.count("*").alias("unread_posts")))
    out = (cursors.join(ends, ["topic", "log_partition"], "left")
           .join(unread, key, "left")
           .withColumn("end_offset", F.coalesce("end_offset", F.lit(0)).cast("bigint"))
           .withColumn("backlog", F.greatest(F.col("end_offset") - F.col("cursor"), F.lit(0)).cast("bigint"))
           .withColumn("unread_posts", F.coalesce("unread_posts", F.lit(0)).cast("bigint")))
    out = materialize(out)
    group_total = out.groupBy("group_id").agg(F.sum("backlog").cast("bigint").alias("group_backlog"))
    return (out.join(group_total, "group_id")
            .select(*key, "cursor", "end_offset", "backlog", "unread_posts", "group_backlog"))


def legacy_stamp_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, broken stamps, repeated rows and covered range of the older consumer's folders."""
    t = Inputs(spark, folder)
    sent = t.sentiment_batches().withColumnRenamed("value", "tweet")
    count = t.count_batches().withColumnRenamed("value", "tweet")
    return (L.stamp_audit(t.post_archive(), "post_archive")
            .unionByName(L.stamp_audit(sent, "sentiment_batches"))
            .unionByName(L.stamp_audit(count, "count_batches")))


def legacy_folder_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid stamp, the archive's row count against the count folder's sum."""
    t = Inputs(spark, folder)
    return L.folder_reconciliation(t.post_archive(), t.count_batches())


# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.

_VALID_STAMP = "regexp_full_match(dtt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')"
_REAL_STAMP = _VALID_STAMP + " AND try_strptime(dtt, '%Y-%m-%d %H:%M') IS NOT NULL"


def _series_sql(table: str, n: int) -> str:
    return f"""
WITH per AS (SELECT dtt, CAST(sum(tweet) AS BIGINT) AS s FROM {table} WHERE {_VALID_STAMP} GROUP BY dtt),
top AS (SELECT * FROM per ORDER BY dtt DESC LIMIT {n})
SELECT CAST(row_number() OVER (ORDER BY dtt) AS INTEGER) AS pos, replace(dtt, '-', '/') AS f, s FROM top
"""


VOLUME_SERIES_REPORT_SQL = _series_sql("count_batches", 50)
SENTIMENT_SERIES_REPORT_SQL = _series_sql("sentiment_batches", 10)

LATEST_POST_LINE_SQL = with_ctes(MESSAGES_CTE) + f""",
best AS (SELECT * FROM posts WHERE screen_name IS NOT NULL ORDER BY ingest_ts DESC, seq DESC LIMIT 1)
SELECT coalesce((SELECT '@' || screen_name || ': ' || text || '. ' || '{as_of_text(DEFAULT_AS_OF)}' FROM best),
                'no tweet') AS line,
       (SELECT seq FROM best) AS seq
"""

_CURSORS = """
commits AS (SELECT DISTINCT group_id, topic, log_partition, next_offset, committed_at AT TIME ZONE 'UTC' AS committed_at
            FROM reader_commits WHERE committed_at IS NOT NULL),
ordered AS (
  SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, log_partition
                                   ORDER BY committed_at, next_offset) AS prev_offset,
         row_number() OVER (PARTITION BY group_id, topic, log_partition
                            ORDER BY committed_at DESC, next_offset DESC) AS newest
  FROM commits),
cursors AS (
  SELECT group_id, topic, log_partition,
         max(CASE WHEN newest = 1 THEN next_offset END) AS cursor,
         max(CASE WHEN newest = 1 THEN committed_at END) AS committed_at,
         count(*) AS commits, count(*) FILTER (WHERE next_offset < prev_offset) AS rewinds
  FROM ordered GROUP BY 1, 2, 3)
"""

READER_LATEST_OFFSETS_SQL = with_ctes(_CURSORS) + """
SELECT group_id, topic, log_partition, cursor, committed_at, commits, rewinds FROM cursors
"""

NEXT_UNREAD_POSTS_SQL = with_ctes(MESSAGES_CTE, _CURSORS) + f""",
firsts AS (
  SELECT c.group_id, c.topic, c.log_partition, min(p.log_offset) AS read_offset
  FROM cursors c JOIN posts p ON p.topic = c.topic AND p.log_partition = c.log_partition
   AND p.log_offset >= c.cursor AND p.screen_name IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT c.group_id, c.topic, c.log_partition, c.cursor, f.read_offset,
       CASE WHEN f.read_offset IS NULL THEN 'no tweet'
            ELSE '@' || p.screen_name || ': ' || p.text || '. ' || '{as_of_text(DEFAULT_AS_OF)}' END AS line
FROM cursors c LEFT JOIN firsts f USING (group_id, topic, log_partition)
LEFT JOIN posts p ON p.topic = c.topic AND p.log_partition = c.log_partition AND p.log_offset = f.read_offset
"""

READER_BACKLOG_SQL = with_ctes(MESSAGES_CTE, _CURSORS) + """,
ends AS (SELECT topic, log_partition, max(log_offset) + 1 AS end_offset FROM feed_messages GROUP BY 1, 2),
unread AS (
  SELECT c.group_id, c.topic, c.log_partition, count(*) AS unread_posts
  FROM cursors c JOIN posts p ON p.topic = c.topic AND p.log_partition = c.log_partition AND p.log_offset >= c.cursor
  GROUP BY 1, 2, 3),
rowsx AS (
  SELECT c.group_id, c.topic, c.log_partition, c.cursor, coalesce(e.end_offset, 0) AS end_offset,
         greatest(coalesce(e.end_offset, 0) - c.cursor, 0) AS backlog, coalesce(u.unread_posts, 0) AS unread_posts
  FROM cursors c LEFT JOIN ends e USING (topic, log_partition)
  LEFT JOIN unread u USING (group_id, topic, log_partition))
SELECT *, CAST(sum(backlog) OVER (PARTITION BY group_id) AS BIGINT) AS group_backlog FROM rowsx
"""


def _audit(table: str, first_col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE dtt IS NULL OR NOT ({_REAL_STAMP})) AS broken,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated,
       count(*) FILTER (WHERE {first_col} IS NULL) AS null_values,
       min(dtt) FILTER (WHERE {_REAL_STAMP}) AS first_minute,
       max(dtt) FILTER (WHERE {_REAL_STAMP}) AS last_minute
FROM {table}
"""


LEGACY_STAMP_AUDIT_SQL = " UNION ALL ".join(
    _audit(t, "tweet") for t in ("post_archive", "sentiment_batches", "count_batches"))

LEGACY_FOLDER_RECONCILIATION_SQL = f"""
WITH a AS (SELECT dtt, count(*) AS archive_rows FROM post_archive WHERE {_REAL_STAMP} GROUP BY dtt),
c AS (SELECT dtt, sum(tweet) AS counted FROM count_batches WHERE {_REAL_STAMP} GROUP BY dtt)
SELECT dtt, coalesce(archive_rows, 0) AS archive_rows, CAST(coalesce(counted, 0) AS BIGINT) AS counted,
       CAST(coalesce(archive_rows, 0) - coalesce(counted, 0) AS BIGINT) AS difference,
       coalesce(archive_rows, 0) = coalesce(counted, 0) AS matches
FROM a FULL OUTER JOIN c USING (dtt)
"""
