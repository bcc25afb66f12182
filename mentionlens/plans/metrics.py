"""Volume and sentiment jobs over tracked posts of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.functions.timefmt import hour_start, minute_stamp, parse_created_at
from mentionlens.operators import metrics as M
from mentionlens.operators import posts as P
from mentionlens.plans.inputs import Inputs
from mentionlens.plans.sql_common import ENTRIES_CTE, MESSAGES_CTE, SCORES_CTE, TRACKED_CTE, with_ctes


def _tracked(spark, folder, columns, extra=()):
    t = Inputs(spark, folder)
    return P.tracked_posts(t.messages(), t.terms(), columns, extra)


def _tracked_scored(spark, folder, columns, extra=()):
    t = Inputs(spark, folder)
    return P.tracked_scored_posts(t.messages(), t.terms(), t.lexicon_lines(), columns, extra)


def minute_totals_full(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked volume and sentiment for every UTC minute that holds tracked posts."""
    return M.minute_totals(_tracked_scored(spark, folder, ["ingest_ts"]))


def topic_minute_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked volume per topic and UTC minute."""
    posts = _tracked(spark, folder, ["topic", "ingest_ts"])
    return (posts.groupBy("topic", minute_stamp(F.col("ingest_ts")).alias("dtt"))
            .agg(F.count("*").alias("volume")))


def topic_minute_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment per topic and minute with counts of positive and negative posts."""
    posts = _tracked_scored(spark, folder, ["topic", "ingest_ts"])
    return (posts.groupBy("topic", minute_stamp(F.col("ingest_ts")).alias("dtt"))
            .agg(F.count("*").alias("posts"), F.sum("score").cast("bigint").alias("sentiment"),
                 F.count_if(F.col("score") > 0).alias("positive_posts"),
                 F.count_if(F.col("score") < 0).alias("negative_posts")))


def topic_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and hour: tracked posts, distinct authors, net sentiment and mean score."""
    posts = _tracked_scored(spark, folder, ["topic", "ingest_ts", "user_id"])
    return (posts.groupBy("topic", hour_start(F.col("ingest_ts")).alias("hour"))
            .agg(F.count("*").alias("posts"), F.count_distinct("user_id").alias("authors"),
                 F.sum("score").cast("bigint").alias("sentiment"))
            .withColumn("mean_score", F.col("sentiment") / F.col("posts")))


def topic_day_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume and sentiment per topic, per day and in total."""
    return M.topic_day_rollup(_tracked_scored(spark, folder, ["topic", "ingest_ts"]))


def rising_topics_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the three topics whose tracked volume grew most over the hour before."""
    posts = _tracked(spark, folder, ["topic", "ingest_ts"])
    per_hour = posts.groupBy("topic", hour_start(F.col("ingest_ts")).alias("hour")).agg(F.count("*").alias("volume"))
    return M.rising_topics(per_hour)


def volume_spike_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes whose tracked volume is far above the level of the preceding hour."""
    return M.spike_minutes(_tracked(spark, folder, ["ingest_ts"]))


def rolling_sentiment_10min(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute trailing tracked volume and sentiment for every minute of the range."""
    return M.rolling_10min(_tracked_scored(spark, folder, ["ingest_ts"]))


def sliding_volume_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked volume in five-minute windows sliding by one minute."""
    return M.sliding_volume(_tracked(spark, folder, ["ingest_ts"]))


def created_minute_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked volume per UTC minute of the posts' own creation time."""
    posts = _tracked(spark, folder, ["created_at"])
    minute = F.date_trunc("minute", parse_created_at(F.col("created_at")))
    return posts.groupBy(minute.alias("minute")).agg(F.count("*").alias("volume"))


# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.

TRACKED_SCORED_CTES = with_ctes(MESSAGES_CTE, ENTRIES_CTE, TRACKED_CTE, SCORES_CTE) + """,
ts AS (SELECT t.*, s.positive_hits - s.negative_hits AS score FROM tracked t JOIN scores s USING (seq))
"""

MINUTE_TOTALS_FULL_SQL = TRACKED_SCORED_CTES + """
SELECT dtt, count(*) AS volume, CAST(sum(score) AS BIGINT) AS sentiment FROM ts GROUP BY dtt
"""

TOPIC_MINUTE_VOLUME_SQL = with_ctes(MESSAGES_CTE, TRACKED_CTE) + """
SELECT topic, dtt, count(*) AS volume FROM tracked GROUP BY topic, dtt
"""

TOPIC_MINUTE_SENTIMENT_SQL = TRACKED_SCORED_CTES + """
SELECT topic, dtt, count(*) AS posts, CAST(sum(score) AS BIGINT) AS sentiment,
       count(*) FILTER (WHERE score > 0) AS positive_posts, count(*) FILTER (WHERE score < 0) AS negative_posts
FROM ts GROUP BY topic, dtt
"""

TOPIC_HOURLY_SUMMARY_SQL = TRACKED_SCORED_CTES + """
SELECT topic, date_trunc('hour', ingest_ts) AS hour, count(*) AS posts, count(DISTINCT user_id) AS authors,
       CAST(sum(score) AS BIGINT) AS sentiment, sum(score) / count(*) AS mean_score
FROM ts GROUP BY topic, date_trunc('hour', ingest_ts)
"""

TOPIC_DAY_ROLLUP_SQL = TRACKED_SCORED_CTES + """,
base AS (SELECT CAST(ingest_ts AS DATE) AS day, topic, count(*) AS volume, CAST(sum(score) AS BIGINT) AS sentiment
         FROM ts GROUP BY 1, 2)
SELECT 'day_topic' AS level, day, topic, volume, sentiment FROM base
UNION ALL
SELECT 'day', day, NULL, CAST(sum(volume) AS BIGINT), CAST(sum(sentiment) AS BIGINT) FROM base GROUP BY day
UNION ALL
SELECT 'all', NULL, NULL, CAST(coalesce(sum(volume), 0) AS BIGINT), CAST(coalesce(sum(sentiment), 0) AS BIGINT) FROM base
"""

SLIDING_VOLUME_5MIN_SQL = with_ctes(MESSAGES_CTE, TRACKED_CTE) + """,
m AS (SELECT date_trunc('minute', ingest_ts) AS minute FROM tracked)
SELECT minute - INTERVAL (k) MINUTE AS window_start, minute - INTERVAL (k) MINUTE + INTERVAL 5 MINUTE AS window_end,
       count(*) AS volume
FROM m, range(0, 5) r(k) GROUP BY 1, 2
"""

CREATED_MINUTE_VOLUME_SQL = with_ctes(MESSAGES_CTE, TRACKED_CTE) + """
SELECT date_trunc('minute', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC') AS minute,
       count(*) AS volume
FROM tracked GROUP BY 1
"""

ROLLING_SENTIMENT_10MIN_SQL = TRACKED_SCORED_CTES + """,
per AS (SELECT date_trunc('minute', ingest_ts) AS minute, count(*) AS v, sum(score) AS s FROM ts GROUP BY 1),
grid AS (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM per),
filled AS (SELECT g.minute, coalesce(p.v, 0) AS v, coalesce(p.s, 0) AS s FROM grid g LEFT JOIN per p USING (minute))
SELECT minute,
       CAST(sum(v) OVER w AS BIGINT) AS volume_10, CAST(sum(s) OVER w AS BIGINT) AS sentiment_10,
       CASE WHEN sum(v) OVER w > 0 THEN sum(s) OVER w / sum(v) OVER w END AS mean_10
FROM filled
WINDOW w AS (ORDER BY minute ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

VOLUME_SPIKE_MINUTES_SQL = with_ctes(MESSAGES_CTE, TRACKED_CTE) + """,
per AS (SELECT date_trunc('minute', ingest_ts) AS minute, count(*) AS v FROM tracked GROUP BY 1),
grid AS (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM per),
filled AS (SELECT g.minute, coalesce(p.v, 0) AS v FROM grid g LEFT JOIN per p USING (minute)),
stats AS (
  SELECT minute, v, row_number() OVER (ORDER BY minute) AS rn,
         avg(v) OVER w AS baseline, stddev_pop(v) OVER w AS sd
  FROM filled WINDOW w AS (ORDER BY minute ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT minute, v AS volume, baseline, sd, CASE WHEN baseline > 0 THEN v / baseline END AS ratio
FROM stats WHERE rn > 60 AND v > baseline + 3 * sd AND v >= 5
"""

RISING_TOPICS_HOURLY_SQL = with_ctes(MESSAGES_CTE, TRACKED_CTE) + """,
per AS (SELECT topic, date_trunc('hour', ingest_ts) AS hour, count(*) AS volume FROM tracked GROUP BY 1, 2),
grown AS (
  SELECT p.topic, p.hour, p.volume, coalesce(q.volume, 0) AS prev_volume, p.volume - coalesce(q.volume, 0) AS growth
  FROM per p LEFT JOIN per q ON q.topic = p.topic AND q.hour = p.hour - INTERVAL 1 HOUR),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY growth DESC, volume DESC, topic) AS rank
  FROM grown WHERE growth > 0)
SELECT hour, CAST(rank AS INTEGER) AS rank, topic, volume, prev_volume, growth FROM ranked WHERE rank <= 3
"""
