"""Jobs that maintain tables: merges, upserts, compaction, backfill and publishing.

Each job takes the folder of its input tables and, optionally, the root of the
tables it maintains; without one it starts fresh tables below the shared
checkpoint folder.  Each returns the maintained table as read back after the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentionlens import schemas
from mentionlens.functions.timefmt import hour_start, is_valid_minute_stamp, minute_start
from mentionlens.operators import legacy as L
from mentionlens.operators import lexicon as lex
from mentionlens.operators import messages as msg
from mentionlens.operators import posts as P
from mentionlens.operators import tables as TB
from mentionlens.operators.scoring import score_posts
from mentionlens.operators.small_tables import materialize
from mentionlens.plans.inputs import Inputs
from mentionlens.plans.sql_common import DEDUP_POSTS_CTE, ENTRIES_CTE, MESSAGES_CTE, SCORES_CTE, TRACKED_CTE, with_ctes
from mentionlens.session import fresh_folder

POST_BUCKETS = 64

ROLLUP = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("hour", T.TimestampType()),
    T.StructField("posts", T.LongType()), T.StructField("sentiment", T.LongType()),
    T.StructField("day", T.DateType())])

# ``seqs`` are the deliveries of a post; a deleted post keeps its id alone.
STORED_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()), T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()), T.StructField("screen_name", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("seqs", T.ArrayType(T.LongType())),
    T.StructField("deleted", T.BooleanType()), T.StructField("bucket", T.IntegerType())])

MINUTE_TABLE = T.StructType([
    T.StructField("minute", T.TimestampType()), T.StructField("legacy_volume", T.LongType()),
    T.StructField("live_volume", T.LongType()), T.StructField("volume", T.LongType()),
    T.StructField("day", T.DateType())])

COMPACTED = T.StructType([
    T.StructField("dtt", T.StringType()), T.StructField("value", T.LongType()),
    T.StructField("batches", T.LongType()), T.StructField("metric", T.StringType())])

BACKFILL = T.StructType([
    T.StructField("dtt", T.StringType()), T.StructField("posts", T.LongType()),
    T.StructField("sentiment", T.LongType())])

POST_COLUMNS = ["post_id", "seq", "topic", "ingest_ts", "user_id", "screen_name", "text"]


def _bucket(col):
    return F.pmod(F.xxhash64(col), F.lit(POST_BUCKETS)).cast("int")


def hourly_rollup_upsert(spark: SparkSession, folder: str, table: str | None = None,
                         after_seq: int | None = None) -> DataFrame:
    """Merge recomputed (topic, hour) rows into an hourly rollup table.

    The hours to recompute are those of messages with ``seq`` greater than
    ``after_seq`` (all hours when it is None), late rows included; each such hour
    is recomputed from the whole log and replaces the table's rows of that hour.
    """
    t = Inputs(spark, folder)
    table = table or fresh_folder(spark, "hourly-rollup")
    log = t.messages()
    scored = P.tracked_scored_posts(log, t.terms(), t.lexicon_lines(), ["topic", "ingest_ts"])
    if after_seq is not None:
        hours = log.where(F.col("seq") > after_seq).select(hour_start(F.col("ingest_ts")).alias("hour")).distinct()
        scored = scored.join(hours, hour_start(F.col("ingest_ts")) == hours.hour, "left_semi")
    rollup = (scored.groupBy("topic", hour_start(F.col("ingest_ts")).alias("hour"))
              .agg(F.count("*").alias("posts"), F.sum("score").cast("bigint").alias("sentiment"))
              .withColumn("day", F.to_date("hour")))
    TB.merge_partitions(spark, table, rollup, "day", ["hour"], ROLLUP)
    return spark.read.schema(ROLLUP).parquet(table).drop("day")


def _merge_posts(spark: SparkSession, messages: DataFrame, table: str) -> DataFrame:
    """Merge ``(post_id, ..., deleted)``, one row per delivery or notice, into the post table; returns its posts.

    The table has one row per post id: its earliest delivery and the numbers of all of
    them, so that copies and reruns change nothing.  Once a notice has named a post,
    only its id is stored, and later deliveries don't bring it back.
    """
    rows = messages.withColumn("seqs", F.array_compact(F.array("seq"))).withColumn("bucket", _bucket(F.col("post_id")))
    if TB.path_exists(spark, table):
        rows = materialize(rows)
        held = spark.read.schema(STORED_POSTS).parquet(table)
        touched = rows.select("bucket", "post_id").distinct()
        rows = rows.unionByName(held.join(touched, ["bucket", "post_id"], "left_semi"))
    columns = [c for c in POST_COLUMNS if c != "post_id"]
    first = F.min_by(F.struct(*columns), F.when(F.col("seq").isNotNull(), F.struct("ingest_ts", "seq")))
    merged = (rows.groupBy("bucket", "post_id")
              .agg(first.alias("first"), F.array_distinct(F.flatten(F.collect_list("seqs"))).alias("all"),
                   F.bool_or("deleted").alias("deleted")))
    kept = ~F.col("deleted")
    merged = merged.select("bucket", "post_id", "deleted", *[F.when(kept, F.col("first")[c]).alias(c) for c in columns],
                           F.when(kept, F.col("all")).alias("seqs"))
    TB.merge_partitions(spark, table, merged, "bucket", ["post_id"], STORED_POSTS)
    posts = spark.read.schema(STORED_POSTS).parquet(table).where("not deleted")
    return posts.select(*POST_COLUMNS, F.size("seqs").cast("bigint").alias("deliveries"))


def dedup_posts_by_id(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert deliveries into a post table keyed by post_id; one row per post from its earliest delivery."""
    posts = msg.accepted_posts(Inputs(spark, folder).messages(), columns=POST_COLUMNS)
    posts = posts.where(F.col("post_id").isNotNull()).withColumn("deleted", F.lit(False))
    return _merge_posts(spark, posts, table or fresh_folder(spark, "posts"))


def apply_delete_notices(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert deliveries into the post table and delete every post that a delete notice names.

    Nothing but its id stays of a deleted post, whatever the order of arrival and
    however often it is delivered again.
    """
    log = Inputs(spark, folder).messages()
    decoded = msg.decode_messages(log, extra_fields=["deleted_post_id"]).select(*POST_COLUMNS, "status", "deleted_post_id")
    messages = materialize(msg.distinct_messages(decoded))
    posts = (messages.where((F.col("status") == msg.ACCEPTED) & F.col("post_id").isNotNull())
             .select(*POST_COLUMNS, F.lit(False).alias("deleted")))
    nothing = [F.lit(None).cast(STORED_POSTS[c].dataType).alias(c) for c in POST_COLUMNS if c != "post_id"]
    notices = (messages.where(F.col("deleted_post_id").isNotNull())
               .select(F.col("deleted_post_id").alias("post_id"), *nothing, F.lit(True).alias("deleted")))
    return _merge_posts(spark, posts.unionByName(notices), table or fresh_folder(spark, "posts"))


def unified_volume_series(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert legacy (UTC+1 stamps shifted to UTC) and live tracked volumes into a
    per-UTC-minute table; a rerun replaces rows of the same minutes."""
    t = Inputs(spark, folder)
    table = table or fresh_folder(spark, "unified-volume")
    legacy = (t.count_batches().where(is_valid_minute_stamp(F.col("dtt")))
              .groupBy(L.legacy_minute_utc(F.col("dtt")).alias("minute"))
              .agg(F.sum("value").alias("legacy_volume")))
    live = (P.tracked_posts(t.messages(), t.terms(), ["ingest_ts"])
            .groupBy(minute_start(F.col("ingest_ts")).alias("minute"))
            .agg(F.count("*").alias("live_volume")))
    lv = F.coalesce("legacy_volume", F.lit(0)).cast("bigint")
    cv = F.coalesce("live_volume", F.lit(0)).cast("bigint")
    merged = (legacy.join(live, "minute", "full_outer")
              .select("minute", lv.alias("legacy_volume"), cv.alias("live_volume"), (lv + cv).alias("volume"))
              .withColumn("day", F.to_date("minute")))
    TB.merge_partitions(spark, table, merged, "day", ["minute"], MINUTE_TABLE)
    return spark.read.schema(MINUTE_TABLE).parquet(table).drop("day")


def metric_folder_compaction(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Rewrite both metric folders as one row per stamp (nothing dropped), as a new
    version that replaces the old one in one atomic pointer swap."""
    t = Inputs(spark, folder)
    table = table or fresh_folder(spark, "metrics-compacted")
    compacted = (L.compact_metric(t.sentiment_batches(), "sentiment")
                 .unionByName(L.compact_metric(t.count_batches(), "count")))
    TB.write_version(spark, table, compacted.select(*COMPACTED.fieldNames()).repartition("metric"),
                     partition_by=["metric"])
    current = TB.read_current(spark, table, COMPACTED)
    return current.select("metric", "dtt", "value", "batches")


def archive_sentiment_backfill(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Per-minute posts and sentiment recomputed from archived texts with the current
    lexicons, written to their own table (never into the legacy folders)."""
    t = Inputs(spark, folder)
    table = table or fresh_folder(spark, "archive-backfill")
    archive = (t.post_archive().where(F.col("tweet").isNotNull() & is_valid_minute_stamp(F.col("dtt")))
               .select(F.monotonically_increasing_id().alias("seq"), F.col("tweet").alias("text"), "dtt"))
    table_words = lex.scoring_table(lex.lexicon_entries(t.lexicon_lines()))
    scored = score_posts(archive, table_words, carry=["dtt"])
    per = scored.groupBy("dtt").agg(F.count("*").alias("posts"), F.sum("score").cast("bigint").alias("sentiment"))
    TB.write_version(spark, table, per)
    return TB.read_current(spark, table, BACKFILL)


def publish_messages_by_topic(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Republish raw messages unchanged into a folder partitioned by topic.

    Only messages whose ``seq`` the folder does not hold yet are appended, each once.
    So publishing the same input again adds nothing, the parts of a log can be
    published one after another, and a stream on the folder gets each message once.
    """
    target = target or fresh_folder(spark, "published")
    log = Inputs(spark, folder).messages()
    if TB.path_exists(spark, target):
        # File statistics rule out what was published from other stretches of the log.
        span = log.agg(F.min("seq"), F.max("seq")).first()
        held = (spark.read.schema(schemas.MESSAGE_LOG).parquet(target)
                .where(F.col("seq").between(F.lit(span[0]), F.lit(span[1]))).select("seq"))
        log = log.join(held, "seq", "left_anti").select(*schemas.MESSAGE_LOG.fieldNames())
    msg.distinct_messages(log).write.mode("append").partitionBy("topic").parquet(target)
    stored = spark.read.schema(schemas.MESSAGE_LOG).parquet(target)
    return stored.select(*schemas.MESSAGE_LOG.fieldNames())


# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.

HOURLY_ROLLUP_UPSERT_SQL = with_ctes(MESSAGES_CTE, ENTRIES_CTE, TRACKED_CTE, SCORES_CTE) + """
SELECT t.topic, date_trunc('hour', t.ingest_ts) AS hour, count(*) AS posts,
       CAST(sum(s.positive_hits - s.negative_hits) AS BIGINT) AS sentiment
FROM tracked t JOIN scores s USING (seq) GROUP BY 1, 2
"""

DEDUP_POSTS_BY_ID_SQL = with_ctes(MESSAGES_CTE, DEDUP_POSTS_CTE) + """
SELECT post_id, seq, topic, ingest_ts, user_id, screen_name, text, deliveries FROM dedup
"""

APPLY_DELETE_NOTICES_SQL = with_ctes(MESSAGES_CTE, DEDUP_POSTS_CTE) + """,
deleted AS (
  SELECT DISTINCT CAST(json_extract(s, '$.delete.status.id') AS BIGINT) AS post_id
  FROM decoded WHERE is_obj AND CASE WHEN is_obj THEN json_type(s, '$.delete.status.id') END IN ('BIGINT', 'UBIGINT'))
SELECT post_id, seq, topic, ingest_ts, user_id, screen_name, text, deliveries
FROM dedup WHERE post_id NOT IN (SELECT post_id FROM deleted)
"""

UNIFIED_VOLUME_SERIES_SQL = with_ctes(MESSAGES_CTE, TRACKED_CTE) + """,
legacy AS (
  SELECT strptime(dtt, '%Y-%m-%d %H:%M') - INTERVAL 1 HOUR AS minute, sum(tweet) AS legacy_volume
  FROM count_batches
  WHERE regexp_full_match(dtt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
    AND try_strptime(dtt, '%Y-%m-%d %H:%M') IS NOT NULL
  GROUP BY 1),
live AS (SELECT date_trunc('minute', ingest_ts) AS minute, count(*) AS live_volume FROM tracked GROUP BY 1)
SELECT minute, CAST(coalesce(legacy_volume, 0) AS BIGINT) AS legacy_volume,
       CAST(coalesce(live_volume, 0) AS BIGINT) AS live_volume,
       CAST(coalesce(legacy_volume, 0) + coalesce(live_volume, 0) AS BIGINT) AS volume
FROM legacy FULL OUTER JOIN live USING (minute)
"""

METRIC_FOLDER_COMPACTION_SQL = """
SELECT 'sentiment' AS metric, dtt, CAST(sum(tweet) AS BIGINT) AS value, count(*) AS batches
FROM sentiment_batches GROUP BY dtt
UNION ALL
SELECT 'count', dtt, CAST(sum(tweet) AS BIGINT), count(*) FROM count_batches GROUP BY dtt
"""

ARCHIVE_SENTIMENT_BACKFILL_SQL = with_ctes(ENTRIES_CTE) + """,
a AS (SELECT row_number() OVER () AS id, tweet, dtt FROM post_archive
      WHERE tweet IS NOT NULL AND regexp_full_match(dtt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
        AND try_strptime(dtt, '%Y-%m-%d %H:%M') IS NOT NULL),
t AS (SELECT a.id, a.dtt, x.token FROM a, unnest(string_split(a.tweet, ' ')) AS x(token)),
s AS (SELECT t.id, any_value(t.dtt) AS dtt, sum(coalesce(l.positive, 0) + coalesce(l.negative, 0)) AS score
      FROM t LEFT JOIN lexicon l ON l.word = t.token GROUP BY t.id)
SELECT dtt, count(*) AS posts, CAST(sum(score) AS BIGINT) AS sentiment FROM s GROUP BY dtt
"""

PUBLISH_MESSAGES_BY_TOPIC_SQL = """
SELECT seq, any_value(topic) AS topic, any_value(log_partition) AS log_partition, any_value(log_offset) AS log_offset,
       any_value(ingest_ts AT TIME ZONE 'UTC') AS ingest_ts, any_value(msg_key) AS msg_key, any_value(value) AS value
FROM feed_messages GROUP BY seq
"""
