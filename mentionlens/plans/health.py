"""Health of the message log: copies, redeliveries, late arrivals, ingest lag,
and the exactly-once post table with delete notices applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionlens.functions.timefmt import hour_start, parse_created_at
from mentionlens.operators import messages as msg
from mentionlens.operators import quantiles as Q
from mentionlens.operators.small_tables import materialize
from mentionlens.plans.inputs import Inputs
from mentionlens.plans.sql_common import MESSAGES_CTE, with_ctes

LATE_AFTER_SECONDS = 60
OFFSET_CHUNK = 100_000


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Log positions (seq) stored more than once, and whether the copies agree.

    Copies are compared by a SHA-256 digest of the whole row (nulls included), so
    the shuffle on ``seq`` moves a digest instead of every payload.
    """
    log = Inputs(spark, folder).messages()
    cols = [c for c in log.columns if c != "seq"]
    encoded = [F.coalesce(F.concat(F.lit("v"), F.hex(F.col(c).cast("binary") if c in ("msg_key", "value")
                                                      else F.col(c).cast("string").cast("binary"))), F.lit("n"))
               for c in cols]
    digest = F.sha2(F.concat_ws("|", *encoded), 256)
    return (log.groupBy("seq")
            .agg(F.count("*").alias("copies"), F.min(digest).alias("lo"), F.max(digest).alias("hi"),
                 F.min("topic").alias("topic"), F.min("log_partition").alias("log_partition"),
                 F.min("log_offset").alias("log_offset"))
            .where(F.col("copies") >= 2)
            .select("seq", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
                    "topic", "log_partition", "log_offset"))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Posts delivered under two or more seq values, with spans and payload agreement.

    Payloads are compared by SHA-256 digest, so only 32 bytes per delivery move.
    """
    log = Inputs(spark, folder).messages()
    decoded = msg.decode_messages(log, keep=["value"])
    deliveries = (msg.distinct_messages(decoded.select("seq", "post_id", "ingest_ts", "status",
                                                       F.sha2(F.col("value"), 256).alias("digest")))
                  .where((F.col("status") == msg.ACCEPTED) & F.col("post_id").isNotNull()))
    return (deliveries.groupBy("post_id")
            .agg(F.count("*").alias("deliveries"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 (F.min("digest") == F.max("digest")).alias("same_payload"),
                 (F.unix_micros(F.max("ingest_ts")) - F.unix_micros(F.min("ingest_ts"))).alias("_span"))
            .where(F.col("deliveries") >= 2)
            .select("post_id", "deliveries", "first_seq", "last_seq", "same_payload",
                    (F.col("_span") / 1e6).alias("span_seconds")))


def late_arrival_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (topic, log_partition): messages, late messages and the worst delay.

    A message is late when its ingest_ts is more than 60 s before the greatest
    ingest_ts of lower offsets.  The running maximum is a prefix scan, split so
    no task holds a whole hot partition: offsets are cut into chunks, each chunk
    scans its own rows seeded with the maximum of all earlier chunks (computed
    from one row per chunk).
    """
    log = Inputs(spark, folder).messages()
    key = ["topic", "log_partition"]
    rows = log.select(*key, "seq", "log_offset", "ingest_ts").dropDuplicates(["seq"])
    rows = materialize(rows.withColumn("chunk", F.floor(F.col("log_offset") / OFFSET_CHUNK)))
    chunk_max = rows.groupBy(*key, "chunk").agg(F.max("ingest_ts").alias("chunk_max"))
    before = Window.partitionBy(*key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    seeds = chunk_max.withColumn("seed", F.max("chunk_max").over(before)).select(*key, "chunk", "seed")
    within = Window.partitionBy(*key, "chunk").orderBy("log_offset", "seq").rowsBetween(Window.unboundedPreceding, -1)
    scanned = (rows.join(seeds, [*key, "chunk"])
               .withColumn("prev_max", F.greatest(F.max("ingest_ts").over(within), F.col("seed"))))
    delay = (F.unix_micros("prev_max") - F.unix_micros("ingest_ts")) / 1e6
    flagged = scanned.withColumn("delay", F.when(delay > LATE_AFTER_SECONDS, delay))
    return (flagged.groupBy(*key)
            .agg(F.count("*").alias("messages"), F.count("delay").alias("late"), F.max("delay").alias("max_delay")))


def _lags(spark, folder) -> DataFrame:
    posts = msg.accepted_posts(Inputs(spark, folder).messages(), columns=["seq", "ingest_ts", "created_at"])
    created = parse_created_at(F.col("created_at"))
    lag = (F.unix_micros("ingest_ts") - F.unix_micros(created)) / 1e6
    return (posts.select(hour_start(F.col("ingest_ts")).alias("hour"), lag.alias("lag"))
            .where(F.col("lag").isNotNull()))


def ingest_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: minimum, nearest-rank median and 95th percentile, and maximum lag
    from creation to arrival, in seconds."""
    return Q.nearest_rank_quantiles(_lags(spark, folder), "hour", "lag",
                                    {"median_lag": 0.5, "p95_lag": 0.95}, with_extremes=("min_lag", "max_lag"))


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: approximate median and 95th-percentile lag within 1% relative error."""
    return Q.relative_error_quantiles(_lags(spark, folder), "hour", "lag",
                                      {"approx_median": 0.5, "approx_p95": 0.95}, rel_error=0.005, abs_floor=0.01)


# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.

EXACT_DUPLICATE_ROWS_SQL = """
WITH g AS (
  SELECT seq, count(*) AS copies,
         count(DISTINCT (topic, log_partition, log_offset, ingest_ts, msg_key, value)) AS variants,
         min(topic) AS topic, min(log_partition) AS log_partition, min(log_offset) AS log_offset
  FROM feed_messages GROUP BY seq)
SELECT seq, copies, variants = 1 AS identical, topic, log_partition, log_offset FROM g WHERE copies >= 2
"""

REDELIVERY_REPORT_SQL = with_ctes(MESSAGES_CTE) + """,
d AS (SELECT p.post_id, p.seq, p.ingest_ts, m.value FROM posts p JOIN msg m USING (seq) WHERE p.post_id IS NOT NULL)
SELECT post_id, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT value) = 1 AS same_payload,
       (epoch_us(max(ingest_ts)) - epoch_us(min(ingest_ts))) / 1e6 AS span_seconds
FROM d GROUP BY post_id HAVING count(*) >= 2
"""

LATE_ARRIVAL_COUNTS_SQL = """
WITH m AS (SELECT seq, any_value(topic) AS topic, any_value(log_partition) AS log_partition,
                  any_value(log_offset) AS log_offset, any_value(ingest_ts) AS ingest_ts
           FROM feed_messages GROUP BY seq),
r AS (SELECT *, max(ingest_ts) OVER (PARTITION BY topic, log_partition ORDER BY log_offset, seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM m),
d AS (SELECT *, (epoch_us(prev_max) - epoch_us(ingest_ts)) / 1e6 AS delay FROM r)
SELECT topic, log_partition, count(*) AS messages, count(*) FILTER (WHERE delay > 60) AS late,
       max(delay) FILTER (WHERE delay > 60) AS max_delay
FROM d GROUP BY topic, log_partition
"""

_LAGS = with_ctes(MESSAGES_CTE) + """,
lags AS (
  SELECT date_trunc('hour', ingest_ts) AS hour,
         (epoch_us(ingest_ts) - epoch_us(try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y'))) / 1e6 AS lag
  FROM posts),
ok AS (SELECT * FROM lags WHERE lag IS NOT NULL),
ranked AS (SELECT hour, lag, row_number() OVER (PARTITION BY hour ORDER BY lag) AS r, count(*) OVER (PARTITION BY hour) AS n
           FROM ok)
"""

INGEST_LAG_STATS_SQL = _LAGS + """
SELECT hour, max(n) AS posts, min(lag) AS min_lag,
       min(lag) FILTER (WHERE r >= ceil(0.5 * n)) AS median_lag,
       min(lag) FILTER (WHERE r >= ceil(0.95 * n)) AS p95_lag, max(lag) AS max_lag
FROM ranked GROUP BY hour
"""
