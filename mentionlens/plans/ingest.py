"""The batch consumer job and the table-maintenance jobs that write tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.operators import consumer
from mentionlens.plans.inputs import Inputs
from mentionlens.plans.sql_common import ENTRIES_CTE, MESSAGES_CTE, SCORES_CTE, TRACKED_CTE, with_ctes
from mentionlens.session import fresh_folder


def ingest_mentions_batch(spark: SparkSession, folder: str, out_root: str | None = None,
                          batch_id: str = "full") -> DataFrame:
    """Consume the whole message log once: write the archive, metric and reject
    tables under ``out_root`` as batch ``batch_id`` and return the stored metrics
    added up per 10-second window.  Rerunning with the same ``batch_id`` replaces
    that batch's rows."""
    t = Inputs(spark, folder)
    out_root = out_root or fresh_folder(spark, "ingest-batch")
    consumer.run_batch(t.messages(), t.lexicon_lines(), t.terms(), out_root, batch_id)
    return consumer.read_window_totals(spark, out_root)


def stored_series_report(spark: SparkSession, folder: str, n_volume: int = 50, n_sentiment: int = 10,
                         out_root: str | None = None, batch_id: str = "full", compact: bool = True) -> DataFrame:
    """Consume the message log and read the panel's two series back from the stored tables alone.

    One row per series ('volume' or 'sentiment') and minute, oldest first.  ``compact``
    adds the stored metrics up to one row per minute before they are read.
    """
    t = Inputs(spark, folder)
    out_root = out_root or fresh_folder(spark, "stored-series")
    consumer.run_batch(t.messages(), t.lexicon_lines(), t.terms(), out_root, batch_id)
    if compact:
        consumer.compact_metrics(spark, out_root)
    both = [consumer.stored_series(spark, out_root, table, n).select(F.lit(name).alias("series"), "pos", "f", "s")
            for name, table, n in (("volume", "count", n_volume), ("sentiment", "sentiment", n_sentiment))]
    return both[0].unionByName(both[1])


# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.

INGEST_MENTIONS_BATCH_SQL = with_ctes(MESSAGES_CTE, ENTRIES_CTE, TRACKED_CTE, SCORES_CTE) + """,
ts AS (SELECT t.*, s.positive_hits - s.negative_hits AS score FROM tracked t JOIN scores s USING (seq)),
w AS (SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) AS window_start, score
      FROM ts)
SELECT window_start, strftime(window_start, '%Y-%m-%d %H:%M') AS dtt, count(*) AS volume,
       CAST(sum(score) AS BIGINT) AS sentiment
FROM w GROUP BY window_start
"""

STORED_SERIES_REPORT_SQL = with_ctes(MESSAGES_CTE, ENTRIES_CTE, TRACKED_CTE, SCORES_CTE) + """,
m AS (SELECT t.dtt, count(*) AS volume, sum(s.positive_hits - s.negative_hits) AS sentiment
      FROM tracked t JOIN scores s USING (seq) GROUP BY t.dtt),
both_series AS (
  SELECT 'volume' AS series, dtt, volume AS s, 50 AS n FROM m
  UNION ALL SELECT 'sentiment', dtt, sentiment, 10 FROM m),
newest AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY dtt DESC) AS age FROM both_series)
SELECT series, CAST(row_number() OVER (PARTITION BY series ORDER BY dtt) AS INTEGER) AS pos,
       replace(dtt, '-', '/') AS f, CAST(s AS BIGINT) AS s
FROM newest WHERE age <= n
"""
