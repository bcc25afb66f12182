"""The consumer: raw messages in, archive, metric and reject tables out.

One function turns a batch of raw log rows into the four tables; the batch job
runs it once over the whole log and the streaming job once per micro-batch.

* ``archive``   ``(seq, text, dtt)``: each tracked post once.
* ``sentiment`` ``(window_start, value, dtt)``: net score per 10-second window.
* ``count``     ``(window_start, value, dtt)``: tracked posts per 10-second window.
* ``rejects``   ``(seq, topic, log_partition, log_offset, ingest_ts, value, reason)``.

Metric rows are additive partials: a window's total is the sum of its rows over
all batches, so late rows simply add another partial.  A batch's rows appear in all
four tables at once, and a replayed batch replaces its own (see ``batchstore``).

The metric tables are partitioned by date.  ``compact_metrics`` adds up what is stored
so far to one row per minute; series read that, plus the batches that came later.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentionlens import schemas
from mentionlens.functions.timefmt import minute_stamp
from mentionlens.operators import batchstore, tables
from mentionlens.operators import lexicon as lex
from mentionlens.operators import messages as msg
from mentionlens.operators.metrics import latest_series
from mentionlens.operators.scoring import prepare_table, score_posts
from mentionlens.operators.tracking import TermIndex, term_index, track_posts

WINDOW = "10 seconds"
METRICS = ("sentiment", "count")

_DATED_METRIC = T.StructType([*schemas.METRIC_OUT, T.StructField("date", T.DateType())])
STORED = {"archive": schemas.ARCHIVE_OUT, "sentiment": _DATED_METRIC, "count": _DATED_METRIC,
          "rejects": schemas.REJECTS_OUT}

#: Compacted metrics: a minute of the metric ``kind``, or of kind ``RUNS`` the name of a run they stand for.
RUNS = "run"
MINUTES = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.LongType()),
                        T.StructField("kind", T.StringType()), T.StructField("date", T.DateType())])


@dataclass
class ConsumerOutputs:
    archive: DataFrame
    sentiment: DataFrame
    count: DataFrame
    rejects: DataFrame
    cached: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def decode_batch(raw: DataFrame) -> DataFrame:
    """Decoded rows of a batch; the payload bytes are kept for rejected rows only."""
    decoded = msg.decode_messages(raw, keep=["value"])
    return decoded.withColumn("value", F.when(F.col("status") != msg.ACCEPTED, F.col("value")))


def scoring_inputs(lexicon_lines: DataFrame, terms: DataFrame, persist: bool = False):
    """The folded scoring table and the term index, prepared once per run."""
    table = prepare_table(lex.scoring_table(lex.lexicon_entries(lexicon_lines)), persist)
    return table, term_index(terms, persist)


def consume(decoded: DataFrame, table: DataFrame, terms: DataFrame | TermIndex,
            window: str = WINDOW, deduplicated: bool = False) -> ConsumerOutputs:
    """Track, score and count one decoded batch (see ``decode_batch``).

    ``table`` is the folded scoring table and ``terms`` the tracked terms or their
    prepared index (see ``scoring_inputs``).

    Rows repeated with the same ``seq`` inside the batch count once; copies spread
    over several batches must be removed before (the streaming job does so with
    its state store; it then passes ``deduplicated=True``).  The tracked posts and
    the per-window totals are cached while the tables are written, so the four
    writes share one tracking and scoring pass; ``write_outputs`` releases them.
    """
    unique = decoded if deduplicated else msg.distinct_messages(decoded)
    rejects = (unique.where(F.col("status") != msg.ACCEPTED)
               .select(*msg.LOG_COLUMNS, "value", F.col("status").alias("reason")))
    accepted = unique.where(F.col("status") == msg.ACCEPTED).select("seq", "topic", "ingest_ts", "text")
    tracked = track_posts(accepted, terms).select("seq", "ingest_ts", "text").persist()
    scored = score_posts(tracked, table, carry=["ingest_ts"])
    archive = tracked.select("seq", "text", minute_stamp(F.col("ingest_ts")).alias("dtt"))
    per_window = (scored.groupBy(F.window("ingest_ts", window).start.alias("window_start"))
                  .agg(F.count("*").alias("volume"), F.sum("score").cast("bigint").alias("sentiment"))
                  .persist())
    dtt = minute_stamp(F.col("window_start")).alias("dtt")
    sentiment = per_window.select("window_start", F.col("sentiment").alias("value"), dtt)
    count = per_window.select("window_start", F.col("volume").alias("value"), dtt)
    return ConsumerOutputs(archive, sentiment, count, rejects, (tracked, per_window))


def write_outputs(outputs: ConsumerOutputs, out_root: str, batch_id: int | str) -> None:
    """Write the four tables for one batch, replacing that batch's earlier rows.

    The metric frames are small (one row per window), so each is written as one
    file per date, by a task of its own; they are still summed up in parallel, as are
    the archive and rejects written.
    """
    date = F.to_date("window_start").alias("date")
    frames = {
        "archive": outputs.archive,
        "sentiment": outputs.sentiment.select("*", date).repartition("date"),
        "count": outputs.count.select("*", date).repartition("date"),
        "rejects": outputs.rejects,
    }
    try:
        batchstore.write_batch(outputs.archive.sparkSession, out_root, batch_id, frames,
                               {"sentiment": ["date"], "count": ["date"]})
    finally:
        outputs.release()


def run_batch(raw: DataFrame, lexicon_lines: DataFrame, terms: DataFrame, out_root: str,
              batch_id: int | str) -> None:
    """Consume ``raw`` and write its four tables as batch ``batch_id``.

    The decoded batch is persisted while its four outputs are written, so the
    payloads are decoded once; a lost executor only recomputes its own part.
    """
    decoded = decode_batch(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table, index = scoring_inputs(lexicon_lines, terms)
        write_outputs(consume(decoded, table, index), out_root, batch_id)
    finally:
        decoded.unpersist()


def read_window_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Per 10-second window: the stored count and sentiment partials added up."""
    s = (read_table(spark, out_root, "sentiment").groupBy("window_start")
         .agg(F.sum("value").cast("bigint").alias("sentiment")))
    c = (read_table(spark, out_root, "count").groupBy("window_start")
         .agg(F.sum("value").cast("bigint").alias("volume")))
    return (c.join(s, "window_start", "left")
            .select("window_start", minute_stamp(F.col("window_start")).alias("dtt"), "volume",
                    F.coalesce("sentiment", F.lit(0)).cast("bigint").alias("sentiment")))


def read_table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """All rows that committed batches hold of one of the four tables."""
    return batchstore.read_runs(spark, out_root, name, STORED[name], batchstore.committed_runs(spark, out_root))


def compact_metrics(spark: SparkSession, out_root: str) -> None:
    """Store the metrics of all batches so far as one row per metric and minute.

    The new rows and the names of the runs they stand for are swapped in together, so
    a reader counts each batch once, before, during and after.  The batches' own rows
    stay, as window totals are read from them.
    """
    runs = batchstore.committed_runs(spark, out_root)
    parts = [spark.createDataFrame([(run, None, RUNS, None) for run in runs], MINUTES)]
    for metric in METRICS:
        rows = batchstore.read_runs(spark, out_root, metric, STORED[metric], runs)
        parts.append(rows.groupBy(F.col("dtt").alias("name"), "date").agg(F.sum("value").alias("value"))
                     .select("name", "value", F.lit(metric).alias("kind"), "date"))
    minutes = reduce(DataFrame.unionByName, parts).repartition("kind", "date")
    tables.write_version(spark, f"{out_root.rstrip('/')}/minutes", minutes, partition_by=["kind", "date"])


def stored_minutes(spark: SparkSession, out_root: str, metric: str) -> DataFrame:
    """Partial sums ``(dtt, value, date)`` of a metric: compacted minutes and the windows of later batches.

    Once a compacted batch has been run again, all batches are read instead until the
    next compaction.
    """
    runs = batchstore.committed_runs(spark, out_root)
    compacted = tables.read_current(spark, f"{out_root.rstrip('/')}/minutes", MINUTES)
    held = {row.name for row in compacted.where(F.col("kind") == RUNS).select("name").collect()}
    if not held <= set(runs):
        held = set()
    later = batchstore.read_runs(spark, out_root, metric, STORED[metric], [run for run in runs if run not in held])
    later = later.select("dtt", "value", "date")
    if not held:
        return later
    return (compacted.where(F.col("kind") == metric).select(F.col("name").alias("dtt"), "value", "date")
            .unionByName(later))


def stored_series(spark: SparkSession, out_root: str, metric: str, n: int) -> DataFrame:
    """The newest ``n`` minutes of a stored metric that have rows, oldest first, as ``(pos, f, s)``.

    Dates are read from the newest backwards, four times as many at each step, and
    only until they hold ``n`` minutes.  Which dates there are is told by file names.
    """
    rows = stored_minutes(spark, out_root, metric)
    dates = sorted({found[1] for file in rows.inputFiles() if (found := re.search(r"/date=([0-9-]{10})/", file))}, reverse=True)
    days = 1
    while days < len(dates):
        newest = rows.where(F.col("date") >= F.lit(dates[days - 1]).cast("date"))
        if newest.select("dtt").distinct().limit(n).count() == n:
            rows = newest
            break
        days *= 4
    return latest_series(rows.groupBy("dtt").agg(F.sum("value").alias("value")), "dtt", "value", n)
