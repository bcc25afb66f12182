"""Volume and sentiment metrics over time.

Inputs are post tables with one row per message (``seq``), ``ingest_ts`` and, for
sentiment, ``score``.  Every aggregate is a grouped sum, which Spark computes
partially on the map side, so only one row per key and task crosses a shuffle.

Trailing and dense-range computations never use a window over the whole table:
the sparse per-minute series is cut into day chunks, each chunk carries a copy
of the minutes it needs from the chunk before, and the window runs per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.functions.timefmt import minute_stamp, series_label
from mentionlens.functions.text import space_tokens
from mentionlens.operators.small_tables import materialize, maybe_broadcast

SECONDS_PER_MINUTE = 60
CHUNK_MINUTES = 1440


def window_totals(posts: DataFrame, width: str = "10 seconds") -> DataFrame:
    """Per tumbling window of ``ingest_ts`` aligned to the epoch: volume and sentiment."""
    w = F.window("ingest_ts", width)
    return (posts.groupBy(w.alias("w"))
            .agg(F.count("*").alias("volume"), F.sum("score").cast("bigint").alias("sentiment"))
            .select(F.col("w.start").alias("window_start"),
                    minute_stamp(F.col("w.start")).alias("dtt"), "volume", "sentiment"))


def minute_totals(posts: DataFrame) -> DataFrame:
    """Per UTC minute stamp: tracked volume and sentiment."""
    return (posts.groupBy(minute_stamp(F.col("ingest_ts")).alias("dtt"))
            .agg(F.count("*").alias("volume"), F.sum("score").cast("bigint").alias("sentiment")))


def latest_series(per_key: DataFrame, key: str, value: str, n: int) -> DataFrame:
    """The ``n`` greatest keys (text order), oldest first, as ``(pos, f, s)``.

    ``orderBy(desc).limit(n)`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its own n best rows, so at most ``n`` rows per task are moved and the
    final numbering runs over at most ``n`` rows.
    """
    top = per_key.orderBy(F.col(key).desc()).limit(n)
    numbered = top.withColumn("pos", F.row_number().over(Window.orderBy(key)).cast("int"))
    return numbered.select("pos", series_label(F.col(key)).alias("f"), F.col(value).cast("bigint").alias("s"))


def topic_day_rollup(posts: DataFrame) -> DataFrame:
    """Volume and sentiment per (day, topic), per day and in total, in one result.

    One rollup pass computes all three levels.  A single zero-valued anchor row
    with no day is added so the grand total exists even without posts; the
    anchor's own day-topic and day rows are dropped (real posts always have a day).
    """
    rows = posts.select(F.to_date("ingest_ts").alias("day"), "topic", F.lit(1).alias("n"),
                        F.col("score").cast("bigint").alias("s"))
    anchor = posts.sparkSession.range(1).select(
        F.lit(None).cast("date").alias("day"), F.lit(None).cast("string").alias("topic"),
        F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("s"))
    levels = (rows.unionByName(anchor).rollup("day", "topic")
              .agg(F.sum("n").cast("bigint").alias("volume"), F.sum("s").cast("bigint").alias("sentiment"),
                   F.grouping_id().alias("gid")))
    level = F.when(F.col("gid") == 0, "day_topic").when(F.col("gid") == 1, "day").otherwise("all")
    return (levels.where((F.col("gid") == 3) | F.col("day").isNotNull())
            .select(level.alias("level"), "day", "topic", "volume", "sentiment"))


def epoch_minute(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(60_000_000)).cast("bigint")


def minute_of_epoch(minute: Column) -> Column:
    return F.timestamp_seconds(minute * F.lit(SECONDS_PER_MINUTE))


def per_minute(posts: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Sparse series: one row per epoch minute ``m`` that holds posts, with ``values``."""
    return (posts.groupBy(epoch_minute(F.col("ingest_ts")).alias("m"))
            .agg(*[expr.alias(name) for name, expr in values.items()]))


def _with_context(series: DataFrame, lookback: int, chunk: int = CHUNK_MINUTES) -> DataFrame:
    """Rows tagged by chunk; rows within ``lookback`` minutes of the next chunk are
    also copied into it as context (``own`` false)."""
    own = series.withColumn("chunk", F.floor(F.col("m") / chunk)).withColumn("own", F.lit(True))
    context = (series.where(F.col("m") % chunk >= chunk - lookback)
               .withColumn("chunk", F.floor(F.col("m") / chunk) + 1).withColumn("own", F.lit(False)))
    return own.unionByName(context)


def trailing_sums(series: DataFrame, columns: Sequence[str], preceding: int, following: int = 0,
                  chunk: int = CHUNK_MINUTES) -> DataFrame:
    """For each row of a sparse minute series, sums of ``columns`` over minutes
    ``m - preceding .. m - following`` (missing minutes count as zero).

    Runs one range window per day chunk, with the last ``preceding`` minutes of the
    chunk before copied in, so no task holds more than a chunk plus its context.
    """
    tagged = _with_context(series, preceding, chunk)
    w = Window.partitionBy("chunk").orderBy("m").rangeBetween(-preceding, -following)
    out = tagged
    for c in columns:
        out = out.withColumn(f"{c}_sum", F.coalesce(F.sum(c).over(w), F.lit(0)))
    return out.where("own").drop("chunk", "own")


def dense_minutes(first_last: DataFrame, chunk: int = CHUNK_MINUTES) -> DataFrame:
    """Every epoch minute from ``first`` to ``last`` of a one-row ``(first, last)`` frame.

    Chunks are generated first and spread over tasks before minutes are expanded,
    so no single task generates the whole range.
    """
    chunks = (first_last.select("first", "last",
                                F.explode(F.sequence(F.floor(F.col("first") / chunk),
                                                     F.floor(F.col("last") / chunk))).alias("chunk"))
              .repartition("chunk"))
    return chunks.select(F.explode(F.sequence(F.greatest(F.col("chunk") * chunk, F.col("first")),
                                              F.least(F.col("chunk") * chunk + chunk - 1, F.col("last"))))
                         .alias("m"))


def rolling_10min(posts: DataFrame) -> DataFrame:
    """Every minute of the range: ten-minute trailing volume, sentiment and mean score."""
    sparse = materialize(per_minute(posts, {"v": F.count("*"), "s": F.sum("score").cast("bigint")}))
    bounds = sparse.agg(F.min("m").alias("first"), F.max("m").alias("last")).where(F.col("first").isNotNull())
    grid = dense_minutes(bounds).withColumn("v", F.lit(0).cast("bigint")).withColumn("s", F.lit(0).cast("bigint"))
    # Empty minutes are present with zeros; sparse minutes add their values.
    filled = grid.unionByName(sparse).groupBy("m").agg(F.sum("v").alias("v"), F.sum("s").alias("s"))
    sums = trailing_sums(filled, ["v", "s"], preceding=9)
    return sums.select(minute_of_epoch(F.col("m")).alias("minute"),
                       F.col("v_sum").cast("bigint").alias("volume_10"),
                       F.col("s_sum").cast("bigint").alias("sentiment_10"),
                       F.when(F.col("v_sum") > 0, F.col("s_sum") / F.col("v_sum")).alias("mean_10"))


def spike_minutes(posts: DataFrame, lookback: int = 60, sigmas: float = 3.0, min_volume: int = 5) -> DataFrame:
    """Minutes whose volume exceeds the mean plus ``sigmas`` standard deviations of the
    ``lookback`` minutes before them (empty minutes are zeros), with at least
    ``min_volume`` posts.  Minutes with less than ``lookback`` minutes of range
    before them are not judged."""
    return spike_minutes_from_series(per_minute(posts, {"v": F.count("*")}), lookback, sigmas, min_volume)


def spike_minutes_from_series(sparse: DataFrame, lookback: int = 60, sigmas: float = 3.0,
                              min_volume: int = 5) -> DataFrame:
    """``spike_minutes`` over a sparse ``(m, v)`` series of epoch minutes with posts.

    Only minutes with posts can be judged, so the sparse series suffices: sums and
    sums of squares over the trailing range window give the mean and the
    population deviation exactly.
    """
    sparse = materialize(sparse.withColumn("v2", F.col("v") * F.col("v")))
    first = sparse.select(F.min("m")).scalar()
    sums = trailing_sums(sparse, ["v", "v2"], preceding=lookback, following=1)
    judged = sums.where(F.col("m") - first >= lookback)
    n = float(lookback)
    mean = F.col("v_sum") / n
    var = F.greatest((F.col("v2_sum") * n - F.col("v_sum") * F.col("v_sum")) / (n * n), F.lit(0.0))
    return (judged.withColumn("baseline", mean).withColumn("sd", F.sqrt(var))
            .where((F.col("v") > F.col("baseline") + sigmas * F.col("sd")) & (F.col("v") >= min_volume))
            .select(minute_of_epoch(F.col("m")).alias("minute"), F.col("v").cast("bigint").alias("volume"),
                    "baseline", "sd",
                    F.when(F.col("baseline") > 0, F.col("v") / F.col("baseline")).alias("ratio")))


def sliding_volume(posts: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Volume in windows of ``width_minutes`` sliding by one minute.

    Posts are first summed per minute; each minute's count then feeds the
    ``width_minutes`` windows that contain it.
    """
    sparse = per_minute(posts, {"v": F.count("*")})
    starts = sparse.select(F.explode(F.sequence(F.col("m") - (width_minutes - 1), F.col("m"))).alias("s"), "v")
    per_window = starts.groupBy("s").agg(F.sum("v").cast("bigint").alias("volume"))
    return per_window.select(minute_of_epoch(F.col("s")).alias("window_start"),
                             minute_of_epoch(F.col("s") + width_minutes).alias("window_end"), "volume")


def rising_topics(per_topic_hour: DataFrame, top: int = 3) -> DataFrame:
    """Per hour, the ``top`` topics whose volume grew most over the hour before.

    ``per_topic_hour`` is sparse ``(topic, hour, volume)``.  Growth can be positive
    only where the hour has posts, so the previous hour is looked up by a join on
    ``hour - 1 hour`` (0 when absent) and no dense topic-by-hour grid is built.
    """
    prev = per_topic_hour.select("topic", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                                 F.col("volume").alias("prev_volume"))
    grown = (per_topic_hour.join(prev, ["topic", "hour"], "left")
             .withColumn("prev_volume", F.coalesce("prev_volume", F.lit(0)).cast("bigint"))
             .withColumn("growth", (F.col("volume") - F.col("prev_volume")).cast("bigint"))
             .where(F.col("growth") > 0))
    w = Window.partitionBy("hour").orderBy(F.col("growth").desc(), F.col("volume").desc(), F.col("topic"))
    return (grown.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
            .select("hour", "rank", "topic", "volume", "prev_volume", "growth"))


def token_minute_totals(posts: DataFrame, table: DataFrame) -> DataFrame:
    """Per UTC minute: posts and the sum of their token scores, straight from tokens.

    A minute's sentiment is the sum of its tokens' scores, so no per-post sum is
    needed: tokens are exploded, scored by a broadcast join and summed by minute
    in one partial-then-final aggregation; each post is counted by its first token.
    """
    tokens = posts.select(minute_stamp(F.col("ingest_ts")).alias("dtt"),
                          F.posexplode(space_tokens(F.col("text"))).alias("pos", "token"))
    scored = tokens.join(maybe_broadcast(table), tokens.token == F.col("word"), "left")
    net = F.coalesce(F.col("positive"), F.lit(0)) + F.coalesce(F.col("negative"), F.lit(0))
    return scored.groupBy("dtt").agg(F.count_if(F.col("pos") == 0).alias("volume"),
                                     F.sum(net).cast("bigint").alias("sentiment"))


def sentiment_series(posts: DataFrame, table: DataFrame, n: int = 10) -> DataFrame:
    """Sentiment index per UTC minute of ``ingest_ts``, newest ``n`` minutes with posts.

    ``posts`` holds one row per post with ``ingest_ts`` and ``text``; ``table`` is a
    folded scoring table (see ``lexicon.scoring_table``).
    """
    per = token_minute_totals(posts, table)
    return latest_series(per, "dtt", "sentiment", n)


def volume_series(posts: DataFrame, n: int = 50) -> DataFrame:
    """Posts per UTC minute of ``ingest_ts``, newest ``n`` minutes with posts, oldest first."""
    per = posts.groupBy(minute_stamp(F.col("ingest_ts")).alias("dtt")).agg(F.count("*").alias("s"))
    return latest_series(per, "dtt", "s", n)
