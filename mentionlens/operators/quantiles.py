"""Per-group quantiles from log-spaced bucket counts.

Values are mapped to buckets whose bounds grow geometrically (ratio
``(1 + a) / (1 - a)``), as in the DDSketch paper (Masson, Rim and Lee, VLDB 2019),
with one bucket for values closer to zero than ``abs_floor``.  Bucket counts are
a plain grouped count (partial on the map side), and the bucket order is the
value order, so:

* ``relative_error_quantiles`` answers from the counts alone, within relative
  error ``a`` (or ``abs_floor`` near zero);
* ``nearest_rank_quantiles`` is exact: the counts locate the bucket holding the
  wanted rank, and only the rows of those few buckets are ranked.

Neither ever gathers all values of a group in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.operators.small_tables import materialize, maybe_broadcast

EXACT_BUCKET_ERROR = 0.01


def bucket_index(x: Column, rel_error: float, abs_floor: float) -> Column:
    """Monotone bucket index: 0 near zero, >= 1 for positive values, <= -1 for negative."""
    log_gamma = math.log((1 + rel_error) / (1 - rel_error))
    mag = F.ceil(F.log(F.abs(x) / F.lit(abs_floor)) / F.lit(log_gamma)) + 1
    return (F.when(F.abs(x) < abs_floor, F.lit(0))
            .when(x > 0, mag).otherwise(-mag)).cast("bigint")


def bucket_value(i: Column, rel_error: float, abs_floor: float) -> Column:
    """A value within relative error ``rel_error`` of every value of bucket ``i``."""
    gamma = (1 + rel_error) / (1 - rel_error)
    mag = F.lit(2 * abs_floor) * F.pow(F.lit(gamma), F.abs(i) - 1) / F.lit(gamma + 1)
    return F.when(i == 0, F.lit(0.0)).when(i > 0, mag).otherwise(-mag)


def _targets(df: DataFrame, group: str, value: str, qs: dict[str, float], rel_error: float,
             abs_floor: float) -> DataFrame:
    """Per group and quantile: the bucket holding the nearest rank and the rank inside it."""
    counted = (df.groupBy(group, bucket_index(F.col(value), rel_error, abs_floor).alias("b"))
               .agg(F.count("*").alias("c")))
    w = Window.partitionBy(group).orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    cum = (counted.withColumn("upto", F.sum("c").over(w))
           .withColumn("n", F.sum("c").over(Window.partitionBy(group))))
    per_q = cum.select(group, "b", "c", "upto", "n",
                       F.explode(F.array(*[F.struct(F.lit(k).alias("q"), F.lit(p).alias("p"))
                                           for k, p in qs.items()])).alias("qp"))
    rank = F.ceil(F.col("qp.p") * F.col("n") - F.lit(1e-9)).cast("bigint")
    return (per_q.withColumn("rank", F.greatest(rank, F.lit(1)))
            .where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("c") < F.col("rank")))
            .select(group, F.col("qp.q").alias("q"), "b", (F.col("rank") - (F.col("upto") - F.col("c"))).alias("k"),
                    "n"))


def relative_error_quantiles(df: DataFrame, group: str, value: str, qs: dict[str, float],
                             rel_error: float = 0.005, abs_floor: float = 0.01) -> DataFrame:
    """Per group: ``posts`` and each nearest-rank quantile within ``rel_error``."""
    t = materialize(_targets(df, group, value, qs, rel_error, abs_floor))
    est = t.withColumn("v", bucket_value(F.col("b"), rel_error, abs_floor))
    out = est.groupBy(group).pivot("q", list(qs)).agg(F.first("v"))
    counts = t.groupBy(group).agg(F.max("n").alias("posts"))
    return counts.join(out, group).select(group, "posts", *qs)


def nearest_rank_quantiles(df: DataFrame, group: str, value: str, qs: dict[str, float],
                           with_extremes: tuple[str, str] | None = None) -> DataFrame:
    """Per group: ``posts``, exact nearest-rank quantiles and optionally min and max.

    The values are read three times (bucket counts, target rows, extremes), so
    they are written once first.
    """
    df = materialize(df.select(group, value))
    t = _targets(df, group, value, qs, EXACT_BUCKET_ERROR, 1e-6)
    bucketed = df.select(group, value, bucket_index(F.col(value), EXACT_BUCKET_ERROR, 1e-6).alias("b"))
    # The target buckets are a few per group: join them to the rows and rank inside.
    wanted = bucketed.join(maybe_broadcast(t), [group, "b"])
    w = Window.partitionBy(group, "q", "b").orderBy(value)
    picked = wanted.withColumn("r", F.row_number().over(w)).where(F.col("r") == F.col("k"))
    out = picked.groupBy(group).pivot("q", list(qs)).agg(F.first(value))
    stats = [F.count("*").alias("posts")]
    if with_extremes:
        stats += [F.min(value).alias(with_extremes[0]), F.max(value).alias(with_extremes[1])]
    base = df.groupBy(group).agg(*stats)
    cols = [group, "posts"]
    if with_extremes:
        cols.append(with_extremes[0])
    cols += list(qs)
    if with_extremes:
        cols.append(with_extremes[1])
    return base.join(out, group).select(*cols)
