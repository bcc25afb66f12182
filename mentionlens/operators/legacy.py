"""The older consumer's folders: a text archive and two folders of partial sums,
all stamped with a local-clock minute string ``dtt`` and appended independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.timefmt import is_minute_stamp, is_valid_minute_stamp
from mentionlens.operators.metrics import latest_series


def series_report(metric: DataFrame, n: int) -> DataFrame:
    """Per-minute sums of a metric folder, newest ``n`` stamped minutes, oldest first.

    Stamps that are not full 'yyyy-MM-dd HH:mm' strings are left out; every stored
    row is a partial sum, repeated rows included.  Stamps compare as text.
    """
    per_minute = (metric.where(is_minute_stamp(F.col("dtt")))
                  .groupBy("dtt").agg(F.sum("value").alias("s")))
    return latest_series(per_minute, "dtt", "s", n)


def stamp_audit(table: DataFrame, name: str) -> DataFrame:
    """Rows, broken stamps, repeated rows, null first-column values and stamp range.

    One grouping by the whole row gives both the row count and the distinct-row
    count (nulls compare equal in grouping) in a single pass.
    """
    first_col = table.columns[0]
    per_row = table.groupBy(*table.columns).agg(F.count("*").alias("n"))
    valid = is_valid_minute_stamp(F.col("dtt"))
    return per_row.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~valid, F.col("n"))), F.lit(0)).cast("bigint").alias("broken"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated"),
        F.coalesce(F.sum(F.when(F.col(first_col).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_values"),
        F.min(F.when(valid, F.col("dtt"))).alias("first_minute"),
        F.max(F.when(valid, F.col("dtt"))).alias("last_minute"))


def folder_reconciliation(archive: DataFrame, counts: DataFrame) -> DataFrame:
    """Per valid stamp in either folder: archive rows against stored counts."""
    a = (archive.where(is_valid_minute_stamp(F.col("dtt")))
         .groupBy("dtt").agg(F.count("*").alias("archive_rows")))
    c = (counts.where(is_valid_minute_stamp(F.col("dtt")))
         .groupBy("dtt").agg(F.sum("value").alias("counted")))
    both = a.join(c, "dtt", "full_outer")
    archive_rows = F.coalesce("archive_rows", F.lit(0)).cast("bigint")
    counted = F.coalesce("counted", F.lit(0)).cast("bigint")
    return both.select("dtt", archive_rows.alias("archive_rows"), counted.alias("counted"),
                       (archive_rows - counted).alias("difference"),
                       (archive_rows == counted).alias("matches"))


def compact_metric(metric: DataFrame, name: str) -> DataFrame:
    """One row per stamp (broken stamps kept as they are) with the sum and row count."""
    return (metric.groupBy("dtt")
            .agg(F.sum("value").cast("bigint").alias("value"), F.count("*").alias("batches"))
            .select(F.lit(name).alias("metric"), "dtt", "value", "batches"))


def legacy_minute_utc(dtt):
    """UTC minute of a legacy stamp written on a UTC+1 local clock."""
    return F.to_timestamp(dtt, "yyyy-MM-dd HH:mm") - F.expr("INTERVAL 1 HOUR")
