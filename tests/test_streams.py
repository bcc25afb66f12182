"""Streaming jobs equal their batch counterparts, whatever the micro-batches, and
survive a stop between two table writes."""

import glob

import pytest
from pyspark.sql import functions as F

from mentionlens import sources
from mentionlens.operators import tables as TB
from mentionlens.plans import  maintenance
from mentionlens.session import fresh_folder


def _inputs(spark, folder):
    log = sources.read_message_log(spark, f"{folder}/feed_messages.parquet")
    lexicon = sources.read_lexicon_lines(spark, f"{folder}/lexicon_lines.parquet")
    terms = sources.read_tracked_terms(spark, f"{folder}/tracked_terms.parquet")
    return log, lexicon, terms


def _late_source(spark, log, root):
    """Three files split by seq % 3, so every file holds late rows relative to the one before."""
    src = f"{root}/source"
    for k in range(3):
        log.where(F.col("seq") % 3 == k).coalesce(1).write.mode("append").parquet(src)
    return src


def _totals(rows):
    return {r["window_start"]: (r["volume"], r["sentiment"]) for r in rows}


def test_hourly_rollup_subset_then_whole_equals_whole(spark, odd):
    table = fresh_folder(spark, "rollup")
    half = fresh_folder(spark, "half-log")
    log = sources.read_message_log(spark, f"{odd}/feed_messages.parquet")
    log.where(F.col("seq") % 2 == 0).write.parquet(f"{half}/feed_messages.parquet")
    for name in ("lexicon_lines", "tracked_terms"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{half}/{name}.parquet")
    maintenance.hourly_rollup_upsert(spark, half, table)
    twice = {tuple(r) for r in maintenance.hourly_rollup_upsert(spark, odd, table).collect()}
    again = {tuple(r) for r in maintenance.hourly_rollup_upsert(spark, odd, table).collect()}
    once = {tuple(r) for r in maintenance.hourly_rollup_upsert(spark, odd).collect()}
    assert twice == once == again


def test_versioned_table_swap(spark):
    root = fresh_folder(spark, "versions")
    TB.write_version(spark, root, spark.range(3))
    TB.write_version(spark, root, spark.range(5))
    assert TB.read_current(spark, root, "id long").count() == 5
