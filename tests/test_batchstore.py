"""The consumer's stored tables: all or nothing, replaced by reruns, unchanged by compaction."""

import pytest
from pyspark.sql import functions as F

from mentionlens.operators import consumer
from mentionlens.plans import ingest
from mentionlens.session import fresh_folder
from tests import golden
from tests.oracle import compare


def run(spark, root, batch_id, log=None):
    consumer.run_batch(golden.log_rows(spark) if log is None else log, golden.lexicon_rows(spark), golden.terms_rows(spark),
                       root, batch_id)


def both(spark, root, n=10):
    return [[tuple(r) for r in consumer.stored_series(spark, root, metric, n).orderBy("pos").collect()]
            for metric in consumer.METRICS]


def test_stored_series_report_equals_sql(spark, odd):
    compare(ingest.stored_series_report(spark, odd), odd, ingest.STORED_SERIES_REPORT_SQL)


def test_series_survive_compaction_reruns_and_later_batches(spark):
    root = fresh_folder(spark, "compacted")
    run(spark, root, "a")
    once = both(spark, root)
    consumer.compact_metrics(spark, root)
    assert both(spark, root) == once
    rows = consumer.stored_minutes(spark, root, "count").collect()
    assert len(rows) == len({r.dtt for r in rows}) == 2
    run(spark, root, "a")
    assert both(spark, root) == once
    consumer.compact_metrics(spark, root)
    run(spark, root, "later")
    assert both(spark, root) == [[(pos, f, 2 * s) for pos, f, s in series] for series in once]


def test_only_the_newest_dates_are_read(spark):
    root = fresh_folder(spark, "dated")
    log = golden.log_rows(spark)
    for day in range(6):
        run(spark, root, day, log.withColumn("ingest_ts", F.col("ingest_ts") + F.make_dt_interval(F.lit(day))))
    consumer.compact_metrics(spark, root)
    for n, days in ((2, 1), (3, 4), (20, 6)):
        series = consumer.stored_series(spark, root, "count", n)
        assert series.count() == min(n, 12)
        assert len({f.split("date=")[1][:10] for f in series.inputFiles()}) >= days
        plan = series._jdf.queryExecution().toString()
        assert ("PartitionFilters: [isnotnull(kind" in plan) and (days == 6 or "(date" in plan)
