"""Physical plans keep the scale design: one parse per payload, pruned scans,
broadcast lookups, a single exchange before scoring, top-k sorts and per-task
ranking limits, and no Python evaluation on the hot paths."""

import re

from mentionlens.plans import authors, core, metrics, series


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_parsed_once_and_scan_pruned(spark, small):
    plan = _plan(core.parsed_posts(spark, small))
    assert plan.count("parseJson") == 1
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "value" in line][0]
    assert "msg_key" not in scan


def test_scoring_reuses_the_seq_partitioning(spark, small):
    plan = _plan(metrics.minute_totals_full(spark, small))
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"EvalPython|ArrowEvalPython|BatchEvalPython", plan)
    # Log path: the exchange on seq (copy removal) and the one for the minute
    # totals; tracking and scoring add none.  Other exchanges build broadcast sides.
    log_exchanges = [line for line in plan.splitlines()
                     if "Exchange hashpartitioning" in line and ("seq#" in line or "_groupingexpression" in line)]
    assert len(log_exchanges) == 2, log_exchanges


def test_latest_series_uses_top_k(spark, small):
    plan = _plan(series.volume_series_report(spark, small))
    assert "TakeOrderedAndProject" in plan


def test_per_group_ranking_limits_rows_before_shuffle(spark, small):
    plan = _plan(authors.top_authors_per_topic(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan
