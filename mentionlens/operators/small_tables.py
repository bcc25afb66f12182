"""Size-checked broadcast of small dimension tables.

Word lists and tracked terms are small and do not grow with the message log,
but they are still inputs: before a side is broadcast its row count is checked
against a bound.  Beyond the bound the join is left to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.session import shared_root

# Rows a dimension table may hold to be shipped whole to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (counted with a limit, so cheap)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its size is within the bound, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` hash-partitioned by ``key`` when it was read in fewer splits than the
    session can run at once (for example one file with a single row group).

    Jobs on the message log remove copies by ``seq`` anyway, so partitioning by
    ``seq`` here replaces that exchange rather than adding one; a log read in many
    splits, as on a cluster, is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, key)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Used for reduced intermediates that feed two branches of one job, so the
    message log is read and decoded once, and a lost executor recomputes from the
    written copy rather than from the log.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
