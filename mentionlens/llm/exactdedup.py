"""Exact duplicates by a tree-merge of sorted digest runs.

Each input partition is one run: its documents' digests, sorted, with the best
document of each.  In every round 2**k neighbouring runs meet (k rounds of a
binomial exchange at once) and are merged into one sorted run that keeps, per
digest, the best document and the number of copies.  The tree is two rounds high
however many runs there are, so every digest is sent twice at any size; each round
merges about the square root of their number.  The one logical run that is left is
still spread over tasks by digest, and a text that a third of all documents share
leaves each task as one row per run that it read.

A row's digest is verified by the length and a second, independent hash of the
normalised text: only rows that agree in all three count as equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.session import fresh_folder

#: White space that does not count: space and the controls from tab to carriage return.
BLANKS = "[\\x20\\x09-\\x0D]+"
KEY = ["text_sha256", "check", "chars"]


def merge_runs(runs: DataFrame, last_run: int) -> DataFrame:
    """Merge sorted runs ``(run, *KEY, best, copies)``, numbered up to ``last_run``, in at most two rounds."""
    bits_per_round = (last_run.bit_length() + 1) // 2
    while True:
        runs = (runs.withColumn("run", F.shiftright("run", bits_per_round)).groupBy("run", *KEY)
                .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))
        last_run >>= bits_per_round
        if last_run == 0:
            return runs.drop("run")


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without their white space; a missing text
    counts as empty.  The document with the longest original text stays, then the one
    with the smallest id.  Rows repeated in full are copies of each other and all
    carry their shared id as ``keep_id``; ``kept`` is true for just one of them.  A row
    without an id is kept only when no copy has one.
    """
    bare = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), BLANKS, "")
    digests = fresh_folder(docs.sparkSession, "digests")
    (docs.select(F.col(id_col).alias("id"), F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("size"), bare.alias("bare"))
     .select("id", "size", F.sha2("bare", 256).alias("text_sha256"), F.xxhash64("bare").alias("check"),
             F.length("bare").alias("chars"), F.spark_partition_id().alias("run"),
             F.monotonically_increasing_id().alias("row"))
     .write.parquet(digests))
    rows = docs.sparkSession.read.parquet(digests)
    best = F.struct((-F.col("size")).alias("longest"), F.col("id").isNull().alias("unnamed"), "id", "row")
    last_run = rows.agg(F.max("run")).first()[0] or 0
    merged = merge_runs(rows.select("run", *KEY, best.alias("best"), F.lit(1).cast("long").alias("copies")), last_run)
    return (rows.join(merged, KEY)
            .select(F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), F.col("copies").alias("group_size"),
                    (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"))
