"""Held-out folds and bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of ids that no model learns from; a row without an id is not held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, limit: int = 20_000) -> DataFrame:
    """``text`` and ``label`` of at most about ``limit`` labelled documents outside the held-out fold.

    The limit holds for the label rows before the join, so that side is small enough
    to broadcast and the texts of unlabelled documents are never shuffled.
    """
    known = (labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .select("doc_id", F.col(label_col).alias("label")).dropDuplicates(["doc_id"]))
    chosen = known.orderBy(F.xxhash64("doc_id")).limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
