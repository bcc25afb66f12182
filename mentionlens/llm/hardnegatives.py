"""Hard negatives for embedding training, found by threshold joins over blocks of vectors.

For each anchor, the rows of its own label that score highest are its positives.
Hard negatives of a positive are rows of other labels whose score lies in a window
below the positive's.  Both are top-k searches, and both run as a threshold join:
find all pairs that score at least a threshold, and lower it for the anchors whose
windows are not yet full.

A high threshold is cheap.  The inverted index of a block lists, per dimension, the
rows that have it; a row's last dimensions stay out of the lists where their norm
alone can't reach the threshold.  Scores are added up list by list, and a pair is
given up once the norms of what is left can't lift it over the threshold.  Pairs
that remain get their exact integer score.

Blocks of anchors meet blocks of rows, each pair of blocks in a task of its own.
Per block only the best rows of each window leave the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.session import fresh_folder

#: Vector components that a task holds per block of rows and per block of anchors.
ROW_VALUES = 500_000
ANCHOR_VALUES = 1_000_000
ANCHORS_AT_ONCE = 256
DIMENSIONS_AT_ONCE = 16
LOWER_BY = 0.7


class SuffixIndex:
    """Lists of a block's rows per dimension, for joins at scores of ``least`` times the anchor's norm or more."""

    def __init__(self, vectors: np.ndarray, tails: np.ndarray, least: float):
        listed = (tails[:, :-1] >= least).sum(axis=1)
        self.rows = np.argsort(-listed, kind="stable")
        self.rows = self.rows[:np.count_nonzero(listed)]
        self.listed = listed[self.rows]
        self.tails = tails[self.rows]
        dimensions = np.arange(vectors.shape[1])
        self.lists = np.where(dimensions < self.listed[:, None], vectors[self.rows], 0.0)
        self.lengths = np.searchsorted(-self.listed, -dimensions, side="left")

    def join(self, anchors: np.ndarray, tails: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (anchor, row) that may reach the anchor's threshold; none that does is missing."""
        sums = np.zeros((len(anchors), len(self.rows)))
        slack = 1e-9 * (1 + tails[:, :1] * self.tails[None, :, 0])
        alive = np.ones_like(sums, bool)
        for first in range(0, anchors.shape[1], DIMENSIONS_AT_ONCE):
            n, last = self.lengths[first], min(first + DIMENSIONS_AT_ONCE, anchors.shape[1])
            if n == 0:
                break
            sums[:, :n] += anchors[:, first:last] @ self.lists[:n, first:last].T
            done = np.minimum(self.listed, last)
            alive = sums + tails[:, done] * self.tails[np.arange(len(done)), done] + slack >= thresholds[:, None]
            if np.count_nonzero(alive) * DIMENSIONS_AT_ONCE < alive.size:
                break
        pairs = np.nonzero(alive)
        return pairs[0], self.rows[pairs[1]]


def _tails(vectors: np.ndarray) -> np.ndarray:
    """Norm of the components from each dimension to the last, and a final 0."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([squares, np.zeros((len(vectors), 1))], axis=1))


def _best(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, want: int) -> np.ndarray:
    """Positions of the ``want`` highest scores of each group, equal ones by ascending id."""
    order = np.lexsort((ids, -scores, group))
    firsts = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(firsts, np.diff(firsts, append=len(order)))
    return order[place < want]


def fill_windows(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], lows: np.ndarray, highs: np.ndarray,
                 want: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """The ``want`` best rows of each window, as arrays (anchor, window, row, score).

    ``lows`` and ``highs`` hold the score limits of each anchor's windows, both
    inclusive; a window whose low limit is above its high one is empty.
    """
    order = np.argsort(-(rows["vector"] ** 2.0).sum(axis=0), kind="stable")
    vectors, seekers = (side["vector"][:, order].astype(float) for side in (rows, anchors))
    tails, own_tails = _tails(vectors), _tails(seekers)
    empty = lows > highs
    least = np.where(empty, np.inf, lows).min(axis=1)
    thresholds = np.minimum(own_tails[:, 0] * tails[:, 0].max(), np.where(empty, -np.inf, highs).max(axis=1))
    found = []
    waiting = np.flatnonzero(~empty.all(axis=1))
    while len(waiting):
        thresholds[waiting] = np.maximum(np.floor(thresholds[waiting] * LOWER_BY), least[waiting])
        norms = np.maximum(own_tails[waiting, 0], 1e-300)
        index = SuffixIndex(vectors, tails, (thresholds[waiting] / norms).min() * (1 - 1e-9))
        still = []
        for start in range(0, len(waiting), ANCHORS_AT_ONCE):
            part = waiting[start:start + ANCHORS_AT_ONCE]
            a, r = index.join(seekers[part], own_tails[part], thresholds[part])
            a = part[a]
            fits = ((anchors["label"][a] == rows["label"][r]) == same_label) & (anchors["id"][a] != rows["id"][r])
            a, r = a[fits], r[fits]
            scores = np.concatenate([np.einsum("ij,ij->i", anchors["vector"][a[i:i + 65536]], rows["vector"][r[i:i + 65536]])
                                     for i in range(0, max(len(a), 1), 65536)])
            full, best = np.ones(len(part), bool), []
            for low, high in zip(lows.T, highs.T):
                inside = np.flatnonzero((scores >= np.maximum(low, thresholds)[a]) & (scores <= high[a]))
                best.append(inside[_best(a[inside], scores[inside], rows["id"][r[inside]], want)])
                counts = np.bincount(a[best[-1]], minlength=len(lows))[part]
                full &= (counts >= want) | (thresholds[part] <= low[part]) | (low > high)[part]
            # The others are searched anew at a lower threshold.
            closed = np.zeros(len(lows), bool)
            closed[part[full]] = True
            still.append(part[~full])
            for window, chosen in enumerate(best):
                chosen = chosen[closed[a[chosen]]]
                found.append((a[chosen], np.full(len(chosen), window), r[chosen], scores[chosen]))
        waiting = np.concatenate(still)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _side(table: pa.Table) -> dict[str, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    values[np.arange(values.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return {"id": table["id"].to_numpy(), "label": table["label"].to_numpy(), "vector": values}


def _search(rows: DataFrame, anchors: DataFrame, want: int, same_label: bool) -> DataFrame:
    """``(anchor_id, window, id, score)``: the ``want`` best rows of each of the anchors' ``windows`` of scores.

    ``rows`` and ``anchors`` carry the numbers of the blocks in which they meet.
    """
    def meet(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        names = ["anchor_id", "window", "id", "score"]
        if not anchor_table.num_rows or not row_table.num_rows:
            return pa.table([pa.array([], pa.int64())] * 4, names=names)
        left, right = _side(anchor_table), _side(row_table)
        width = max(left["vector"].shape[1], right["vector"].shape[1])
        for side in (left, right):
            side["vector"] = np.pad(side["vector"], ((0, 0), (0, width - side["vector"].shape[1])))
        limits = anchor_table["windows"].to_pylist()
        most = max(map(len, limits))
        lows, highs = (np.array([[w[key] for w in ws] + [fill] * (most - len(ws)) for ws in limits], np.int64)
                       for key, fill in (("low", 1), ("high", 0)))
        a, window, r, scores = fill_windows(left, right, lows, highs, want, same_label)
        return pa.table([pa.array(x.astype(np.int64)) for x in (left["id"][a], window, right["id"][r], scores)], names=names)

    blocks = ["row_block", "anchor_block"]
    found = (anchors.groupBy(*blocks).cogroup(rows.groupBy(*blocks))
             .applyInArrow(meet, "anchor_id long, window long, id long, score long"))
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= want)


def _percent(score: Column, percent: int) -> Column:
    """``percent`` of a whole number, rounded down, without leaving whole numbers."""
    product = score * F.lit(percent).cast("long")
    return F.call_function("div", product - F.pmod(product, F.lit(100)), F.lit(100).cast("long"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``, best negatives first.

    Components count as whole numbers, ``floor(scale * x)``, and a score is the inner
    product of two rows.  ``is_anchor`` picks anchors by the columns of ``vectors``.  Each
    anchor's ``positives`` are the best other rows of its label; each gets the
    best ``negatives`` rows of other labels that score between the two percentages
    ``window`` of its own score.  Equal scores go by ascending id.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part.  Of rows with one id only one counts.  A shorter vector is
    filled up with zeros.  A positive that scores below 0 has no window.  Scores must
    fit into 64 bits: components may not exceed some millions.
    """
    spark = vectors.sparkSession
    chosen = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                            F.col(vector_col).alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    finite = F.forall("x", lambda x: F.abs(x) < float("inf"))
    folder = fresh_folder(spark, "vectors")
    (chosen.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
     .select("id", F.struct("label", "anchor", F.transform("x", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
             .alias("row"))
     .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").write.parquet(folder))
    size = spark.read.parquet(folder).agg(F.coalesce(F.sum(F.size("vector")), F.lit(0)).alias("values"),
                     F.coalesce(F.sum(F.when(F.col("anchor"), F.size("vector"))), F.lit(0)).alias("anchor_values")).first()
    n_rows, n_anchors = size["values"] // ROW_VALUES + 1, size["anchor_values"] // ANCHOR_VALUES + 1

    def numbered(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def rows() -> DataFrame:
        return spark.read.parquet(folder).select("id", "label", "vector", numbered(n_rows).alias("row_block"),
                                                 every(n_anchors).alias("anchor_block"))

    anchors = spark.read.parquet(folder).where("anchor").select("id", "label", "vector",
                                                                numbered(n_anchors).alias("anchor_block"))
    every_score = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.lit(2 ** 62).alias("high")))
    nearest = fresh_folder(spark, "positives")
    (_search(rows(), anchors.select("*", every(n_rows).alias("row_block"), every_score.alias("windows")), positives, True)
     .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"),
                                                                     F.col("score").alias("positive_score")))).alias("found"))
     .write.parquet(nearest))
    near = spark.read.parquet(nearest)
    limits = F.transform("found", lambda p: F.struct((-_percent(p["positive_score"], -window[0])).alias("low"),
                                                     _percent(p["positive_score"], window[1]).alias("high")))
    windows = near.select(F.col("anchor_id").alias("id"), limits.alias("windows"))
    found = _search(rows(), anchors.join(windows, "id").select("*", every(n_rows).alias("row_block")), negatives, False)
    return (found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(near, "anchor_id")
            .withColumn("positive", F.get("found", F.col("window").cast("int")))
            .select("anchor_id", "positive.positive_id", F.col("rank").cast("int").alias("rank"), "negative_id",
                    "positive.positive_score", "negative_score"))
