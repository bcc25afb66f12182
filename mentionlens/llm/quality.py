"""Text quality: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates.

A word is a run of letters and digits, or a run of other visible characters, in
its own case: shouting, markup debris and decoration are evidence.  A text's
features are its hashed one- and two-word sequences, each weighted by its share.
A word that repeats one of the two before it becomes one common mark, so stuttering
texts look alike whatever word they repeat.

Training spreads the labelled texts over shards.  Each shard runs the
per-coordinate update (gradient sums with an L1 and L2 term) over its texts a few
times, and the shards' weights are averaged.  A score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.llm import wordarrays as wa
from mentionlens.llm.textmap import map_texts

BITS = 18
#: A feature's share of the text times this is its value, so that frequent n-grams have values near 1.
SCALE = 20.0
REPEAT = np.uint64(1)
ALPHA, BETA, L1, L2, PASSES = 0.3, 1.0, 0.02, 0.1, 6


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all n-grams, text after text, and the number of n-grams per text."""
    points, text_starts = wa.code_points(texts)
    starts, ends = wa.runs(wa.kinds()[points])
    row = wa.rows_of(starts, text_starts)
    spelled = wa.run_hashes(points, starts, ends)
    words, plain = spelled.copy(), wa.kinds()[points[starts]] == wa.WORD
    for back in (1, 2):
        again = (spelled[back:] == spelled[:-back]) & (row[back:] == row[:-back]) & plain[back:]
        words[back:][again] = REPEAT
    words = wa.scramble(words)
    pair = np.flatnonzero(row[1:] == row[:-1])
    both = np.concatenate((words, wa.ngram_hashes(words, 2)[pair]))
    rows = np.concatenate((row, row[pair]))
    order = np.argsort(rows, kind="stable")
    return (both[order] >> np.uint64(64 - BITS)).astype(np.int64), np.bincount(rows, minlength=len(texts))


def _train_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Weights learned from one shard, with the shard's number of texts; feature -1 is the bias."""
    examples = []
    for batch in batches:
        for first, texts in wa.text_slices(batch["text"].tolist()):
            buckets, counts = text_features(texts)
            for i, own in enumerate(np.split(buckets, np.cumsum(counts)[:-1])):
                at, times = np.unique(own, return_counts=True)
                examples.append((np.append(at, 1 << BITS), np.append(times * (SCALE / max(len(own), 1)), 1.0),
                                 float(batch["label"].iloc[first + i])))
    if not examples:
        return
    z, n, weights = np.zeros((3, (1 << BITS) + 1))
    order = np.random.default_rng(5)
    for _ in range(PASSES):
        for i in order.permutation(len(examples)):
            at, x, label = examples[i]
            w = weights[at]
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            total = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(total) - np.sqrt(n[at])) / ALPHA * w
            n[at] = total
            weights[at] = np.where(np.abs(z[at]) <= L1, 0, (np.sign(z[at]) * L1 - z[at])
                                   / ((BETA + np.sqrt(total)) / ALPHA + L2))
    held = np.flatnonzero(weights)
    yield pd.DataFrame({"feature": np.append(held, -1), "w": np.append(weights[held] * len(examples), len(examples))})


def fit_quality_model(labelled: DataFrame, texts_per_shard: int = 2500) -> QualityModel:
    """Learn from columns ``text`` and ``label`` (1 good, 0 bad); rows without a label are passed over.

    The caller bounds the number of rows.  Without any, every score is 0.5.
    """
    rows = (labelled.where(F.col("label").isNotNull())
            .select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("double").alias("label")))
    shards = max(1, -(-rows.select("label").count() // texts_per_shard))
    learned = (rows.repartition(shards, F.xxhash64("text")).sortWithinPartitions("text", "label")
               .mapInPandas(_train_shard, "feature int, w double")
               .groupBy("feature").agg(F.sum("w").alias("w")).toPandas())
    weights = np.zeros((1 << BITS) + 2)
    weights[learned["feature"]] = learned["w"]
    weights[:-1] /= max(weights[-1], 1)
    return QualityModel(weights[:1 << BITS].astype(np.float32), float(weights[1 << BITS]))


def quality_scores(texts: list[str | None], model: QualityModel) -> dict:
    scores = np.zeros(len(texts))
    for first, held in wa.text_slices(texts):
        buckets, counts = text_features(held)
        row = np.repeat(np.arange(len(held)), counts)
        dot = np.bincount(row, weights=model.weights[buckets], minlength=len(held)) * SCALE / np.maximum(counts, 1)
        scores[first:first + len(held)] = 1 / (1 + np.exp(-np.clip(dot + model.bias, -35, 35)))
    return {"score": scores}


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and ``score``, the probability of label 1; a missing or empty text gets the bias alone."""
    return map_texts(docs, id_col, text_col, "score double", lambda texts: quality_scores(texts, model))
