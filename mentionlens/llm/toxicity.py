"""Toxicity: gradient-boosted trees over dense text features, with isotonic calibration.

The lexicon is learned: words that occur in far more toxic than clean training
texts, weighted by their log odds.  The features of a text are the density, count
and greatest weight of lexicon words, how often one stands near a word of address
("you"), and the rates of capitals, exclamation, other punctuation and disguised
words such as ``id1ot`` or ``f*ol``.

Training texts are split in three by a hash of the text: for the lexicon, the
trees and the calibration, so that none of them is judged on what it memorised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.llm import wordarrays as wa
from mentionlens.llm.textmap import map_texts

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "vosotros"]
FEATURES = ["density", "log_hits", "strongest", "address_density", "near_address", "capitals", "shouted_words",
            "exclamations", "punctuation", "disguised_words", "log_words"]
NEAR_WORDS = 5
TREES, DEPTH, BINS, RATE = 60, 3, 32, 0.15


@dataclass
class ToxicityModel:
    #: sorted word hashes with their weights
    words: np.ndarray
    weights: np.ndarray
    prior: float
    #: per tree: feature and threshold of each inner node, value of each leaf
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    #: calibration: raw scores and the share of toxic texts there
    raw: np.ndarray = field(default_factory=lambda: np.zeros(1))
    share: np.ndarray = field(default_factory=lambda: np.zeros(1))


def _words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Code points, their texts' starts, and text, start, end and lower-case hash of each run of letters."""
    points, text_starts = wa.code_points(texts)
    starts, ends = wa.runs(wa.letters()[points])
    return (points, text_starts, wa.rows_of(starts, text_starts), starts, ends,
            wa.run_hashes(wa.lowered()[points], starts, ends))


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word hash: how many texts hold it, and how many of those are toxic."""
    for batch in batches:
        for first, texts in wa.text_slices(batch["text"].tolist()):
            _, _, row, _, _, words = _words(texts)
            once = pd.DataFrame({"word": words.view(np.int64), "row": row}).drop_duplicates()
            once["toxic"] = batch["label"].to_numpy()[first + once["row"].to_numpy()]
            yield once.groupby("word")["toxic"].agg(texts="count", toxic="sum").reset_index()


def text_features(texts: list[str], words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The dense features of each text, in the order of ``FEATURES``."""
    n = len(texts)
    points, text_starts, row, starts, ends, hashes = _words(texts)
    per = lambda rows, w=None: np.bincount(rows, weights=w, minlength=n).astype(float)
    count = np.maximum(per(row), 1)
    at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
    found = np.flatnonzero(words[at] == hashes) if len(words) else np.zeros(0, np.int64)
    strength = weights[at[found]] if len(words) else np.zeros(0)
    strongest = np.zeros(n)
    np.maximum.at(strongest, row[found], strength)
    you = np.flatnonzero(np.isin(hashes, _second_person()))
    beside = np.zeros(len(found), bool)
    if len(you):
        after = np.searchsorted(you, found)
        for other in (you[np.minimum(after, len(you) - 1)], you[np.maximum(after - 1, 0)]):
            beside |= (np.abs(other - found) <= NEAR_WORDS) & (row[other] == row[found])
    upper = (wa.lowered()[points] != points).astype(np.int64)
    uppers = np.concatenate(([0], np.cumsum(upper)))
    shouted = (uppers[ends] - uppers[starts] == ends - starts) & (ends - starts > 1)
    kind = wa.kinds()[points]
    place = wa.rows_of(np.arange(len(points)), text_starts)
    chars = np.maximum(np.diff(text_starts), 1)
    symbol = kind == wa.SYMBOL
    # A sign or digit with a letter on both sides disguises a word; hyphens and apostrophes do not.
    inner = np.flatnonzero((wa.letters()[points[1:-1]] == 0) & (kind[1:-1] != wa.SPACE)
                           & (wa.letters()[points[:-2]] == 1) & (wa.letters()[points[2:]] == 1)
                           & ~np.isin(points[1:-1], [ord(c) for c in "-'’.,_/:"])) + 1
    return np.column_stack([
        per(row[found], strength) / count, np.log1p(per(row[found])), strongest, per(row[you]) / count,
        np.log1p(per(row[found[beside]])), per(place, upper) / chars, per(row[shouted]) / count,
        per(place, points == ord("!")) / chars, per(place, symbol) / chars, per(place[inner]) / count,
        np.log(count)])


def _second_person() -> np.ndarray:
    return _words(SECOND_PERSON)[-1]


def fit_tree(binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray) -> tuple[np.ndarray, ...]:
    """One tree of fixed depth over binned features, by greatest gain; also returns each row's leaf value."""
    features, cuts = np.zeros(2 ** DEPTH - 1, np.int64), np.full(2 ** DEPTH - 1, BINS)
    node = np.zeros(len(binned), np.int64)
    for at in range(2 ** DEPTH - 1):
        mine = np.flatnonzero(node == at)
        best = 1e-6
        for f in range(binned.shape[1] if len(mine) else 0):
            g, h = (np.cumsum(np.bincount(binned[mine, f], weights=x[mine], minlength=BINS)) for x in (gradient, hessian))
            rest_g, rest_h = g[-1] - g, h[-1] - h
            gain = np.where((h > 1) & (rest_h > 1),
                            g ** 2 / (h + 1) + rest_g ** 2 / (rest_h + 1) - g[-1] ** 2 / (h[-1] + 1), 0)
            if gain.max() > best:
                best, features[at], cuts[at] = gain.max(), f, gain.argmax()
        node[mine] = 2 * at + 1 + (binned[mine, features[at]] > cuts[at])
    leaf = node - (2 ** DEPTH - 1)
    values = -RATE * (np.bincount(leaf, weights=gradient, minlength=2 ** DEPTH)
                      / (np.bincount(leaf, weights=hessian, minlength=2 ** DEPTH) + 1))
    return features, cuts, values, values[leaf]


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: block mean scores and their never-falling shares of label 1."""
    blocks: list[list[float]] = []
    for s, y in sorted(zip(scores.tolist(), labels.tolist())):
        blocks.append([y, 1.0, s])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            y2, n2, s2 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + y2, blocks[-1][1] + n2, blocks[-1][2] + s2]
    table = np.array(blocks)
    return table[:, 2] / table[:, 1], table[:, 0] / table[:, 1]


def raw_scores(features: np.ndarray, model: ToxicityModel) -> np.ndarray:
    total, rows = np.full(len(features), model.prior), np.arange(len(features))
    for at, threshold, values in model.trees:
        node = np.zeros(len(features), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (features[rows, at[node]] > threshold[node])
        total += values[node - (2 ** DEPTH - 1)]
    return total


def fit_toxicity_model(labelled: DataFrame, lexicon_size: int = 1000) -> ToxicityModel:
    """Learn from columns ``text`` and ``label`` (1 toxic, 0 clean); rows without a label are passed over.

    The caller bounds the number of rows.  What reaches the driver is the lexicon and
    a dozen numbers per training text.  Without both labels every score is the share
    of toxic texts, or 0.5 without any.
    """
    rows = (labelled.where(F.col("label").isNotNull())
            .select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
            .withColumn("part", F.pmod(F.xxhash64("text"), F.lit(6))))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("texts") - F.col("toxic") + 0.5))
    counts = (rows.where("part < 2").select("text", "label")
              .mapInPandas(_word_counts, "word long, texts long, toxic long")
              .groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")))
    base = rows.where("part < 2").agg(F.avg("label")).first()[0] or 0.0
    spread = F.sqrt(F.col("texts") * F.lit(max(base * (1 - base), 1e-6)))
    lexicon = (counts.where(F.col("toxic") >= 3).withColumn("excess", (F.col("toxic") - F.col("texts") * base) / spread)
               .where("excess >= 5").withColumn("weight", odds - F.lit(float(np.log((base + 1e-6) / (1 - base + 1e-6)))))
               .orderBy(F.desc("excess"), "word").limit(lexicon_size).toPandas())
    hashes = lexicon["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = ToxicityModel(hashes[order], lexicon["weight"].to_numpy(float)[order], 0.0)
    words, weights = model.words, model.weights

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in wa.text_slices(batch["text"].tolist()):
                out = pd.DataFrame(text_features(texts, words, weights), columns=FEATURES)
                yield out.assign(label=batch["label"].to_numpy()[first:first + len(texts)],
                                 part=batch["part"].to_numpy()[first:first + len(texts)])

    table = (rows.where("part >= 2").mapInPandas(measure, ", ".join(f"{f} double" for f in FEATURES)
                                                 + ", label int, part long").toPandas()
             .sort_values([*FEATURES, "label"]))
    learn, check = table[table["part"] < 5], table[table["part"] == 5]
    if learn["label"].nunique() < 2 or not len(check):
        share = float(table["label"].mean()) if len(table) else 0.5
        model.share = np.array([share])
        return model
    x, y = learn[FEATURES].to_numpy(), learn["label"].to_numpy(float)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.column_stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)])
    model.prior = float(np.log(y.mean() / (1 - y.mean())))
    total = np.full(len(y), model.prior)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        at, cut, values, change = fit_tree(binned, p - y, p * (1 - p))
        threshold = np.array([cuts[f][c] if c < len(cuts[f]) else np.inf for f, c in zip(at, cut)])
        model.trees.append((at, threshold, values))
        total += change
    model.raw, model.share = isotonic(raw_scores(check[FEATURES].to_numpy(), model), check["label"].to_numpy(float))
    return model


def toxicity_scores(texts: list[str | None], model: ToxicityModel) -> dict:
    found = [raw_scores(text_features(held, model.words, model.weights), model) for _, held in wa.text_slices(texts)]
    return {"score": np.interp(np.concatenate([np.zeros(0), *found]), model.raw, model.share)}


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and ``score``, the calibrated probability of label 1; a missing text counts as empty."""
    return map_texts(docs, id_col, text_col, "score double", lambda texts: toxicity_scores(texts, model))
