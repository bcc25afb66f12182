"""Language identification of whole, possibly mixed-language texts.

A model holds, per language, log-probabilities of letter trigrams inside words.
Labelling a text takes three steps:

1. The script of a word (Latin, Cyrillic, Han, ...; by code-point ranges) narrows
   the candidates to languages written in it.
2. Each word gets one score per language: the sum of its trigrams' log-probabilities.
3. Viterbi finds the best sequence of languages, where every change costs a fixed
   penalty.  Neighbouring words of one language form a span.

The text's language is the one with the most letters, its score that share of all
letters.  A missing text, or one without letters, gets ``und``, score 0 and no span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from mentionlens.llm import wordarrays as wa

UNDETERMINED = "und"
BUCKETS = 1 << 15
#: Code-point ranges of scripts: first, last, script number. Letters outside them share script 0.
SCRIPT_RANGES = [
    (0x0041, 0x024F, 1), (0x1E00, 0x1EFF, 1),      # Latin
    (0x0370, 0x03FF, 2), (0x1F00, 0x1FFF, 2),      # Greek
    (0x0400, 0x052F, 3),                           # Cyrillic
    (0x0530, 0x058F, 4),                           # Armenian
    (0x0590, 0x05FF, 5),                           # Hebrew
    (0x0600, 0x077F, 6), (0x08A0, 0x08FF, 6),      # Arabic
    (0x0900, 0x097F, 7),                           # Devanagari
    (0x0980, 0x09FF, 8),                           # Bengali
    (0x0B80, 0x0BFF, 9),                           # Tamil
    (0x0E00, 0x0E7F, 10),                          # Thai
    (0x10A0, 0x10FF, 11),                          # Georgian
    (0x1100, 0x11FF, 12), (0xAC00, 0xD7AF, 12),    # Hangul
    (0x3040, 0x30FF, 13),                          # Kana
    (0x3400, 0x9FFF, 14), (0x20000, 0x3FFFF, 14),  # Han
]
SCRIPTS = 15
_RANGE_ENDS = sorted({x for first, last, _ in SCRIPT_RANGES for x in (first, last + 1)})
_RANGE_SCRIPT = np.array([0] + [next((s for a, b, s in SCRIPT_RANGES if a <= x <= b), 0) for x in _RANGE_ENDS])
_IMPOSSIBLE = np.float32(-1000.0)


@dataclass
class LanguageModel:
    languages: list[str]
    #: log-probability by trigram bucket and language
    trigrams: np.ndarray
    #: by script and language: 0 where the language is a candidate, else a prohibitive score
    scripts: np.ndarray


def _scripts(points: np.ndarray) -> np.ndarray:
    return _RANGE_SCRIPT[np.searchsorted(_RANGE_ENDS, points, side="right")]


def _trigrams(points: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """Bucket of the trigram around each letter; characters outside the word count as its border."""
    low = np.where(letter, wa.lowered()[points], 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    mixed = ((low[at - 1] * np.uint64(0x1F35B) + low[at]) * np.uint64(0x1F35B) + low[at + 1]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - 15)).astype(np.int64)


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            counts = np.zeros(BUCKETS + SCRIPTS, np.int64)
            for _, texts in wa.text_slices(rows["text"].tolist()):
                points, _ = wa.code_points(texts)
                letter = wa.letters()[points] == 1
                counts[:BUCKETS] += np.bincount(_trigrams(points, letter), minlength=BUCKETS)
                counts[BUCKETS:] += np.bincount(_scripts(points[letter]), minlength=SCRIPTS)
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "feature": seen, "n": counts[seen]})


def fit_language_model(docs: DataFrame, texts_per_language: int = 2000) -> LanguageModel:
    """Learn from columns ``text`` and ``lang``; rows without either are passed over.

    ``texts_per_language`` bounds the sample: each language gives about that many
    texts, or all it has.  What reaches the driver is one count per language and
    trigram bucket.  Without a labelled text the model knows no language and calls
    every text ``und``.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = {lang: min(1.0, texts_per_language / n) for lang, n in sizes.items()}
    languages = sorted(sizes)
    counts = np.zeros((BUCKETS + SCRIPTS, len(languages)))
    if languages:
        rows = (labelled.sampleBy("lang", share, seed=11).where(F.col("text").isNotNull())
                .mapInPandas(_count_features, "lang string, feature int, n long")
                .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
        column = rows["lang"].map({lang: i for i, lang in enumerate(languages)})
        counts[rows["feature"], column] = rows["n"]
    tri, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    used = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    allowed = used | ~used.any(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(tri / tri.sum(axis=0)).astype(np.float32),
                         np.where(allowed, np.float32(0), _IMPOSSIBLE))


def best_languages(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi for many texts at once: the language of each word.

    ``scores`` holds a row of language scores per word, text after text; ``counts``
    the number of words of each text.  Step t handles the t-th word of every text
    that has one, so the number of steps is the length of the longest text.
    """
    firsts = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    order = order[counts[order] > 0]
    firsts, lengths = firsts[order], counts[order]
    labels = np.zeros(len(scores), np.int64)
    if not len(order):
        return labels
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    own = np.arange(scores.shape[1])
    came = np.zeros(scores.shape, np.int16)
    best = scores[firsts].copy()
    for t in range(1, lengths[0]):
        n = active[t]
        at, now = firsts[:n] + t, best[:n]
        top = now.argmax(axis=1)
        change = now[np.arange(n), top][:, None] - np.float32(penalty)
        came[at] = np.where(change > now, top[:, None], own)
        best[:n] = np.maximum(now, change) + scores[at]
    state = best.argmax(axis=1)
    for t in range(lengths[0] - 1, -1, -1):
        n = active[t]
        at = firsts[:n] + t
        labels[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return labels


def _word_scores(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Per word: text, start and end inside the text, and scores by language."""
    points, text_starts = wa.code_points(texts)
    letter = wa.letters()[points]
    starts, ends = wa.runs(letter)
    if not len(starts):
        return np.zeros(0, np.int64), starts, ends, np.zeros((0, len(model.languages)), np.float32)
    each = model.trigrams[_trigrams(points, letter == 1)]
    firsts = np.cumsum(ends - starts) - (ends - starts)
    scores = np.add.reduceat(each, firsts, axis=0) + model.scripts[_scripts(points[starts])]
    row = wa.rows_of(starts, text_starts)
    return row, starts - text_starts[row], ends - text_starts[row], scores


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float) -> dict:
    """``lang_pred``, ``score`` and ``spans`` of each text.

    Texts are taken by length, so that the slices, which bound the memory, need few
    Viterbi steps in all.
    """
    n, k = len(texts), len(model.languages)
    out = {"lang_pred": [UNDETERMINED] * n, "score": np.zeros(n), "spans": [[] for _ in range(n)]}
    order = np.argsort([-len(t or "") for t in texts], kind="stable")
    for first, held in wa.text_slices([texts[i] for i in order], 2 * wa.SLICE_CHARS) if k else ():
        at = order[first:first + len(held)]
        parts = [(base, _word_scores(some, model)) for base, some in wa.text_slices(held)]
        row = np.concatenate([base + p[0] for base, p in parts])
        starts, ends = (np.concatenate([p[i] for _, p in parts]) for i in (1, 2))
        if not len(row):
            continue
        counts = np.bincount(row, minlength=len(held))
        labels = best_languages(np.concatenate([p[3] for _, p in parts]), counts, penalty)
        size = np.bincount(row * k + labels, weights=ends - starts, minlength=len(held) * k).reshape(-1, k)
        for i in np.flatnonzero(counts):
            out["lang_pred"][at[i]] = model.languages[size[i].argmax()]
        out["score"][at] = size.max(axis=1) / np.maximum(size.sum(axis=1), 1)
        begins = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (labels[1:] != labels[:-1]))))
        closes = np.concatenate((begins[1:], [len(row)])) - 1
        for i, a, b, label in zip(at[row[begins]].tolist(), starts[begins].tolist(), ends[closes].tolist(),
                                  labels[begins].tolist()):
            out["spans"][i].append({"start": a, "end": b, "lang": model.languages[label]})
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       penalty: float = 12.0) -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score`` (0 to 1) and ``spans`` of ``start``, ``end``, ``lang``.

    Offsets count characters.  Repeated rows are each labelled; other columns are
    not read and may have any name.  Only the texts go to Python, so ``id_col`` may
    be a struct of whole rows.
    """
    fields = T.StructType.fromDDL("lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")
    arrow = to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def labelled(texts: pa.Array) -> pa.Array:
        found = label_texts(texts.to_pylist(), model, penalty)
        return pa.StructArray.from_arrays([pa.array(found[f.name], f.type) for f in arrow], fields=list(arrow))

    # A deterministic function would run once more for each filter on its results.
    found = docs.select(F.col(id_col).alias("id"), labelled.asNondeterministic()(text_col).alias("found"))
    return found.select(F.col("id").alias(id_col), "found.*")
