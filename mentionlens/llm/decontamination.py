"""Find passages of test items in a training corpus with a positional inverted index.

1. Cut every test item into windows of consecutive words, and count how often each
   test term occurs in the whole corpus.
2. Index the corpus for the rarest term of each window: one posting per occurrence
   with its position and the words around it.  Frequent terms, whose lists would be
   most of the corpus, never need lists of their own.
3. Start from the rarest term's list, move each posting back by the term's offset in
   the window, and intersect with the other terms at their own offsets.  All in
   place is a ``phrase`` match; all present around the posting, in any order, is a
   ``near`` match.

The index and the small tables of terms and windows are written to the shared
folder.  Terms and windows are broadcast while their counted rows allow it; a larger
test set is joined by shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.session import fresh_folder

NOT_IN_WORDS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
#: Tables of terms or windows are broadcast up to this many rows, about 20 MB.
BROADCAST_ROWS = 100_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass
class PositionalIndex:
    #: a row per document: ``row``, its id and ``n_words``
    documents: DataFrame
    #: a row per occurrence of an indexed term: ``term``, ``row``, ``pos``, ``around``, ``own`` (place in ``around``)
    postings: DataFrame


def words(text: Column) -> Column:
    """Runs of digits, letters a-z and non-ASCII characters, after lower-casing A-Z."""
    low = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.array_remove(F.split(low, NOT_IN_WORDS), "")


def _written(table: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _small_side(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def test_windows(items: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(item, phrase)`` for each ``window`` consecutive words; a shorter item is one window, one without words none."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    return (items.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
            .select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start") + 1, window).alias("phrase")).distinct())


def rarest_terms(windows: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``windows`` with ``term``, the one that occurs least in ``docs``, and its first ``offset`` in the phrase.

    Windows with a term that never occurs cannot match and are left out.
    """
    terms = _written(windows.select(F.explode("phrase").alias("term")).distinct(), "terms")
    counts = (docs.select(F.explode(words(F.col(text_col))).alias("term")).join(_small_side(terms), "term")
              .groupBy("term").count())
    placed = windows.select("item", "phrase", F.posexplode("phrase").alias("offset", "term")).join(counts, "term", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "offset"))
    return (placed.groupBy("item", "phrase").agg(rarest.alias("least")).where("least.count > 0")
            .select("item", "phrase", "least.term", "least.offset"))


def build_index(docs: DataFrame, terms: DataFrame, reach: int, id_col: str = "doc_id",
                text_col: str = "text") -> PositionalIndex:
    """Postings of ``terms`` in all documents, with up to ``reach`` words on either side, in one pass over the texts."""
    tokens = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                          words(F.col(text_col)).alias("words"))
              .select("row", "id", "words", F.posexplode_outer("words").alias("pos", "word")))
    own = F.least("pos", F.lit(reach))
    found = (tokens.join(_small_side(terms.select("term").distinct()), F.col("word") == F.col("term"), "left")
             .where(F.col("term").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
             .select("row", "id", F.greatest(F.coalesce(F.size("words"), F.lit(0)), F.lit(0)).cast("long").alias("n_words"),
                     "term", F.coalesce("pos", F.lit(0)).alias("pos"), own.alias("own"),
                     F.when(F.col("term").isNotNull(), F.slice("words", F.col("pos") - own + 1, own + reach + 1))
                     .alias("around")))
    table = _written(found, "postings")
    return PositionalIndex(table.where("pos = 0").select("row", F.col("id").alias(id_col), "n_words"),
                           table.where("term is not null").select("term", "row", "pos", "around", "own"))


def match_windows(index: PositionalIndex, windows: DataFrame) -> DataFrame:
    """``(row, item, kind, start, length)`` for each match of ``(item, phrase, term, offset)`` in the index.

    ``start`` is where the phrase begins; for a ``near`` match, where it would begin if
    its rarest term stood in its place.
    """
    first = F.col("own") - F.col("offset") + 1
    exact = (first >= 1) & (F.slice("around", F.greatest(first, F.lit(1)), F.size("phrase")) == F.col("phrase"))
    near = F.size(F.array_except("phrase", "around")) == 0
    return (index.postings.join(_small_side(windows), "term")
            .select("row", "item", F.when(exact, "phrase").when(near, "near").alias("kind"),
                    (F.col("pos") - F.col("offset")).alias("start"), F.size("phrase").alias("length"))
            .where(F.col("kind").isNotNull()))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit``, ``items``, ``near_items`` and ``contaminated``.

    ``n_hit`` counts the words inside any phrase match, ``items`` lists the sorted ids
    (as strings) of the test items behind them, and ``near_items`` those with a near
    match only.  A missing or empty text has no words.  Items without an id still mark
    words, repeated items count once, and repeated documents are each reported.
    """
    windows = _written(rarest_terms(test_windows(items, window), docs, text_col), "windows")
    index = build_index(docs, windows.select("term"), window - 1, id_col, text_col)
    matches = match_windows(index, windows)
    earlier = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    hits = (matches.where("kind = 'phrase'").select("row", "start", "length").distinct()
            .select("row", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit")))
    name = F.col("item").cast("string")
    found = (matches.select("row", "item", "kind").distinct().groupBy("row")
             .agg(F.sort_array(F.collect_set(F.when(F.col("kind") == "phrase", name))).alias("items"),
                  F.sort_array(F.collect_set(F.when(F.col("kind") == "near", name))).alias("near")))
    none = F.array().cast("array<string>")
    return (index.documents.join(hits, "row", "left").join(found, "row", "left")
            .select(id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"),
                    F.coalesce(F.array_except("near", "items"), none).alias("near_items"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))
