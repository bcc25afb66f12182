"""Keyword tracking: which accepted posts mention a term tracked for their topic.

A term's keyword is the term trimmed, lower-cased and without one leading '#'.
A post is tracked when one of its lower-cased words (runs of letters, digits and
'_') equals the keyword of a term of the post's own topic that is tracked at the
post's ingest time.  So '#Kw', 'KW!' and 'kw,' match 'kw' while 'kws' does not.

A post is split once, and each of its distinct words is looked up in its topic's
keywords.  These lie in as many slots as the topic has keywords, numbered by a hash
of the keyword, so a word meets about one keyword however many are tracked.  The
lookup is a map-side expression: posts are not shuffled, busy topics need no care,
and streams need no state.  Topics meet their keywords by an ordinary join, which
Spark broadcasts as long as the keywords are small by its own measure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.text import keyword_of_term, tracking_words


def term_keywords(terms: DataFrame) -> DataFrame:
    """One row per raw term with its keyword; terms with an empty keyword are dropped."""
    return (terms.select("term_id", "topic", keyword_of_term(F.col("term")).alias("keyword"),
                         "added_at", "removed_at")
            .where(F.length("keyword") > 0))


def tracked_terms_normalized(terms: DataFrame) -> DataFrame:
    """One row per (topic, keyword) with its term count and combined tracking period."""
    kw = term_keywords(terms)
    return (kw.groupBy("topic", "keyword")
            .agg(F.count("*").alias("term_count"),
                 F.min("added_at").alias("first_added"),
                 F.when(F.count_if(F.col("removed_at").isNull()) > 0, F.lit(None))
                  .otherwise(F.max("removed_at")).cast("timestamp").alias("last_removed")))


@dataclass
class TermIndex:
    """Per topic, its tracking periods of keywords in hash slots: ``(topic, _slots)``."""

    topics: DataFrame

    def unpersist(self) -> None:
        self.topics.unpersist()


def _slot(keyword: Column, slots: Column) -> Column:
    return F.pmod(F.xxhash64(keyword), slots).cast("int")


def term_index(terms: DataFrame, persist: bool = False) -> TermIndex:
    """Prepare ``terms`` for ``track_posts``; ``persist`` keeps them for a long run."""
    period = F.struct("keyword", "added_at", "removed_at")
    grouped = term_keywords(terms).groupBy("topic").agg(F.collect_list(period).alias("periods"))
    # One row per period and one per slot, so that empty slots are there too; all stay with their topic.
    filled = F.transform("periods", lambda t: F.struct(_slot(t["keyword"], F.size("periods")).alias("slot"), t.alias("period")))
    empty = F.transform(F.sequence(F.lit(0), F.size("periods") - 1),
                        lambda i: F.struct(i.alias("slot"), F.get("periods", F.lit(-1)).alias("period")))
    slots = (grouped.select("topic", F.inline(F.concat(filled, empty))).groupBy("topic", "slot")
             .agg(F.collect_list("period").alias("periods")))
    topics = (slots.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("slot", "periods"))).alias("slots"))
              .select("topic", F.col("slots.periods").alias("_slots")))
    return TermIndex(topics.persist() if persist else topics)


def matching_keywords(text: Column, ts: Column, slots: Column) -> Column:
    """The distinct keywords of ``slots`` that ``text`` holds as words and that are tracked at ``ts``."""
    def tracked(word: Column) -> Column:
        periods = F.get(slots, _slot(word, F.size(slots)))
        return F.exists(periods, lambda t: (t["keyword"] == word) & (t["added_at"] <= ts)
                        & (t["removed_at"].isNull() | (ts < t["removed_at"])))

    return F.filter(F.array_distinct(tracking_words(text)), tracked)


def track_posts(posts: DataFrame, terms: DataFrame | TermIndex, keep_untracked: bool = False) -> DataFrame:
    """Accepted posts that are tracked, with ``keyword``: the least matching keyword.

    ``posts`` needs ``topic``, ``ingest_ts`` and ``text``; all its columns are kept.
    Untracked posts are dropped, or kept with a null ``keyword`` when
    ``keep_untracked``.  Works on streams too (the terms are a static side).
    """
    index = terms if isinstance(terms, TermIndex) else term_index(terms)
    joined = posts.join(index.topics, "topic", "left" if keep_untracked else "inner")
    out = joined.withColumn("keyword", F.array_min(matching_keywords(F.col("text"), F.col("ingest_ts"), F.col("_slots"))))
    if not keep_untracked:
        out = out.where(F.col("keyword").isNotNull())
    return out.select(*posts.columns, "keyword")
