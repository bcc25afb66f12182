"""Post tables that most jobs start from: accepted, tracked and scored posts.

Order of work, chosen for the shuffle it saves: payloads are decoded and tracked
row by row (narrow), the rows are narrowed to the columns a job needs, and only
then are same-``seq`` copies removed (one shuffle, on ``seq``).  Scoring runs on
that ``seq`` partitioning and adds no exchange of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.operators import lexicon as lex
from mentionlens.operators import messages as msg
from mentionlens.operators.scoring import score_posts
from mentionlens.operators.tracking import track_posts


def tracked_posts(log: DataFrame, terms: DataFrame, columns: Sequence[str],
                  extra_fields: Sequence[str] = ()) -> DataFrame:
    """One row per tracked message (distinct ``seq``) with ``columns`` (``keyword`` allowed).

    Tracking is a broadcast join, so it runs after copy removal without another
    exchange and keeps the ``seq`` partitioning.
    """
    cols = list(dict.fromkeys(["seq", *columns]))
    need = list(dict.fromkeys(["seq", "topic", "ingest_ts", "text", *[c for c in cols if c != "keyword"]]))
    posts = msg.accepted_posts(log, extra_fields, columns=need)
    return track_posts(posts, terms).select(*cols)


def scored_posts(log: DataFrame, lexicon_lines: DataFrame, columns: Sequence[str],
                 extra_fields: Sequence[str] = ()) -> DataFrame:
    """Accepted posts (distinct ``seq``), tracked or not, with ``columns`` and scores."""
    cols = list(dict.fromkeys(["seq", *columns, "text"]))
    posts = msg.accepted_posts(log, extra_fields, columns=cols)
    table = lex.scoring_table(lex.lexicon_entries(lexicon_lines))
    return score_posts(posts, table, carry=[c for c in columns if c not in ("seq", "text")])


def tracked_scored_posts(log: DataFrame, terms: DataFrame, lexicon_lines: DataFrame,
                         columns: Sequence[str], extra_fields: Sequence[str] = ()) -> DataFrame:
    """Tracked posts (distinct ``seq``) with ``columns`` and lexicon scores."""
    tracked = tracked_posts(log, terms, [*columns, "text"], extra_fields)
    table = lex.scoring_table(lex.lexicon_entries(lexicon_lines))
    return score_posts(tracked, table, carry=[c for c in columns if c not in ("seq", "text")])


def earliest_delivery_per_post(posts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per ``post_id`` from its delivery with the least ``(ingest_ts, seq)``.

    ``posts`` must hold one row per ``seq``; ``deliveries`` counts them per post.
    Copies of a popular post meet in one group, but the aggregate is computed
    partially before the shuffle, so a hot post costs one row per map task.
    """
    cols = [c for c in columns if c != "post_id"]
    best = F.min_by(F.struct(*cols), F.struct("ingest_ts", "seq"))
    return (posts.where(F.col("post_id").isNotNull())
            .groupBy("post_id")
            .agg(best.alias("_first"), F.count("*").alias("deliveries"))
            .select("post_id", *[F.col("_first")[c].alias(c) for c in cols], "deliveries"))


def dedup_posts_by_id(log: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Exactly-once post rows: one per ``post_id``, from its earliest delivery."""
    columns = ["post_id", "seq", "topic", "ingest_ts", "user_id", "screen_name", "text", *extra_fields]
    posts = msg.accepted_posts(log, extra_fields, columns=columns)
    return earliest_delivery_per_post(posts, columns)
