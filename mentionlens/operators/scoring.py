"""Lexicon scoring: every space-separated token against both word lists.

Tokens are the text split at U+0020 only; leading, trailing and doubled spaces
give empty tokens, and an empty text is one empty token.  Matching is exact.  A
token scores +1 when it is a positive entry and -1 when it is a negative entry
(both for a word in both lists); a post's score is the sum over its tokens.
There is no negation handling, as in the original consumer.

The folded scoring table (one row per word) is broadcast after a size check, so
tokens never shuffle.  Post scores are summed by ``seq``; when the posts arrive
partitioned by ``seq`` (they do after copy removal) that aggregation needs no
further exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.text import space_tokens
from mentionlens.operators.small_tables import maybe_broadcast

MAX_BROADCAST_WORDS = 5_000_000


def prepare_table(table: DataFrame, persist: bool = False) -> DataFrame:
    """The scoring table with a broadcast hint when its size allows; ``persist`` keeps
    it for a long run, so the word lists are read once."""
    if persist:
        table = table.persist()
    return maybe_broadcast(table, MAX_BROADCAST_WORDS)


def token_scores(posts: DataFrame, table: DataFrame) -> DataFrame:
    """One row per token occurrence: ``seq, pos, token, positive, negative, net``."""
    tokens = posts.select("seq", F.posexplode(space_tokens(F.col("text"))).alias("pos", "token"))
    lex = maybe_broadcast(table, MAX_BROADCAST_WORDS)
    scored = tokens.join(lex, tokens.token == lex.word, "left")
    positive = F.coalesce(F.col("positive"), F.lit(0))
    negative = F.coalesce(F.col("negative"), F.lit(0))
    return scored.select("seq", F.col("pos").cast("int"), "token",
                         positive.cast("int").alias("positive"),
                         negative.cast("int").alias("negative"),
                         (positive + negative).cast("int").alias("net"))


def score_posts(posts: DataFrame, table: DataFrame, carry: Sequence[str] | None = None) -> DataFrame:
    """Posts with ``tokens``, ``positive_hits``, ``negative_hits`` and ``score`` added.

    ``carry`` names the small columns kept alongside ``seq`` (never the text, which
    would be copied once per token); by default every column but ``text``.
    """
    keep = [c for c in (carry if carry is not None else posts.columns) if c not in ("text", "seq")]
    tokens = posts.select("seq", *keep, F.explode(space_tokens(F.col("text"))).alias("_token"))
    lex = maybe_broadcast(table, MAX_BROADCAST_WORDS)
    scored = tokens.join(lex, tokens._token == lex.word, "left")
    out = scored.groupBy("seq", *keep).agg(
        F.count("*").cast("int").alias("tokens"),
        F.sum(F.coalesce(F.col("positive"), F.lit(0))).cast("int").alias("positive_hits"),
        (-F.sum(F.coalesce(F.col("negative"), F.lit(0)))).cast("int").alias("negative_hits"))
    return out.withColumn("score", (F.col("positive_hits") - F.col("negative_hits")).cast("int"))
