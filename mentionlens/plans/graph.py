"""Interaction graph between accounts: mentions and reposts, influence and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.operators import graph as G
from mentionlens.operators import posts as P
from mentionlens.plans.inputs import Inputs
from mentionlens.plans.sql_common import DEDUP_POSTS_CTE, MESSAGES_CTE, with_ctes
from mentionlens.session import shared_root


def _posts(spark, folder) -> DataFrame:
    return P.dedup_posts_by_id(Inputs(spark, folder).messages(),
                               extra_fields=["mention_ids", "retweet_id", "retweet_user_id"])


def interaction_edges(posts: DataFrame) -> DataFrame:
    """``(src_user_id, dst_user_id, kind, posts)`` from mention lists and reposts."""
    authored = posts.where(F.col("user_id").isNotNull())
    mentions = authored.select("post_id", F.col("user_id").alias("src_user_id"),
                               F.explode("mention_ids").alias("dst_user_id"), F.lit("mention").alias("kind"))
    reposts = (authored.where(F.col("retweet_user_id").isNotNull())
               .select("post_id", F.col("user_id").alias("src_user_id"),
                       F.col("retweet_user_id").alias("dst_user_id"), F.lit("repost").alias("kind")))
    return (mentions.unionByName(reposts)
            .groupBy("src_user_id", "dst_user_id", "kind").agg(F.count_distinct("post_id").alias("posts")))


def mention_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Directed edges between accounts: who mentions or reposts whom, and in how many posts."""
    return interaction_edges(_posts(spark, folder))


def repost_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per original post: reposts, reposting accounts, its author and the first repost time."""
    posts = _posts(spark, folder).where(F.col("retweet_id").isNotNull())
    return (posts.groupBy(F.col("retweet_id").alias("original_post_id"))
            .agg(F.count_distinct("post_id").alias("reposts"), F.count_distinct("user_id").alias("reposters"),
                 F.min("retweet_user_id").alias("original_user_id"),
                 F.min("ingest_ts").alias("first_repost_at")))


def author_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Influence of each account by weighted PageRank over mention and repost edges."""
    shared_root(spark)
    edges = (interaction_edges(_posts(spark, folder))
             .where(F.col("src_user_id") != F.col("dst_user_id"))
             .groupBy("src_user_id", "dst_user_id").agg(F.sum("posts").alias("w"))
             .select(F.col("src_user_id").alias("src"), F.col("dst_user_id").alias("dst"), "w")
             .checkpoint(eager=True))
    ranks = G.weighted_pagerank(edges)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    in_w = edges.groupBy("dst").agg(F.sum("w").alias("in_weight"))
    return (ranks.join(in_w, ranks.id == in_w.dst, "left").join(out_w, ranks.id == out_w.src, "left")
            .select(F.col("id").alias("user_id"), "rank",
                    F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight"),
                    F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight")))


def author_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the undirected interaction graph, labelled by least user id."""
    shared_root(spark)
    edges = (interaction_edges(_posts(spark, folder))
             .select(F.col("src_user_id").alias("src"), F.col("dst_user_id").alias("dst")).distinct()
             .checkpoint(eager=True))
    comp = G.connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("user_id"), F.col("component").alias("community"), "size")


# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.

_EDGES = with_ctes(MESSAGES_CTE, DEDUP_POSTS_CTE) + """,
authored AS (SELECT * FROM dedup WHERE user_id IS NOT NULL),
mentions AS (
  SELECT DISTINCT a.post_id, a.user_id AS src_user_id,
         CAST(json_extract(x.m, '$.id') AS BIGINT) AS dst_user_id, 'mention' AS kind
  FROM authored a, unnest(CASE WHEN json_type(a.s, '$.entities.user_mentions') = 'ARRAY'
                               THEN json_extract(a.s, '$.entities.user_mentions[*]') END) AS x(m)
  WHERE json_type(x.m, '$.id') IN ('BIGINT', 'UBIGINT')),
reposts AS (
  SELECT a.post_id, a.user_id AS src_user_id,
         CAST(json_extract(a.s, '$.retweeted_status.user.id') AS BIGINT) AS dst_user_id, 'repost' AS kind
  FROM authored a WHERE json_type(a.s, '$.retweeted_status') = 'OBJECT'
    AND json_type(a.s, '$.retweeted_status.user.id') IN ('BIGINT', 'UBIGINT')),
edges AS (
  SELECT src_user_id, dst_user_id, kind, count(DISTINCT post_id) AS posts
  FROM (SELECT * FROM mentions UNION ALL SELECT * FROM reposts) GROUP BY 1, 2, 3)
"""

MENTION_GRAPH_EDGES_SQL = _EDGES + """
SELECT src_user_id, dst_user_id, kind, posts FROM edges
"""

REPOST_COUNTS_SQL = with_ctes(MESSAGES_CTE, DEDUP_POSTS_CTE) + """,
r AS (
  SELECT post_id, user_id, ingest_ts, CAST(json_extract(s, '$.retweeted_status.id') AS BIGINT) AS original_post_id,
         CASE WHEN json_type(s, '$.retweeted_status.user.id') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(s, '$.retweeted_status.user.id') AS BIGINT) END AS original_user_id
  FROM dedup WHERE json_type(s, '$.retweeted_status') = 'OBJECT'
    AND json_type(s, '$.retweeted_status.id') IN ('BIGINT', 'UBIGINT'))
SELECT original_post_id, count(DISTINCT post_id) AS reposts, count(DISTINCT user_id) AS reposters,
       min(original_user_id) AS original_user_id, min(ingest_ts) AS first_repost_at
FROM r GROUP BY original_post_id
"""
