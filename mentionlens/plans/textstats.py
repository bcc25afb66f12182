"""Text and payload statistics over accepted posts: hashtags, words, mentions,
links, posting apps, languages, lengths, repeated texts and message kinds.

Per-post extraction is a built-in array expression (regexp_extract_all, split),
exploded once; counts are then grouped with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionlens.functions import text as TX
from mentionlens.functions.timefmt import hour_start
from mentionlens.operators import messages as msg
from mentionlens.operators import posts as P
from mentionlens.operators.tracking import track_posts
from mentionlens.plans.authors import top_k
from mentionlens.plans.inputs import Inputs
from mentionlens.plans.sql_common import (DEDUP_POSTS_CTE, ENTRIES_CTE, MESSAGES_CTE, SCORES_CTE, TRACKED_CTE,
                                          WHITE_SPACE_CLASS, with_ctes)


def _accepted(spark, folder, columns, extra=()):
    return msg.accepted_posts(Inputs(spark, folder).messages(), extra, columns=columns)


def _per_post_items(posts: DataFrame, items, keys: list[str]) -> DataFrame:
    """One row per (post, item) with the item's occurrences in that post."""
    exploded = posts.select("seq", *keys, F.explode(items).alias("item"))
    return exploded.groupBy("seq", *keys, "item").agg(F.count("*").alias("n"))


def hashtag_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily occurrences of each hashtag and the posts that carry it."""
    posts = _accepted(spark, folder, ["seq", "ingest_ts", "text"]).withColumn("day", F.to_date("ingest_ts"))
    per_post = _per_post_items(posts, TX.hashtags(F.col("text")), ["day"])
    return (per_post.groupBy("day", F.col("item").alias("tag"))
            .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count("*").alias("posts")))


def approx_top_hashtags(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent hashtags per day.

    Counts are exact, which meets any count-error bound: the per-(day, tag) counts
    are summed partially per task, so the shuffle moves one row per tag and task,
    and the per-day ranking is limited per task before it is shuffled.
    """
    daily = hashtag_counts_daily(spark, folder)
    ranked = top_k(daily, ["day"], [F.col("occurrences").desc(), F.col("tag")], k)
    return ranked.select("day", "rank", "tag", F.col("occurrences").alias("est_count"))


def top_words_per_hour(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each hour's accepted posts."""
    posts = _accepted(spark, folder, ["seq", "ingest_ts", "text"])
    words = posts.select(hour_start(F.col("ingest_ts")).alias("hour"), F.explode(TX.alnum_words(F.col("text"))).alias("word"))
    counts = words.groupBy("hour", "word").agg(F.count("*").alias("occurrences"))
    return top_k(counts, ["hour"], [F.col("occurrences").desc(), F.col("word")], k).select(
        "hour", "rank", "word", "occurrences")


def mention_counts_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """How often each account name is mentioned, in how many posts and by how many authors."""
    posts = _accepted(spark, folder, ["seq", "user_id", "text"])
    per_post = _per_post_items(posts, TX.mentions(F.col("text")), ["user_id"])
    return (per_post.groupBy(F.col("item").alias("name"))
            .agg(F.sum("n").cast("bigint").alias("mentions"), F.count("*").alias("posts"),
                 F.count_distinct("user_id").alias("authors")))


def url_host_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Links and linking posts per web host."""
    posts = _accepted(spark, folder, ["seq", "text"])
    hosts = F.filter(F.transform(TX.links(F.col("text")), TX.link_host), lambda h: F.length(h) > 0)
    per_post = _per_post_items(posts, hosts, [])
    return (per_post.groupBy(F.col("item").alias("host"))
            .agg(F.sum("n").cast("bigint").alias("links"), F.count("*").alias("posts")))


def app_name(source):
    """Posting application from the payload's 'source' (an HTML link or plain text)."""
    inner = F.regexp_extract(source, r"(?s)^[^>]*>(.*?)</a>", 1)
    linked = F.coalesce(source.rlike(r"(?s)>.*</a>"), F.lit(False))
    return F.when(linked, inner).otherwise(source)


def source_app_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of accepted posts per posting application (null when unknown)."""
    posts = _accepted(spark, folder, ["seq", "source"], extra=["source"])
    per_app = posts.groupBy(app_name(F.col("source")).alias("app")).agg(F.count("*").alias("posts"))
    # Posts name their application freely, so there may be many: the total is a sum of its own, not one window over all.
    return per_app.withColumn("share", F.col("posts") / per_app.select(F.sum("posts")).scalar())


def language_mix_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted posts per language tag and hour, with the language's share of the hour."""
    posts = _accepted(spark, folder, ["seq", "ingest_ts", "lang"], extra=["lang"])
    per = posts.groupBy(hour_start(F.col("ingest_ts")).alias("hour"), "lang").agg(F.count("*").alias("posts"))
    return per.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("hour")))


def post_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per power-of-two token-count bucket, with the longest text and mean tokens."""
    posts = _accepted(spark, folder, ["seq", "text"])
    tokens = F.size(TX.space_tokens(F.col("text")))
    bucket = F.pow(F.lit(2), F.ceil(F.log2(F.col("tokens")) - F.lit(1e-9))).cast("bigint")
    sized = posts.select(tokens.alias("tokens"), F.char_length("text").alias("chars"))
    return (sized.groupBy(F.greatest(bucket, F.lit(1)).alias("bucket"))
            .agg(F.count("*").alias("posts"), F.max("chars").cast("bigint").alias("max_chars"),
                 F.avg("tokens").alias("mean_tokens")))


def repeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised texts shared by two or more posts (reposts excluded)."""
    posts = P.dedup_posts_by_id(Inputs(spark, folder).messages(), extra_fields=["is_repost"])
    originals = posts.where(~F.col("is_repost"))
    return (originals.groupBy(TX.normalised_text(F.col("text")).alias("norm_text"))
            .agg(F.count("*").alias("posts"), F.count_distinct("user_id").alias("authors"),
                 F.min("post_id").alias("first_post_id"))
            .where(F.col("posts") >= 2))


def sentiment_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lexicon score and shares of positive and negative posts per language tag."""
    t = Inputs(spark, folder)
    scored = P.scored_posts(t.messages(), t.lexicon_lines(), ["lang"], extra_fields=["lang"])
    return (scored.groupBy("lang")
            .agg(F.count("*").alias("posts"), F.avg("score").alias("mean_score"),
                 (F.count_if(F.col("score") > 0) / F.count("*")).alias("positive_share"),
                 (F.count_if(F.col("score") < 0) / F.count("*")).alias("negative_share")))


def message_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of posts, reposts, notices and broken messages."""
    kinds = msg.message_kinds(Inputs(spark, folder).messages())
    return kinds.groupBy(F.to_date("ingest_ts").alias("day"), "kind").agg(F.count("*").alias("messages"))


def reject_counts_by_reason_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per hour and reason, with their share of the hour's messages."""
    log = Inputs(spark, folder).messages()
    status = msg.distinct_messages(msg.decode_messages(log).select("seq", "ingest_ts", "status"))
    per = status.groupBy(hour_start(F.col("ingest_ts")).alias("hour"), "status").agg(F.count("*").alias("n"))
    with_total = per.withColumn("total", F.sum("n").over(Window.partitionBy("hour")))
    return (with_total.where(F.col("status") != msg.ACCEPTED)
            .select("hour", F.col("status").alias("reason"), F.col("n").alias("rejects"),
                    (F.col("n") / F.col("total")).alias("share")))


def keyword_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: accepted posts, tracked posts among them, precision, first untracked seq."""
    t = Inputs(spark, folder)
    accepted = msg.accepted_posts(t.messages(), columns=["seq", "topic", "ingest_ts", "text"])
    flagged = (track_posts(accepted, t.terms(), keep_untracked=True)
               .withColumn("tracked", F.col("keyword").isNotNull()))
    return (flagged.groupBy("topic")
            .agg(F.count("*").alias("accepted"), F.count_if("tracked").alias("tracked"),
                 F.min(F.when(~F.col("tracked"), F.col("seq"))).alias("first_untracked_seq"))
            .withColumn("precision", F.col("tracked") / F.col("accepted"))
            .select("topic", "accepted", "tracked", "precision", "first_untracked_seq"))


# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.
# DuckDB's regular expressions have no look-behind, so a tag or mention consumes
# the one character before it instead; a tag never ends in that character class,
# so consecutive matches are unaffected.

_TAGS = with_ctes(MESSAGES_CTE) + """,
tags AS (
  SELECT p.seq, p.ingest_ts, p.user_id, lower(t.tag) AS tag
  FROM posts p, unnest(regexp_extract_all(p.text, '(?:^|[^\\p{L}\\p{N}_])#([\\p{L}\\p{N}_]+)', 1)) AS t(tag))
"""

HASHTAG_COUNTS_DAILY_SQL = _TAGS + """
SELECT CAST(ingest_ts AS DATE) AS day, tag, count(*) AS occurrences, count(DISTINCT seq) AS posts
FROM tags GROUP BY 1, 2
"""

APPROX_TOP_HASHTAGS_SQL = _TAGS + """,
per AS (SELECT CAST(ingest_ts AS DATE) AS day, tag, count(*) AS n FROM tags GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, tag) AS rank FROM per)
SELECT day, CAST(rank AS INTEGER) AS rank, tag, n AS est_count FROM ranked WHERE rank <= 20
"""

TOP_WORDS_PER_HOUR_SQL = with_ctes(MESSAGES_CTE) + """,
w AS (SELECT date_trunc('hour', p.ingest_ts) AS hour, x.word
      FROM posts p, unnest(regexp_split_to_array(lower(p.text), '[^\\p{L}\\p{N}]+')) AS x(word)
      WHERE x.word <> ''),
per AS (SELECT hour, word, count(*) AS occurrences FROM w GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY occurrences DESC, word) AS rank FROM per)
SELECT hour, CAST(rank AS INTEGER) AS rank, word, occurrences FROM ranked WHERE rank <= 10
"""

MENTION_COUNTS_PER_USER_SQL = with_ctes(MESSAGES_CTE) + """,
m AS (SELECT p.seq, p.user_id, lower(x.name) AS name
      FROM posts p, unnest(regexp_extract_all(p.text, '(?:^|[^\\p{L}\\p{N}_])@([A-Za-z0-9_]+)', 1)) AS x(name))
SELECT name, count(*) AS mentions, count(DISTINCT seq) AS posts, count(DISTINCT user_id) AS authors
FROM m GROUP BY name
"""

URL_HOST_COUNTS_SQL = with_ctes(MESSAGES_CTE) + f""",
l AS (SELECT p.seq, lower(regexp_extract(x.link, '^(?i)https?://([^/?#:]*)', 1)) AS host
      FROM posts p, unnest(regexp_extract_all(p.text, '(?i)https?://[^{WHITE_SPACE_CLASS}]+')) AS x(link))
SELECT host, count(*) AS links, count(DISTINCT seq) AS posts FROM l WHERE host <> '' GROUP BY host
"""

SOURCE_APP_SHARE_SQL = with_ctes(MESSAGES_CTE) + """,
a AS (SELECT CASE WHEN json_type(s, '$.source') = 'VARCHAR' THEN json_extract_string(s, '$.source') END AS src
      FROM posts),
b AS (SELECT CASE WHEN regexp_matches(src, '(?s)>.*</a>') THEN regexp_extract(src, '(?s)^[^>]*>(.*?)</a>', 1)
                  ELSE src END AS app FROM a)
SELECT app, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY app
"""

LANGUAGE_MIX_HOURLY_SQL = with_ctes(MESSAGES_CTE) + """,
a AS (SELECT date_trunc('hour', ingest_ts) AS hour,
             CASE WHEN json_type(s, '$.lang') = 'VARCHAR' THEN json_extract_string(s, '$.lang') END AS lang
      FROM posts)
SELECT hour, lang, count(*) AS posts, count(*) / sum(count(*)) OVER (PARTITION BY hour) AS share
FROM a GROUP BY hour, lang
"""

POST_LENGTH_DISTRIBUTION_SQL = with_ctes(MESSAGES_CTE) + """,
a AS (SELECT len(string_split(text, ' ')) AS tokens, length(text) AS chars FROM posts),
b AS (SELECT *, CAST(pow(2, ceil(log2(tokens) - 1e-9)) AS BIGINT) AS bucket FROM a)
SELECT greatest(bucket, 1) AS bucket, count(*) AS posts, max(chars) AS max_chars, avg(tokens) AS mean_tokens
FROM b GROUP BY 1
"""

REPEATED_TEXTS_SQL = with_ctes(MESSAGES_CTE, DEDUP_POSTS_CTE) + f""",
n AS (
  SELECT post_id, user_id,
         trim(regexp_replace(lower(regexp_replace(text, '(?i)https?://[^{WHITE_SPACE_CLASS}]+', 'url', 'g')),
                             '[{WHITE_SPACE_CLASS}]+', ' ', 'g'), ' ') AS norm_text
  FROM dedup WHERE NOT coalesce(json_type(s, '$.retweeted_status') = 'OBJECT', false))
SELECT norm_text, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS authors, min(post_id) AS first_post_id
FROM n GROUP BY norm_text HAVING count(DISTINCT post_id) >= 2
"""

SENTIMENT_BY_LANGUAGE_SQL = with_ctes(MESSAGES_CTE, ENTRIES_CTE, SCORES_CTE) + """,
a AS (SELECT CASE WHEN json_type(p.s, '$.lang') = 'VARCHAR' THEN json_extract_string(p.s, '$.lang') END AS lang,
             sc.positive_hits - sc.negative_hits AS score
      FROM posts p JOIN scores sc USING (seq))
SELECT lang, count(*) AS posts, avg(score) AS mean_score,
       count(*) FILTER (WHERE score > 0) / count(*) AS positive_share,
       count(*) FILTER (WHERE score < 0) / count(*) AS negative_share
FROM a GROUP BY lang
"""

MESSAGE_KIND_COUNTS_SQL = with_ctes(MESSAGES_CTE) + """,
k AS (
  SELECT CAST(ingest_ts AS DATE) AS day,
         CASE WHEN status = 'accepted' THEN
                CASE WHEN json_type(s, '$.retweeted_status') = 'OBJECT' THEN 'repost' ELSE 'post' END
              WHEN status = 'malformed' THEN 'malformed'
              WHEN json_type(s, '$.limit') IS NOT NULL THEN 'limit'
              WHEN json_type(s, '$.delete') IS NOT NULL THEN 'delete'
              ELSE 'no_text' END AS kind
  FROM decoded)
SELECT day, kind, count(*) AS messages FROM k GROUP BY 1, 2
"""

REJECT_COUNTS_BY_REASON_HOUR_SQL = with_ctes(MESSAGES_CTE) + """,
h AS (SELECT date_trunc('hour', ingest_ts) AS hour, status, count(*) AS n FROM decoded GROUP BY 1, 2),
t AS (SELECT hour, status, n, sum(n) OVER (PARTITION BY hour) AS total FROM h)
SELECT hour, status AS reason, n AS rejects, n / total AS share FROM t WHERE status <> 'accepted'
"""

KEYWORD_MATCH_AUDIT_SQL = with_ctes(MESSAGES_CTE, TRACKED_CTE) + """
SELECT p.topic, count(*) AS accepted, count(t.seq) AS tracked, count(t.seq) / count(*) AS precision,
       min(p.seq) FILTER (WHERE t.seq IS NULL) AS first_untracked_seq
FROM posts p LEFT JOIN tracked t USING (seq) GROUP BY p.topic
"""
