"""Topic jobs: reach and shared audiences, words tied to a keyword, and words behind a change of mood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.functions.text import space_tokens, tracking_words
from mentionlens.operators import lexicon as lex
from mentionlens.operators import posts as P
from mentionlens.operators.small_tables import materialize, maybe_broadcast
from mentionlens.operators.tracking import matching_keywords, term_index, tracked_terms_normalized
from mentionlens.plans.authors import top_k
from mentionlens.plans.inputs import Inputs
from mentionlens.plans.sql_common import DEDUP_POSTS_CTE, ENTRIES_CTE, MESSAGES_CTE, TRACKED_CTE, with_ctes


def topic_reach_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and day: accounts that mentioned it and the sum of their followers.

    An account counts once a day, with the most followers it showed that day.
    """
    t = Inputs(spark, folder)
    posts = P.tracked_posts(t.messages(), t.terms(), ["topic", "ingest_ts", "user_id", "followers"], ["followers"])
    per_account = (posts.where(F.col("user_id").isNotNull())
                   .groupBy("topic", F.to_date("ingest_ts").alias("day"), "user_id")
                   .agg(F.greatest(F.max("followers"), F.lit(0)).alias("followers")))
    return per_account.groupBy("topic", "day").agg(F.count("*").alias("authors"), F.sum("followers").alias("reach"))


def topic_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of topics with accounts in common: both audiences, the shared accounts and their Jaccard index.

    Pairs are formed from each account's own topics, so work follows the accounts
    that mention several topics, not the square of an audience.
    """
    t = Inputs(spark, folder)
    posts = P.tracked_posts(t.messages(), t.terms(), ["topic", "user_id"])
    members = materialize(posts.where(F.col("user_id").isNotNull()).select("topic", "user_id").distinct())
    sizes = members.groupBy("topic").agg(F.count("*").alias("authors"))
    mentioned = members.groupBy("user_id").agg(F.sort_array(F.collect_list("topic")).alias("topics")).where(F.size("topics") > 1)
    pairs = (mentioned.select("topics", F.posexplode("topics").alias("i", "topic_a"))
             .select("topic_a", F.explode(F.slice("topics", F.col("i") + 2, F.size("topics"))).alias("topic_b"))
             .groupBy("topic_a", "topic_b").agg(F.count("*").alias("shared")))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("topic").alias(f"topic_{side}"), F.col("authors").alias(f"authors_{side}")),
                           f"topic_{side}")
    union = F.col("authors_a") + F.col("authors_b") - F.col("shared")
    return pairs.select("topic_a", "topic_b", "authors_a", "authors_b", "shared", (F.col("shared") / union).alias("jaccard"))


def topic_keyword_cooccurrence(spark: SparkSession, folder: str, least_posts: int = 5, least_lift: int = 5) -> DataFrame:
    """Words that posts with a tracked keyword hold far more often than posts of other topics.

    One count serves all figures: a post counts for each of its words and for the empty
    word, which stands for all posts, under each keyword it matches and under none.
    """
    t = Inputs(spark, folder)
    terms = t.terms()
    posts = (P.dedup_posts_by_id(t.messages()).select("topic", "ingest_ts", "text")
             .join(term_index(terms).topics, "topic", "left"))
    words = F.array_union(F.array_distinct(tracking_words(F.col("text"))), F.array(F.lit("")))
    found = F.coalesce(matching_keywords(F.col("text"), F.col("ingest_ts"), F.col("_slots")), F.array().cast("array<string>"))
    rows = (posts.select("topic", words.alias("words"), F.explode(F.array_append(found, F.lit(None).cast("string"))).alias("keyword"))
            .select("topic", "keyword", F.explode("words").alias("word")))
    counts = materialize(rows.groupBy("topic", "keyword", "word").agg(F.count("*").alias("posts")))
    of_topic = counts.where(F.col("keyword").isNull()).select("topic", "word", F.col("posts").alias("topic_posts"))
    of_all = of_topic.groupBy("word").agg(F.sum("topic_posts").alias("all_posts"))

    def elsewhere(word) -> DataFrame:
        """Posts of other topics that hold the words for which ``word`` is true."""
        return (of_topic.where(word).join(of_all.where(word), "word")
                .select("topic", "word", (F.col("all_posts") - F.col("topic_posts")).alias("others")))

    of_keyword = counts.where(F.col("keyword").isNotNull())
    totals = of_keyword.where("word = ''").select("topic", "keyword", F.col("posts").alias("keyword_posts"))
    others = elsewhere(F.col("word") == "").select("topic", F.col("others").alias("other_total"))
    tied = (of_keyword.where((F.col("word") != "") & (F.col("posts") >= least_posts))
            .join(totals, ["topic", "keyword"]).join(others, "topic")
            .join(elsewhere(F.col("word") != "").withColumnRenamed("others", "other_posts"), ["topic", "word"])
            .where((F.col("other_total") > 0) & (F.col("posts") * F.col("other_total")
                                                 >= least_lift * F.col("keyword_posts") * F.col("other_posts"))))
    known = tracked_terms_normalized(terms).select("topic", F.col("keyword").alias("word"))
    lift = (F.col("posts") / F.col("keyword_posts")) / (F.col("other_posts") / F.col("other_total"))
    return (tied.join(known, ["topic", "word"], "left_anti")
            .select("topic", "keyword", "word", "posts", "keyword_posts", "other_posts",
                    F.when(F.col("other_posts") > 0, lift).alias("lift")))


def sentiment_change_drivers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per topic and day, the ``k`` words whose part in the sentiment index changed most from the day before."""
    t = Inputs(spark, folder)
    posts = P.tracked_posts(t.messages(), t.terms(), ["topic", "ingest_ts", "text"])
    tokens = posts.select("topic", F.to_date("ingest_ts").alias("day"), F.explode(space_tokens(F.col("text"))).alias("token"))
    table = maybe_broadcast(lex.scoring_table(lex.lexicon_entries(t.lexicon_lines())))
    # Tokens of neither list stay under a null word: they tell which days have posts.
    net = F.coalesce("positive", F.lit(0)) + F.coalesce("negative", F.lit(0))
    daily = materialize(tokens.join(table, tokens.token == table.word, "left").groupBy("topic", "day", "word")
                        .agg(F.sum(net).cast("bigint").alias("net")))
    days = daily.agg(F.min("day"), F.max("day")).first()
    hits = daily.where(F.col("word").isNotNull())
    none = F.lit(0).cast("bigint")
    both = (hits.select("topic", "day", "word", F.col("net").alias("contribution"), none.alias("previous"))
            .unionByName(hits.select("topic", F.date_add("day", 1).alias("day"), "word", none.alias("contribution"),
                                     F.col("net").alias("previous"))))
    changed = (both.where((F.col("day") > days[0]) & (F.col("day") <= days[1])).groupBy("topic", "day", "word")
               .agg(F.sum("contribution").alias("contribution"), F.sum("previous").alias("previous"))
               .withColumn("change", F.col("contribution") - F.col("previous")).where("change != 0"))
    ranked = top_k(changed, ["topic", "day"], [F.abs("change").desc(), F.col("word")], k)
    return ranked.select("topic", "day", "rank", "word", "contribution", "previous", "change")


# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.

_FOLLOWERS = """CASE WHEN json_type(s, '$.user.followers_count') IN ('BIGINT', 'UBIGINT')
                     THEN TRY_CAST(json_extract(s, '$.user.followers_count') AS BIGINT) END"""

TOPIC_REACH_DAILY_SQL = with_ctes(MESSAGES_CTE, TRACKED_CTE) + f""",
per AS (SELECT topic, CAST(ingest_ts AS DATE) AS day, user_id, greatest(coalesce(max({_FOLLOWERS}), 0), 0) AS followers
        FROM tracked WHERE user_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT topic, day, count(*) AS authors, CAST(sum(followers) AS BIGINT) AS reach FROM per GROUP BY 1, 2
"""

TOPIC_AUDIENCE_OVERLAP_SQL = with_ctes(MESSAGES_CTE, TRACKED_CTE) + """,
m AS (SELECT DISTINCT topic, user_id FROM tracked WHERE user_id IS NOT NULL),
n AS (SELECT topic, count(*) AS authors FROM m GROUP BY topic),
p AS (SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS shared
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.topic < b.topic GROUP BY 1, 2)
SELECT topic_a, topic_b, x.authors AS authors_a, y.authors AS authors_b, shared,
       shared / (x.authors + y.authors - shared) AS jaccard
FROM p JOIN n x ON x.topic = topic_a JOIN n y ON y.topic = topic_b
"""

TOPIC_KEYWORD_COOCCURRENCE_SQL = with_ctes(MESSAGES_CTE, DEDUP_POSTS_CTE) + r""",
kw AS (SELECT DISTINCT topic, regexp_replace(lower(trim(term)), '^#', '') AS keyword,
              added_at AT TIME ZONE 'UTC' AS added_at, removed_at AT TIME ZONE 'UTC' AS removed_at FROM tracked_terms),
w AS (SELECT DISTINCT post_id, topic, ingest_ts, u.word
      FROM dedup, unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{N}_]+')) AS u(word) WHERE u.word <> ''),
hit AS (SELECT DISTINCT w.post_id, w.topic, kw.keyword FROM w JOIN kw ON kw.topic = w.topic AND kw.keyword = w.word
        AND kw.added_at <= w.ingest_ts AND (kw.removed_at IS NULL OR w.ingest_ts < kw.removed_at)),
k AS (SELECT topic, keyword, count(*) AS keyword_posts FROM hit GROUP BY 1, 2),
c AS (SELECT hit.topic, hit.keyword, w.word, count(*) AS posts FROM hit JOIN w USING (post_id) GROUP BY 1, 2, 3),
tw AS (SELECT topic, word, count(*) AS n FROM w GROUP BY 1, 2),
aw AS (SELECT word, sum(n) AS n FROM tw GROUP BY 1),
t AS (SELECT topic, (SELECT count(*) FROM dedup) - count(*) AS other_total FROM dedup GROUP BY 1),
r AS (SELECT c.*, keyword_posts, CAST(aw.n - tw.n AS BIGINT) AS other_posts, other_total
      FROM c JOIN k USING (topic, keyword) JOIN tw USING (topic, word) JOIN aw USING (word) JOIN t USING (topic))
SELECT topic, keyword, word, posts, keyword_posts, other_posts,
       CASE WHEN other_posts > 0 THEN (posts / keyword_posts) / (other_posts / other_total) END AS lift
FROM r WHERE posts >= 5 AND other_total > 0 AND posts * other_total >= 5 * keyword_posts * other_posts
  AND (topic, word) NOT IN (SELECT topic, keyword FROM kw)
"""

SENTIMENT_CHANGE_DRIVERS_SQL = with_ctes(MESSAGES_CTE, ENTRIES_CTE, TRACKED_CTE) + """,
d AS (SELECT topic, CAST(ingest_ts AS DATE) AS day, l.word, sum(l.positive + l.negative) AS net
      FROM tracked, unnest(string_split(text, ' ')) AS u(token) JOIN lexicon l ON l.word = u.token GROUP BY 1, 2, 3),
span AS (SELECT min(CAST(ingest_ts AS DATE)) AS first_day, max(CAST(ingest_ts AS DATE)) AS last_day FROM tracked),
b AS (SELECT topic, day, word, net AS contribution, 0 AS previous FROM d
      UNION ALL SELECT topic, CAST(day + INTERVAL 1 DAY AS DATE), word, 0, net FROM d),
c AS (SELECT topic, day, word, CAST(sum(contribution) AS BIGINT) AS contribution, CAST(sum(previous) AS BIGINT) AS previous
      FROM b, span WHERE day > first_day AND day <= last_day GROUP BY 1, 2, 3),
r AS (SELECT *, contribution - previous AS change,
             row_number() OVER (PARTITION BY topic, day ORDER BY abs(contribution - previous) DESC, word) AS rank
      FROM c WHERE contribution <> previous)
SELECT topic, day, CAST(rank AS INTEGER) AS rank, word, contribution, previous, change FROM r WHERE rank <= 10
"""
