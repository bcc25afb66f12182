"""Core jobs: decoding, rejects, word lists, tracking and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.operators import lexicon as lex
from mentionlens.operators import messages as msg
from mentionlens.operators import posts as P
from mentionlens.operators import scoring, tracking
from mentionlens.operators.small_tables import maybe_broadcast
from mentionlens.plans.inputs import Inputs
from mentionlens.plans.sql_common import ENTRIES_CTE, MESSAGES_CTE, SCORES_CTE, TRACKED_CTE, with_ctes


def parsed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per accepted message with the fields the other jobs read."""
    return msg.parsed_posts(Inputs(spark, folder).messages())


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rejected message with its reason ('malformed' or 'missing_text')."""
    return msg.message_rejects(Inputs(spark, folder).messages())


def lexicon_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct entries of both word lists, spelled exactly as in the lists."""
    return lex.lexicon_entries(Inputs(spark, folder).lexicon_lines())


def lexicon_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Words that are entries of both lists and so never move the index."""
    return lex.lexicon_conflicts(lex.lexicon_entries(Inputs(spark, folder).lexicon_lines()))


def lexicon_hygiene_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per list, counts of line defects that change or could change matching."""
    return lex.lexicon_hygiene(Inputs(spark, folder).lexicon_lines())


def tracked_terms_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords per topic with their term count and tracking period."""
    return tracking.tracked_terms_normalized(Inputs(spark, folder).terms())


def tracked_post_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted posts mentioning a keyword tracked for their topic at their ingest time."""
    t = Inputs(spark, folder)
    return P.tracked_posts(t.messages(), t.terms(), ["topic", "ingest_ts", "keyword"])


def token_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every space-separated token of every accepted post, scored against both lists."""
    t = Inputs(spark, folder)
    posts = msg.accepted_posts(t.messages(), columns=["seq", "text"])
    table = lex.scoring_table(lex.lexicon_entries(t.lexicon_lines()))
    return scoring.token_scores(posts, table)


def post_sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Positive hits, negative hits and net score of every accepted post."""
    t = Inputs(spark, folder)
    scored = P.scored_posts(t.messages(), t.lexicon_lines(), ["post_id", "topic", "ingest_ts"])
    return scored.select("seq", "post_id", "topic", "ingest_ts", "tokens",
                         "positive_hits", "negative_hits", "score")


def lexicon_word_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and posts per lexicon entry over all accepted posts, zero-hit entries included."""
    t = Inputs(spark, folder)
    entries = lex.lexicon_entries(t.lexicon_lines())
    posts = msg.accepted_posts(t.messages(), columns=["seq", "text"])
    words = entries.select("word").distinct()
    tokens = posts.select("seq", F.explode(F.split("text", " ", -1)).alias("word"))
    hits = (tokens.join(maybe_broadcast(words), "word")
            .groupBy("word").agg(F.count("*").alias("hits"), F.count_distinct("seq").alias("posts")))
    return (entries.join(hits, "word", "left")
            .select("list_name", "word", F.coalesce("hits", F.lit(0)).alias("hits"),
                    F.coalesce("posts", F.lit(0)).alias("posts")))


# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.

PARSED_POSTS_SQL = with_ctes(MESSAGES_CTE) + """
SELECT seq, topic, log_partition, log_offset, ingest_ts, post_id, created_at, user_id, screen_name, text, dtt
FROM posts
"""

MESSAGE_REJECTS_SQL = with_ctes(MESSAGES_CTE) + """
SELECT seq, topic, log_partition, log_offset, ingest_ts, value, status AS reason
FROM decoded WHERE status <> 'accepted'
"""

LEXICON_ENTRIES_SQL = with_ctes(ENTRIES_CTE) + """
SELECT list_name, word, count(DISTINCT line_no) AS occurrences, CAST(min(line_no) AS INTEGER) AS first_line
FROM entries WHERE word <> '' GROUP BY list_name, word
"""

LEXICON_CONFLICTS_SQL = with_ctes(ENTRIES_CTE) + """
SELECT word, count(*) FILTER (WHERE list_name = 'positive') AS positive_lines,
       count(*) FILTER (WHERE list_name = 'negative') AS negative_lines
FROM entries WHERE word <> '' GROUP BY word
HAVING count(*) FILTER (WHERE list_name = 'positive') > 0 AND count(*) FILTER (WHERE list_name = 'negative') > 0
"""

LEXICON_HYGIENE_REPORT_SQL = with_ctes(ENTRIES_CTE) + """,
lines AS (SELECT list_name, line, regexp_replace(line, '\\r$', '') AS entry FROM lexicon_lines),
counts AS (
  SELECT list_name, count(*) AS lines, count(*) FILTER (WHERE entry = '') AS empty_lines,
         count(*) FILTER (WHERE suffix(line, chr(13))) AS cr_lines,
         count(*) FILTER (WHERE regexp_matches(entry, '^\\s|\\s$')) AS padded_lines,
         count(DISTINCT entry) FILTER (WHERE entry <> '') AS entries,
         count(*) FILTER (WHERE entry <> '') AS non_empty
  FROM lines GROUP BY list_name),
spellings AS (SELECT DISTINCT list_name, entry FROM lines WHERE entry <> ''),
variants AS (
  SELECT list_name, sum(n) AS case_variants
  FROM (SELECT list_name, lower(entry), count(*) AS n FROM spellings GROUP BY 1, 2 HAVING count(*) > 1)
  GROUP BY list_name)
SELECT c.list_name, lines, empty_lines, cr_lines, padded_lines, entries, non_empty - entries AS repeated_lines,
       CAST(coalesce(case_variants, 0) AS BIGINT) AS case_variants
FROM counts c LEFT JOIN variants v USING (list_name)
"""

TRACKED_TERMS_NORMALIZED_SQL = """
WITH kw AS (
  SELECT topic, regexp_replace(lower(trim(term)), '^#', '') AS keyword,
         added_at AT TIME ZONE 'UTC' AS added_at, removed_at AT TIME ZONE 'UTC' AS removed_at
  FROM tracked_terms)
SELECT topic, keyword, count(*) AS term_count, min(added_at) AS first_added,
       CASE WHEN count(*) FILTER (WHERE removed_at IS NULL) > 0 THEN NULL ELSE max(removed_at) END AS last_removed
FROM kw WHERE keyword <> '' GROUP BY topic, keyword
"""

TRACKED_POST_FILTER_SQL = with_ctes(MESSAGES_CTE, TRACKED_CTE) + """
SELECT seq, topic, ingest_ts, keyword FROM tracked
"""

TOKEN_SCORES_SQL = with_ctes(MESSAGES_CTE, ENTRIES_CTE) + """,
split AS (SELECT seq, string_split(text, ' ') AS parts FROM posts),
toks AS (SELECT seq, CAST(i AS INTEGER) AS pos, parts[i + 1] AS token FROM split, range(0, len(parts)) r(i))
SELECT t.seq, t.pos, t.token, CAST(coalesce(l.positive, 0) AS INTEGER) AS positive,
       CAST(coalesce(l.negative, 0) AS INTEGER) AS negative,
       CAST(coalesce(l.positive, 0) + coalesce(l.negative, 0) AS INTEGER) AS net
FROM toks t LEFT JOIN lexicon l ON l.word = t.token
"""

POST_SENTIMENT_SCORES_SQL = with_ctes(MESSAGES_CTE, ENTRIES_CTE, SCORES_CTE) + """
SELECT p.seq, p.post_id, p.topic, p.ingest_ts, CAST(s.tokens AS INTEGER) AS tokens,
       CAST(s.positive_hits AS INTEGER) AS positive_hits, CAST(s.negative_hits AS INTEGER) AS negative_hits,
       CAST(s.positive_hits - s.negative_hits AS INTEGER) AS score
FROM posts p JOIN scores s USING (seq)
"""

LEXICON_WORD_HITS_SQL = with_ctes(MESSAGES_CTE, ENTRIES_CTE) + """,
distinct_entries AS (SELECT DISTINCT list_name, word FROM entries WHERE word <> ''),
toks AS (SELECT p.seq, t.token FROM posts p, unnest(string_split(p.text, ' ')) AS t(token)),
hits AS (SELECT token AS word, count(*) AS hits, count(DISTINCT seq) AS posts FROM toks GROUP BY token)
SELECT e.list_name, e.word, coalesce(h.hits, 0) AS hits, coalesce(h.posts, 0) AS posts
FROM distinct_entries e LEFT JOIN hits h USING (word)
"""
