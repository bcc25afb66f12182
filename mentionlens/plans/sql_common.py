"""Shared pieces of the reference SQL (DuckDB dialect) that state what jobs return.

Each job module keeps its own reference SQL as a top-level constant beside the
job; the tests run it with DuckDB over the same Parquet tables, registered as
views under their table names, and compare.  These fragments define the
message rules once: one row per ``seq``; the payload decoded as UTF-8 and parsed
as a JSON object; ``status``; and the post fields, each read only when it has
the right JSON type.
"""

MESSAGES_CTE = r"""
msg AS (
  SELECT seq, any_value(topic) AS topic, any_value(log_partition) AS log_partition,
         any_value(log_offset) AS log_offset, any_value(ingest_ts AT TIME ZONE 'UTC') AS ingest_ts,
         any_value(value) AS value
  FROM feed_messages GROUP BY seq
),
dec AS (
  SELECT *, CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS s
  FROM msg
),
obj AS (
  SELECT *, coalesce(json_valid(s), false) AND regexp_matches(s, '^[ \t\n\r]*\{') AS is_obj FROM dec
),
decoded AS (
  SELECT seq, topic, log_partition, log_offset, ingest_ts, value, s, is_obj,
         CASE WHEN NOT is_obj THEN 'malformed'
              WHEN CASE WHEN is_obj THEN json_type(s, '$.text') END IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'accepted'
              ELSE 'missing_text' END AS status
  FROM obj
),
posts AS (
  SELECT seq, topic, log_partition, log_offset, ingest_ts, s,
         CASE WHEN is_obj THEN json_extract_string(s, '$.text') END AS text,
         CASE WHEN is_obj AND json_type(s, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(s, '$.id') AS BIGINT) END AS post_id,
         CASE WHEN is_obj AND json_type(s, '$.created_at') = 'VARCHAR'
              THEN json_extract_string(s, '$.created_at') END AS created_at,
         CASE WHEN is_obj AND json_type(s, '$.user.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(s, '$.user.id') AS BIGINT) END AS user_id,
         CASE WHEN is_obj AND json_type(s, '$.user.screen_name') = 'VARCHAR'
              THEN json_extract_string(s, '$.user.screen_name') END AS screen_name,
         strftime(ingest_ts, '%Y-%m-%d %H:%M') AS dtt
  FROM decoded WHERE status = 'accepted'
)
"""

ENTRIES_CTE = r"""
entries AS (
  SELECT list_name, regexp_replace(line, '\r$', '') AS word, line_no FROM lexicon_lines
),
lexicon AS (
  SELECT word, max(CASE WHEN list_name = 'positive' THEN 1 ELSE 0 END) AS positive,
         min(CASE WHEN list_name = 'negative' THEN -1 ELSE 0 END) AS negative
  FROM entries WHERE word <> '' GROUP BY word
)
"""

TRACKED_CTE = r"""
kw AS (
  SELECT topic, regexp_replace(lower(trim(term)), '^#', '') AS keyword,
         added_at AT TIME ZONE 'UTC' AS added_at, removed_at AT TIME ZONE 'UTC' AS removed_at
  FROM tracked_terms
),
words AS (
  SELECT DISTINCT p.seq, w.word
  FROM posts p, unnest(regexp_split_to_array(lower(p.text), '[^\p{L}\p{N}_]+')) AS w(word)
),
tracked AS (
  SELECT p.*, m.keyword
  FROM posts p JOIN (
    SELECT w.seq, min(k.keyword) AS keyword
    FROM words w JOIN posts p2 ON p2.seq = w.seq
    JOIN kw k ON k.topic = p2.topic AND k.keyword = w.word AND k.keyword <> ''
      AND k.added_at <= p2.ingest_ts AND (k.removed_at IS NULL OR p2.ingest_ts < k.removed_at)
    GROUP BY w.seq) m ON m.seq = p.seq
)
"""

# Unicode white space, spelled out for engines whose \\s is ASCII only.
WHITE_SPACE_CLASS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

DEDUP_POSTS_CTE = r"""
ranked_posts AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingest_ts, seq) AS rn,
         count(*) OVER (PARTITION BY post_id) AS deliveries
  FROM posts WHERE post_id IS NOT NULL
),
dedup AS (SELECT * FROM ranked_posts WHERE rn = 1)
"""

SCORES_CTE = r"""
tokens AS (
  SELECT p.seq, t.token
  FROM posts p, unnest(string_split(p.text, ' ')) AS t(token)
),
scores AS (
  SELECT t.seq, count(*) AS tokens,
         sum(coalesce(l.positive, 0)) AS positive_hits, -sum(coalesce(l.negative, 0)) AS negative_hits
  FROM tokens t LEFT JOIN lexicon l ON l.word = t.token
  GROUP BY t.seq
)
"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining the given fragments."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
