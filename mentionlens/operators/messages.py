"""Decoding and validating raw messages.

A message is one row of the log; rows repeated with the same ``seq`` are copies
of one message.  Decoding is narrow (one pass per row, no shuffle); copies are
removed afterwards on the already-narrowed projection, so the shuffle on ``seq``
carries only the columns a job needs rather than whole payloads.

Filters on decoded columns (``status``, ``post_id`` ...) are applied only after
copies are removed.  A filter placed directly on the decoded rows would be pushed
by the optimizer below the decoding projection with the parse expression inlined
into its condition, parsing each payload several times; above the copy-removal
aggregate it stays where it is and reads the decoded columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.functions import payload as P
from mentionlens.functions.timefmt import minute_stamp

ACCEPTED = "accepted"
MALFORMED = "malformed"
MISSING_TEXT = "missing_text"

LOG_COLUMNS = ["seq", "topic", "log_partition", "log_offset", "ingest_ts"]
POST_COLUMNS = ["post_id", "created_at", "user_id", "screen_name", "text"]

_PAYLOAD = "_payload"


def _field(name: str, v: Column) -> Column:
    """Optional payload fields that some jobs read, by name."""
    fields = {
        "lang": lambda: P.json_string(v, "$.lang"),
        "source": lambda: P.json_string(v, "$.source"),
        "is_repost": lambda: P.json_is_object_at(v, "$.retweeted_status"),
        "retweet_id": lambda: F.when(P.json_is_object_at(v, "$.retweeted_status"),
                                     P.json_int(v, "$.retweeted_status.id")),
        "retweet_user_id": lambda: F.when(P.json_is_object_at(v, "$.retweeted_status"),
                                          P.json_int(v, "$.retweeted_status.user.id")),
        "mention_ids": lambda: P.json_int_ids(v, "$.entities.user_mentions"),
        "followers": lambda: P.json_int(v, "$.user.followers_count"),
        "reply_to": lambda: P.json_int(v, "$.in_reply_to_status_id"),
        "has_limit": lambda: P.json_has_key(v, "$.limit"),
        "has_delete": lambda: P.json_has_key(v, "$.delete"),
        "deleted_post_id": lambda: P.json_int(v, "$.delete.status.id"),
    }
    return fields[name]()


def decode_messages(log: DataFrame, extra_fields: Sequence[str] = (),
                    keep: Sequence[str] = ()) -> DataFrame:
    """Classify every log row and decode the fields jobs read.

    Adds ``status`` ('accepted', 'malformed' or 'missing_text') and, for accepted
    rows, ``post_id``, ``created_at``, ``user_id``, ``screen_name``, ``text`` and
    ``dtt`` (the UTC minute of ``ingest_ts``), plus any ``extra_fields``.  Rows are
    not deduplicated.  ``keep`` names further log columns to carry (``value``,
    ``msg_key``).
    """
    with_payload = log.select(*LOG_COLUMNS, *keep,
                              F.col("value").alias("_value"),
                              P.parse_strict_json(F.col("value")).alias(_PAYLOAD))
    v = F.col(_PAYLOAD)
    is_object = P.is_json_object(F.col("_value"), v)
    text = P.json_text(F.col("_value"), v)
    status = (F.when(~is_object, F.lit(MALFORMED))
              .when(text.isNull(), F.lit(MISSING_TEXT))
              .otherwise(F.lit(ACCEPTED)))
    # Fields are read only from objects; a 'user' that is not an object gives nulls.
    decoded = with_payload.select(
        *LOG_COLUMNS, *keep,
        status.alias("status"),
        F.when(is_object, P.json_int(v, "$.id")).alias("post_id"),
        F.when(is_object, P.json_string(v, "$.created_at")).alias("created_at"),
        F.when(is_object, P.json_int(v, "$.user.id")).alias("user_id"),
        F.when(is_object, P.json_string(v, "$.user.screen_name")).alias("screen_name"),
        F.when(is_object, text).alias("text"),
        minute_stamp(F.col("ingest_ts")).alias("dtt"),
        *[F.when(is_object, _field(name, v)).alias(name) for name in extra_fields],
    )
    return decoded


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per ``seq``: copies of a message are identical, so any copy will do."""
    return df.dropDuplicates(["seq"])


def accepted_posts(log: DataFrame, extra_fields: Sequence[str] = (),
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per accepted message (distinct ``seq``), redeliveries kept.

    ``columns`` narrows the output before copies are removed, so only the columns a
    job needs cross the shuffle.
    """
    decoded = decode_messages(log, extra_fields)
    wanted = list(columns) if columns is not None else (
        LOG_COLUMNS + POST_COLUMNS + ["dtt"] + list(extra_fields))
    if "seq" not in wanted:
        wanted = ["seq", *wanted]
    unique = distinct_messages(decoded.select(*dict.fromkeys([*wanted, "status"])))
    return unique.where(F.col("status") == ACCEPTED).select(*wanted)


def parsed_posts(log: DataFrame) -> DataFrame:
    """The accepted-post table with the fields every other job reads."""
    return accepted_posts(log).select(
        "seq", "topic", "log_partition", "log_offset", "ingest_ts",
        "post_id", "created_at", "user_id", "screen_name", "text", "dtt")


def message_rejects(log: DataFrame) -> DataFrame:
    """One row per rejected message with its reason; the payload is kept byte for byte."""
    decoded = decode_messages(log, keep=["value"])
    unique = distinct_messages(decoded.select(
        *LOG_COLUMNS, F.when(F.col("status") != ACCEPTED, F.col("value")).alias("value"),
        F.col("status").alias("reason")))
    return unique.where(F.col("reason") != ACCEPTED)


def message_status(log: DataFrame) -> DataFrame:
    """``(seq, status)`` for every message."""
    return distinct_messages(decode_messages(log).select("seq", "status"))


def message_kinds(log: DataFrame) -> DataFrame:
    """One row per message with its kind: post, repost, malformed, limit, delete or no_text."""
    decoded = decode_messages(log, extra_fields=["is_repost", "has_limit", "has_delete"])
    kind = (F.when(F.col("status") == ACCEPTED,
                   F.when(F.col("is_repost"), F.lit("repost")).otherwise(F.lit("post")))
            .when(F.col("status") == MALFORMED, F.lit("malformed"))
            .when(F.col("has_limit"), F.lit("limit"))
            .when(F.col("has_delete"), F.lit("delete"))
            .otherwise(F.lit("no_text")))
    return distinct_messages(decoded.select("seq", "ingest_ts", kind.alias("kind")))
