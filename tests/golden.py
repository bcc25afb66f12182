"""Small hand-made inputs that pin the scoring and display rules.

All posts, names and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc

POSITIVE_FILE = "good\ngreat\ngood\nsharp\nTop\n"
NEGATIVE_FILE = "bad\nflat\nsharp\n"


def _t(h, m, s, us=0):
    return dt.datetime(2024, 1, 1, h, m, s, us, tzinfo=UTC)


# (seq, ingest_ts, screen_name, text)
POSTS = [
    (1, _t(12, 0, 1), "ana", "good good beer"),
    (2, _t(12, 0, 9, 999999), "bo", "Good beer, great!"),
    (3, _t(12, 0, 10), "cy", "bad flat beer"),
    (4, _t(12, 0, 15), "ana", "sharp #beer"),
    (5, _t(12, 0, 59), "bo", "not good  beer "),
    (6, _t(12, 1, 0), "cy", "good\nbeer"),
    (7, _t(12, 3, 30), "ana", ""),
    (8, _t(12, 3, 31), "bo", "Top beers \U0001F37A bad bad"),
]

# Expected per 10-second window: start -> (volume, sentiment).
WINDOWS = {
    _t(12, 0, 0): (2, 2), _t(12, 0, 10): (2, -2), _t(12, 0, 50): (1, 1),
    _t(12, 1, 0): (1, 0), _t(12, 3, 30): (2, -1),
}
MINUTES = {"2024-01-01 12:00": (5, 1), "2024-01-01 12:01": (1, 0), "2024-01-01 12:03": (2, -1)}

AWKWARD = [
    (b'{"text":', "malformed"), (b"[1]", "malformed"), (b"null", "malformed"),
    (b"{'text':'x'}", "malformed"), (b"", "malformed"), (b"\xff", "malformed"), (None, "malformed"),
    (b'{"text":"x"}garbage', "malformed"), (b'{"text":"a"}{"text":"b"}', "malformed"),
    (b'{"text":"a"},{"text":"b"}', "malformed"), (b'{"text":"a"}]', "malformed"),
    (b'{"limit":{"track":5}}', "missing_text"), (b'{"text":null}', "missing_text"),
    (b'{"Text":"x"}', "missing_text"), (b'{"text":{"a":1}}', "missing_text"), (b'{"text":true}', "missing_text"),
    (b'{"text":"x"}', "accepted"), (b'{"text":"x","user":3}', "accepted"), (b'{"text":7}', "accepted"),
]


def lexicon_rows(spark):
    rows = []
    for name, body in (("positive", POSITIVE_FILE), ("negative", NEGATIVE_FILE)):
        for i, line in enumerate(body.split("\n")):
            rows.append((name, i + 1, line))
    return spark.createDataFrame(rows, "list_name string, line_no int, line string")


def terms_rows(spark):
    return spark.createDataFrame(
        [(1, "beer", "#Beer ", dt.datetime(2023, 1, 1, tzinfo=UTC), None)],
        "term_id bigint, topic string, term string, added_at timestamp, removed_at timestamp")


def log_rows(spark, extra=()):
    rows = []
    for seq, ts, name, text in POSTS:
        payload = json.dumps({"text": text, "created_at": "Mon Jan 01 12:00:00 +0000 2024",
                              "id": 1000 + seq, "user": {"id": 100 + len(name), "screen_name": name}})
        rows.append((seq, "beer", 0, seq, ts, None, payload.encode()))
    for i, (value, _) in enumerate(extra):
        rows.append((100 + i, "beer", 1, i, _t(12, 5, 0), None, value))
    return spark.createDataFrame(
        rows, "seq bigint, topic string, log_partition int, log_offset bigint, ingest_ts timestamp, "
              "msg_key binary, value binary")
