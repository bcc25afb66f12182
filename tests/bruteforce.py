"""Plain-Python versions of the monitor's rules, row by row, used as test oracles.

They read the Parquet inputs with pyarrow and apply each rule directly to Python
values, with no Spark involved.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc
NOT_WORD = re.compile(r"[^\w]+")


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def _no_constants(name):
    raise ValueError(name)


def decode(value: bytes | None):
    """(status, fields) of one payload under the strict rules."""
    if value is None or len(value) == 0:
        return "malformed", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", None
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", obj
    t = obj.get("text")
    if isinstance(t, bool) or not isinstance(t, (str, int, float)):
        return "missing_text", obj
    return "accepted", obj


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2 ** 63) <= v < 2 ** 63


def post_fields(obj: dict) -> dict:
    t = obj["text"]
    user = obj.get("user")
    user = user if isinstance(user, dict) else {}
    created = obj.get("created_at")
    return {
        "text": t if isinstance(t, str) else json.dumps(t),
        "post_id": obj.get("id") if is_int(obj.get("id")) else None,
        "created_at": created if isinstance(created, str) else None,
        "user_id": user.get("id") if is_int(user.get("id")) else None,
        "screen_name": user.get("screen_name") if isinstance(user.get("screen_name"), str) else None,
    }


def utc(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def minute(ts: dt.datetime) -> str:
    return utc(ts).strftime("%Y-%m-%d %H:%M")


def messages(folder: str) -> list[dict]:
    """One row per distinct seq, with status and decoded fields."""
    seen = {}
    for r in rows(f"{folder}/feed_messages.parquet"):
        if r["seq"] in seen:
            continue
        status, obj = decode(r["value"])
        out = dict(r, status=status, obj=obj)
        if status == "accepted":
            out.update(post_fields(obj))
        seen[r["seq"]] = out
    return list(seen.values())


def accepted(folder: str) -> list[dict]:
    return [m for m in messages(folder) if m["status"] == "accepted"]


def lexicon(folder: str) -> dict[str, dict[str, list[int]]]:
    """list_name -> entry -> line numbers."""
    out: dict = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in rows(f"{folder}/lexicon_lines.parquet"):
        line = r["line"]
        entry = line[:-1] if line.endswith("\r") else line
        if entry:
            out[r["list_name"]][entry].append(r["line_no"])
    return out


def keyword(term: str) -> str:
    k = term.strip().lower()
    return k[1:] if k.startswith("#") else k


def terms(folder: str) -> list[dict]:
    out = []
    for r in rows(f"{folder}/tracked_terms.parquet"):
        k = keyword(r["term"])
        if k:
            out.append(dict(r, keyword=k))
    return out


def words(text: str) -> set[str]:
    return set(NOT_WORD.split(text.lower()))


def tracked_keyword(post: dict, term_rows: list[dict]) -> str | None:
    ws = words(post["text"])
    ts = utc(post["ingest_ts"])
    hits = [t["keyword"] for t in term_rows
            if t["topic"] == post["topic"] and utc(t["added_at"]) <= ts
            and (t["removed_at"] is None or ts < utc(t["removed_at"])) and t["keyword"] in ws]
    return min(hits) if hits else None


def tracked(folder: str) -> list[dict]:
    term_rows = terms(folder)
    out = []
    for p in accepted(folder):
        k = tracked_keyword(p, term_rows)
        if k is not None:
            out.append(dict(p, keyword=k))
    return out


def score(text: str, lex) -> tuple[int, int, int]:
    pos, neg = lex["positive"], lex["negative"]
    tokens = text.split(" ")
    p = sum(1 for t in tokens if t in pos)
    n = sum(1 for t in tokens if t in neg)
    return len(tokens), p, n
