"""Decoding and rejects against the plain-Python rules, on dirty and regular data."""

import pytest

from mentionlens.operators import messages as msg
from mentionlens.plans import core
from tests import bruteforce as bf
from tests.conftest import folder
from tests.golden import log_rows

CASES = ["odd", "sf0.01"]


@pytest.mark.parametrize("name", CASES)
def test_parsed_posts_match_plain_rules(spark, name):
    got = {r["seq"]: r.asDict() for r in core.parsed_posts(spark, folder(name)).collect()}
    want = {m["seq"]: m for m in bf.accepted(folder(name))}
    assert set(got) == set(want)
    for seq, w in want.items():
        g = got[seq]
        for col in ("post_id", "created_at", "user_id", "screen_name", "text", "topic", "log_partition", "log_offset"):
            assert g[col] == w[col], (seq, col, g[col], w[col])
        assert g["dtt"] == bf.minute(w["ingest_ts"])


@pytest.mark.parametrize("name", CASES)
def test_rejects_match_plain_rules(spark, name):
    got = {r["seq"]: r for r in core.message_rejects(spark, folder(name)).collect()}
    want = {m["seq"]: m for m in bf.messages(folder(name)) if m["status"] != "accepted"}
    assert set(got) == set(want)
    for seq, w in want.items():
        assert got[seq]["reason"] == w["status"]
        assert got[seq]["value"] == w["value"]


def test_accepted_plus_rejected_is_every_message(spark, odd):
    n_acc = core.parsed_posts(spark, odd).count()
    n_rej = core.message_rejects(spark, odd).count()
    distinct = len({r["seq"] for r in bf.rows(f"{odd}/feed_messages.parquet")})
    assert n_acc + n_rej == distinct


def test_numeric_texts_keep_their_digits(spark):
    payloads = {b'{"text":12345678901234567890123}': "12345678901234567890123", b'{"text":100000000.5}': "100000000.5",
                b'{"a":{"text":3.50},"text" : 7.10,"b":{"text":9.0}}': "7.10", b'{"text":1e5}': "1e5", b'{"text":7}': "7",
                b'{"text":1.5,"user":{"text":1.50}}': "1.5", b'{"text":-0}': "-0",
                b'{"a":"\\"text\\":9}","text":2.00,"b":[{"c":{"text":2.0}}],"context":2.000}': "2.00"}
    log = log_rows(spark, extra=[(p, None) for p in payloads])
    found = {r.seq: r.text for r in msg.parsed_posts(log).where("seq >= 100").collect()}
    assert [found[100 + i] for i in range(len(payloads))] == list(payloads.values())
