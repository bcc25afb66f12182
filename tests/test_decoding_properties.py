"""Random payloads: Spark's decoding agrees with the plain-Python strict rules.

All payloads here are generated for the test, including deliberately broken ones.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mentionlens.operators import messages as msg
from tests import bruteforce as bf

TS = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)

texts = st.one_of(
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40),
    st.sampled_from(["", " ", "  a  b ", "tab\there", "line\r\nbreak", "no break", "\U0001F37A beer"]),
    st.integers(min_value=-10 ** 12, max_value=10 ** 12),
    # Decimal numbers whose shortest text is the same in both readers.
    st.integers(min_value=-10 ** 6, max_value=10 ** 6).map(lambda i: i / 4),
    st.booleans(), st.none(), st.just({"a": 1}), st.just([1, 2]),
)
users = st.one_of(
    st.none(), st.integers(), st.just("name"),
    st.fixed_dictionaries({}, optional={"id": st.one_of(st.integers(min_value=-2 ** 63, max_value=2 ** 63 - 1),
                                                        st.just("12"), st.just(1.5)),
                                        "screen_name": st.one_of(st.text(max_size=10), st.integers())}),
)
objects = st.fixed_dictionaries(
    {}, optional={"text": texts, "Text": st.text(max_size=5), "user": users,
                  "id": st.one_of(st.integers(min_value=0, max_value=2 ** 64), st.just("7"), st.just(2.0)),
                  "created_at": st.one_of(st.just("Mon Mar 02 00:00:42 +0000 2026"), st.integers()),
                  "limit": st.just({"track": 5})})


@st.composite
def payloads(draw):
    obj = draw(st.one_of(objects, st.just(None), st.just([1]), st.integers()))
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    damage = draw(st.sampled_from(["none", "none", "none", "cut", "quotes", "pad", "bytes", "empty"]))
    if damage == "cut" and len(text) > 1:
        text = text[: draw(st.integers(min_value=1, max_value=len(text) - 1))]
    elif damage == "quotes":
        text = text.replace('"', "'")
    elif damage == "pad":
        text = " \n" + text + "\t "
    raw = text.encode("utf-8")
    if damage == "bytes":
        raw = raw[:1] + b"\xff\xfe" + raw[1:]
    elif damage == "empty":
        raw = draw(st.sampled_from([b"", None]))
    return raw


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads(), min_size=60, max_size=120))
def test_decoding_matches_plain_rules(spark, values):
    rows = [(i, "t", 0, i, TS, None, v) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, "seq bigint, topic string, log_partition int, log_offset bigint, "
                                      "ingest_ts timestamp, msg_key binary, value binary")
    got = {r["seq"]: r for r in msg.decode_messages(log).collect()}
    for i, v in enumerate(values):
        status, obj = bf.decode(v)
        g = got[i]
        assert g["status"] == status, (v, g["status"], status)
        if status == "accepted":
            want = bf.post_fields(obj)
            for col in ("text", "post_id", "created_at", "user_id", "screen_name"):
                assert g[col] == want[col], (v, col, g[col], want[col])
