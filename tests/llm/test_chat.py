"""Chat layouts and marked-up turns, over records and turns made up for the test."""

import hashlib
import json

from mentionlens.llm import chatlayouts, chattext

U, A = {"role": "user", "text": "Hi"}, {"role": "assistant", "text": "Hello"}
RECORDS = {
    "messages": {"messages": [{"role": "user", "content": "Hi"}, {"content": "Hello", "role": "assistant"}], "score": 3},
    "message_parts": {"messages": [{"role": "user", "content": [{"type": "text", "text": "H"}, {"type": "text", "text": "i"}]},
                                   {"role": "assistant", "content": [{"type": "text", "text": "Hello"}]}]},
    "shared_chat": {"id": "x", "conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]},
    "prompt_completion": {"prompt": "Hi", "completion": "Hello"},
    "prompt_response": {"response": "Hello", "prompt": "Hi", "system": None},
    "question_answer": {"question": "Hi", "answer": "Hello", "source": {"url": "u"}},
    "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
}


def test_every_layout_becomes_the_same_turns(spark):
    rows = [(name, json.dumps(r), 0) for name, r in RECORDS.items()]
    found = chatlayouts.canonical_turns(spark.createDataFrame(rows, "id string, record string, layout int")).collect()
    assert {r.id: r.layout for r in found} == {name: name for name in RECORDS}
    for r in found:
        assert [t.asDict() for t in r.turns] == [U, A], r.id


def test_fingerprint_depends_on_paths_alone():
    first, second = {"a": [{"b": 1}, {"c": None}], "d": {"e": "x"}}, {"d": {"e": 5}, "a": [{"c": 2, "b": "y"}]}
    assert chatlayouts.field_paths(first) == {"a[].b", "a[].c", "d.e"}
    assert chatlayouts.fingerprint(chatlayouts.field_paths(first)) == chatlayouts.fingerprint(chatlayouts.field_paths(second))


def test_records_of_no_known_layout(spark):
    rows = [(1, None), (2, ""), (3, "{"), (4, "[1]"), (5, '{"other": 1}'), (6, '{"role": null, "text": null}'), (6, '{"role": null, "text": null}'),
            (7, json.dumps({"prompt": "x" * 300_000, "completion": "\ud800"})), (8, "[" * 100_000), (9, '{"messages": []}')]
    table = spark.createDataFrame(rows, "id int, record string")
    found = chatlayouts.canonical_turns(table).collect()
    assert len(found) == len(rows)
    by_id = {r.id: r for r in found}
    assert all(by_id[i].layout is None and by_id[i].turns == [] for i in (1, 2, 3, 4, 5, 8, 9))
    assert by_id[1].fingerprint is None and by_id[5].fingerprint
    assert [tuple(t) for t in by_id[6].turns] == [("", "")]
    assert [len(t.text) for t in by_id[7].turns] == [300_000, 1]
    assert chatlayouts.canonical_turns(table.limit(0)).count() == 0


def test_marked_up_turns_read_back_exactly(spark):
    texts = ["", None, "plain", "</turn>", "\\</turn> <turn user>\n", "\\\\<turn", "a\\", "\n</turn>\n", "<", "$1 \\1", "é\U0001F600\n",
             "\\" * 50_000, "<turn " * 20_000]
    roles = ["user", "assistant", None, "odd > role\n", "assistant"]
    rows = [(i % 3 if i % 5 else None, i // 3, roles[i % 5], texts[i % len(texts)], "x") for i in range(130)] * 2
    table = spark.createDataFrame(rows, "conv int, turn int, role string, text string, piece string")
    pieces = chattext.format_turns(table)
    read = chattext.read_pieces(pieces).collect()
    assert sorted((r.role, r.text) for r in read) == sorted((r[2] or "", r[3] or "") for r in rows)
    assert all(r.learned == (r.text if r.role == "assistant" else "") for r in read)
    found = {r.conv: r for r in chattext.conversation_digests(pieces, "conv", ["turn"]).collect()}
    assert set(found) == {0, 1, 2, None}
    for conv, r in found.items():
        own = sorted((t, role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chattext.conversation_digests(pieces.limit(0), "conv", ["turn"]).count() == 0
