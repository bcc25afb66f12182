"""Decontamination and source mixing, over rows made up for the test."""

import re

from mentionlens.llm import decontamination, mixing

ITEM = "the quick brown fox jumps over the lazy dog and then sleeps"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_contaminated_words_are_those_inside_any_window(spark):
    docs = [(1, f"Before, {ITEM.upper()}! after"), (2, ITEM.replace("fox", "cat")), (3, None), (4, ""), (5, "Short item"),
            (6, "one " * 30), (6, "one " * 30), (None, ITEM), (7, "lazy the over jumps fox brown quick the dog and")]
    items = [(10, ITEM), (10, ITEM), (9, "short ITEM"), (8, None), (7, "absent words here"), (6, "  ")]
    found = decontamination.find_contamination(
        spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, term string, row int"),
        spark.createDataFrame(items, "item_id long, text string"))
    words = {i: len([w for w in re.split(NOT_WORD, (t or "").lower()) if w]) for i, t in docs}
    assert found.count() == len(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert {i: r.n_words for i, r in rows.items()} == words
    assert {i: (r.n_hit, r["items"]) for i, r in rows.items() if r.contaminated} == {
        1: (12, ["10"]), 5: (2, ["9"]), None: (12, ["10"])}
    assert rows[7].near_items == ["10"]


def test_targets_stop_at_twice_the_source():
    targets = mixing.source_targets({"a": 10, "b": 100, None: 100}, (3, 1, 2), 1.5, 2)
    assert targets == {"a": 20.0, "b": 295 / 3, None: 590 / 3}


def test_targets_keep_the_order_of_sources():
    names = [*"abcdefgh", None]
    assert list(mixing.source_targets({s: 10 for s in reversed(names)}, (3, 1, 2), 1.5, 2)) == names


def test_mix_does_not_depend_on_how_the_table_is_split(spark):
    docs = [(i, f"w{i} " * (1 + i % 50), "ab"[i % 2]) for i in range(500)] + [(7, "same id", "a"), (None, "no id", "a")] * 2
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    one, many = (sorted(map(str, mixing.mix_sources(t)[0].collect())) for t in (table.coalesce(1), table.repartition(7)))
    assert one == many


def test_mix_comes_near_its_targets_and_is_repeatable(spark):
    docs = [(i, "w " * (i % 90), ["a", "b", "c", None][min(i % 7, 3)], "x") for i in range(3000)] + [(None, None, "a", "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, block string")
    shares, mix = mixing.mix_sources(table)
    rows = shares.collect()
    assert len(rows) == len(docs)
    assert all(r.taken <= 2 * r["size"] for r in rows)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) < 0.02 * own[0].target
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(table)[0].collect()))
    assert mixing.mix_sources(table.limit(0))[0].count() == 0
