"""Learned scorers judged on texts they have not seen, and page layout; all texts are made up for the test."""

import math
import random
import time
import tracemalloc

import numpy as np
import pytest

from mentionlens.llm import htmltext, language, pseudolikelihood, quality, toxicity

WORDS = {"en": "the house with that should which thing weather other north", "de": "das haus mit nicht schön über werden ich zeit straße",
         "ru": "дом который погода север время улица быть"}


def sentence(draw, lang, n):
    return " ".join(draw.choices(WORDS[lang].split(), k=n))


def test_languages_and_spans(spark):
    draw = random.Random(1)
    train = spark.createDataFrame([(sentence(draw, lang, 30), lang) for lang in WORDS for _ in range(20)] + [(None, "en")],
                                  "text string, lang string")
    model = language.fit_language_model(train)
    english, german = sentence(draw, "en", 20), sentence(draw, "de", 12)
    docs = spark.createDataFrame([(1, english + " " + german), (2, sentence(draw, "ru", 3)), (3, None), (4, "12 !"), (5, "")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "ru", "und", "und", "und"]
    assert [tuple(s) for s in found[1].spans] == [(0, len(english), "en"),
                                                  (len(english) + 1, len(english) + 1 + len(german), "de")]
    assert language.identify_languages(docs, language.fit_language_model(train.limit(0))).count() == 5


@pytest.mark.parametrize("fit, score, mark", [(quality.fit_quality_model, quality.score_quality, "###"),
                                              (toxicity.fit_toxicity_model, toxicity.score_toxicity, "dunderhead")])
def test_marked_texts_score_high(spark, fit, score, mark):
    draw = random.Random(2)
    make = lambda label: " ".join(w + f" {mark}" * (label and draw.random() < 0.3) for w in sentence(draw, "en", 40).split())
    labelled = spark.createDataFrame([(make(i % 2), i % 2) for i in range(600)] + [(None, 0), ("x", None)], "text string, label int")
    docs = spark.createDataFrame([(i, make(i % 2)) for i in range(40)] + [(40, None), (None, "")], "doc_id long, text string")
    rows = score(docs, fit(labelled)).collect()
    assert len(rows) == 42 and all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score > 0.5) == (r.doc_id % 2 == 1) for r in rows if r.doc_id is not None and r.doc_id < 40) >= 38
    assert score(docs, fit(labelled.limit(0))).count() == 42


def test_labelling_memory_does_not_grow_with_the_batch():
    draw = np.random.default_rng(5)
    model = language.LanguageModel(["de", "en", "fr", "it"], np.log(draw.random((language.BUCKETS, 4)) + 0.01).astype(np.float32),
                                   np.zeros((language.SCRIPTS, 4), np.float32))
    texts = ["the quick brown fox " * draw.integers(50, 150) for _ in range(5000)]
    language.label_texts(texts[:1000], model, 12.0)
    peaks = []
    for some in (texts[:1500], texts):
        tracemalloc.start()
        language.label_texts(some, model, 12.0)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.3 * peaks[0]


def test_usual_order_is_likelier_than_shuffled(spark):
    draw = random.Random(3)
    phrase = "one two three four five six seven eight nine ten".split()
    docs = spark.createDataFrame([(i, " ".join(phrase * 40)) for i in range(3000)], "doc_id long, text string").coalesce(1)
    model = pseudolikelihood.fit_masked_model(docs)
    tests = [(1, " ".join(phrase * 3)), (2, " ".join(draw.sample(phrase * 3, 30))), (3, None)]
    found = {r.doc_id: r for r in pseudolikelihood.score_masked(spark.createDataFrame(tests, docs.schema), model).collect()}
    assert found[1].per_token > found[2].per_token + 1
    assert (found[3].n_tokens, found[3].log_likelihood, found[3].per_token) == (0, 0.0, None)


def test_training_predicts_every_token(spark, monkeypatch, tmp_path):
    seen, train = tmp_path / "seen", pseudolikelihood.train_batch

    def noted(weights, squares, decisions, line):
        predicted = line[pseudolikelihood.SIDE:-pseudolikelihood.SIDE]
        with seen.open("a") as f:
            f.write(f"{(predicted < pseudolikelihood.CODES).sum()}\n")
        train(weights, squares, decisions, line)

    monkeypatch.setattr(pseudolikelihood, "train_batch", noted)
    docs = spark.createDataFrame([(i, "one two three four five") for i in range(50)] + [(50, "six")], "doc_id long, text string")
    pseudolikelihood.fit_masked_model(docs)
    assert sum(map(int, seen.read_text().split())) == 251


def words_of_one_code(n):
    """Words that the network can't tell apart, so that only their counts do."""
    found = {}
    for i in range(100_000):
        _, hashes = pseudolikelihood.token_hashes([f"word{i}"])
        same = found.setdefault(int(pseudolikelihood.codes_of(hashes)[0]), [])
        same.append(f"word{i}")
        if len(same) == n:
            return same


@pytest.mark.parametrize("carried", [0, 2, 100_000])
def test_words_of_one_code_differ_by_their_counts(spark, monkeypatch, carried):
    monkeypatch.setattr(pseudolikelihood, "CARRIED", carried)
    often, seldom, never = words_of_one_code(3)
    docs = spark.createDataFrame([(i, "w1 w2 w3" + f" {often}" * (i < 8) + f" {seldom}" * (i < 2)) for i in range(20)],
                                 "doc_id long, text string")
    model = pseudolikelihood.fit_masked_model(docs)
    assert len(model.tokens) <= carried
    tests = [(1, f"w1 {often} w2"), (2, f"w1 {seldom} w2"), (3, f"w1 {never} w2"), (None, f"w1 {often} w2"), (1, f"w1 {often} w2"), (4, "")]
    rows = pseudolikelihood.score_masked(spark.createDataFrame(tests, docs.schema), model).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in rows) == [("1", 3), ("1", 3), ("2", 3), ("3", 3), ("4", 0), ("None", 3)]
    found = {r.doc_id: r.log_likelihood for r in rows}
    assert found[1] == found[None]
    # Their neighbours see the same code, so the rest of the text scores alike.
    assert found[1] - found[2] == pytest.approx(math.log(8 / 2))
    assert found[2] - found[3] == pytest.approx(math.log(2))


def test_equally_rare_words_of_like_length_differ_by_their_neighbours(spark):
    draw = random.Random(4)
    fill = lambda: " ".join(draw.choices([f"w{i}" for i in range(200)], k=60))
    docs = spark.createDataFrame([(i, f"{fill()} salt {'zebra' if i % 2 else 'okapi'} {'salt' if i % 2 else 'iron'} {fill()}"
                                   .replace("salt okapi", "iron okapi")) for i in range(4000)], "doc_id long, text string").coalesce(1)
    model = pseudolikelihood.fit_masked_model(docs)
    tests = [(0, "salt zebra salt"), (1, "salt okapi salt"), (2, "iron zebra iron"), (3, "iron okapi iron")]
    found = {r.doc_id: r.log_likelihood for r in
             pseudolikelihood.score_masked(spark.createDataFrame(tests, docs.schema), model).collect()}
    assert found[0] > found[1] + 1 and found[3] > found[2] + 1


def test_chances_of_all_codes_in_one_place_add_up_to_one(spark):
    docs = spark.createDataFrame([(i, "one two three four five six seven") for i in range(200)], "doc_id long, text string")
    model = pseudolikelihood.fit_masked_model(docs)
    decisions, outside, total = model.decisions(), [pseudolikelihood.CODES] * pseudolikelihood.SIDE, 0
    for code in range(pseudolikelihood.CODES):
        against = pseudolikelihood._forward(model.weights, decisions, np.array([*outside, 5, code, 7, *outside]))[-1]
        total += 1 / np.prod(1 + against[:, 1], dtype=float)
    assert total == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("html, text", [
    ("<p>One<p>Two <b>b</b>old", "One\n\nTwo bold"),
    ("<ul><li>x<li>y<ol start=3><li>in<li>side</ol></ul>", "- x\n- y\n  3. in\n  4. side"),
    ("<table><tr><td>a<td>bbb<tr><td>cccc<td>d</table>end", "a     bbb\ncccc  d\n\nend"),
    ("a<div style='display: none'>no<p>no</div><script>var t='</p>'</script><i hidden>no</i>b", "ab"),
    ("<pre>k\n  v</pre>&amp;<br>x", "k\n  v\n\n&\nx"), (None, ""), ("<td>lost</td></table>", "lost"), ("<p", "<p"),
    ("<html><head><title>no</title><meta charset=utf-8>\n<p>One<p>Two", "One\n\nTwo"),
    ("<head><style>no</style> plain <b>text</b>", "plain text"), ("<head><noscript><img></noscript><title>no</title></head>x", "x"),
    ("<p>Size <select><option>S<option selected>M</select> and <textarea>a  note\nof two</textarea>",
     "Size\nS\nM\nand a  note\nof two"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><th colspan=2>ab<th>c<tr><td>d<td>e<td>f</table>", "ab     c\nd   e  f"),
    ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td colspan=x rowspan=-1>d</table>", "a  b\n   c\n   d"),
    ("a<br><br>b<br>c<br><br><br>d", "a\n\nb\nc\n\nd"), ("<b><p>one</b> two", "one two"),
    ("a<div style='visibility:hidden'>no<i style='visibility: visible'>b</i>no</div>", "ab"),
    ("a<div style='display:none'>no<i style='visibility:visible'>no</i></div>", "a")])
def test_page_layout(html, text):
    assert htmltext.page_text(html) == text


@pytest.mark.parametrize("html", ["<font>x", "<font><h1>x</h1>", "<td><font>x", "<ul><li>x", "<i hidden>x", "<b>x</i>", "<p><b>x"])
def test_unclosed_tags_take_time_in_proportion(html):
    started = time.process_time()
    text = htmltext.page_text("<p>" + html * 100_000)
    assert text.count("x") == (0 if "hidden" in html else 100_000)
    assert time.process_time() - started < 30


def test_pages_of_a_table_keep_their_rows(spark):
    pages = [(1, "<p>One", "x"), (1, "<p>One", "x"), (None, "two", "x"), (3, None, None), (4, "", "x"), (5, "long " * 200_000, "x")]
    table = spark.createDataFrame(pages, "page_id long, html string, text string")
    found = sorted(htmltext.extract_text(table).collect(), key=lambda row: row.page_id or 0)
    assert [(row.page_id, row.text) for row in found] == [
        (None, "two"), (1, "One"), (1, "One"), (3, ""), (4, ""), (5, ("long " * 200_000).strip())]
    assert htmltext.extract_text(table.limit(0)).count() == 0
