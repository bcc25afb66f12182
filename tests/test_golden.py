"""Hand-made posts pin window and minute totals, display lines and reject reasons."""

import datetime as dt

from pyspark.sql import functions as F

from mentionlens.functions.timefmt import minute_stamp
from mentionlens.operators import consumer, display, lexicon as lex, messages as msg, metrics
from mentionlens.operators.scoring import score_posts
from mentionlens.session import fresh_folder
from tests import golden

AS_OF = dt.datetime(2024, 1, 1, 12, 5, tzinfo=dt.timezone.utc)


def _posts(spark):
    return msg.accepted_posts(golden.log_rows(spark))


def _table(spark):
    return lex.scoring_table(lex.lexicon_entries(golden.lexicon_rows(spark)))


def test_window_and_minute_totals_without_tracking(spark):
    scored = score_posts(_posts(spark).select("seq", "ingest_ts", "text"), _table(spark), carry=["ingest_ts"])
    windows = {r["window_start"].replace(tzinfo=dt.timezone.utc): (r["volume"], r["sentiment"])
               for r in metrics.window_totals(scored).collect()}
    assert windows == golden.WINDOWS
    minutes = {r["dtt"]: (r["volume"], r["sentiment"]) for r in metrics.minute_totals(scored).collect()}
    assert minutes == golden.MINUTES


def test_sentiment_series_keeps_newest_minutes_oldest_first(spark):
    rows = metrics.sentiment_series(_posts(spark), _table(spark), n=2).collect()
    assert [tuple(r) for r in rows] == [(1, "2024/01/01 12:01", 0), (2, "2024/01/01 12:03", -1)]


def test_empty_word_and_repeated_lines_do_not_score(spark):
    entries = {r["word"] for r in lex.lexicon_entries(golden.lexicon_rows(spark)).collect()}
    assert "" not in entries
    counts = {(r["list_name"], r["word"]): r["occurrences"]
              for r in lex.lexicon_entries(golden.lexicon_rows(spark)).collect()}
    assert counts[("positive", "good")] == 2


def test_swapping_lists_negates_scores(spark):
    swapped = golden.lexicon_rows(spark).withColumn(
        "list_name", F.when(F.col("list_name") == "positive", "negative").otherwise("positive"))
    posts = _posts(spark).select("seq", "text")
    a = {r["seq"]: r["score"] for r in score_posts(posts, _table(spark), carry=[]).collect()}
    b = {r["seq"]: r["score"] for r in score_posts(
        posts, lex.scoring_table(lex.lexicon_entries(swapped)), carry=[]).collect()}
    assert a == {k: -v for k, v in b.items()}


def test_latest_post_line(spark):
    row = display.latest_post_line(_posts(spark), AS_OF).collect()
    assert [tuple(r) for r in row] == [("@bo: Top beers \U0001F37A bad bad. 2024-01-01-12:05", 8)]
    empty = display.latest_post_line(_posts(spark).where("false"), AS_OF).collect()
    assert [tuple(r) for r in empty] == [("no tweet", None)]


def test_next_unread_line(spark):
    commits = spark.createDataFrame(
        [("g", "beer", 0, 3, AS_OF), ("h", "beer", 0, 9, AS_OF)],
        "group_id string, topic string, log_partition int, next_offset bigint, committed_at timestamp")
    rows = {r["group_id"]: (r["cursor"], r["read_offset"], r["line"]) for r in display.next_unread_lines(
        _posts(spark), display.reader_cursors(commits), AS_OF).collect()}
    assert rows["g"] == (3, 3, "@cy: bad flat beer. 2024-01-01-12:05")
    assert rows["h"] == (9, None, "no tweet")


def test_awkward_payloads(spark):
    log = golden.log_rows(spark, golden.AWKWARD)
    status = {r["seq"]: r["status"] for r in msg.message_status(log).collect()}
    for i, (_, want) in enumerate(golden.AWKWARD):
        assert status[100 + i] == want, golden.AWKWARD[i]
    texts = {r["seq"]: r["text"] for r in msg.parsed_posts(log).collect()}
    assert texts[100 + len(golden.AWKWARD) - 1] == "7"


def test_consumer_tables_with_tracking(spark):
    out = fresh_folder(spark, "golden-ingest")
    consumer.run_batch(golden.log_rows(spark), golden.lexicon_rows(spark), golden.terms_rows(spark), out, "a")
    archive = {r["seq"] for r in consumer.read_table(spark, out, "archive").collect()}
    # '#Beer', 'BEER' and 'beer,' match the keyword; 'beers' and an empty text do not.
    assert archive == {1, 2, 3, 4, 5, 6}
    assert sum(r["volume"] for r in consumer.read_window_totals(spark, out).collect()) == 6
    # Rerunning the same batch replaces its rows; a second batch id adds its own.
    consumer.run_batch(golden.log_rows(spark), golden.lexicon_rows(spark), golden.terms_rows(spark), out, "a")
    assert sum(r["volume"] for r in consumer.read_window_totals(spark, out).collect()) == 6
    assert {r["dtt"] for r in consumer.read_table(spark, out, "count").select(
        minute_stamp(F.col("window_start")).alias("dtt")).collect()} == {"2024-01-01 12:00", "2024-01-01 12:01"}


def test_word_list_files_round_trip(spark, tmp_path):
    from mentionlens.sources import read_word_list

    (tmp_path / "positive.txt").write_bytes(golden.POSITIVE_FILE.encode() + b"odd\r\n")
    (tmp_path / "negative.txt").write_bytes(golden.NEGATIVE_FILE.encode())
    lines = read_word_list(spark, str(tmp_path / "positive.txt"), "positive").unionByName(
        read_word_list(spark, str(tmp_path / "negative.txt"), "negative"))
    got = {(r["list_name"], r["word"]): (r["occurrences"], r["first_line"])
           for r in lex.lexicon_entries(lines).collect()}
    assert got == {("positive", "good"): (2, 1), ("positive", "great"): (1, 2), ("positive", "sharp"): (1, 4),
                   ("positive", "Top"): (1, 5), ("positive", "odd"): (1, 6),
                   ("negative", "bad"): (1, 1), ("negative", "flat"): (1, 2), ("negative", "sharp"): (1, 3)}


def test_keeping_the_empty_positive_word(spark):
    # Only the positive list keeps its empty final line: each empty token scores +1.
    table = lex.scoring_table(lex.lexicon_entries(golden.lexicon_rows(spark), keep_empty_in=("positive",)))
    scored = score_posts(_posts(spark).select("seq", "ingest_ts", "text"), table, carry=["ingest_ts"])
    windows = {r["window_start"].replace(tzinfo=dt.timezone.utc): r["sentiment"]
               for r in metrics.window_totals(scored).collect()}
    assert windows == {k: v for k, v in zip(golden.WINDOWS, (2, -2, 3, 0, 0))}
    minutes = {r["dtt"]: r["sentiment"] for r in metrics.minute_totals(scored).collect()}
    assert minutes == {"2024-01-01 12:00": 3, "2024-01-01 12:01": 0, "2024-01-01 12:03": 0}
