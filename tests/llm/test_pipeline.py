"""The corpus pipeline keeps rows without an id and counts repeated rows once, over rows made up for the test."""

import random

import corpus_pipeline
from mentionlens.session import fresh_folder

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed, words=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(["river", "stone", "garden", "window", "paper", "summer", "copper", "letter", "north", "quiet"])
                    + str(draw.randrange(50)) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], COLUMNS)


def test_all_stages_over_rows_without_and_with_repeated_ids(spark):
    folder = fresh_folder(spark, "tables")
    rows = [(i, text(i), "a") for i in range(40)] + [(None, text(100 + i), "a") for i in range(10)]
    rows += [(7, text(7), "a")] * 3 + [(50, text(3) + " end", "a"), (51, "Read this: " + text(900) + " now", "a")]
    rows += [(52, None, "a"), (53, "", None)]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, text(900))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in found]
    assert ids.count(None) == 10
    assert ids.count(7) == 1
    assert not {50, 51, 52, 53} & set(ids)
    assert len(ids) == 50


def test_mix_shares_what_is_taken_of_equal_rows(spark):
    docs = table(spark, [(None, text(i), "a") for i in range(20)] + [(1, text(99), "a")] * 4 + [(1, text(98), "a")])
    found = corpus_pipeline.weighted_mix(spark, docs, "").collect()
    assert len(found) == 25
    assert all(0 < r.taken <= 160 for r in found)
    assert abs(sum(r.taken for r in found) - 1.5 * 25 * 80) < 150
