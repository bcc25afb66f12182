"""Maintained tables: running a job again over the same input changes nothing."""

from pyspark.sql import functions as F

from mentionlens.operators import consumer, tables
from mentionlens.plans import maintenance
from mentionlens.session import fresh_folder
from tests.golden import lexicon_rows, log_rows, terms_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publishing_twice_leaves_the_folder_unchanged(spark, odd):
    target = fresh_folder(spark, "published")
    once = _rows(maintenance.publish_messages_by_topic(spark, odd, target))
    twice = _rows(maintenance.publish_messages_by_topic(spark, odd, target))
    assert once == twice and len(once) == len({r[0] for r in once})


def test_post_upserts_are_idempotent(spark, odd):
    table = fresh_folder(spark, "posts")
    once = _rows(maintenance.dedup_posts_by_id(spark, odd, table))
    twice = _rows(maintenance.dedup_posts_by_id(spark, odd, table))
    assert once == twice
    deleted_once = _rows(maintenance.apply_delete_notices(spark, odd, table))
    deleted_twice = _rows(maintenance.apply_delete_notices(spark, odd, table))
    assert deleted_once == deleted_twice and len(deleted_once) < len(once)


def test_minute_merge_and_compaction_reruns(spark, odd):
    table = fresh_folder(spark, "unified")
    assert _rows(maintenance.unified_volume_series(spark, odd, table)) == \
        _rows(maintenance.unified_volume_series(spark, odd, table))
    compacted = fresh_folder(spark, "compacted")
    first = _rows(maintenance.metric_folder_compaction(spark, odd, compacted))
    assert first == _rows(maintenance.metric_folder_compaction(spark, odd, compacted))


def test_parts_of_a_log_are_published_one_after_another(spark, odd):
    log = spark.read.parquet(f"{odd}/feed_messages.parquet")
    target = fresh_folder(spark, "published")
    for half in (0, 1):
        part = fresh_folder(spark, "part")
        log.where(F.col("seq") % 2 == half).write.parquet(f"{part}/feed_messages.parquet")
        for _ in range(2):
            maintenance.publish_messages_by_topic(spark, part, target)
    assert _rows(spark.read.parquet(target).select("seq")) == _rows(log.select("seq").distinct())


def test_a_version_left_by_a_stopped_run_is_passed_over(spark):
    root = fresh_folder(spark, "versions")
    tables.write_version(spark, root, spark.range(1))
    spark.range(5).write.parquet(f"{root}/v=1")
    tables.write_version(spark, root, spark.range(3))
    assert tables.read_current(spark, root, spark.range(0).schema).count() == 3


def test_a_batch_that_no_longer_has_rows_is_cleared(spark):
    root = fresh_folder(spark, "consumed")
    lexicon, terms = lexicon_rows(spark), terms_rows(spark)
    consumer.run_batch(log_rows(spark), lexicon, terms, root, "a")
    assert consumer.read_window_totals(spark, root).count() > 0
    consumer.run_batch(log_rows(spark), lexicon, terms.where("false"), root, "a")
    assert consumer.read_window_totals(spark, root).count() == 0


def test_deleted_posts_leave_the_stored_table_and_stay_away(spark, odd):
    root = fresh_folder(spark, "deleted")
    before = maintenance.dedup_posts_by_id(spark, odd, root).count()
    posts = sorted(map(tuple, maintenance.apply_delete_notices(spark, odd, root).collect()))
    left = {post[0] for post in posts}
    stored = spark.read.schema(maintenance.STORED_POSTS).parquet(root)
    gone = {r.post_id for r in stored.where("deleted").collect()}
    assert 0 < len(left) < before and gone and not gone & left
    assert stored.where("text IS NOT NULL OR seq IS NOT NULL OR user_id IS NOT NULL").count() == len(left)
    assert stored.count() == stored.select("post_id").distinct().count()
    # The same deliveries once more bring nothing back.
    again = maintenance.dedup_posts_by_id(spark, odd, root)
    assert sorted(map(tuple, again.collect())) == posts
