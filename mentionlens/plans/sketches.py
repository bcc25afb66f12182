"""Approximate and sampled views for dashboards at full log scale, near-duplicate
grouping of templated texts, and a next-hour volume forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.functions import text as TX
from mentionlens.functions.timefmt import hour_start
from mentionlens.operators import graph as G
from mentionlens.operators import posts as P
from mentionlens.plans.authors import top_k
from mentionlens.plans.inputs import Inputs
from mentionlens.session import shared_root

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
MINHASH_FUNCTIONS = 16
MINHASH_BANDS = 8
SHINGLE_WORDS = 3


def approx_distinct_authors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: exact tracked posts and a HyperLogLog++ estimate of distinct authors."""
    t = Inputs(spark, folder)
    posts = P.tracked_posts(t.messages(), t.terms(), ["ingest_ts", "user_id"])
    return (posts.groupBy(hour_start(F.col("ingest_ts")).alias("hour"))
            .agg(F.count("*").alias("posts"),
                 F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("approx_authors")))


def sample_posts_per_topic_hour(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Up to ``k`` tracked posts per (topic, hour), chosen uniformly without replacement.

    Each message gets a pseudo-random key from a 64-bit hash of (seed, seq); the
    ``k`` least keys of a group form a uniform random subset, the same for the same
    seed and input however the data is partitioned.  The per-group limit runs per
    task before the shuffle, so a hot topic-hour moves at most ``k`` rows per task.
    """
    t = Inputs(spark, folder)
    posts = P.tracked_posts(t.messages(), t.terms(), ["topic", "ingest_ts", "text"])
    keyed = posts.select("topic", hour_start(F.col("ingest_ts")).alias("hour"), "seq", "text",
                         F.xxhash64(F.lit(seed), F.col("seq")).alias("_key"))
    return top_k(keyed, ["topic", "hour"], [F.col("_key"), F.col("seq")], k, rank="_rank").select(
        "topic", "hour", "seq", "text")


def near_duplicate_posts(spark: SparkSession, folder: str, bands: int = MINHASH_BANDS,
                         functions: int = MINHASH_FUNCTIONS) -> DataFrame:
    """Groups of posts whose texts are nearly the same (templated promotions with small edits).

    Each post's normalised text is cut into word 3-shingles and summarised by a
    MinHash signature (built-in 64-bit hashes, one per seed); the signature is cut
    into bands.  Posts sharing any band fall into one group, found as connected
    components of the post-band graph, so no pairs of posts are ever formed.
    Output: one row per post in a group of two or more, with the group's least
    post id as ``group_id`` and the group's size.
    """
    shared_root(spark)
    posts = P.dedup_posts_by_id(Inputs(spark, folder).messages(), extra_fields=["is_repost"]).where(~F.col("is_repost"))
    # Word 3-shingles from the word array zipped with itself shifted by one and two,
    # so each row is split once, whatever its length.
    words = posts.select("post_id", F.split(TX.normalised_text(F.col("text")), " ").alias("_w"))
    n = F.size("_w")
    triples = F.arrays_zip(F.col("_w"), F.slice("_w", 2, n), F.slice("_w", 3, n))
    shingles = F.transform(F.slice(triples, 1, F.greatest(n - (SHINGLE_WORDS - 1), F.lit(1))),
                           lambda t: F.concat_ws(" ", t["_w"], t["1"], t["2"]))
    per_band = functions // bands
    signature = F.transform(F.sequence(F.lit(0), F.lit(functions - 1)),
                            lambda s: F.array_min(F.transform(F.col("_sh"), lambda x: F.xxhash64(x, s))))
    sig = words.select("post_id", shingles.alias("_sh")).select("post_id", signature.alias("sig"))
    band_keys = sig.select("post_id", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"), "sig").select(
        "post_id", F.xxhash64(F.col("band"), F.slice("sig", F.col("band") * per_band + 1, per_band)).alias("bucket"))
    # Post-to-bucket edges: components link posts through shared buckets without pairing posts.
    # Buckets become negative node ids, apart from the (positive) post ids.
    node = -F.pmod(F.col("bucket"), F.lit(1 << 62)) - 1
    shared = band_keys.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("bucket")
    edges = (band_keys.join(shared, "bucket", "left_semi")
             .select(F.col("post_id").alias("src"), node.alias("dst"))
             .checkpoint(eager=True))
    comp = G.connected_components(edges).where(F.col("id") >= 0)
    groups = comp.groupBy("component").agg(F.count("*").alias("size"), F.min("id").alias("group_id"))
    return (comp.join(groups, "component").where(F.col("size") >= 2)
            .select(F.col("id").alias("post_id"), "group_id", "size"))


def volume_forecast_next_hour(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Per topic: tracked volume forecast for the hour after the log's last hour.

    The forecast blends the same hour of day on earlier days (the daily cycle) with
    the level of the last three hours relative to their own daily profile:
    forecast = profile(h) * (recent volume / recent profile), falling back to the
    profile when recent data is empty.
    """
    t = Inputs(spark, folder)
    posts = P.tracked_posts(t.messages(), t.terms(), ["topic", "ingest_ts"])
    hourly = posts.groupBy("topic", hour_start(F.col("ingest_ts")).alias("hour")).agg(F.count("*").alias("volume"))
    last = hourly.select(F.max("hour")).scalar()
    target = last + F.expr("INTERVAL 1 HOUR")
    span = F.floor((F.unix_seconds(target) - F.unix_seconds(F.col("hour"))) / 3600).cast("int")
    framed = hourly.withColumn("age", span).where((F.col("age") >= 1) & (F.col("age") <= days * 24))
    same_hour = framed.where(F.col("age") % 24 == 0).groupBy("topic").agg(
        (F.sum("volume") / F.lit(days)).alias("profile"))
    recent = framed.where(F.col("age") <= 3).groupBy("topic").agg(F.sum("volume").alias("recent"))
    recent_profile = (framed.where((F.col("age") % 24).between(1, 3) & (F.col("age") > 3))
                      .groupBy("topic").agg((F.sum("volume") / F.lit(max(days - 1, 1))).alias("recent_profile")))
    topics = t.terms().select("topic").distinct()
    joined = topics.join(same_hour, "topic", "left").join(recent, "topic", "left").join(recent_profile, "topic", "left")
    profile = F.coalesce(F.col("profile"), F.lit(0.0))
    level = F.when(F.col("recent_profile") > 0, F.coalesce(F.col("recent"), F.lit(0)) / F.col("recent_profile"))
    forecast = F.when(level.isNotNull(), profile * level).otherwise(profile)
    return joined.select("topic", target.alias("hour"), F.round(forecast, 2).alias("forecast"),
                         profile.alias("same_hour_mean"), F.coalesce("recent", F.lit(0)).cast("bigint").alias("last_3h"))
