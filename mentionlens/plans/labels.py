"""Hand labels: consensus, agreement with the lexicon score, a learned classifier
and candidate words for the lexicons."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionlens.functions import text as TX
from mentionlens.operators import lexicon as lex
from mentionlens.operators import posts as P
from mentionlens.operators.scoring import score_posts
from mentionlens.operators.small_tables import maybe_broadcast
from mentionlens.plans.authors import top_k
from mentionlens.plans.inputs import Inputs
from mentionlens.plans.sql_common import DEDUP_POSTS_CTE, ENTRIES_CTE, MESSAGES_CTE, SCORES_CTE, with_ctes
from mentionlens.session import fresh_folder, shared_root

HOLDOUT_MODULUS = 5
MIN_POSTS_PER_WORD = 20


def consensus(labels: DataFrame) -> DataFrame:
    """One row per post: annotators, non-null labels, the majority label and agreement."""
    per_value = (labels.where(F.col("label").isNotNull())
                 .groupBy("post_id", "label").agg(F.count("*").alias("votes")))
    best = (per_value.groupBy("post_id")
            .agg(F.max("votes").alias("top"),
                 F.max_by("label", "votes").alias("leader"),
                 F.sum("votes").alias("labels")))
    ties = (per_value.join(best.select("post_id", "top"), "post_id")
            .where(F.col("votes") == F.col("top")).groupBy("post_id").agg(F.count("*").alias("leaders")))
    totals = labels.groupBy("post_id").agg(F.count("*").alias("annotators"))
    joined = totals.join(best, "post_id", "left").join(ties, "post_id", "left")
    winner = F.when(F.col("leaders") == 1, F.col("leader"))
    return joined.select("post_id", "annotators",
                         F.coalesce("labels", F.lit(0)).cast("bigint").alias("labels"),
                         winner.cast("int").alias("consensus"),
                         F.when(F.col("leaders") == 1, F.col("top") / F.col("labels")).alias("agreement"))


def label_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """One consensus label per hand-labelled post, with the annotators' agreement."""
    return consensus(Inputs(spark, folder).labels())


def _labelled_scored_posts(t: Inputs) -> DataFrame:
    posts = P.dedup_posts_by_id(t.messages())
    table = lex.scoring_table(lex.lexicon_entries(t.lexicon_lines()))
    scored = score_posts(posts.select("seq", "post_id", "text"), table, carry=["post_id"])
    labelled = consensus(t.labels()).where(F.col("consensus").isNotNull())
    return scored.join(labelled.select("post_id", "consensus"), "post_id")


def lexicon_vs_labels_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion table of the lexicon score's sign against the consensus label."""
    joined = _labelled_scored_posts(Inputs(spark, folder))
    cells = joined.groupBy("consensus", F.signum("score").cast("int").alias("lexicon_sign")).agg(
        F.count("*").alias("posts"))
    # At most nine cells: the share's total is a window over that small result.
    return cells.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy()))


def _features(table: DataFrame):
    tokenizer = RegexTokenizer(inputCol="text", outputCol="words", pattern=TX.NOT_ALNUM_CHARS, toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16)
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2)
    assembler = VectorAssembler(inputCols=["tfidf", "positive_hits", "negative_hits", "score"], outputCol="features")
    return [tokenizer, tf, idf, assembler]


def train_classifier(train: DataFrame) -> PipelineModel:
    """Multinomial logistic regression on hashed word weights plus lexicon hit counts."""
    lr = LogisticRegression(featuresCol="features", labelCol="label_index", maxIter=50, regParam=0.02,
                            elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[*_features(train), lr]).fit(train)


def sentiment_classifier(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Learn a post-sentiment classifier from hand labels and predict every post.

    Training uses only labelled posts whose post_id mod 5 is not 0; the rest are
    held out.  The model is saved under ``model_dir`` together with a JSON report
    of held-out accuracy and the lexicon-sign baseline.
    """
    t = Inputs(spark, folder)
    shared_root(spark)
    posts = P.dedup_posts_by_id(t.messages())
    table = lex.scoring_table(lex.lexicon_entries(t.lexicon_lines()))
    scored = score_posts(posts.select("seq", "post_id", "text"), table, carry=["post_id"])
    scored = scored.join(posts.select("post_id", "text"), "post_id")
    labelled = consensus(t.labels()).where(F.col("consensus").isNotNull()).select("post_id", "consensus")
    data = scored.join(labelled, "post_id", "left").withColumn(
        "label_index", (F.col("consensus") + 1).cast("double"))
    data = (data.withColumn("positive_hits", F.col("positive_hits").cast("double"))
            .withColumn("negative_hits", F.col("negative_hits").cast("double"))
            .withColumn("score", F.col("score").cast("double"))
            .checkpoint(eager=True))
    held_out = F.col("post_id") % HOLDOUT_MODULUS == 0
    # Fitting makes many passes over the training rows; keep them instead of re-decoding.
    train = data.where(F.col("consensus").isNotNull() & ~held_out).persist(StorageLevel.MEMORY_AND_DISK)
    model = train_classifier(train)
    train.unpersist()
    predicted = model.transform(data)
    prob = vector_to_array(F.col("probability"))
    out = predicted.select(
        "post_id", (F.col("prediction") - 1).cast("int").alias("predicted"),
        F.array_max(prob).alias("confidence"), "consensus", "score")
    model_dir = model_dir or fresh_folder(spark, "sentiment-classifier")
    model.write().overwrite().save(f"{model_dir}/model")
    test = out.where(F.col("consensus").isNotNull() & (F.col("post_id") % HOLDOUT_MODULUS == 0))
    report = test.agg(F.count("*").alias("held_out"),
                      F.avg((F.col("predicted") == F.col("consensus")).cast("double")).alias("accuracy"),
                      F.avg((F.signum("score").cast("int") == F.col("consensus")).cast("double")).alias("lexicon_baseline"))
    row = report.first().asDict()
    spark.createDataFrame([(json.dumps(row),)], "report string").coalesce(1).write.mode("overwrite").text(
        f"{model_dir}/report")
    return out.select("post_id", "predicted", "confidence")


def lexicon_expansion_candidates(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Words outside both lists that lean positive or negative in hand-labelled posts."""
    t = Inputs(spark, folder)
    posts = P.dedup_posts_by_id(t.messages())
    labelled = consensus(t.labels()).where(F.col("consensus").isNotNull()).select("post_id", "consensus")
    known = lex.lexicon_entries(t.lexicon_lines()).select(F.lower("word").alias("word")).distinct()
    words = (posts.join(labelled, "post_id")
             .select("post_id", "consensus", F.explode(F.array_distinct(TX.alnum_words(F.col("text")))).alias("word")))
    stats = (words.join(maybe_broadcast(known), "word", "left_anti")
             .groupBy("word").agg(F.count("*").alias("posts"), F.avg("consensus").alias("score"))
             .where(F.col("posts") >= MIN_POSTS_PER_WORD))
    ranked = top_k(stats, [], [F.abs("score").desc(), F.col("posts").desc(), F.col("word")], k)
    return ranked.select("rank", "word", "posts", "score")


# Reference SQL (DuckDB) stating what the jobs above return; used by the tests.

_CONSENSUS = """
votes AS (SELECT post_id, label, count(*) AS n FROM sentiment_labels WHERE label IS NOT NULL GROUP BY 1, 2),
top AS (SELECT post_id, max(n) AS top, sum(n) AS labels FROM votes GROUP BY post_id),
leaders AS (SELECT v.post_id, count(*) AS k, min(v.label) AS label FROM votes v JOIN top t USING (post_id)
            WHERE v.n = t.top GROUP BY v.post_id),
consensus AS (
  SELECT a.post_id, a.annotators, coalesce(t.labels, 0) AS labels,
         CASE WHEN l.k = 1 THEN CAST(l.label AS INTEGER) END AS consensus,
         CASE WHEN l.k = 1 THEN t.top / t.labels END AS agreement
  FROM (SELECT post_id, count(*) AS annotators FROM sentiment_labels GROUP BY post_id) a
  LEFT JOIN top t USING (post_id) LEFT JOIN leaders l USING (post_id))
"""

LABEL_CONSENSUS_SQL = with_ctes(_CONSENSUS) + """
SELECT post_id, annotators, labels, consensus, agreement FROM consensus
"""

LEXICON_VS_LABELS_AGREEMENT_SQL = with_ctes(MESSAGES_CTE, ENTRIES_CTE, SCORES_CTE, DEDUP_POSTS_CTE, _CONSENSUS) + """,
j AS (SELECT c.consensus, CAST(sign(s.positive_hits - s.negative_hits) AS INTEGER) AS lexicon_sign
      FROM dedup d JOIN scores s USING (seq) JOIN consensus c USING (post_id) WHERE c.consensus IS NOT NULL)
SELECT consensus, lexicon_sign, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share
FROM j GROUP BY 1, 2
"""

LEXICON_EXPANSION_CANDIDATES_SQL = with_ctes(MESSAGES_CTE, ENTRIES_CTE, DEDUP_POSTS_CTE, _CONSENSUS) + """,
known AS (SELECT DISTINCT lower(word) AS word FROM entries WHERE word <> ''),
w AS (SELECT DISTINCT d.post_id, c.consensus, x.word
      FROM dedup d JOIN consensus c USING (post_id),
           unnest(regexp_split_to_array(lower(d.text), '[^\\p{L}\\p{N}]+')) AS x(word)
      WHERE c.consensus IS NOT NULL AND x.word <> ''),
stats AS (SELECT word, count(*) AS posts, avg(consensus) AS score FROM w
          WHERE word NOT IN (SELECT word FROM known) GROUP BY word HAVING count(*) >= 20)
SELECT CAST(row_number() OVER (ORDER BY abs(score) DESC, posts DESC, word) AS INTEGER) AS rank, word, posts, score
FROM stats ORDER BY abs(score) DESC, posts DESC, word LIMIT 100
"""
