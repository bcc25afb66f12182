"""Turn a raw table of documents into a training mix, stage by stage.

Each stage reads what the one before it kept, from Parquet in the shared folder, so
a lost executor costs at most part of one stage.  ``run`` applies all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm import decontamination, folds, jaccardjoin, language, linededup, mixing
from mentionlens.session import fresh_folder

#: A document goes when less than this share of its letters is in its main language.
LEAST_LANGUAGE_SHARE = 0.5


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are mostly in one of the learned languages."""
    model = language.fit_language_model(docs.where(~folds.held_out()))
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    found = language.identify_languages(rows, model, id_col="document")
    return found.where((F.col("lang_pred") != language.UNDETERMINED)
                       & (F.col("score") >= LEAST_LANGUAGE_SHARE)).select("document.*")


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that other documents have too; all documents stay, with their new length."""
    return (linededup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id.

    Of rows repeated with one id, the least stays; rows without an id all stay.
    """
    kept = _without(docs, jaccardjoin.near_duplicates(docs).where("component_id != doc_id"))
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    least = (kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
             .agg(F.min(F.struct(*docs.columns)).alias("least")).select("least.*"))
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(least)


def not_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontamination.find_contamination(docs, items).where("contaminated"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each with ``taken``, the number of its words that the mix takes, repeats counted.

    Each text stands once and whole; ``taken`` is its weight, to be applied when words are
    drawn.  Documents are known by id and text, so those without an id are mixed too.
    """
    known = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    shares, _ = mixing.mix_sources(docs.withColumn("known", known), id_col="known")
    # Rows equal in id and text share evenly what is taken of them.
    taken = (shares.groupBy("known.doc_id", "known.text_hash").agg(F.ceil(F.avg("taken")).alias("taken")).where("taken > 0")
             .withColumnRenamed("doc_id", "known_id"))
    same = F.col("doc_id").eqNullSafe(F.col("known_id")) & (F.xxhash64("text") == F.col("text_hash"))
    return docs.join(taken, same).select(*docs.columns, "taken")


STAGES = [
    ("language", known_languages),
    ("lines", own_lines),
    ("near_duplicates", one_of_each),
    ("benchmark", not_in_benchmark),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
