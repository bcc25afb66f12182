"""Ready-made runs of the corpus jobs over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm import (chatlayouts, chattext, decontamination, exactdedup, folds, htmltext, jaccardjoin, language,
                              linededup, mixing, pseudolikelihood, quality, rankedsearch, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(scores: DataFrame) -> DataFrame:
    columns = [c for c in scores.columns if c != "doc_id"]
    return scores.select("doc_id", folds.held_out().alias("held_out"), *columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and language spans of every document, by a model of the documents that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language.fit_language_model(docs.where(~folds.held_out()))
    return _fold(language.identify_languages(docs, model))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, by a model of the labels that are not held out."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_quality_model(folds.labelled_texts(docs, _table(spark, folder, "labels"), "quality"))
    return _fold(quality.score_quality(docs, model)).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model of the labels that are not held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity_model(folds.labelled_texts(docs, _table(spark, folder, "labels"), "toxic"))
    return _fold(toxicity.score_toxicity(docs, model)).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others share them, and a digest of the text that is left."""
    return (linededup.drop_repeated_lines(_table(spark, folder, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of ten words of benchmark items, and how many words those cover."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "near_items")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exactdedup.mark_exact_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of one and a half corpus sizes takes."""
    shares, _ = mixing.mix_sources(_table(spark, folder, "documents"))
    return shares.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the least document it is tied to by texts that share three quarters of their 5-grams."""
    return jaccardjoin.near_duplicates(_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable the tokens of each document are from both sides, by a model of the whole corpus."""
    docs = _table(spark, folder, "documents")
    return pseudolikelihood.score_masked(docs, pseudolikelihood.fit_masked_model(docs))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return htmltext.extract_text(_table(spark, folder, "pages"))


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Format a log of messages ``(conv_id, turn, role, text)`` and sum up what a reader of the result gets back."""
    records = messages.select(F.struct("conv_id", "turn").alias("id"),
                              F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias("record"))
    turns = chatlayouts.canonical_turns(records).select("id.conv_id", "id.turn", F.inline("turns"))
    return chattext.conversation_digests(chattext.format_turns(turns), "conv_id", ["turn"])


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    index = rankedsearch.build_index(_table(spark, folder, "documents"))
    return rankedsearch.search(index, _table(spark, folder, "benchmark"))
