"""Input tables of a job, read from one folder with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mentionlens import sources
from mentionlens.operators.small_tables import spread_by_key
from mentionlens.session import prepare_session


@dataclass
class Inputs:
    """The monitor's input tables stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        prepare_session(self.spark)

    def path(self, name: str) -> str:
        return sources.table_path(self.folder, name)

    def log(self) -> DataFrame:
        """The message log as it is stored, for jobs that read little of it."""
        return sources.read_message_log(self.spark, self.path("feed_messages"))

    def messages(self) -> DataFrame:
        return spread_by_key(self.log(), "seq")

    def lexicon_lines(self) -> DataFrame:
        return sources.read_lexicon_lines(self.spark, self.path("lexicon_lines"))

    def terms(self) -> DataFrame:
        return sources.read_tracked_terms(self.spark, self.path("tracked_terms"))

    def post_archive(self) -> DataFrame:
        return sources.read_post_archive(self.spark, self.path("post_archive"))

    def sentiment_batches(self) -> DataFrame:
        return sources.read_metric_folder(self.spark, self.path("sentiment_batches"))

    def count_batches(self) -> DataFrame:
        return sources.read_metric_folder(self.spark, self.path("count_batches"))

    def reader_commits(self) -> DataFrame:
        return sources.read_reader_commits(self.spark, self.path("reader_commits"))

    def labels(self) -> DataFrame:
        return sources.read_sentiment_labels(self.spark, self.path("sentiment_labels"))
