"""Batch readers with explicit schemas.

Every reader takes a path (a file or a folder of Parquet files) and returns a
DataFrame; nothing is inferred and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentionlens import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, schema, path: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """The delivered message log: one row per delivered message, payload as bytes."""
    return _read(spark, schemas.MESSAGE_LOG, path)


def read_lexicon_lines(spark: SparkSession, path: str) -> DataFrame:
    """Both word lists, one row per line, line breaks removed."""
    return _read(spark, schemas.LEXICON_LINES, path)


def read_tracked_terms(spark: SparkSession, path: str) -> DataFrame:
    """Raw tracked terms per topic with their tracking period."""
    return _read(spark, schemas.TRACKED_TERMS, path)


def read_post_archive(spark: SparkSession, path: str) -> DataFrame:
    """The older consumer's text archive ``(tweet string, dtt string)``."""
    return _read(spark, schemas.POST_ARCHIVE, path)


def read_metric_folder(spark: SparkSession, path: str, value_column: str = "tweet") -> DataFrame:
    """A metric folder of partial sums ``(value bigint, dtt string)``.

    The older consumer names the number ``tweet``; folders written by this
    library name it ``value``.  Either is read with an explicit schema.
    """
    schema = schemas.METRIC_FOLDER if value_column == "tweet" else T.StructType([
        T.StructField(value_column, T.LongType()), T.StructField("dtt", T.StringType())])
    return _read(spark, schema, path).select(F.col(value_column).alias("value"), "dtt")


def read_reader_commits(spark: SparkSession, path: str) -> DataFrame:
    """Offset commits of log reader groups."""
    return _read(spark, schemas.READER_COMMITS, path)


def read_sentiment_labels(spark: SparkSession, path: str) -> DataFrame:
    """Hand labels of post sentiment, one row per (annotator, post)."""
    return _read(spark, schemas.SENTIMENT_LABELS, path)


def read_word_list(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """A word-list text file (one word per line, UTF-8) as lexicon lines.

    Returns ``(list_name, line_no, line)`` like the ``lexicon_lines`` table, with
    line breaks removed and a carriage return before a line break kept, so the
    lexicon rules (one trailing carriage return removed, empty entries dropped)
    apply unchanged.  Each file is read whole by one task to keep line numbers;
    word lists are small.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.col("value"), "\n", -1)).alias("i", "line"))
    return lines.select(F.lit(list_name).alias("list_name"), (F.col("i") + 1).cast("int").alias("line_no"), "line")
