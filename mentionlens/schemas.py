"""Explicit schemas of every table the monitor reads or writes.

Inputs are always read with these schemas, never inferred, so a changed file
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

MESSAGE_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

LEXICON_LINES = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TRACKED_TERMS = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("removed_at", T.TimestampType()),
])

# The older consumer's folders: the archive holds text, the metric folders numbers;
# both name their value column ``tweet``.
POST_ARCHIVE = T.StructType([
    T.StructField("tweet", T.StringType()),
    T.StructField("dtt", T.StringType()),
])

METRIC_FOLDER = T.StructType([
    T.StructField("tweet", T.LongType()),
    T.StructField("dtt", T.StringType()),
])

READER_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

SENTIMENT_LABELS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

# Tables written by the consumer.
ARCHIVE_OUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("dtt", T.StringType()),
])

METRIC_OUT = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("value", T.LongType()),
    T.StructField("dtt", T.StringType()),
])

REJECTS_OUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])
