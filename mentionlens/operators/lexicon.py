"""Word lists: entries, the folded scoring table, conflicts and line hygiene.

An entry is a line with one trailing carriage return removed and nothing else
changed: case, hyphens, padding and Unicode form are kept, so matching is exact.
Empty entries (such as the final empty line of a file) are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"


def entry_of_line(line):
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def lexicon_entries(lines: DataFrame, keep_empty_in: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct ``(list_name, word)`` with line counts and the first line.

    Empty entries are dropped, except in the lists named in ``keep_empty_in``:
    there the empty word is kept, so every empty token (from doubled, leading or
    trailing spaces, or an empty text) scores for that list, as a consumer that
    splits a word-list file on line breaks without dropping the final empty line.
    """
    keep = F.col("list_name").isin(*keep_empty_in) if keep_empty_in else F.lit(False)
    return (lines
            .select("list_name", "line_no", entry_of_line(F.col("line")).alias("word"))
            .where((F.length("word") > 0) | keep)
            .groupBy("list_name", "word")
            .agg(F.count_distinct("line_no").alias("occurrences"),
                 F.min("line_no").cast("int").alias("first_line")))


def scoring_table(entries: DataFrame) -> DataFrame:
    """One row per distinct word: ``positive`` 1 or 0, ``negative`` -1 or 0.

    Folding both lists into one table lets a token be scored by a single join; a
    word in both lists gets 1 and -1 and so nets 0.
    """
    return (entries.groupBy("word")
            .agg(F.max(F.when(F.col("list_name") == POSITIVE, 1).otherwise(0)).alias("positive"),
                 F.min(F.when(F.col("list_name") == NEGATIVE, -1).otherwise(0)).alias("negative")))


def lexicon_conflicts(entries: DataFrame) -> DataFrame:
    """Words that are entries of both lists, with their line counts in each."""
    pivoted = (entries.groupBy("word")
               .agg(F.sum(F.when(F.col("list_name") == POSITIVE, F.col("occurrences"))).alias("positive_lines"),
                    F.sum(F.when(F.col("list_name") == NEGATIVE, F.col("occurrences"))).alias("negative_lines")))
    return pivoted.where(F.col("positive_lines").isNotNull() & F.col("negative_lines").isNotNull())


def lexicon_hygiene(lines: DataFrame) -> DataFrame:
    """Per list: line defects that change or could change matching."""
    entry = entry_of_line(F.col("line"))
    per_line = lines.select(
        "list_name", "line_no", F.col("line"), entry.alias("entry"))
    counts = per_line.groupBy("list_name").agg(
        F.count("*").alias("lines"),
        F.sum(F.when(F.length("entry") == 0, 1).otherwise(0)).alias("empty_lines"),
        F.sum(F.when(F.col("line").endswith("\r"), 1).otherwise(0)).alias("cr_lines"),
        F.sum(F.when(F.col("entry").rlike(r"(?U)^\s|\s$"), 1).otherwise(0)).alias("padded_lines"),
        F.count_distinct(F.when(F.length("entry") > 0, F.col("entry"))).alias("entries"),
        F.sum(F.when(F.length("entry") > 0, 1).otherwise(0)).alias("non_empty"))
    entries = per_line.where(F.length("entry") > 0).select("list_name", "entry").distinct()
    variants = (entries.groupBy("list_name", F.lower("entry").alias("folded"))
                .agg(F.count("*").alias("spellings"))
                .where(F.col("spellings") > 1)
                .groupBy("list_name").agg(F.sum("spellings").alias("case_variants")))
    return (counts.join(variants, "list_name", "left")
            .select("list_name", "lines", "empty_lines", "cr_lines", "padded_lines", "entries",
                    (F.col("non_empty") - F.col("entries")).alias("repeated_lines"),
                    F.coalesce("case_variants", F.lit(0)).cast("bigint").alias("case_variants")))
