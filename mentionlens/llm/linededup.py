"""Drop lines that many documents share, such as menus, notices and licences.

1. Explode each document into the distinct keys of its lines.  A key is the line
   without surrounding white space and with A-Z lower-cased, as a 128-bit hash.
2. Count the distinct documents of each key, aggregating before the shuffle, so a
   line that a third of all documents hold is no heavier than another.
3. For keys over the threshold, tell every document but the first which keys to
   drop, and reassemble the other lines in their order.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space stripped around a line: space and the controls from tab to carriage return.
BLANKS = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """The hashed key of each line, or None for a key of fewer than ``min_chars`` characters."""
    keys = (line.strip(BLANKS).lower() for line in (text or "").encode().split(b"\n"))
    return [xxhash.xxh3_128_digest(key) if len(key) >= min_chars and len(key.decode()) >= min_chars else None
            for key in keys]


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with the shared lines taken out of its text column, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and stands in at least
    ``min_docs`` documents stays only in the document with the smallest id, where
    all its copies stay.  A missing or empty text is one empty line and comes back
    as an empty text.  Rows that share an id count as one document; rows without an
    id keep all their lines and do not count.  ``n_lines`` and ``n_dropped`` replace
    columns of those names.
    """
    @F.pandas_udf("array<binary>")
    def keys_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list({k for k in line_keys(t, min_chars) if k}))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        out = []
        for text, keys in zip(texts, dropped):
            lines = (text or "").split("\n")
            gone = set() if keys is None else set(keys)
            kept = [line for line, key in zip(lines, line_keys(text, min_chars)) if key not in gone] if gone else lines
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.explode(keys_of(text_col)).alias("key")))
    shared = (lines.groupBy("key").agg(F.count_distinct("id").alias("docs"), F.min("id").alias("first"))
              .where(F.col("docs") >= min_docs).select("key", "first"))
    drops = (lines.join(shared, "key").where(F.col("id") != F.col("first"))
             .groupBy("id").agg(F.collect_set("key").alias("__dropped")))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(*columns).join(drops, F.col(id_col) == drops["id"], "left").drop(drops["id"])
    marked = joined.withColumn("__kept", without(F.col(text_col), F.col("__dropped")))
    return marked.select(*[F.col("__kept.text").alias(c) if c == text_col else F.col(c) for c in columns],
                         "__kept.n_lines", "__kept.n_dropped")
