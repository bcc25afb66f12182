"""Turns of conversations as marked-up training text, and the way back.

A turn becomes one piece of text::

    <turn user>
    What is a hop?
    </turn>

Where a text itself holds ``<turn`` or ``</turn``, with or without backslashes
before it, one backslash is added; reading takes one away.  So a marker without a
backslash is always a real one, and every text comes back exactly as it was.  Each
piece says which of its characters a model should learn from.  A conversation is
its pieces one after the other; pieces are made row by row, so one conversation
may hold any share of all turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A marker in a text with all backslashes before it; a run of backslashes is looked at once, from its start.
CONTROL = r"(?<!\\)(\\*+</?turn)"
ESCAPED = r"(?<!\\)\\(\\*+</?turn)"
END = "\n</turn>\n"
PIECE = r"(?s)^<turn ([^>]*)>\n(.*)\n</turn>\n$"


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1")


def format_turns(turns: DataFrame, role_col: str = "role", text_col: str = "text", learn_from: str = "assistant") -> DataFrame:
    """``turns`` with ``piece`` and its span ``loss_start`` to ``loss_end`` instead of role and text.

    Positions count characters of the piece from 0, the end excluded; the span is
    empty for all roles but ``learn_from``.  A null role or text counts as empty.
    """
    role = F.coalesce(role_col, F.lit(""))
    head = F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))
    text = F.regexp_replace(F.coalesce(text_col, F.lit("")), CONTROL, r"\\$1")
    rest = [c for c in turns.columns if c not in (role_col, text_col, "piece", "loss_start", "loss_end")]
    return turns.select(*rest, F.concat(head, text, F.lit(END)).alias("piece"), F.length(head).alias("loss_start"),
                        (F.length(head) + F.when(role == learn_from, F.length(text)).otherwise(0)).alias("loss_end"))


def read_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``role``, ``text`` and ``learned``, the text under the loss mask, read from each piece."""
    learned = F.substring("piece", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return pieces.select("*", F.url_decode(F.regexp_extract("piece", PIECE, 1)).alias("role"),
                         _plain(F.regexp_extract("piece", PIECE, 2)).alias("text"), _plain(learned).alias("learned"))


def conversation_digests(pieces: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """What a reader of the formatted text gets back, per conversation.

    ``n_turns``; ``turns_sha256`` of role and text of each turn, each ended by a line
    break; ``loss_chars`` and ``loss_sha256`` of all text under the loss mask; and
    ``formatted_chars``, the length of the conversation's marked-up text.  Turns
    stand by the columns ``order``, nulls first, and ties by role and text.  Digests
    are fed turn by turn from sorted rows, so no conversation is held in memory.
    """
    read = read_pieces(pieces)
    rows = (read.select(F.col(id_col).alias("id"), *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)],
                        "role", "text", "learned", F.length("piece").cast("long").alias("chars"))
            .repartition("id").sortWithinPartitions("id", *[f"order_{i}" for i in range(len(order))], "role", "text")
            .select("id", "role", "text", "learned", "chars"))
    kind = rows.schema["id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, open_one, done = None, None, []

        def close() -> None:
            if open_one:
                n, turns, loss_chars, loss, chars = open_one
                done.append((at, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*done), [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(),
                                                                   pa.int64()])]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names=["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                                              "formatted_chars"])

        for batch in batches:
            id_type = batch.column(0).type
            for key, role, text, learned, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if open_one is None or key != at:
                    close()
                    at, open_one = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                open_one[0] += 1
                open_one[1].update(f"{role}\n{text}\n".encode())
                open_one[2] += len(learned)
                open_one[3].update(learned.encode())
                open_one[4] += chars
            if done:
                yield flush()
        close()
        if done:
            yield flush()

    return rows.mapInArrow(digest, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                           "formatted_chars long").withColumnRenamed("id", id_col)
