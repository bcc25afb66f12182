"""The display line of a post, as the live panel shows it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_POST = "no tweet"


def as_of_text(as_of: dt.datetime | str) -> str:
    """'yyyy-MM-dd-HH:mm' of the reading time, in UTC."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc)
    return as_of.strftime("%Y-%m-%d-%H:%M")


def post_line(screen_name: Column, text: Column, as_of: dt.datetime | str) -> Column:
    """'@<name>: <text>. <as_of>' with the text exactly as decoded."""
    return F.concat(F.lit("@"), screen_name, F.lit(": "), text, F.lit(". "), F.lit(as_of_text(as_of)))
