"""Text splitting and extraction rules of the monitor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word of a post for keyword tracking: a run of Unicode letters, digits or '_'.
NOT_WORD_CHARS = r"[^\p{L}\p{N}_]+"
# A word for word statistics: a run of Unicode letters or digits.
NOT_ALNUM_CHARS = r"[^\p{L}\p{N}]+"
HASHTAG = r"(?<![\p{L}\p{N}_])#([\p{L}\p{N}_]+)"
MENTION = r"(?<![\p{L}\p{N}_])@([A-Za-z0-9_]+)"
LINK = r"(?iU)https?://\S+"
LINK_HOST = r"(?i)^https?://([^/?#:]*)"
WHITE_SPACE_RUN = r"(?U)\s+"


def space_tokens(text: Column) -> Column:
    """Tokens split at every U+0020 and nowhere else; empty tokens are kept."""
    return F.split(text, " ", -1)


def tracking_words(text: Column) -> Column:
    """Lower-cased pieces between runs of characters that are not letters, digits or '_'."""
    return F.split(F.lower(text), NOT_WORD_CHARS, -1)


def alnum_words(text: Column) -> Column:
    """Lower-cased runs of letters or digits, empty pieces dropped."""
    return F.filter(F.split(F.lower(text), NOT_ALNUM_CHARS, -1), lambda w: F.length(w) > 0)


def hashtags(text: Column) -> Column:
    """Lower-cased hashtags, one element per occurrence."""
    return F.transform(F.regexp_extract_all(text, F.lit(HASHTAG), 1), lambda t: F.lower(t))


def mentions(text: Column) -> Column:
    """Lower-cased mentioned account names, one element per occurrence."""
    return F.transform(F.regexp_extract_all(text, F.lit(MENTION), 1), lambda t: F.lower(t))


def links(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(LINK), 0)


def link_host(link: Column) -> Column:
    return F.lower(F.regexp_extract(link, LINK_HOST, 1))


def normalised_text(text: Column) -> Column:
    """Links replaced by 'url', lower-cased, white-space runs collapsed, trimmed."""
    replaced = F.lower(F.regexp_replace(text, LINK, "url"))
    collapsed = F.regexp_replace(replaced, WHITE_SPACE_RUN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def keyword_of_term(term: Column) -> Column:
    """Tracked keyword of a raw term: white space trimmed, lower-cased, one leading '#' removed."""
    trimmed = F.regexp_replace(term, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"^#", "")
