"""Strict JSON decoding of message payloads.

A payload is decoded once into a ``VARIANT`` (Spark's binary semi-structured
type), and every field is then read from it with an exact JSON type check: an
integer field must hold a JSON integer, a string field a JSON string.  Parsing is
strict: single quotes, cut-off documents and text after the document are rejected.

The parser stops after the first value it finds.  So a payload is parsed as the first
element of an array whose second element is the payload's hash: only a payload that is
one whole value leaves the hash in second place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the decimal JSON number types, as ``schema_of_variant`` names them.
TEXT_TYPE_PREFIX = "DECIMAL"


def parse_strict_json(value: Column) -> Column:
    """Variant of a UTF-8 JSON payload and its hash; null when empty, not UTF-8 or not strict JSON."""
    text = value.cast("string")
    usable = value.isNotNull() & (F.length(value) > 0) & F.is_valid_utf8(text)
    checked = F.concat(F.lit("["), text, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]"))
    return F.when(usable, F.try_parse_json(checked))


def _inside(path: str) -> str:
    """A path of the payload as a path of the array it was parsed in."""
    return "$[0]" + path.removeprefix("$")


def is_json_object(value: Column, parsed: Column) -> Column:
    """True when the payload is one object and nothing else."""
    whole = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(value)
    return F.coalesce(whole & value.cast("string").rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def json_type(parsed: Column, path: str) -> Column:
    """JSON type name at ``path`` ('STRING', 'BIGINT', 'VOID', ...); null when absent."""
    return F.schema_of_variant(F.variant_get(parsed, _inside(path), "variant"))


def json_string(parsed: Column, path: str) -> Column:
    """The string at ``path`` when it is a JSON string, else null."""
    return F.when(json_type(parsed, path) == "STRING", F.variant_get(parsed, _inside(path), "string"))


def json_int(parsed: Column, path: str) -> Column:
    """The integer at ``path`` when it is a JSON integer that fits 64 bits, else null."""
    return F.when(json_type(parsed, path) == "BIGINT", F.variant_get(parsed, _inside(path), "bigint"))


def json_has_key(parsed: Column, path: str) -> Column:
    """True when the key at ``path`` exists, whatever its value (JSON null included)."""
    return F.variant_get(parsed, _inside(path), "variant").isNotNull()


def json_is_object_at(parsed: Column, path: str) -> Column:
    """True when ``path`` holds a JSON object."""
    return F.coalesce(F.try_variant_get(parsed, _inside(path), "map<string,variant>").isNotNull(), F.lit(False))


def _as_written(value: Column) -> Column:
    """The digits of the payload's own numeric ``text``, of which the parser keeps only the value.

    Strings go first, all but the key, so that brackets and digits inside them don't count; then
    the nested objects and arrays, from the innermost out.
    """
    bare = F.regexp_replace(value.cast("string"), r'"(text)"(?=\s*:)|"[^"\\]*+(?:\\.[^"\\]*+)*+"', "$1")
    inside = F.regexp_replace(bare, r"^\s*\{|\}\s*$", "")
    depths = F.sequence(F.lit(0), F.regexp_count(inside, F.lit(r"[{\[]")))
    own = F.aggregate(depths, inside, lambda left, _: F.regexp_replace(left, r"[{\[][^{}\[\]]*[}\]]", ""))
    return F.try_element_at(F.regexp_extract_all(own, F.lit(r"text\s*:\s*(-?[0-9][-+.0-9eE]*)"), 1), F.lit(-1))


def json_text(value: Column, parsed: Column) -> Column:
    """The post text: a JSON string as decoded, or a JSON number with the digits it is written in."""
    path = "$.text"
    kind = json_type(parsed, path)
    number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith(TEXT_TYPE_PREFIX)
    held = F.variant_get(parsed, _inside(path), "string")
    return F.when(kind == "STRING", held).when(number, F.coalesce(_as_written(value), held))


def json_int_ids(parsed: Column, path: str) -> Column:
    """Distinct integer ``id`` values of the objects in the array at ``path``."""
    items = F.try_variant_get(parsed, _inside(path), "array<variant>")
    ids = F.transform(items, lambda item: F.when(
        F.schema_of_variant(F.variant_get(item, "$.id", "variant")) == "BIGINT",
        F.variant_get(item, "$.id", "bigint")))
    return F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))
