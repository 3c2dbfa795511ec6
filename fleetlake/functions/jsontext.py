"""Typed access to JSON message bodies without a Python UDF.

``from_json`` into ``variant`` fields keeps each root value's JSON type, so a
text field can be told apart from a number (``from_json`` into ``string``
would turn the number 1 into the text "1").  Numeric readings parse into
``double`` directly, which yields null for anything that is not a JSON number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 instant: date, 'T', time, optional fraction, and Z or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"

#: Key of the hash that follows a parsed text.
MARK = "_text_hash"


def body_text(body: Column) -> Column:
    """Message body bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def json_type(value: Column) -> Column:
    """JSON type name of a variant value: STRING, BIGINT, DOUBLE, DECIMAL(p,s), OBJECT<...>, VOID...

    Null for an absent key.
    """
    return F.schema_of_variant(value)


def variant_text(value: Column) -> Column:
    """The value when it is JSON text, verbatim; null for any other JSON type or absence."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"),
                  F.variant_get(value, "$", "string"))


def iso_instant(text: Column) -> Column:
    """Parse ISO 8601 text with an explicit offset into an instant; anything else gives null."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def json_object(text: Column, fields: str) -> Column:
    """The root object of ``text`` as a struct of ``fields``; null unless ``text`` is exactly one JSON object.

    Parsed once, as the first of two elements of an array.  The second holds a
    hash of the text: it is only found in its place if the text is one JSON
    value and nothing else.  Single quotes and numbers written as text ("NaN")
    are not JSON.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.xxhash64(text)
    rows = F.from_json(F.concat(F.lit("["), text, F.lit(f', {{"{MARK}": '), mark.cast("string"), F.lit("}]")),
                       f"array<{fields.replace('struct<', f'struct<{MARK}: bigint, ', 1)}>", strict)
    # A lambda's argument is computed once, however often it is used.
    whole = F.transform(F.array(rows), lambda r: F.when((F.size(r) == 2) & (F.get(r, 1)[MARK] == mark), F.get(r, 0)))
    return F.get(whole, 0)


def json_value(text: Column) -> Column:
    """``text`` as a variant if it is exactly one JSON value without repeated keys, else null; checked like :func:`json_object`."""
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(", "), mark.cast("string"), F.lit("]")))
    whole = F.transform(F.array(pair), lambda v: F.when(F.try_variant_get(v, "$[1]", "bigint") == mark, F.variant_get(v, "$[0]", "variant")))
    return F.get(whole, 0)


def may_hold_text(text: Column, values: list[str]) -> Column:
    """False only if no JSON string in ``text`` can equal one of ``values``; a cheap test before a parse.

    A string stands in JSON as it is, unless a backslash escapes some of it.
    """
    found = F.contains(text, F.lit("\\"))
    for value in values:
        found = found | F.contains(text, F.lit(value))
    return found
