"""Decoding of message bodies.

A body is UTF-8 JSON. An array whose members are objects or null decodes to
its members; a lone object counts as a one-element array; anything else
(truncated text, text after the document, ``null``, empty text, an array
holding a bare number) decodes to null and lands no rows. Fields are read with the fixed payload schema:
text fields keep a JSON number as it is written, a price that is neither a JSON
number nor the quoted name of a special number (NaN, an infinity) becomes null,
extra fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickflow.schemas import PAYLOAD

# Options of the JSON reader for payloads: bare NaN and Infinity are numbers.
PAYLOAD_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}
# Follows the body in an array of two, which only parses so when the body is one complete document.
_END = "end of body"
# A text field's number. Put in quotes, it is read as written; the reader would give 1.50 as 1.5.
_NUMBER_AS_TEXT = r'("(?:id|symbol|name|last_updated)"\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: Column | str, schema: ArrayType = PAYLOAD) -> Column:
    """Binary or text body to an array of structs: id, symbol, name, current_price, last_updated, or the fields of ``schema``."""
    text = _col(value).cast("string")
    followed = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<string>", PAYLOAD_JSON_OPTIONS)
    members = F.from_json(F.regexp_replace(text, _NUMBER_AS_TEXT, '$1"$2"'), schema, PAYLOAD_JSON_OPTIONS)
    return F.when((F.size(followed) == 2) & (F.get(followed, F.lit(1)) == _END), members)


def payload_shape(value: Column | str, decoded: Column | None = None) -> Column:
    """How a body decodes: 'array', 'empty', 'object' or 'unreadable'. ``decoded`` saves decoding it again."""
    text = _col(value).cast("string")
    decoded = decode_payload(value) if decoded is None else decoded
    return (
        F.when(decoded.isNull(), F.lit("unreadable"))
        .when(text.rlike(r"^\s*\{"), F.lit("object"))
        .when(F.size(decoded) == 0, F.lit("empty"))
        .otherwise(F.lit("array"))
    )
