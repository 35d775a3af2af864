"""Reading and writing the lake's JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schemas import TERMS_HEADERS, WORKBOOK_HEADERS

# Top-level keys read from each kind of document.  Keys are matched exactly
# (case and spaces count); a missing key reads as NULL.
LEAGUE_KEYS = WORKBOOK_HEADERS + ["season"]
INVEST_KEYS = TERMS_HEADERS


def fields_schema(keys: list[str]) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType()) for k in keys])


def read_fields(document: Column, keys: list[str]) -> Column:
    """One ``from_json`` per document yielding a struct of the named keys as
    text, rather than one JSON lookup per key."""
    return F.from_json(document, fields_schema(keys))


def is_object(document: Column) -> Column:
    """True when the whole text is one JSON object.  ``json_object_keys`` tells
    objects from other values but stops at the closing brace and takes single
    quotes; as the only element of an array the text must be strict JSON."""
    alone = F.from_json(F.concat(F.lit("["), document, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.json_object_keys(document).isNotNull() & F.coalesce(F.size(alone) == 1, F.lit(False))


def object_keys(document: Column) -> Column:
    return F.json_object_keys(document)
