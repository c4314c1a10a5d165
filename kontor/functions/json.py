"""Parsing landed JSON bodies with explicit schemas.

Whether a body is valid is a matter of its syntax alone: a field of an unexpected
type is null in an otherwise parsed body, so it costs no other field or record.  Array bodies are valid exactly when ``json_array_length`` is not null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_object(body, schema: T.StructType) -> Column:
    """Struct of the body's fields; null when the body is not a valid JSON object."""
    return F.when(is_json_object(body), F.from_json(_col(body), schema))


def object_is_valid(parsed) -> Column:
    """For a struct from :func:`parse_object`: true when the body was a valid JSON object."""
    return _col(parsed).isNotNull()


def is_json_object(body) -> Column:
    """True when the body is a valid JSON object.

    Parses against a schema with no fields of the body, so the parser checks the
    syntax without building any values.
    """
    checked = F.from_json(_col(body), T.StructType([T.StructField(CORRUPT, T.StringType())]),
                          {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return checked.isNotNull() & checked[CORRUPT].isNull()


def is_json_array(body) -> Column:
    return F.json_array_length(_col(body)).isNotNull()


def parse_array_of_text(body) -> Column:
    """Array body -> array of each element's raw JSON text (null when invalid)."""
    return F.when(is_json_array(body), F.from_json(_col(body), T.ArrayType(T.StringType())))


def parse_array(body, element: T.DataType) -> Column:
    return F.when(is_json_array(body), F.from_json(_col(body), T.ArrayType(element)))


def has_key(json_text, key: str) -> Column:
    """True when the JSON object text carries ``key``, even with a null value."""
    return F.coalesce(F.array_contains(F.json_object_keys(_col(json_text)), key), F.lit(False))
