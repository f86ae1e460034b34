"""Tolerant JSON access through Spark's VARIANT type.

Saved responses are dirty: nodes may have the wrong JSON type, keys may be
absent or explicitly null, and bodies may be truncated. Parsing once into a
VARIANT keeps valid siblings of a bad node, and lets callers tell an absent key
from an explicit null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_object(body: Column) -> Column:
    """The body as a VARIANT when it is a JSON object, else NULL."""
    return F.when(body.rlike(r"^[ \t\r\n]*\{"), F.try_parse_json(body))


def is_object(v: Column) -> Column:
    """True when the VARIANT node is a JSON object."""
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))


def field(v: Column, path: str, type_: str) -> Column:
    """Typed value at ``path``; NULL when absent, null or not convertible."""
    return F.try_variant_get(v, path, type_)


def node(v: Column, path: str) -> Column:
    """The VARIANT node at ``path``; SQL NULL when absent, a variant null when null."""
    return F.try_variant_get(v, path, "variant")


def array_at(v: Column, path: str) -> Column:
    """The JSON array at ``path`` as ``array<variant>``; empty when absent or not an array."""
    return F.coalesce(F.try_variant_get(v, path, "array<variant>"),
                      F.array().cast("array<variant>"))


def absent_default(v: Column, path: str, type_: str, default) -> Column:
    """``default`` when the key is absent, NULL when it is an explicit null."""
    return F.when(node(v, path).isNull(), F.lit(default)).otherwise(field(v, path, type_))


def as_date(text: Column) -> Column:
    """ISO date text as a DATE; NULL when absent or invalid."""
    return F.try_to_date(text, "yyyy-MM-dd")
