"""Flattening landed JSON replies with native expressions.

A reply body is parsed once into a ``VARIANT`` (``try_parse_json``: invalid JSON gives
NULL instead of an error) and fields are read with typed ``try_variant_get`` paths, so no
Python runs per row and no schema has to be declared up front.  Objects of objects become
``map<string, variant>`` and are exploded into one row per key; arrays become
``array<variant>`` and are exploded with their position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.parsing import PLAIN_DECIMAL

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parsed(body: Column | str) -> Column:
    """The body as a VARIANT, NULL when it is not valid JSON."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def is_json_object(body: Column | str) -> Column:
    """Whether the text is valid JSON whose top level is an object, with nothing after it.

    The parser stops at the end of the first value, so the text must also be valid inside an
    array and as a member of an object.
    """
    text = F.col(body) if isinstance(body, str) else body
    alone = parsed(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    member = parsed(F.concat(F.lit('{"b":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(text.rlike(r"^\s*\{") & alone & member, F.lit(False))


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_number(v: Column, path: str) -> Column:
    """Whether the value at ``path`` is a JSON number."""
    kind = _type_of(v, path)
    return kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")


def number(v: Column, path: str, dtype: str) -> Column:
    """The JSON number at ``path`` as ``dtype``; missing or non-numeric values give NULL."""
    return F.when(is_number(v, path), F.try_variant_get(v, path, dtype))


def number_or_numeric_text(v: Column, path: str, dtype: str) -> Column:
    """Like ``number``, but text holding a plain decimal number also counts."""
    text = F.try_variant_get(v, path, "string")
    numeric_text = (_type_of(v, path) == "STRING") & F.trim(text).rlike(PLAIN_DECIMAL)
    return F.when(is_number(v, path) | numeric_text, F.try_variant_get(v, path, dtype))


def object_entries(v: Column, path: str) -> Column:
    """The object at ``path`` as ``map<string, variant>`` (NULL when not an object)."""
    return F.try_variant_get(v, path, "map<string,variant>")


def array_elements(v: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>`` (NULL when not an array)."""
    return F.try_variant_get(v, path, "array<variant>")


def count_or_zero(collection: Column) -> Column:
    """Number of entries or elements, 0 when absent."""
    return F.when(collection.isNull(), F.lit(0)).otherwise(F.size(collection)).cast("int")


def explode_entries(df: DataFrame, v: str, path: str, key: str, value: str) -> DataFrame:
    """One row per entry of the object at ``path`` (none when absent or not an object)."""
    return df.select("*", F.explode(object_entries(F.col(v), path)).alias(key, value))


def explode_elements(df: DataFrame, v: str, path: str, pos: str, value: str) -> DataFrame:
    """One row per element of the array at ``path``, with its 0-based position."""
    return df.select("*", F.posexplode(array_elements(F.col(v), path)).alias(pos, value))
