"""Typing of decoded text cells by a Spark aggregate.

Decoders of container formats (zip archives, workbooks) emit every record as an array of
text cells.  The column types are then inferred in one aggregation pass over all records,
on the executors, in the way a CSV reader infers them: a column is ``int`` when every
non-empty cell is a whole number that fits, ``bigint`` when it fits in 64 bits, ``double``
when every cell is a decimal or scientific number, ``boolean`` for true/false, and
``string`` otherwise.  Cells can also carry a kind (a workbook's number or text cell), and
any text cell keeps a column a string.  Only one row of flags reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_TEXT = r"^[+-]?[0-9]+$"
FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOL_TEXT = r"^(?i)(true|false)$"


def _cell(cells: str, i: int) -> Column:
    value = F.get(F.col(cells), i)
    return F.when(value != "", value)


def _all(cond: Column, value: Column) -> Column:
    return F.coalesce(F.bool_and(value.isNull() | cond), F.lit(True))


def infer_types(
    records: DataFrame, width: int, cells: str = "cells", kinds: str | None = None
) -> list[str]:
    """SQL type names of the ``width`` cell positions of ``records``."""
    flags = []
    for i in range(width):
        v = _cell(cells, i)
        text_kind = F.lit(False) if kinds is None else F.get(F.col(kinds), i).isin("s", "str")
        flags += [
            _all(v.rlike(INT_TEXT) & v.try_cast("int").isNotNull() & ~text_kind, v),
            _all(v.rlike(INT_TEXT) & v.try_cast("bigint").isNotNull() & ~text_kind, v),
            _all(v.rlike(FLOAT_TEXT) & ~text_kind, v),
            _all(v.rlike(BOOL_TEXT) & ~text_kind, v),
            F.coalesce(F.bool_or(v.isNotNull()), F.lit(False)),
        ]
    row = records.agg(*[f.alias(f"f{n}") for n, f in enumerate(flags)]).first()
    types = []
    for i in range(width):
        is_int, is_long, is_float, is_bool, seen = row[5 * i : 5 * i + 5]
        if not seen:
            types.append("string")
        elif is_int:
            types.append("int")
        elif is_long:
            types.append("bigint")
        elif is_float:
            types.append("double")
        elif is_bool:
            types.append("boolean")
        else:
            types.append("string")
    return types


def typed_columns(names: Sequence[str], types: Sequence[str], cells: str = "cells") -> list[Column]:
    """Columns that read each cell position as its inferred type (empty text is NULL)."""
    return [
        _cell(cells, i).try_cast(t).alias(name) if t != "string" else _cell(cells, i).alias(name)
        for i, (name, t) in enumerate(zip(names, types))
    ]


def safe_names(header: Sequence[str]) -> list[str]:
    """Header names with every space replaced by an underscore; names that are then equal but for
    case are an error."""
    names = [h.replace(" ", "_") for h in header]
    lower = [n.lower() for n in names]
    clashes = sorted({n for n in names if lower.count(n.lower()) > 1})
    if clashes:
        raise ValueError(f"header names collide after replacing spaces: {clashes}")
    return names
