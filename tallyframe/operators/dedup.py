"""Keeping one row per key.

Raw exports repeat rows: exact copies, resent lines, and several exported states of one
order.  Both operators here are a single ``groupBy(keys).agg(max(struct(...)))``: the
struct puts the preference columns first, so ``max`` picks the preferred row (NULL counts
as smaller than any value), and the remaining columns break any further tie, which makes
the choice deterministic.  Being an aggregate, the work is combined map-side before the
shuffle, so a key that holds a large share of the table (a hot group of copies) is reduced
on every partition instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACKED = "_kept"


def keep_preferred(df: DataFrame, keys: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``prefer`` values, compared in order,
    NULL smallest.  Output columns keep the input order."""
    keys, prefer = list(keys), list(prefer)
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    packed = F.max(F.struct(*[F.col(c) for c in prefer + rest])).alias(_PACKED)
    return df.groupBy(*keys).agg(packed).select(
        *[F.col(c) if c in keys else F.col(f"{_PACKED}.{c}").alias(c) for c in df.columns]
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str = "updated_at") -> DataFrame:
    """The current state per key: the row with the greatest ``time_col``."""
    return keep_preferred(df, keys, [time_col])
