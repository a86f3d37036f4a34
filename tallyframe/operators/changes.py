"""Row changes as DataFrame-to-DataFrame functions: delete, update and merge (upsert).

These compute the rows a table holds after a change; ``tables.versioned`` stores the result
as a new version.  Semantics follow SQL DML:

* a predicate that is NULL neither deletes nor updates a row;
* every assignment of an update reads the old row;
* a merge replaces matched target rows (source NULLs overwrite), inserts unmatched source
  rows (NULL keys included, since NULL never matches) and keeps unmatched target rows.  It
  fails when several source rows match one target row.

A merge is a left join (target rows with their source row) and an anti join (source rows
without a target row).  Adaptive execution splits a hot key in both; it can't in a full outer
join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MergeConflict(ValueError):
    """Several source rows match the same target row."""


def _hit(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows that remain after deleting those where ``condition`` is true."""
    return df.filter(~_hit(condition))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows after ``SET column = expression`` where ``condition`` is true.

    Assigned values are cast to the column's type.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    unknown = [c for c in assignments if c not in types]
    if unknown:
        raise ValueError(f"cannot update unknown columns {unknown}")
    hit = _hit(condition)
    return df.withColumns(
        {c: F.when(hit, expr.cast(types[c])).otherwise(F.col(c)) for c, expr in assignments.items()}
    )


def copies_changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every distinct row that one table has more copies of than the other: ``copies_before`` and ``copies_after``.

    Rows are compared as wholes, NULLs being equal, so no key is needed.  Copies are counted on every
    partition before the shuffle; the two tables are never joined.
    """
    both = before.select("*", F.lit(1).alias("_c_before"), F.lit(0).alias("_c_after")).unionByName(
        after.select("*", F.lit(0).alias("_c_before"), F.lit(1).alias("_c_after"))
    )
    counts = both.groupBy(*before.columns).agg(
        F.sum("_c_before").alias("copies_before"), F.sum("_c_after").alias("copies_after")
    )
    return counts.where("copies_before != copies_after")


ColumnRef = Callable[[str], Column]


def _t(c: str) -> str:
    return f"_mt_{c}"


def _s(c: str) -> str:
    return f"_ms_{c}"


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    """Join condition: equal keys, with ``null_safe`` also where both are NULL."""
    pairs = [(left[k], right[k]) for k in keys]
    return reduce(and_, (a.eqNullSafe(b) if null_safe else a == b for a, b in pairs))


def assert_single_match(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> None:
    """Raise ``MergeConflict`` when one target row is matched by several source rows."""
    src_keys = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m_n")).filter("_m_n > 1")
    tgt_keys = target.select(*keys).distinct()
    dupes = src_keys.join(tgt_keys, same_keys(src_keys, tgt_keys, keys, null_safe), "left_semi")
    if dupes.limit(1).count():
        raise MergeConflict(f"several source rows match one target row on {list(keys)}")


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: str | Sequence[str] | None = "all",
    insert: str | Sequence[str] | None = "all",
    matched_if: Callable[[ColumnRef, ColumnRef], Column] | None = None,
    null_safe: bool = False,
    check: bool = True,
) -> DataFrame:
    """Rows of ``target`` after merging ``source`` on equal ``keys``.

    ``update`` lists the columns a matched row takes from the source (``"all"``: every
    column; ``None``: matched rows are left alone).  ``insert`` lists the columns an
    unmatched source row brings (others are NULL; ``None``: nothing is inserted).
    ``matched_if(target, source)`` optionally restricts which matched rows are updated, for
    example only when the source row is newer.  ``null_safe`` makes NULL keys match each
    other.
    """
    keys = list(keys)
    cols = target.columns
    types = {f.name: f.dataType for f in target.schema.fields}
    missing = [k for k in keys if k not in cols or k not in source.columns]
    if missing:
        raise ValueError(f"merge keys {missing} must be columns of both sides")
    upd = cols if update == "all" else list(update or [])
    ins = cols if insert == "all" else list(insert or [])
    unknown = [c for c in set(upd) | set(ins) if c not in source.columns or c not in types]
    if unknown:
        raise ValueError(f"merge assigns unknown columns {unknown}")
    if check:
        assert_single_match(target, source, keys, null_safe)

    t = target.select(*[F.col(c).alias(_t(c)) for c in cols])
    s = source.select(
        *[F.col(c).cast(types[c]).alias(_s(c)) for c in source.columns if c in types],
        F.lit(True).alias("_ms"),
    )
    pairs = [(F.col(_t(k)), F.col(_s(k))) for k in keys]
    same = reduce(and_, (a.eqNullSafe(b) if null_safe else a == b for a, b in pairs))
    matched = F.col("_ms").isNotNull()
    if matched_if is not None:
        matched = matched & _hit(matched_if(lambda c: F.col(_t(c)), lambda c: F.col(_s(c))))
    merged = t.join(s, same, "left").select(
        *[
            (F.when(matched, F.col(_s(c))).otherwise(F.col(_t(c))) if c in upd else F.col(_t(c))).alias(c)
            for c in cols
        ]
    )
    if not ins:
        return merged
    new = s.join(t, same, "left_anti").select(
        *[(F.col(_s(c)) if c in ins else F.lit(None).cast(types[c])).alias(c) for c in cols]
    )
    return merged.unionByName(new)
