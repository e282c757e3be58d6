"""Joins on keys where NULL is a value of its own (such as a missing region).

``left.join(right, on=[...])`` drops rows whose key is NULL.  Series keys need
NULL to match NULL, so the condition uses null-safe equality.  Spark still
plans these as equi-joins: a null-safe key becomes a (coalesced value, is-null)
pair of hash keys, so no nested-loop join is introduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                   null_safe: Sequence[str] | None = None) -> DataFrame:
    """Join on ``keys``; the ``null_safe`` ones (default: all) match NULL to NULL.

    The result keeps one copy of each key column, taken from the left side
    (from the right side for right joins, coalesced for full joins).
    """
    null_safe = list(keys) if null_safe is None else list(null_safe)
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for c in keys:
        term = (left[c].eqNullSafe(renamed[f"__r_{c}"]) if c in null_safe
                else left[c] == renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    if how in ("right", "right_outer", "rightouter"):
        keep = [F.col(f"__r_{c}").alias(c) for c in keys]
    elif how in ("full", "outer", "full_outer", "fullouter"):
        keep = [F.coalesce(left[c], F.col(f"__r_{c}")).alias(c) for c in keys]
    else:
        keep = [left[c] for c in keys]
    rest_left = [left[c] for c in left.columns if c not in keys]
    rest_right = [F.col(c) for c in renamed.columns if not c.startswith("__r_")]
    return joined.select(*keep, *rest_left, *rest_right)


def join_counted(rows: DataFrame, keys: DataFrame, key: str, count: str,
                 most_common: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with the one row that ``keys`` has for each ``key``.

    ``count`` is a column of ``keys`` with the number of ``rows`` of that key.  Keys
    that hold more than one in ``most_common`` of all rows are fewer than that
    number, so they are broadcast, and their rows stay where they are.  Only the
    others are shuffled, and none of those can fill a task.
    """
    total = keys.agg(F.sum(count)).first()[0] or 0
    common = F.col(count) * most_common > total
    hot = F.broadcast(keys.where(common))
    rest = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(keys.where(~common), key))
