"""Grouped aggregates. All are decomposable, so Spark combines map side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose given columns are all non-NULL (NULL keys never form a group)."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def keep_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows for which ``cond`` holds, tested after their columns are computed.

    Catalyst pushes a plain filter below the record parsing, where it would repeat the
    parse for every test. The explode of NULL yields no row and stays where it is. On a
    stored table use a plain filter, which prunes partitions.
    """
    return df.select("*", F.explode(F.when(cond, F.array(F.lit(True)))).alias("_keep")).drop("_keep")


def groups_where(agg: DataFrame, keys: Sequence[str], cond: Column | None = None) -> DataFrame:
    """Aggregated groups whose key parts are all non-NULL (and ``cond`` holds).

    Written as one conditional expression on purpose: Catalyst splits a plain
    conjunction and pushes the key tests below the aggregate into the record
    parsing, where they would re-evaluate the parse for every row. On
    aggregated rows the test is cheap.
    """
    missing = None
    for k in keys:
        missing = F.col(k).isNull() if missing is None else missing | F.col(k).isNull()
    keep = F.lit(True) if cond is None else cond
    return agg.where(F.when(missing, F.lit(False)).otherwise(keep))


def count_by_key(df: DataFrame, keys, name: str = "flights") -> DataFrame:
    """Rows per key; rows with a NULL key part are left out."""
    keys = _keys(keys)
    return groups_where(df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)), keys)


def mean_by_key(df: DataFrame, keys, measure: str, mean: str = "mean_delay",
                measured: str | None = None) -> DataFrame:
    """Arithmetic mean of ``measure`` per key, every row weighted equally.

    Rows whose measure is NULL add to neither the sum nor the count; groups with
    a NULL key part or no measured row are dropped. ``measured`` names an
    optional count column.
    """
    keys = _keys(keys)
    n = measured or "_measured"
    agg = df.groupBy(*keys).agg(F.count(measure).alias(n), F.avg(measure).alias(mean))
    agg = groups_where(agg, keys, F.col(n) > 0)
    return agg if measured else agg.drop(n)


def mean_with_min_count(df: DataFrame, keys, measure: str, m: int = 100,
                        mean: str = "mean_delay", measured: str = "measured") -> DataFrame:
    """:func:`mean_by_key` for groups with at least ``m`` measured rows."""
    keys = _keys(keys)
    agg = df.groupBy(*keys).agg(F.count(measure).alias(measured), F.avg(measure).alias(mean))
    return groups_where(agg, keys, F.col(measured) >= max(m, 1))


def latest_by_key(df: DataFrame, keys, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (then greatest values) wins.

    ``max`` over a struct is a decomposable aggregate, so a hot key is reduced
    map side instead of being sorted in one task as a window would. ``values`` may
    name order columns too, to keep them.
    """
    keys = _keys(keys)
    fields = list(order) + [v for v in values if v not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col("_best")[v].alias(v) for v in values]))
