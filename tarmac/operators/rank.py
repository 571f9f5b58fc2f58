"""Rankings: global top/bottom n and per-group lowest n.

Global rankings compile to ``TakeOrderedAndProject`` (each partition keeps its
best n, one task merges n per partition). Per-group rankings compile to a partial
and a final ``WindowGroupLimit``, so each group ships at most n rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(c) -> list[str]:
    return [c] if isinstance(c, str) else list(c)


def _ranked(df: DataFrame, order: list[Column], n: int, rank: str) -> DataFrame:
    # The limit bounds the data to n rows before the rank is numbered, so the
    # unpartitioned window below only ever sees n rows.
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def highest_n(df: DataFrame, key, value: str, n: int = 10, rank: str | None = "rank") -> DataFrame:
    """The n rows with the greatest value; ties keep the greater key (binary order)."""
    order = [F.col(value).desc()] + [F.col(k).desc() for k in _cols(key)]
    if rank is None:
        return df.orderBy(*order).limit(n)
    return _ranked(df, order, n, rank)


def lowest_n(df: DataFrame, key, value: str, n: int = 10, rank: str | None = "rank") -> DataFrame:
    """The n rows with the smallest value; ties keep the smaller key (binary order)."""
    order = [F.col(value).asc()] + [F.col(k).asc() for k in _cols(key)]
    if rank is None:
        return df.orderBy(*order).limit(n)
    return _ranked(df, order, n, rank)


def first_n_by_key(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The n smallest keys in key order (not ranked by value)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def lowest_n_per_group(df: DataFrame, group, member: str, value: str, n: int = 10,
                       rank: str = "rank") -> DataFrame:
    """For each group, the n members with the lowest value; ties to the smaller member.

    Never more than n rows per group. ``rank`` runs from 1, lowest first.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(F.col(value).asc(), F.col(member).asc())
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def collect_ranked(ranked: DataFrame, group: Sequence[str], rank: str, fields: Sequence[str],
                   name: str = "items") -> DataFrame:
    """A group's ranked members gathered into one list, best first.

    Lists are bounded by the ranking's n, so the collect never holds more than n
    items per group.
    """
    item = F.struct(F.col(rank).alias("rank"), *[F.col(f) for f in fields])
    return ranked.groupBy(*group).agg(F.array_sort(F.collect_list(item)).alias(name))
