"""Compare the members of groups of any size, and join linked items into components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import stored

LINK = "a long, b long"
#: Sending each item to so many tasks costs less than another round of random blocks.
FEW = 8


def dealt_tasks(members: DataFrame, group: str, size: int, deal: Column) -> DataFrame:
    """``members`` with a ``task``: their group, or one of the parts a group of over ``size`` is dealt into.

    ``deal`` is a number that says which members stay together: the parts are its remainders.
    Every member has one task, so the rows grow with the members, whatever the groups' sizes.
    """
    counts = members.groupBy(group).agg(F.count("*").alias("members")).filter("members > 1")
    parts = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.col("members") / size, F.lit(1))))).cast("long")
    return members.join(counts, group).withColumn(
        "task", F.xxhash64(F.col(group), F.pmod(deal, parts))).drop("members")


def block_tasks(members: DataFrame, group: str, item: str, size: int) -> DataFrame:
    """``members`` with a ``task`` and a ``block``, so that any two members of a group share a task.

    A group of up to ``size`` members is one task. A larger one is cut into blocks, and
    each pair of blocks is a task of its own. Groups of one are left out.
    """
    counts = members.groupBy(group).agg(F.ceil(F.count("*") / size).alias("blocks"), F.count("*").alias("members"))
    block = F.pmod(F.xxhash64(item), F.col("blocks"))
    placed = members.join(counts.filter("members > 1"), group).withColumn("block", block)
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn(
        "task", F.xxhash64(F.col(group), F.least("block", "other"), F.greatest("block", "other"))).drop(
        "blocks", "members", "other", group)


def by_task(rows: DataFrame, fn: Callable[[pa.Table, np.ndarray], Iterator[dict]], schema: str) -> DataFrame:
    """Run ``fn`` on tables that hold all rows of one or more tasks, with where each task begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(parts).combine_chunks()
            task = table.column("task").to_numpy()
            for out in fn(table, np.append(np.flatnonzero(np.diff(task, prepend=task[0] - 1)), len(task))):
                yield pa.RecordBatch.from_pydict(out)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            task = batch.column("task").to_numpy()
            if not len(task):
                continue
            cut = int(np.searchsorted(task, task[-1]))
            if cut or (held and held[-1].column("task")[0].as_py() != task[0]):
                if held or cut:
                    yield from done(held + ([batch.slice(0, cut)] if cut else []))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from done(held)

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, schema)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items, the smallest item it is joined to by the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            return root


def forest(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
    """Links between ``ids`` that join the same items as the given ones, at most one per item."""
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    root = roots(len(ids), place[a], place[b])
    joined = np.flatnonzero(root != np.arange(len(ids)))
    return {"a": ids[order[joined]], "b": ids[order[root[joined]]]}


def forest_by_id(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
    """``forest`` where an id may stand in several rows."""
    distinct, place = np.unique(ids, return_inverse=True)
    return forest(distinct, place[a], place[b])


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of a batch: only what joins items stays."""
    for batch in batches:
        a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
        ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        yield pa.RecordBatch.from_pydict(forest(ids, place[:len(a)], place[len(a):]))


def components(links: DataFrame) -> DataFrame:
    """Every linked item with the smallest item it is joined to: ``node``, ``component``.

    Union-find within partitions thins the links and turns each to the smaller item. Then every item
    is linked to its smallest neighbour, and its neighbours to that, until only stars are left.
    """
    now = stored(links.repartition("a").mapInArrow(_thin, LINK), "links")
    while not _are_stars(now):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every item is linked to one smaller item at most, and that to none."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("low")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("low")))
    return not ends.groupBy("node").agg((F.min("low") < F.max("low")).alias("more")).agg(F.max("more")).first()[0]


def join_alike(members: DataFrame, group: str, features: DataFrame, compare: Callable, size: int) -> DataFrame:
    """Join the items (``rep``) of each group that ``compare`` links, as if it saw every pair of them.

    Returns ``node`` and ``component``, as ``components`` does. A group of up to ``size`` items is
    compared whole, one of up to twice as many in blocks of which any two share a task. A larger one
    is dealt into random blocks twice, and again while that still joins much. Then the items outside
    its largest part are compared with all of the group. Near copies are joined by then but for a
    few, so the rows sent grow with the group, not with its square.
    """
    members = members.select(F.col(group).alias("team"), "rep")
    counts = members.groupBy("team").agg(F.count("*").alias("members")).filter("members > 1")
    placed = stored(members.join(counts, "team").withColumn("blocks", F.ceil(F.col("members") / size)), "groups")

    def linked(tasks: DataFrame) -> DataFrame:
        return by_task(tasks.select("task", "rep").join(features, "rep"), compare, LINK)

    def deal(seed: int) -> Column:
        return F.xxhash64("team", F.lit(seed), F.pmod(F.xxhash64("rep", F.lit(seed)), F.col("blocks")))

    halves = F.ceil(2 * F.col("members") / size)
    half = F.pmod(F.xxhash64("rep"), halves)
    pairs = F.transform(F.array_remove(F.sequence(F.lit(0).cast("long"), halves - 1), half),
                        lambda other: F.xxhash64("team", F.least(half, other), F.greatest(half, other)))
    tasks = F.when(F.col("blocks") == 1, F.array(F.xxhash64("team"))).when(
        F.col("blocks") == 2, pairs).otherwise(F.array(deal(0), deal(1)))
    joined = components(linked(placed.withColumn("task", F.explode(tasks))))
    large, seed, before = placed.filter("blocks > 2"), 1, None
    while not large.isEmpty():
        parts = large.join(joined, F.col("rep") == F.col("node"), "left").select(
            "team", "rep", "blocks", F.coalesce("component", "rep").alias("part"))
        sizes = parts.groupBy("team", "part").agg(F.count("*").alias("n")).groupBy("team").agg(
            F.max_by("part", F.struct("n", "part")).alias("main"), (F.sum("n") - F.max("n")).alias("outside"))
        open_ = sizes.filter("outside > 0").withColumn("strips", F.ceil(F.col("outside") / size))
        parts = stored(parts.join(open_, "team"), "parts")
        sent = parts.agg(F.sum("strips"), F.count("*")).first()
        if not sent[1]:
            break
        stars = joined.filter("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        if sent[0] > FEW * sent[1] and (before is None or 2 * sent[0] <= before):
            before, seed = sent[0], seed + 1
            joined = components(linked(parts.withColumn("task", deal(seed))).unionByName(stars))
            continue
        # Every item meets every strip of those outside, in the task of its own block.
        home, strip = (F.pmod(F.xxhash64("rep", F.lit(-1)), F.col(c)) for c in ("blocks", "strips"))
        each = [F.explode(F.sequence(F.lit(0).cast("long"), F.col(c) - 1)) for c in ("strips", "blocks")]
        inside = parts.withColumn("home", home).withColumn("strip", each[0])
        outside = parts.filter("part != main").withColumn("strip", strip).withColumn("home", each[1])
        tasks = inside.unionByName(outside).select(F.xxhash64("team", "home", "strip").alias("task"), "rep").distinct()
        return components(linked(tasks).unionByName(stars))
    return joined
