"""Near-duplicate embeddings by nearest-neighbour descent.

Equal vectors form a class and are compared once. A neighbour graph starts from random
hyperplanes that throw alike vectors into small buckets. Each round then introduces the
neighbours of every vector to each other, and each keeps the best it has met, until hardly
any new neighbour turns up. Only neighbours above ``FLOOR`` are kept: two vectors that
link to a third are never less alike than that.

Large buckets are cut by further hyperplanes, and what these leave together, like the followers
of a popular vector, is dealt into parts at random: each vector is sent once, not once per part,
and the next rounds bring together what was parted.

A list may be full of links (saturated), so lists are not the answer yet. Every link met is
joined by union-find, and each component is compared completely, in large blocks, which
enlarges saturated lists to all their links. Two vectors without other neighbours can only
meet in a bucket, so there are as many sets of hyperplanes as that takes, more for larger
tables. An audit compares a sample of vectors with all others, and one of those outside large
components; while too many of them miss a link, more hyperplanes are drawn.

Vectors that are null, empty, zero, or hold null or non-finite components link with
nothing, as do vectors of different lengths. Repeated rows of one id count as one vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored
from tarmac.llm.groups import block_tasks, by_task, components, dealt_tasks, forest_by_id

FLOOR = 0.8
BLOCK = 4096
FINER = 16
MET = "a long, b long, cosine double"


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1 as packed doubles; null if they can't be compared."""
    for batch in batches:
        units = []
        for value in batch.column("vector").to_pylist():
            v = np.array([np.nan if x is None else x for x in value or ()], np.float64)
            top = np.abs(v).max(initial=0)
            good = np.isfinite(v).all() and top > 0
            v = v / top if good else v
            units.append((v / np.sqrt(v @ v)).tobytes() if good else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(units, pa.binary())], names=["vec_id", "unit"])


def _matrices(table: pa.Table, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Where each task begins and the cosines between its vectors."""
    units = table.column("unit").to_pylist()
    for s, e in zip(starts[:-1], starts[1:]):
        x = np.frombuffer(b"".join(units[s:e])).reshape(e - s, -1)
        yield s, x @ x.T


def _meet(neighbours: int, threshold: float):
    """Each task's vectors meet: the best neighbours of each, and links that join the same vectors."""

    def meet(table: pa.Table, starts: np.ndarray) -> Iterator[dict]:
        ids = table.column("rep").to_numpy()
        for s, cosine in _matrices(table, starts):
            own = ids[s:s + len(cosine)]
            cosine[own[:, None] == own] = -2
            k = min(neighbours, len(own) - 1)
            if k < 1:
                continue
            best = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            value = np.take_along_axis(cosine, best, 1)
            row, column = np.nonzero(value >= FLOOR)
            i, j = np.nonzero(np.triu(cosine >= threshold, 1))
            links = forest_by_id(own, i, j)
            yield {"a": np.concatenate([own[row], links["a"]]),
                   "b": np.concatenate([own[best[row, column]], links["b"]]),
                   "cosine": np.concatenate([value[row, column], np.full(len(links["a"]), threshold)])}

    return meet


def _best(met: DataFrame, neighbours: int) -> DataFrame:
    """The best neighbours of each vector among all it has met."""
    once = met.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    nth = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return once.withColumn("nth", nth).filter(F.col("nth") <= neighbours).drop("nth")


def _buckets(reps: DataFrame, tables: int, bits: int, seed: int) -> DataFrame:
    """Each vector's bucket in each of ``tables`` sets of random hyperplanes.

    ``finer`` tells on which sides of ``FINER`` further hyperplanes the vector lies.
    """

    def throw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            names, finer = [], []
            for unit in batch.column("unit").to_pylist():
                x = np.frombuffer(unit)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng([seed, len(x)]).normal(size=(len(x), tables * (bits + FINER)))
                above = (x @ planes[len(x)] > 0).reshape(tables, bits + FINER)
                names += [f"{len(x)} {t} {side.tobytes().hex()}"
                          for t, side in enumerate(np.packbits(above[:, :bits], axis=1))]
                finer.append(above[:, bits:] @ (1 << np.arange(FINER)))
            yield pa.RecordBatch.from_pydict({
                "rep": np.repeat(batch.column("rep").to_numpy(), tables), "bucket": names,
                "finer": np.concatenate(finer) if finer else np.zeros(0, np.int64)})

    return reps.select("rep", "unit").mapInArrow(throw, "rep long, bucket string, finer long")


def tables_needed(bits: int, threshold: float, unmet: float = 1e-4) -> int:
    """Sets of ``bits`` hyperplanes after which two vectors with a cosine of ``threshold`` have
    shared no bucket with a chance of ``unmet`` at most."""
    share = (1 - math.acos(min(threshold, 1.0)) / math.pi) ** bits
    return math.ceil(math.log(unmet) / math.log1p(-min(share, 0.999)))


def _missed(reps: DataFrame, joined: DataFrame, threshold: float, sample: int, seed: int, crowd: int = 64) -> float:
    """The share of sampled vectors with links that miss one, as its other end is in another component.

    The higher share of two samples: of all vectors, and of those in no component of more than
    ``crowd``. A sample grows up to 16 times while few of its vectors have links.
    """
    large = joined.groupBy("component").count().filter(F.col("count") > crowd).select("component")
    crowded = joined.join(large, "component").select(F.col("node").alias("rep"))
    return max(_missed_of(pool, reps, joined, threshold, sample, seed)
               for pool in (reps, reps.join(crowded, "rep", "left_anti")))


def _missed_of(pool: DataFrame, reps: DataFrame, joined: DataFrame, threshold: float, sample: int, seed: int) -> float:
    size = sample
    while True:
        asked = pool.orderBy(F.xxhash64("rep", F.lit(seed)), "rep").limit(size).select("rep", "unit").collect()
        links = _links_of([(r.rep, bytes(r.unit)) for r in asked], reps, threshold)
        of = [joined.select(F.col("node").alias(c), F.col("component").alias(f"{c}_component")) for c in ("x", "q")]
        found = F.coalesce(F.col("x_component") == F.col("q_component"), F.lit(False))
        row = links.join(of[0], "x", "left").join(of[1], "q", "left").groupBy("q").agg(
            F.bool_and(found).alias("whole")).agg(F.count("*").alias("all"), F.count_if(~F.col("whole")).alias("missed")).first()
        if row.all >= sample // 4 or len(asked) < size or size >= 16 * sample:
            return row.missed / row.all if row.all else 0.0
        size *= 4


def _links_of(asked: list[tuple[int, bytes]], reps: DataFrame, threshold: float) -> DataFrame:
    """All links of the vectors ``asked`` for: q, one of them, and x, the other end."""
    shared = reps.sparkSession.sparkContext.broadcast(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = {len(u) for _, u in shared.value}
        for batch in batches:
            ids, units = batch.column("rep").to_numpy(), batch.column("unit").to_pylist()
            for size in sizes:
                here = [i for i, u in enumerate(units) if len(u) == size]
                own = [(r, u) for r, u in shared.value if len(u) == size]
                x = np.frombuffer(b"".join(units[i] for i in here)).reshape(len(here), size // 8)
                for at in range(0, len(own), 512):
                    few = own[at:at + 512]
                    q = np.frombuffer(b"".join(u for _, u in few)).reshape(len(few), size // 8)
                    i, j = np.nonzero(x @ q.T >= threshold)
                    yield pa.RecordBatch.from_pydict({"x": ids[here][i], "q": np.array([r for r, _ in few], np.int64)[j]})

    return reps.select("rep", "unit").mapInArrow(search, "x long, q long").filter("x != q")


def _count(threshold: float, strip: int = 512):
    """How many vectors each one links to within a task; a pair counts in one task only."""

    def count(table: pa.Table, starts: np.ndarray) -> Iterator[dict]:
        ids, block = (table.column(c).to_numpy() for c in ("rep", "block"))
        copies, units = table.column("copies").to_numpy().astype(np.float64), table.column("unit")
        for s, e in zip(starts[:-1], starts[1:]):
            x = np.frombuffer(b"".join(units[s:e].to_pylist())).reshape(e - s, -1)
            own, links = copies[s:e], np.zeros(e - s)
            first = block[s:e] == block[s]
            left = np.flatnonzero(first)
            right = left if first.all() else np.flatnonzero(~first)
            other = x[right].T
            for at in range(0, len(left), strip):
                few = left[at:at + strip]
                linked = x[few] @ other >= threshold
                if right is left:
                    linked[np.arange(len(few)), np.arange(at, at + len(few))] = False
                else:
                    links[right] += own[few] @ linked
                links[few] += linked @ own[right]
            yield {"rep": ids[s:e], "links": links.astype(np.int64)}

    return count


def near_vectors(vectors: DataFrame, threshold: float = 0.95, neighbours: int = 16, tables: int = 12,
                 bucket: int = 64, most_missed: float = 0.01, sample: int = 512, seed: int = 11) -> DataFrame:
    """Per vector of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept."""
    units = stored(vectors.select("vec_id", F.col("embedding").alias("vector")).mapInArrow(
        _unit, "vec_id long, unit binary"), "units")
    reps = stored(units.filter("unit IS NOT NULL").groupBy("unit").agg(
        F.min("vec_id").alias("rep"), F.countDistinct("vec_id").alias("copies")).dropDuplicates(["rep"]), "classes")
    bits = max(1, math.ceil(math.log2(max(reps.count(), 1) / bucket))) if not reps.isEmpty() else 1
    tables = max(tables, tables_needed(bits, threshold))

    met = None
    while True:
        thrown = dealt_tasks(_buckets(reps, tables, bits, seed), "bucket", 4 * bucket, F.col("finer")).select("task", "rep")
        tasks = dealt_tasks(thrown.withColumnRenamed("task", "bucket"), "bucket", 4 * bucket, F.xxhash64("rep"))
        start = by_task(tasks.join(reps, "rep"), _meet(neighbours, threshold), MET)
        met = stored(start if met is None else start.unionByName(met), "met")
        graph, total, turn = stored(_best(met, neighbours), "graph"), 0, 0
        while (now := graph.agg(F.sum("cosine")).first()[0] or 0) > 1.001 * total:
            total, turn = now, turn + 1
            both = graph.select("a", "b").unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
            around = both.unionByName(both.select("a", F.col("a").alias("b"))).distinct().withColumnRenamed("b", "rep")
            tasks = dealt_tasks(around, "a", 4 * bucket, F.xxhash64("rep", F.lit(turn)))
            new = stored(by_task(tasks.join(reps, "rep"), _meet(neighbours, threshold), MET).distinct(), "met")
            met = met.unionByName(new)
            graph = stored(_best(graph.unionByName(new), neighbours), "graph")
        joined = stored(components(met.filter(F.col("cosine") >= threshold).select("a", "b")), "components")
        if _missed(reps, joined, threshold, sample, seed) <= most_missed:
            break
        tables, seed = 2 * tables, seed + 1

    tasks = block_tasks(joined.withColumnRenamed("node", "rep"), "component", "rep", BLOCK)
    counted = by_task(tasks.join(reps, "rep"), _count(threshold), "rep long, links long").groupBy("rep").agg(
        F.sum("links").alias("links"))
    answer = reps.join(counted, "rep", "left").join(joined, F.col("rep") == F.col("node"), "left").select(
        F.col("unit").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "rep").alias("component"))
    return units.join(answer, F.col("unit") == F.col("class"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def link_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings whose cosine is 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
