"""Hard negatives: vectors of another label that score high, yet clearly below a positive.

Scores are inner products of vectors of whole numbers, so they are exact and ties are real.
For each anchor the best vectors of its own label are its positives. For each positive, the
best vectors of other labels are taken whose score lies within two shares of the positive's.

All vectors are placed in a tree. A node has several split points, and a vector goes to the
part of the nearest one. Each split point keeps the range of its distances to the vectors
of every part. A search asks for scores within a window, which is a ring of distances
around the anchor; a part is passed over if, seen from any split point, its range doesn't
meet the ring. The vectors of the parts that remain are compared exactly.

Split points come from a sample of ``SAMPLE`` vectors at most; every vector is placed,
measured and searched. The sample also gives each anchor a first bound on its best scores.
Large parts are divided into blocks of ``BLOCK`` vectors, and anchors travel in groups, so
no task gets more than a block and a group, however many vectors are equal.

Rows take no part if the label, the id or the vector is null, or a component is null or not
finite. Of rows that share an id, the one with the smallest label, then vector, takes part.
Shorter vectors are continued with zeros. Without two labels there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored

SAMPLE = 4096
BLOCK = 16384
#: Anchors compared with a block at once, and anchors in a group.
ROWS, GROUP = 256, 4096
PLACED = "vec_id long, label long, packed binary, leaf int"
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


@dataclass
class Node:
    """Split points, the parts around them, and how far each split point is from each part."""

    points: np.ndarray
    leaves: list[int]
    children: list[Node | None]
    near: np.ndarray = field(default=None)
    far: np.ndarray = field(default=None)


@dataclass(frozen=True)
class Mining:
    """How many positives and negatives to take, and the window in percent of a positive's score."""

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90


def pack(vectors: np.ndarray) -> list[bytes]:
    return [v.tobytes() for v in np.ascontiguousarray(vectors, np.float64)]


def unpack(packed: pd.Series, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), dim)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


def split_points(vectors: np.ndarray, count: int) -> np.ndarray:
    """``count`` of ``vectors``, each the farthest from those taken before; equal ones are taken once."""
    chosen = [0]
    gap = distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < count and gap.max() > 1e-6:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


def grow(sample: np.ndarray, share: float, width: int = 16) -> tuple[Node | None, int]:
    """A tree whose leaves hold about ``BLOCK`` vectors, and its number of leaves.

    ``share`` is the number of vectors that one of the sample stands for.
    """
    leaves = 0

    def node(part: np.ndarray) -> Node | None:
        nonlocal leaves
        points = split_points(part, width) if len(part) > width else part[:0]
        if len(points) < 2:
            return None
        nearest = distances(part, points).argmin(1)
        made = Node(points, [0] * len(points), [None] * len(points))
        for i in range(len(points)):
            mine = part[nearest == i]
            made.children[i] = node(mine) if len(mine) * share > BLOCK else None
            if made.children[i] is None:
                made.leaves[i] = leaves
                leaves += 1
        return made

    root = node(sample)
    return root, max(leaves, 1)


def nodes(root: Node | None) -> list[Node]:
    """All nodes below ``root``, in a fixed order."""
    return [] if root is None else [root] + [n for child in root.children for n in nodes(child)]


def place(vectors: np.ndarray, root: Node | None) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
    """The leaf of every vector, and per node and part the least and greatest distances to the split points."""
    leaf, ranges = np.zeros(len(vectors), np.int32), []
    at = {id(n): i for i, n in enumerate(nodes(root))}

    def down(node: Node | None, rows: np.ndarray) -> None:
        if node is None or not len(rows):
            return
        to = distances(vectors[rows], node.points)
        nearest = to.argmin(1)
        for i, child in enumerate(node.children):
            mine = nearest == i
            if mine.any():
                ranges.append((at[id(node)], i, to[mine].min(0), to[mine].max(0)))
                leaf[rows[mine]] = node.leaves[i]
                down(child, rows[mine])

    down(root, np.arange(len(vectors)))
    return leaf, ranges


def reached(anchors: np.ndarray, root: Node | None, longest: float, low: np.ndarray,
            high: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Anchors (as row numbers) and a leaf that may hold a score from ``low`` to ``high``.

    ``longest`` is the greatest length of any vector; the shortest may have length 0.
    """
    own = (anchors ** 2).sum(1)
    slack = 1e-6 * (own + longest ** 2 + 1)
    outer = np.sqrt(np.maximum(own + longest ** 2 - 2 * low + slack, 0))
    inner = np.sqrt(np.maximum(own - 2 * high - slack, 0))
    edge = np.sqrt(slack)

    def down(node: Node, rows: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        to = distances(anchors[rows], node.points)
        for i, child in enumerate(node.children):
            least = np.maximum(to - node.far[:, i], node.near[:, i] - to).max(1)
            most = (to + node.far[:, i]).min(1)
            alive = rows[(least <= outer[rows] + edge[rows]) & (most >= inner[rows] - edge[rows])]
            if len(alive) and child is None:
                yield alive, node.leaves[i]
            elif len(alive):
                yield from down(child, alive)

    if root is None:
        yield np.arange(len(anchors)), 0
    else:
        yield from down(root, np.arange(len(anchors)))


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id, best first."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:count]]


def _window(score: int, mining: Mining) -> tuple[int, int]:
    """The whole scores from ``low`` to ``high`` percent of a positive's score."""
    return -(-mining.low * score // 100), mining.high * score // 100


@dataclass
class Index:
    """The placed vectors and what tasks need to search them."""

    rows: DataFrame
    root: Node | None
    dim: int
    longest: float
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]
    #: The number of vectors of each leaf.
    sizes: list[int]


def build_index(vectors: DataFrame) -> Index:
    """Place every vector (vec_id, label, vector of whole numbers) in a tree."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", F.col("label").cast("long").alias("label"),
                            F.col("vector").cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    usable = stored(usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("of")).select(
        "vec_id", "of.*"), "usable_vectors")
    n, dim, longest = usable.agg(
        F.count(F.lit(1)), F.max(F.size("vector")),
        F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()
    dim = max(dim or 0, 1)
    drawn = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    sample = np.zeros((len(drawn), dim))
    for row, values in zip(sample, drawn):
        row[:len(values.vector)] = values.vector
    root, leaves = grow(sample, n / max(len(drawn), 1))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            values = np.zeros((len(part), dim))
            for row, vector in zip(values, part.vector):
                row[:len(vector)] = vector
            yield pd.DataFrame({"vec_id": part.vec_id, "label": part.label, "packed": pack(values),
                                "leaf": place(values, root)[0]})

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for node, i, near, far in place(unpack(part.packed, dim), root)[1]:
                yield pd.DataFrame({"node": node, "part": i, "point": np.arange(len(near)), "near": near, "far": far})

    rows = stored(usable.mapInPandas(packed, PLACED), "placed_vectors")
    for node in nodes(root):
        k = len(node.points)
        node.near, node.far = np.full((k, k), np.inf), np.full((k, k), -np.inf)
    every = nodes(root)
    ranges = rows.select("packed").mapInPandas(measured, "node int, part int, point int, near double, far double")
    for r in ranges.groupBy("node", "part", "point").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
        every[r.node].near[r.point, r.part], every[r.node].far[r.point, r.part] = r.near, r.far
    sizes = [0] * leaves
    for r in rows.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).collect():
        sizes[r.leaf] = r.n
    return Index(rows, root, dim, longest or 0.0,
                 (np.array([r.vec_id for r in drawn]), np.array([r.label for r in drawn]), sample), sizes)


def _search(index: Index, anchors: DataFrame, n_anchors: int, mining: Mining, negatives: bool) -> DataFrame:
    """The best rows of each block for each anchor (or anchor and positive): columns ``FOUND``.

    Anchors carry ``wanted``: nothing, or the ids and scores of their positives.
    """
    dim, root, longest = index.dim, index.root, index.longest
    sample_ids, sample_labels, sample = index.sample
    blocks = [-(-size // BLOCK) for size in index.sizes]
    groups = -(-n_anchors // GROUP)
    count = mining.negatives if negatives else mining.positives

    def windows(wanted: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Positive's id and score, lowest and highest wanted score."""
        return [(i, s, *_window(s, mining)) for i, s in zip(wanted[::2], wanted[1::2])]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for start in range(0, len(part), ROWS):
                some = part.iloc[start:start + ROWS].reset_index(drop=True)
                values = unpack(some.packed, dim)
                scores = values @ sample.T
                low, high = np.full(len(some), -np.inf), np.full(len(some), np.inf)
                for i, (own, label, wanted) in enumerate(zip(some.vec_id, some.label, some.wanted)):
                    usable = (sample_ids != own) & ((sample_labels != label) if negatives else (sample_labels == label))
                    known = np.sort(scores[i][usable])[::-1]
                    if negatives:
                        # In each window, the sample's count-th best score is a lower bound already.
                        bounds = [(np.append(known[known <= b][:count], -np.inf), a, b) for _, _, a, b in windows(wanted)
                                  if a <= b]
                        low[i] = min((max(k[count - 1], a) if len(k) > count else a for k, a, _ in bounds),
                                     default=np.inf)
                        high[i] = max((b for *_, b in bounds), default=-np.inf)
                    elif len(known) >= count:
                        low[i] = known[count - 1]
                asked = low <= high
                rows = np.flatnonzero(asked)
                for alive, leaf in reached(values[rows], root, longest, low[rows], high[rows]):
                    for block in range(blocks[leaf]):
                        yield some.iloc[rows[alive]].assign(leaf=leaf, block=block)

    def compare(key: tuple, asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        ids, labels, values = rows.vec_id.to_numpy(), rows.label.to_numpy(), unpack(rows.packed, dim)
        out = []
        for start in range(0, len(asking) if len(rows) else 0, ROWS):
            some = asking.iloc[start:start + ROWS]
            table = unpack(some.packed, dim) @ values.T
            for scores, own, label, wanted in zip(table, some.vec_id, some.label, some.wanted):
                usable = np.flatnonzero((ids != own) & ((labels != label) if negatives else (labels == label)))
                for positive, score, low, high in windows(wanted) if negatives else [(own, 0, -np.inf, np.inf)]:
                    within = usable[(scores[usable] >= low) & (scores[usable] <= high)]
                    at = within[best(scores[within], ids[within], count)]
                    out.append((np.full(len(at), own), np.full(len(at), positive), np.full(len(at), score),
                                ids[at], scores[at].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 5
        return pd.DataFrame(dict(zip(("anchor_id", "positive_id", "positive_score", "vec_id", "score"), columns)))

    asking = anchors.select("vec_id", "label", "packed", "wanted").mapInPandas(
        route, "vec_id long, label long, packed binary, wanted array<long>, leaf int, block int")
    asking = asking.withColumn("team", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    rows = index.rows.withColumns({
        "block": F.pmod(F.xxhash64("vec_id"), F.array(*map(F.lit, blocks))[F.col("leaf")]).cast("int"),
        "team": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    keys = ["leaf", "block", "team"]
    return asking.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(compare, FOUND)


def mine(vectors: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and vector, an array of whole numbers whose inner products
    stay below 2^53. ``is_anchor`` picks the anchors by vec_id or label. Higher scores come
    first, ties by smaller id.
    """
    spark = vectors.sparkSession
    result = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    index = build_index(vectors)
    anchors = index.rows.filter(is_anchor)
    n_anchors = anchors.count()
    if not n_anchors:
        return spark.createDataFrame([], result)
    order = [F.desc("score"), "vec_id"]
    first = _search(index, anchors.withColumn("wanted", F.array().cast("array<long>")), n_anchors, mining, False)
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order))
    positives = first.withColumn("rank", rank).filter(F.col("rank") <= mining.positives)
    wanted = stored(positives.groupBy("anchor_id").agg(
        F.flatten(F.collect_list(F.array("vec_id", "score"))).alias("wanted")), "positives")
    asking = anchors.join(wanted, F.col("vec_id") == F.col("anchor_id"))
    found = _search(index, asking, n_anchors, mining, True)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*order))
    return found.withColumn("rank", rank).filter(F.col("rank") <= mining.negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
