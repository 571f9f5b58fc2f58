"""A quality classifier over random-indexing word vectors.

Each token has a sparse random index vector, derived from its hash. A token's word
vector is the sum of the index vectors of its neighbours over the whole corpus, kept in
a table of fixed size that token hashes address. A document is the weighted mean of the
vectors of all its tokens, with two figures on its length and variety; a two-layer
network turns that into a probability, calibrated by one temperature.

Null and empty texts have a zero vector and still get a score. Labels that are null or
belong to no document are ignored; with fewer than two classes of label, every score is
the share of label 1 (0.5 without labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import (SPACE, annotate, held_out, rows_of, slices, span_hashes, spans, stored, sums,
                               text_bytes)

SIZE = 64
SLOTS = 1 << 14
BLOCK = 256
FEATURES = SIZE + 2
REACH = 2

IS_MARK = np.zeros(256, bool)
IS_MARK[33:48] = IS_MARK[58:65] = IS_MARK[91:97] = IS_MARK[123:127] = True


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and punctuation marks of each text, and each text's first token."""
    data, offsets = text_bytes(texts)
    cuts = IS_MARK[data]
    cuts[1:] |= cuts[:-1].copy()
    starts, ends, first = spans(~SPACE[data], offsets, cuts)
    return span_hashes(data, starts, ends), first


def _index(token: np.ndarray, nth: int) -> tuple[np.ndarray, np.ndarray]:
    """The dimension and the sign of the nth of the two non-zero places of index vectors."""
    bits = (token >> np.uint64(14 + 8 * nth)).astype(np.int64)
    return bits % SIZE, np.where(bits & 128, 1.0, -1.0)


def _contexts(batches):
    """The summed neighbour vectors, and in the last column the count, of each table slot."""
    total = np.zeros(SLOTS * (SIZE + 1))
    for part in slices(batches):
        token, first = tokens(part.column("text"))
        slot, row = (token % np.uint64(SLOTS)).astype(np.int64) * (SIZE + 1), rows_of(first)
        total += np.bincount(slot + SIZE, minlength=len(total))
        for away in range(1, REACH + 1):
            same = row[away:] == row[:-away]
            for here, there in ((slice(None, -away), slice(away, None)), (slice(away, None), slice(None, -away))):
                for nth in range(2):
                    place, sign = _index(token[there][same], nth)
                    total += np.bincount(slot[here][same] + place, sign, len(total))
    if total.any():
        blocks = total.astype(np.float32).reshape(-1, BLOCK * (SIZE + 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(blocks))), pa.array(np.full(len(blocks), TaskContext.get().partitionId() % 997)),
             pa.array([b.tobytes() for b in blocks])], names=["block", "part", "sums"])


def _add(tables):
    total, keys = 0.0, None
    for batch in tables:
        for value in batch.column("sums"):
            total = total + np.frombuffer(value.as_buffer(), np.float32).astype(np.float64)
        keys = keys or (batch.column("block")[0].as_py(), batch.column("part")[0].as_py())
    yield pa.RecordBatch.from_arrays(
        [pa.array([keys[0]]), pa.array([keys[1]]), pa.array([total.astype(np.float32).tobytes()])],
        names=["block", "part", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of word vectors learned from every text; its size doesn't depend on the corpus.

    Partial tables are added up in two steps, so that no task gets one from every partition.
    """
    schema = "block long, part long, sums binary"
    partial = docs.select("text").mapInArrow(_contexts, schema)
    for keys in (("block", "part"), ("block",)):
        partial = partial.groupBy(*keys).applyInArrow(lambda t: pa.Table.from_batches(_add(t.to_batches())), schema)
    table = np.zeros((SLOTS // BLOCK, BLOCK * (SIZE + 1)), np.float32)
    for row in partial.collect():
        table[row.block] = np.frombuffer(row.sums, np.float32)
    table = table.reshape(SLOTS, SIZE + 1)
    count, vectors = table[:, SIZE].astype(np.float64), table[:, :SIZE].astype(np.float64)
    vectors = vectors / np.maximum(count, 1)[:, None]
    vectors -= vectors[count > 0].mean(0) if count.any() else 0
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
    share = count / max(count.sum(), 1)
    return (vectors * (1e-3 / (1e-3 + share))[:, None]).astype(np.float32)


def pool(docs: DataFrame, vectors: np.ndarray, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the features of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(part: pa.RecordBatch) -> dict:
        token, first = tokens(part.column("text"))
        row, slot = rows_of(first), (token % np.uint64(SLOTS)).astype(np.int64)
        out = np.zeros((part.num_rows, FEATURES), np.float32)
        for at in range(0, len(token), 1 << 15):
            rows = row[at:at + (1 << 15)]
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            out[rows[starts], :SIZE] += np.add.reduceat(shared.value[slot[at:at + (1 << 15)]], starts, axis=0)
        n = np.diff(first)
        order = np.lexsort((token, row))
        fresh = np.ones(len(token), bool)
        fresh[1:] = (token[order][1:] != token[order][:-1]) | (row[order][1:] != row[order][:-1])
        out[:, :SIZE] /= np.maximum(n, 1)[:, None]
        out[:, SIZE] = np.log1p(n) / 10
        out[:, SIZE + 1] = sums(fresh, first) / np.maximum(n, 1)
        return {"features": list(out)}

    return annotate(docs, features, "features array<float>", keep)


@dataclass
class Network:
    """Two layers over standardised features; the logit is divided by the temperature."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.layers
        hidden = np.tanh(x @ w1 + b1)
        return hidden, hidden @ w2 + b2

    def probability(self, features: np.ndarray) -> np.ndarray:
        _, logit = self.forward((features - self.mean) / self.spread)
        return 1 / (1 + np.exp(-np.clip(logit / self.temperature, -50, 50)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, batch: int = 128,
          rate: float = 3e-3, decay: float = 1e-4, seed: int = 7) -> Network:
    """Fit the network with Adam on four fifths of the rows, its temperature on the rest."""
    rng = np.random.default_rng(seed)
    net = Network(x.mean(0) if len(x) else np.zeros(FEATURES), x.std(0) + 1e-3 if len(x) else np.ones(FEATURES), [])
    share = y.mean() if len(y) else 0.5
    if share in (0.0, 1.0) or len(y) < 10:
        logit = np.log(np.clip(share, 1e-3, 1 - 1e-3) / np.clip(1 - share, 1e-3, 1 - 1e-3))
        net.layers = [np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.array(logit)]
        return net
    x = (x - net.mean) / net.spread
    rest = rng.permutation(len(x))
    rest, use = rest[:len(x) // 5], rest[len(x) // 5:]
    net.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                  rng.normal(0, hidden ** -0.5, hidden), np.zeros(())]
    first, second, step = [np.zeros_like(w) for w in net.layers], [np.zeros_like(w) for w in net.layers], 0
    for _ in range(epochs):
        order = rng.permutation(use)
        for at in range(0, len(order), batch):
            a, b = x[order[at:at + batch]], y[order[at:at + batch]]
            h, logit = net.forward(a)
            error = (1 / (1 + np.exp(-logit)) - b) / len(b)
            back = np.outer(error, net.layers[2]) * (1 - h * h)
            step += 1
            for i, g in enumerate((a.T @ back, back.sum(0), h.T @ error, error.sum())):
                g = g + decay * net.layers[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                net.layers[i] = net.layers[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    _, logit = net.forward(x[rest])
    scales = np.geomspace(0.25, 8, 60)
    loss = [np.mean(np.logaddexp(0, logit / t) - y[rest] * logit / t) for t in scales]
    net.temperature = float(scales[int(np.argmin(loss))])
    return net


def score_quality(docs: DataFrame, labels: DataFrame, keep: list[str], max_rows: int = 20_000) -> DataFrame:
    """Every document of ``docs`` with score and predicted.

    ``labels`` has doc_id and quality. The network is fitted on at most ``max_rows``
    labelled documents, chosen by a hash of their ids.
    """
    pooled = stored(pool(docs, word_vectors(docs), keep), "features")
    known = labels.filter("quality IN (0, 1)").select(F.col("doc_id").alias("labelled"), "quality")
    sample = (pooled.join(known, F.col("doc_id") == F.col("labelled"))
              .select("features", "quality", F.xxhash64("doc_id").alias("order"))
              .orderBy("order", "quality").limit(max_rows).toArrow())
    x = np.array(sample.column("features").to_pylist(), np.float64).reshape(-1, FEATURES)
    net = docs.sparkSession.sparkContext.broadcast(train(x, sample.column("quality").to_numpy().astype(np.float64)))

    def score(batches):
        for b in batches:
            flat = b.column("features").flatten().to_numpy().reshape(-1, FEATURES)
            p = net.value.probability(flat)
            yield pa.RecordBatch.from_arrays(
                [b.column(c) for c in keep] + [pa.array(p), pa.array((p >= 0.5).astype(np.int32))],
                names=[*keep, "score", "predicted"])

    kept = ", ".join(f"`{c}` {pooled.schema[c].dataType.simpleString()}" for c in keep)
    return pooled.mapInArrow(score, f"{kept}, score double, predicted int")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learning from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out("doc_id", 3, 1))
    return score_quality(docs, labels, ["doc_id", "held_out"])
