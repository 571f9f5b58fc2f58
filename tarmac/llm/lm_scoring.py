"""Score texts with a byte-level language model: prediction by partial matching.

The model is a trie of byte contexts up to five bytes long with the symbols that followed
them in the training texts. A symbol is coded in the longest context it was seen in; each
context that lacks it costs an escape, which takes half a count from each symbol seen there,
and symbols of longer contexts are excluded from shorter ones. As contexts that end in
the same two bytes form one branch, the trie is built and evaluated branch by branch.

Texts are taken as their lower-cased (A-Z) words joined by single spaces, between a start
and an end mark. They stay in chunks. A chunk sends the distinct words and byte sequences
it holds, and gets back their counts and log probabilities alone, so that no task and no
broadcast ever holds the whole model.

Null and empty texts consist of the end mark. Repeated rows are scored one by one. Without
training texts all symbols are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.common import (LOWER, SPACE, held_out, rows_of, slices, span_hashes, spans, stored, sums,
                               text_bytes)
from tarmac.llm.groups import by_task

ORDER = 5
START, END = 0xFE, 0xFF  # bytes that UTF-8 never uses
CHUNK_BYTES = 64 << 20
WORD, GRAM = 0, 1
SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Lookup:
    """Finds 64-bit keys in a sorted array, mostly with one look at a table."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(64 - max(12, int(len(keys)).bit_length() + 3))
        self.table = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.table[self.slots(keys)] = np.arange(len(keys))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        place = self.table[self.slots(keys)].astype(np.int64)
        wrong = np.flatnonzero(self.keys[place] != keys)
        again = np.searchsorted(self.keys, keys[wrong]).clip(max=len(self.keys) - 1)
        place[wrong] = np.where(self.keys[again] == keys[wrong], again, -1)
        return place


def read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and each text's first word; each symbol with the bytes before it, and each text's first."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    space = SPACE[data]
    starts, ends, first = spans(~space, offsets)
    # One blank stands before each word but a text's first.
    blank = np.ones(len(starts), bool)
    blank[first[:-1][np.diff(first) > 0]] = False
    keep = ~space
    size = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=size[1:])
    text = rows_of(first)
    extra = np.cumsum(blank)
    word = np.repeat(np.arange(len(starts)), ends - starts)
    place = np.arange(size[-1]) + extra[word] + (text[word] + 1) * ORDER + text[word]
    length = size[offsets[1:]] - size[offsets[:-1]] + sums(blank, first)
    begin = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(length + ORDER + 1, out=begin[1:])
    out = np.full(begin[-1], 32, np.uint64)
    out[place] = data[keep]
    out[begin[1:] - 1] = END
    for i in range(ORDER):
        out[begin[:-1] + i] = START
    grams = np.zeros(len(out), np.uint64)
    for back in range(ORDER, -1, -1):
        grams[ORDER:] = (grams[ORDER:] << np.uint64(8)) | out[ORDER - back:len(out) - back]
    coded = np.ones(len(out), bool)
    for i in range(ORDER):
        coded[begin[:-1] + i] = False
    return span_hashes(data, starts, ends), first, grams[coded], begin - np.arange(len(texts) + 1) * ORDER


def _assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the chunks of a partition's texts."""
    at = 0
    for part in slices(batches):
        chunk = (TaskContext.get().partitionId() << 24) + at // CHUNK_BYTES
        at += int(text_bytes(part.column("text"))[1][-1])
        yield part.append_column("chunk", pa.array(np.full(part.num_rows, chunk)))


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and grams of each chunk, and how often training texts of it have them."""
    known = {kind: Lookup(np.zeros(0, np.uint64)) for kind in (WORD, GRAM)}
    seen = {kind: np.zeros(0, np.int64) for kind in known}  # -1: not in this chunk

    def flush(chunk: int) -> Iterator[pa.RecordBatch]:
        for kind in known:
            here = np.flatnonzero(seen[kind] >= 0)
            keys = known[kind].keys[here]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(here), chunk)), pa.array(np.full(len(here), kind, np.int32)),
                 pa.array(keys.view(np.int64)), pa.array(seen[kind][here])], names=["chunk", "kind", "key", "seen"])
            if kind == WORD:
                known[kind], seen[kind] = Lookup(np.zeros(0, np.uint64)), np.zeros(0, np.int64)
            else:
                seen[kind][:] = -1

    now = None
    for batch in batches:
        chunks = batch.column("chunk").to_numpy()
        edges = np.append(np.flatnonzero(np.diff(chunks, prepend=-1)), len(chunks))
        for a, b in zip(edges[:-1], edges[1:]):
            if now is not None and chunks[a] != now:
                yield from flush(now)
            now = int(chunks[a])
            for part in slices([batch.slice(a, b - a)]):
                words, first, grams, gram_first = read(part.column("text"))
                learn = part.column("learn").to_numpy(zero_copy_only=False)
                for kind, keys, starts in ((WORD, words, first), (GRAM, grams, gram_first)):
                    place = known[kind].find(keys)
                    new = np.unique(keys[place < 0])
                    if len(new):
                        old = known[kind].keys
                        seen[kind] = np.insert(seen[kind], np.searchsorted(old, new), -1)
                        known[kind] = Lookup(np.insert(old, np.searchsorted(old, new), new))
                        place = known[kind].find(keys)
                    count = np.bincount(place, np.repeat(learn, np.diff(starts)), len(seen[kind])).astype(np.int64)
                    seen[kind][place] = np.maximum(seen[kind][place], 0)
                    seen[kind] += count
    if now is not None:
        yield from flush(now)


def _totals(counts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts summed by key: for each row its key's total, and the first row of each key."""
    _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return np.bincount(inverse, counts)[inverse], first


def log_probabilities(grams: np.ndarray, count: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of the last byte of each gram after the bytes before it.

    ``grams`` must hold all grams of a branch: those that agree in the last two bytes of
    the context. ``pairs`` has the counts of all two-byte sequences of the corpus.
    """
    grams = grams.astype(np.uint64)
    symbol, before = (grams & np.uint64(255)).astype(int), ((grams >> np.uint64(8)) & np.uint64(255)).astype(int)
    single = pairs.sum(0)
    levels = []
    for k in range(ORDER, 1, -1):
        node = grams & np.uint64(256 ** (k + 1) - 1)
        hits, first = _totals(count, node)
        one = np.zeros(len(grams))
        one[first] = 1  # each node counts once in its context
        context = node >> np.uint64(8)
        levels.append((hits, _totals(count, context)[0], _totals(one * (hits > 0), context)[0], context, one))
    levels.append((pairs[before, symbol], pairs.sum(1)[before], (pairs > 0).sum(1)[before], before, None))
    levels.append((single[symbol], np.full(len(grams), single.sum()), np.full(len(grams), (single > 0).sum()), None, None))

    out = np.zeros(len(grams))
    pending = np.ones(len(grams), bool)
    gone_count, gone_symbols = np.zeros(len(grams)), np.zeros(len(grams))
    for k, (hits, total, distinct, context, one) in enumerate(levels):
        rest, kinds = total - gone_count, distinct - gone_symbols
        hit = pending & (hits > 0)
        out[hit] += np.log10((hits[hit] - 0.5) / rest[hit])
        pending &= ~hit
        escape = pending & (rest > 0)
        out[escape] += np.log10(0.5 * np.maximum(kinds[escape], 1e-300) / rest[escape])
        # What a context has seen is excluded from the next shorter one.
        if k + 1 < len(levels):
            lower = levels[k + 1][0]
            if one is not None:
                shared = _totals(one * (hits > 0) * lower, context)[0]
            else:
                shared = ((pairs > 0) * single).sum(1)[before]
            gone_count = np.where(total > 0, shared, 0)
            gone_symbols = np.where(total > 0, distinct, 0)
    out[pending] -= np.log10(256 - (single > 0).sum())
    return out


def _bundle(kind: int, chunk: np.ndarray, key: np.ndarray, value: np.ndarray, fresh: np.ndarray | None = None) -> dict:
    """Keys and their values packed by the chunk that asked for them."""
    order = np.argsort(chunk, kind="stable")
    edges = np.append(np.flatnonzero(np.diff(chunk[order], prepend=-1)), len(order))
    groups = [order[a:b] for a, b in zip(edges[:-1], edges[1:])]
    return {"task": np.array([chunk[g[0]] for g in groups], np.int64), "kind": np.full(len(groups), kind, np.int32),
            "keys": [key[g].tobytes() for g in groups],
            "vals": [value[g].tobytes() for g in groups],
            "fresh": np.array([0 if fresh is None else fresh[g].sum() for g in groups], np.int64)}


def _word_counts(table: pa.Table, starts: np.ndarray) -> Iterator[dict]:
    """The count of each word in all training texts, for the chunks that hold it."""
    total = np.add.reduceat(table.column("seen").to_numpy(), starts[:-1])
    fresh = np.zeros(len(table), np.int64)
    fresh[starts[:-1]] = total > 0
    yield _bundle(WORD, table.column("chunk").to_numpy(), table.column("task").to_numpy(),
                  np.repeat(total, np.diff(starts)).astype(np.float64), fresh)


def _gram_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The log probability of each gram, for the chunks that hold it."""
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pydict(_bundle(GRAM, *(batch.column(c).to_numpy() for c in ("chunk", "key", "value"))))


BUNDLE = "task long, kind int, keys binary, vals binary, fresh long"


def score_texts(docs: DataFrame, learn: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with token counts and scores of each whole text.

    The model learns from rows whose boolean column ``learn`` is true. ``base_score`` is
    the log10 probability by single word counts with one added, ``score`` the model's.
    """
    spark = docs.sparkSession
    source = docs.select(*[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)],
                         F.coalesce(F.col(learn), F.lit(False)).alias("learn"), "text")
    texts = stored(source.mapInArrow(_assign, T.StructType(source.schema.fields + [
        T.StructField("chunk", T.LongType())])), "texts")
    held = stored(texts.select("chunk", "learn", "text").mapInArrow(
        _contents, "chunk long, kind int, key long, seen long"), "contents")

    grams = held.filter(F.col("kind") == GRAM)
    counts = stored(grams.groupBy("key").agg(F.sum("seen").alias("seen")), "grams")
    pairs = np.zeros((256, 256))
    for row in counts.groupBy(F.expr("key & 65535").alias("pair")).agg(F.sum("seen").alias("seen")).collect():
        pairs[row.pair >> 8, row.pair & 255] = row.seen

    def branch(table: pa.Table, _: np.ndarray) -> Iterator[dict]:
        keys = table.column("key").to_numpy()
        yield {"key": keys, "value": log_probabilities(keys, table.column("seen").to_numpy(), pairs)}

    values = by_task(counts.withColumn("task", F.expr("(key >> 8) & 65535")), branch, "key long, value double")
    asked = grams.select("chunk", "key").join(values, "key").sortWithinPartitions("chunk", "key")
    words = held.filter(F.col("kind") == WORD).select("chunk", F.col("key").alias("task"), "seen")
    bundles = stored(by_task(words, _word_counts, BUNDLE).unionByName(asked.mapInArrow(_gram_values, BUNDLE)), "bundles")

    ends = texts.filter("learn").count()
    n = (held.filter(F.col("kind") == WORD).agg(F.sum("seen")).first()[0] or 0) + ends
    base = n + (bundles.agg(F.sum("fresh")).first()[0] or 0) + (ends > 0) + 1
    kept = [texts.schema[f"keep_{i}"] for i in range(len(keep))]
    schema = T.StructType([T.StructField(c, f.dataType) for c, f in zip(keep, kept)] + T.StructType.fromDDL(SCORES).fields)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, tables = None, {WORD: [], GRAM: []}, {}
        for batch in batches:
            chunks, kinds = batch.column("task").to_numpy(), batch.column("kind").to_numpy()
            mark = chunks * 4 + kinds
            edges = np.append(np.flatnonzero(np.diff(mark, prepend=mark[:1] - 1)), len(mark))
            for a, b in zip(edges[:-1], edges[1:]):
                if chunks[a] != now:
                    now, parts, tables = chunks[a], {WORD: [], GRAM: []}, {}
                if kinds[a] in parts:
                    parts[kinds[a]] += [(np.frombuffer(k.as_buffer(), np.uint64), np.frombuffer(v.as_buffer()))
                                        for k, v in zip(batch.column("keys")[a:b], batch.column("vals")[a:b])]
                    continue
                for kind, found in parts.items():
                    if kind not in tables:
                        keys = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.uint64)
                        order = np.argsort(keys)
                        tables[kind] = (Lookup(keys[order]), np.append(
                            np.concatenate([f[1] for f in found])[order] if found else [], 0.0))
                        found.clear()
                for part in slices([batch.slice(a, b - a)]):
                    words, first, symbols, gram_first = read(part.column("text"))
                    count = tables[WORD][1][tables[WORD][0].find(words)]
                    value = tables[GRAM][1][tables[GRAM][0].find(symbols)]
                    columns = {
                        "n_tokens": np.diff(first) + 1, "n_known": sums(count > 0, first) + (ends > 0),
                        "train_tokens": np.full(part.num_rows, n),
                        "base_score": _sums(np.log10((count + 1) / base), first) + np.log10((ends + 1) / base),
                        "score": _sums(value, gram_first)}
                    yield pa.RecordBatch.from_arrays(
                        [part.column(f.name) for f in kept] + [pa.array(c) for c in columns.values()],
                        names=schema.fieldNames())

    answers = bundles.drop("fresh").select("task", "kind", "keys", "vals", *(
        F.lit(None).cast(f.dataType).alias(f.name) for f in [*kept, texts.schema["text"]]))
    asking = texts.select(F.col("chunk").alias("task"), F.lit(2).alias("kind"), F.lit(None).cast("binary").alias("keys"),
                          F.lit(None).cast("binary").alias("vals"), *(f.name for f in kept), "text")
    return answers.unionByName(asking).repartition("task").sortWithinPartitions("task", "kind").mapInArrow(score, schema)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the values of each text, which has one value at least or none."""
    return np.bincount(rows_of(first), values, len(first) - 1)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", held_out("doc_id", 7, 2).alias("held_out"), "text")
    return score_texts(docs.withColumn("learn", ~F.col("held_out")), "learn", ["doc_id", "held_out"])
