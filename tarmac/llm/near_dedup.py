"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with the same shingle set form a class and are represented by the smallest id.
Each class gets a SuperMinHash signature: an element ranks all slots in an order of its
own, so that slots differ less than with independent hashes, and small ranks alone
decide once every slot is filled. Classes that agree in a band of slots meet in a bucket,
where their signatures are compared; those that look alike form candidate clusters. Within a
cluster the full sets are compared, and what passes is joined by union-find; two documents
that are joined already need no comparison. So a link is lost only if no band and no third
document brings its two documents together.

Texts are lower-cased (A-Z). A text with fewer words than a shingle is one shingle; null
texts and texts without words have none and link with nothing. Repeated rows are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import annotate, inside_texts, mix, rows_of, stored, sums, window_hashes, word_hashes
from tarmac.llm.groups import forest_by_id, join_alike

SLOTS = 128
BAND = 4
SKETCH = "n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order, and each text's first one."""
    words, first = word_hashes(texts, lower=True)
    n = np.diff(first)
    row = rows_of(first)[:max(len(words) - size + 1, 0)]
    whole = inside_texts(first, size, len(row))
    values, rows = window_hashes(words, size)[whole], row[whole]
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        own = [mix(window_hashes(words[first[i]:first[i + 1]], int(n[i])) + np.uint64(n[i]))[0] for i in short]
        values, rows = np.append(values, np.array(own, np.uint64)), np.append(rows, short)
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[fresh], np.searchsorted(rows[fresh], np.arange(len(texts) + 1))


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of each set: per slot the element of the smallest rank."""
    count = len(first) - 1
    out = np.full(count * SLOTS, np.uint64(2 ** 64 - 1))
    row = rows_of(first)
    start, stride = values & np.uint64(SLOTS - 1), (values >> np.uint64(7)) | np.uint64(1)
    for rank in range(SLOTS):
        slot = ((start + np.uint64(rank) * stride) & np.uint64(SLOTS - 1)).astype(np.int64)
        value = (mix(values + np.uint64(rank * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) >> np.uint64(8)) \
            | np.uint64(rank << 56)
        np.minimum.at(out, row * SLOTS + slot, value)
        # A set is done when no later rank can lower any of its slots.
        open_ = (out.reshape(count, SLOTS).max(1) >= np.uint64((rank + 1) << 56))[row]
        if not open_.any():
            break
        if not open_.all():
            values, row, start, stride = values[open_], row[open_], start[open_], stride[open_]
    return out.reshape(count, SLOTS)


def _sketcher(size: int):
    def sketch(part: pa.RecordBatch) -> dict:
        values, first = shingles(part.column("text"), size)
        full = signatures(values, first)
        bands = np.zeros((len(full), SLOTS // BAND), np.uint64)
        for i in range(BAND):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + full[:, i::BAND])
        bands = mix(bands + np.arange(SLOTS // BAND, dtype=np.uint64))
        low = mix(full).astype(np.uint8)
        keys = [sums((mix(values ^ np.uint64(k)) >> np.uint64(1)).astype(np.int64), first) for k in (1, 2)]
        return {"n_shingles": np.diff(first), "set_a": keys[0], "set_b": keys[1],
                "signature": [s.tobytes() for s in low], "bands": list(bands.astype(np.int64))}

    return sketch


def _alike(threshold: float):
    """Within each bucket, join the items whose signatures agree in enough slots."""

    def compare(table: pa.Table, starts: np.ndarray) -> Iterator[dict]:
        ids = table.column("rep").to_numpy()
        marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, SLOTS)
        task = rows_of(starts)
        a, b = [], []
        for away in range(1, len(ids)):
            left = np.flatnonzero(task[away:] == task[:-away])
            if not len(left):
                break
            good = left[(marks[left] == marks[left + away]).sum(1) >= threshold * SLOTS]
            a.append(good)
            b.append(good + away)
        if a:
            links = forest_by_id(ids, np.concatenate(a), np.concatenate(b))
            if len(links["a"]):
                yield links

    return compare


def overlaps(values: np.ndarray, first: np.ndarray, columns: int = 1 << 14) -> np.ndarray:
    """How many elements each two of the sets share."""
    n = len(first) - 1
    distinct, element, count = np.unique(values, return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1
    use = count[element] > 1
    row, column = rows_of(first)[use], common[element[use]]
    total = np.zeros((n, n), np.float64)
    for at in range(0, int(common[-1]) + 1 if len(common) else 0, columns):
        here = (column >= at) & (column < at + columns)
        present = np.zeros((n, min(columns, int(common[-1]) + 1 - at)), np.float32)
        present[row[here], column[here] - at] = 1
        total += present @ present.T
    return total


def _verify(percent: int):
    """Within each task, join the sets that share ``percent`` of their union at least."""

    def compare(table: pa.Table, starts: np.ndarray) -> Iterator[dict]:
        ids, sets = table.column("rep").to_numpy(), table.column("shingles").combine_chunks()
        first = np.asarray(sets.offsets, np.int64)
        values = sets.values.to_numpy().view(np.uint64)
        a, b = [], []
        for s, e in zip(starts[:-1], starts[1:]):
            size = np.diff(first[s:e + 1])
            shared = overlaps(values[first[s]:first[e]], first[s:e + 1] - first[s])
            i, j = np.nonzero(np.triu(100 * shared >= percent * (size[:, None] + size - shared), 1))
            a.append(i + s)
            b.append(j + s)
        links = forest_by_id(ids, np.concatenate(a), np.concatenate(b))
        if len(links["a"]):
            yield links

    return compare


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, block: int = 128) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets share ``percent`` of their union at least.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(annotate(texts, _sketcher(shingle), SKETCH, keep=["doc_id"]), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep")), "classes")
    reps = sketches.join(classes.select("rep"), F.col("doc_id") == F.col("rep")).dropDuplicates(["rep"])

    # The signatures' estimate is off by 0.035 (one deviation) at a similarity of 0.8.
    clusters = stored(join_alike(reps.select("rep", F.explode("bands").alias("bucket")), "bucket",
                                 reps.select("rep", "signature"), _alike(percent / 100 - 0.14), 1024), "clusters")

    def shingle_sets(part: pa.RecordBatch) -> dict:
        values, first = shingles(part.column("text"), shingle)
        return {"shingles": pa.LargeListArray.from_arrays(first, values.view(np.int64)).cast(pa.list_(pa.int64()))}

    chosen = texts.join(clusters.select("node"), F.col("doc_id") == F.col("node")).dropDuplicates(["node"])
    sets = stored(annotate(chosen, shingle_sets, "shingles array<long>", keep=["node"]).withColumnRenamed("node", "rep"),
                  "sets")
    linked = join_alike(clusters.withColumnRenamed("node", "rep"), "component", sets, _verify(percent), block)

    answer = classes.join(linked, F.col("rep") == F.col("node"), "left").select(
        *(F.col(c).alias(f"class_{c}") for c in same), F.coalesce("component", "rep").alias("component"))
    found = sketches.select("doc_id", *same).join(
        answer, [F.col(c) == F.col(f"class_{c}") for c in same], "left").withColumn(
        "component_id", F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share four fifths of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=4)
