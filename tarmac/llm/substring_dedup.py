"""Remove passages that repeat an earlier document, found by doubling window lengths.

Lengths go from about ``shortest`` words to the wanted one, each twice the one before. Of the
short windows within each long one only the one with the smallest hash is compared across
documents, which leaves about one in twenty at first. Where it repeats alone the long window
stays a candidate and is looked at with windows of twice the length; when no candidate
survives a length, nothing longer can repeat and the search ends.
A word is removed if a window of ``length`` words that covers it also starts in a
document with a smaller id. Windows are judged on the texts as they came.

Null texts have no words and stay null; texts in which nothing repeats stay as they are.
Rows that share an id never remove each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import (SPACE, annotate, inside_texts, mix, rows_of, slices, spans, stored, text_bytes,
                               unused_name, window_hashes, word_hashes)


def _smallest(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each ``reach`` values in a row, by doubling."""
    size, out = 1, values
    while size * 2 <= reach:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    return np.minimum(out[:len(values) - reach + 1], out[reach - size:])


def lengths(shortest: int, length: int) -> list[int]:
    """Window lengths up to ``length``, each half the next (rounded up), the first at most ``shortest``."""
    out = [length]
    while out[0] > max(shortest, 1):
        out.insert(0, -(-out[0] // 2))
    return out


def _windows(length: int, size: int, before: int | None):
    """The smallest hash of ``size`` words within each candidate window of ``length`` words.

    Candidates are the windows whose smallest hash of ``before`` words is among the text's
    ``seeds``; all windows if that is None. Neighbours with the same hash count once.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, first = word_hashes(part.column("text"))
            at = np.flatnonzero(inside_texts(first, length, max(len(words) - length + 1, 0)))
            row = rows_of(first)[at]
            if before and len(at):
                low = _smallest(window_hashes(words, before), length - before + 1)[at]
                seeds = part.column("seeds")
                owner = np.repeat(np.arange(len(seeds)), np.diff(np.asarray(seeds.offsets)))
                # Texts are looked up in their own seeds only: both sides are mixed with the text's number.
                own = np.unique(seeds.flatten().to_numpy().view(np.uint64) ^ mix(owner.astype(np.uint64)))
                keep = np.isin(low ^ mix(row.astype(np.uint64)), own)
                at, row = at[keep], row[keep]
            hashes = np.zeros(0, np.uint64)
            if len(at):
                hashes = _smallest(window_hashes(words, size), length - size + 1)[at]
            if size < length:
                new = np.ones(len(at), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
                at, row, hashes = at[new], row[new], hashes[new]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(hashes.view(np.int64)),
                 pa.array((at - first[row]).astype(np.int32))], names=["doc_id", "hash", "at"])

    return emit


def _shared(windows: DataFrame) -> DataFrame:
    """Hashes met in more than one document, with the smallest id."""
    return windows.groupBy("hash").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).filter(
        "earliest < latest").select("hash", "earliest")


def repeated_windows(docs: DataFrame, length: int, shortest: int = 13) -> DataFrame | None:
    """Per document, where windows start that an earlier document has too; None if nowhere."""
    candidates = texts = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, hash long, at int"
    before = None
    for size in lengths(shortest, length):
        windows = candidates.mapInArrow(_windows(length, size, before), schema)
        if before:
            windows = stored(windows, "windows")
        if size == length:
            break
        seeds = stored(windows.select("doc_id", "hash").join(_shared(windows), "hash").groupBy("doc_id").agg(
            F.collect_set("hash").alias("seeds")), "seeds")
        if seeds.isEmpty():
            return None
        candidates, before = texts.join(seeds, "doc_id"), size
    return windows.join(_shared(windows), "hash").filter("earliest < doc_id").groupBy("doc_id").agg(
        F.collect_set("at").alias("repeats"))


def _cut(length: int, where: str):
    """Leave out the words that repeated windows cover, each with the white space after it."""

    def cut(part: pa.RecordBatch) -> dict:
        texts, repeats = part.column("text"), part.column(where)
        data, offsets = text_bytes(texts)
        starts, _, first = spans(~SPACE[data], offsets)
        count = np.diff(np.asarray(repeats.offsets)) if repeats.null_count < len(repeats) else np.zeros(len(texts), int)
        removed = np.zeros(len(texts), np.int64)
        out = texts.to_pylist()
        for i in np.flatnonzero(count):
            edges = np.zeros(first[i + 1] - first[i] + length + 1, np.int64)
            at = repeats[int(i)].values.to_numpy()
            at = at[at + length <= first[i + 1] - first[i]]
            edges[at] += 1
            edges[at + length] -= 1
            gone = np.cumsum(edges)[:first[i + 1] - first[i]] > 0
            removed[i] = gone.sum()
            bounds = np.append(starts[first[i]:first[i + 1]], offsets[i + 1])
            keep = np.ones(offsets[i + 1] - offsets[i], bool)
            for a, b in zip(*_runs(gone)):
                keep[bounds[a] - offsets[i]:bounds[b] - offsets[i]] = False
            out[i] = data[offsets[i]:offsets[i + 1]][keep].tobytes().decode()
        return {"text": out, "n_words": np.diff(first), "n_removed": removed}

    return cut


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    change = np.diff(flags.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(change > 0), np.flatnonzero(change < 0)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and with n_words and n_removed."""
    repeats = repeated_windows(docs, length)
    where, owner = unused_name(docs, "repeats"), unused_name(docs, "repeat_id")
    if repeats is None:
        joined = docs.withColumn(where, F.lit(None).cast("array<int>"))
    else:
        own = repeats.select(F.col("doc_id").alias(owner), F.col("repeats").alias(where))
        joined = docs.join(own, F.col("doc_id") == F.col(owner), "left").drop(owner)
    return annotate(joined, _cut(length, where), "text string, n_words long, n_removed long", keep=docs.columns)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut from every document the passages of 50 words or more that an earlier one has."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
