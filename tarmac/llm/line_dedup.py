"""Drop lines that many documents share: menus, footers, notices.

Every text is split at line breaks. Lines are compared by their key: the line without
white space at both ends, in lower case (A-Z). The keys of a document are hashed and sent
out once per document, so counting them counts documents. Lines whose key enough
documents share go, in every document; the others are put together again in their order.

Null and empty texts are one empty line. Lines without a word are never dropped. Each row
counts as a document, also one that repeats another row or its id. A text that loses all
its lines ends up empty, a null text stays null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import (LOWER, SPACE, annotate, mix, rows_of, slices, span_hashes, spans, stored, sums,
                               text_bytes, unused_name)

#: A key in more than one of this many lines counts as common; there can't be more such keys.
COMMON = 10_000


def line_keys(texts: pa.Array, min_chars: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and line number (from 0) of every line with a key of ``min_chars`` characters or more."""
    data, offsets = text_bytes(texts)
    starts, ends, first = spans(~SPACE[data], offsets)
    row = rows_of(first)
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, starts)
    edge = np.ones(len(starts) + 1, bool)
    edge[1:-1] = (line[1:] != line[:-1]) | (row[1:] != row[:-1])
    opens, closes = edge[:-1], edge[1:]
    starts, ends, row, line = starts[opens], ends[closes], row[opens], line[opens]
    hashes = span_hashes(LOWER[data], starts, ends)
    number = line - np.searchsorted(breaks, offsets[row])
    if min_chars > 1:
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        long = chars[ends] - chars[starts] >= min_chars
        hashes, row, number = hashes[long], row[long], number[long]
    return hashes, row, number


def _distinct_keys(min_chars: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, row, _ = line_keys(part.column("text"), min_chars)
            _, once = np.unique(hashes ^ mix(row.astype(np.uint64)), return_index=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row[once])), pa.array(hashes[once].view(np.int64))],
                names=["doc_id", "hash"])

    return emit


def shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """doc_id, drops: the hashes of those of a document's lines that ``min_docs`` documents or more have."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = stored(docs.select("doc_id", "text").mapInArrow(_distinct_keys(min_chars), f"doc_id {kind}, hash long"),
                   "line_keys")
    shared = stored(lines.groupBy("hash").agg(F.count(F.lit(1)).alias("n_docs")).filter(F.col("n_docs") >= min_docs),
                    "shared_lines")
    # Lines that very many documents have would meet in one task of a join. There are fewer than COMMON
    # of them, so they are sent to the documents instead.
    common = F.col("n_docs") * COMMON > lines.count()
    few = F.broadcast(shared.filter(common).select("hash"))
    dropped = lines.join(few, "hash", "left_semi").unionByName(
        lines.join(few, "hash", "left_anti").join(shared.filter(~common).select("hash"), "hash", "left_semi"))
    return dropped.groupBy("doc_id").agg(F.collect_set("hash").alias("drops"))


def _without(drops: str, min_chars: int):
    def rebuild(part: pa.RecordBatch) -> dict:
        texts, lists = part.column("text"), part.column(drops)
        data, offsets = text_bytes(texts)
        hashes, row, number = line_keys(texts, min_chars)
        owner = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
        # Texts are looked up in their own lists only: both sides are mixed with the text's number.
        own = lists.flatten().to_numpy().view(np.uint64) ^ mix(owner.astype(np.uint64))
        gone = np.isin(hashes ^ mix(row.astype(np.uint64)), own)
        row, number = row[gone], number[gone]
        n_dropped = np.bincount(row, minlength=len(texts))
        out, ends = texts.to_pylist(), np.cumsum(n_dropped)
        for i in np.flatnonzero(n_dropped):
            lines = np.array(out[i].split("\n"), object)
            keep = np.ones(len(lines), bool)
            keep[number[ends[i] - n_dropped[i]:ends[i]]] = False
            out[i] = "\n".join(lines[keep])
        return {"text": out, "n_lines": sums(data == 10, offsets) + 1, "n_dropped": n_dropped}

    return rebuild


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` documents share, and with n_lines and n_dropped.

    Only keys of ``min_chars`` characters or more are dropped. n_lines counts all lines that came.
    """
    drops, owner = unused_name(docs, "drops"), unused_name(docs, "drops_of")
    shared = shared_lines(docs, min_docs, min_chars).select(F.col("doc_id").alias(owner), F.col("drops").alias(drops))
    joined = docs.join(shared, F.col("doc_id").eqNullSafe(F.col(owner)), "left").drop(owner).withColumn(
        drops, F.coalesce(drops, F.array().cast("array<long>")))
    return annotate(joined, _without(drops, min_chars), "text string, n_lines long, n_dropped long", keep=docs.columns)


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop from every document the lines that ten documents or more have."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))
