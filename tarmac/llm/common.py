"""Shared helpers: whole texts in bounded slices, word hashing, stored steps.

A word is a run of bytes outside ASCII white space (``[^\\x20\\x09-\\x0D]+``). Words and
word windows are compared by 64-bit hashes computed with numpy over the raw text bytes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tarmac.session import run_folder

SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15 | 1
UNBASE = pow(BASE, -1, 1 << 64)
CHUNK = 1 << 17


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS, UNPOWERS = _powers(BASE, 2 * CHUNK), _powers(UNBASE, 2 * CHUNK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order and low bits look random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out part: crc32 of its id as text, modulo parts."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part


def stored(df: DataFrame, step: str) -> DataFrame:
    """``df`` written to the shared folder and read back: cuts lineage, survives lost executors."""
    path = f"{run_folder(df.sparkSession, 'corpus')}/{step}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_stored_order(df: DataFrame) -> DataFrame:
    """The rows of ``df``, just read from files, in the order in which they were written.

    Spark reads the largest files first and several in one task, so the order is lost without this.
    """
    name = F.input_file_name()
    marks = {"stored_digits": F.length(name), "stored_file": name, "stored_block": F.input_file_block_start(),
             "stored_row": F.monotonically_increasing_id()}
    return df.withColumns(marks).orderBy(*marks).drop(*marks)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, starts, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(starts, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(inside: np.ndarray, offsets: np.ndarray,
          cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true bytes that end at text ends and before cuts: starts, ends, each text's first run."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    opens = np.ones(len(inside) + 1, bool)
    opens[1:-1] = ~inside[:-1]
    opens[offsets] = True
    if cuts is not None:
        opens[:-1] |= cuts
    starts = np.flatnonzero(inside & opens[:-1])
    closes = opens[1:].copy()
    closes[:-1] |= ~inside[1:]
    ends = np.flatnonzero(inside & closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        end = max(int(np.searchsorted(ends, low + CHUNK, side="right")), at + 1)
        n = int(ends[end - 1] - low)
        up, down = (POWERS, UNPOWERS) if n < len(POWERS) else (_powers(BASE, n + 1), _powers(UNBASE, n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data[low:low + n].astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
        a, b = starts[at:end] - low, ends[at:end] - low
        out[at:end] = (sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        at = end
    return mix(out)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and each text's first word."""
    data, offsets = text_bytes(texts)
    starts, ends, first = spans(~SPACE[data], offsets)
    return span_hashes(LOWER[data] if lower else data, starts, ends), first


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each position on, built by doubling.

    Windows that would run past the end of ``words`` are left out; windows that run
    over the end of a text are the caller's to ignore.
    """
    if len(words) < length:
        return np.zeros(0, np.uint64)
    if length == 1:
        return words
    half = window_hashes(words, length // 2)
    n = len(words) - length + 1
    out = half[:n] * np.uint64(0xC2B2AE3D27D4EB4F) + half[length // 2:length // 2 + n]
    if length % 2:
        out = out * np.uint64(0x165667B19E3779F9) + words[length - 1:]
    return mix(out)


def inside_texts(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of the first ``n`` positions start ``length`` words of one text."""
    sizes = np.diff(first)
    left = np.repeat(first[1:], sizes)[:n] - np.arange(min(n, first[-1]))
    return left >= length


def rows_of(first: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the values of each text."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def annotate(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], added: str,
             keep: list[str] | None = None, text: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """``df`` with columns computed from whole texts, slice by slice.

    ``fn`` maps a slice to the values of the columns that ``added`` declares. ``keep``
    names the input columns to return (all by default); added columns replace input
    columns of the same name.
    """
    new = T.StructType.fromDDL(added)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.fieldNames()]
    schema = T.StructType([df.schema[c] for c in kept] + new.fields)
    types = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, limit):
            values = fn(part)
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in kept] + [pa.array(values[f.name], f.type) for f in types],
                names=schema.fieldNames())

    return df.mapInArrow(run, schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
