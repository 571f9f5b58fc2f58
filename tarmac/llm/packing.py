"""Pack tokenized documents into sequences of a fixed length.

Each partition keeps a bounded number of open sequences. A document longer than a
sequence first fills sequences of its own; what is left of it goes into the open
sequence where it fits best, and when it fits none, the fullest is closed and a new one
opened. The sequences still open at the end of each partition are packed together once
more. A piece of a document keeps its token ids, its place in the document and its place
in the sequence.

A null text counts as empty and is packed as the end token alone. Repeated rows are
packed one by one.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.common import (LOWER, SPACE, rows_of, slices, span_hashes, spans, stored, text_bytes,
                               tokenizer_file)

PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

IS_ASCII_LETTER = np.zeros(256, bool)
IS_ASCII_LETTER[97:123] = True
#: ASCII characters that a tokenizer never joins to a letter beside them.
IS_APART = np.zeros(256, bool)
IS_APART[33:97] = IS_APART[123:127] = True
IS_APART[ord("'")] = False


class WordTokenizer:
    """Token ids of whole texts for a lower-casing tokenizer that joins nothing across words.

    Encodes each distinct word once and looks the rest up. At most ``most`` words are kept.
    Texts that spell one of the tokenizer's special tokens are encoded as a whole.
    """

    def __init__(self, path: str, most: int = 500_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """``hashes`` are in order and not known yet."""
        encoded = [np.array(e.ids, np.uint32) for at in range(0, len(words), 4096)
                   for e in self.tokenizer.encode_batch_fast(words[at:at + 4096], add_special_tokens=False)]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        place = np.searchsorted(self.known, hashes)
        self.at = np.insert(self.at, place, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.known = np.insert(self.known, place, hashes)
        self.ids = np.concatenate([self.ids, *encoded])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's first id."""
        marked = np.zeros(len(texts), bool)
        for token in self.special:
            marked |= pc.match_substring(texts, token, ignore_case=True).fill_null(False).to_numpy(False)
        if not marked.any():
            return self._encode_words(texts)
        ids, first = self._encode_words(pc.if_else(pa.array(marked), "", texts))
        own = np.split(ids, first[1:-1])
        for i in np.flatnonzero(marked):
            own[i] = np.array(self.whole.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(own), np.append(0, np.cumsum([len(x) for x in own]))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        letter, apart = IS_ASCII_LETTER[data], IS_APART[data]
        cuts = np.zeros(len(data), bool)
        cuts[1:] = (letter[1:] & apart[:-1]) | (apart[1:] & letter[:-1])
        starts, ends, first = spans(~SPACE[data], offsets, cuts)
        hashes = span_hashes(data, starts, ends)
        distinct, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.most:
            self.forget()
        near = np.append(self.known, np.uint64(0))[np.searchsorted(self.known, distinct)]
        new = np.flatnonzero(near != distinct)
        if len(new):
            raw = data.tobytes()
            self.learn(distinct[new], [raw[starts[i]:ends[i]].decode() for i in where[new]])
        place = np.searchsorted(self.known, distinct)[inverse]
        size = self.size[place]
        total = np.zeros(len(size) + 1, np.int64)
        np.cumsum(size, out=total[1:])
        ids = self.ids[np.repeat(self.at[place] - total[:-1], size) + np.arange(total[-1])]
        return ids, total[first]


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, which serves many tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


class OpenSequences:
    """A bounded number of sequences that still take pieces, best fit first."""

    def __init__(self, length: int, most: int, first_id: int):
        self.length, self.most, self.next_id = length, most, first_id
        self.free = np.zeros(0, np.int64)
        self.pieces: list[list[tuple]] = []
        self.numbers: list[int] = []

    def number(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, piece: tuple, size: int) -> Iterator[tuple]:
        """Put in a piece; yields the pieces of a sequence that had to close."""
        room = np.where(self.free >= size, self.free, self.length + 1)
        at = int(room.argmin()) if len(room) else 0
        if not len(room) or room[at] > self.length:
            if len(room) == self.most:
                at = int(self.free.argmin())
                yield from self.pieces[at]
                self.pieces[at], self.free[at], self.numbers[at] = [], self.length, self.number()
            else:
                at = len(room)
                self.free = np.append(self.free, self.length)
                self.pieces.append([])
                self.numbers.append(self.number())
        self.pieces[at].append((*piece, self.numbers[at], int(self.length - self.free[at])))
        self.free[at] -= size
        if not self.free[at]:
            yield from self.pieces[at]
            self.pieces[at], self.free[at], self.numbers[at] = [], self.length, self.number()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, open_sequences: int = 64,
         end_id: int = 1, leftovers_per_task: int = 8192) -> DataFrame:
    """Pack the documents of ``docs`` (doc_id, text): one row per piece.

    Returns doc_id, start (ids of the document before the piece), length, ids (unsigned
    32-bit, little-endian), doc_tokens (with the end token), sequence_id and offset.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    columns = [docs.schema["doc_id"], *T.StructType.fromDDL(PIECE).fields]
    closed_schema = T.StructType([*columns, T.StructField("closed", T.BooleanType())])
    closed_arrow, arrow = to_arrow_schema(closed_schema), to_arrow_schema(T.StructType(columns))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        space = OpenSequences(length, open_sequences, (TaskContext.get().partitionId() + 1) << 32)
        for part in slices(batches, limit=1 << 20):
            ids, first = tokenizer.encode(part.column("text"))
            rows: list[tuple] = []
            for doc, a, b in zip(part.column("doc_id").to_pylist(), first[:-1], first[1:]):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                whole = len(own) // length * length
                for at in range(0, whole, length):
                    rows.append((doc, at, length, own[at:at + length].tobytes(), len(own), space.number(), 0, True))
                if whole < len(own):
                    rest = own[whole:]
                    rows += [(*p, True) for p in space.place(
                        (doc, whole, len(rest), rest.tobytes(), len(own)), len(rest))]
            yield _batch(rows, closed_arrow)
        yield _batch([(*p, False) for pieces in space.pieces for p in pieces], closed_arrow)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [tuple(r.values()) for b in batches for r in b.to_pylist()]
        rows.sort(key=lambda r: (-r[2], str(r[0]), r[1], r[5], r[6]))
        space = OpenSequences(length, len(rows) + 1, (1 << 62) + (TaskContext.get().partitionId() << 32))
        done = [p for r in rows for p in space.place(r[:5], r[2])]
        yield _batch(done + [p for pieces in space.pieces for p in pieces], arrow)

    first_pass = stored(docs.select("doc_id", "text").mapInArrow(fill, closed_schema), "pieces")
    left = first_pass.filter("NOT closed").drop("closed")
    tasks = math.ceil(left.count() / leftovers_per_task) or 1
    merged = left.repartition(tasks, "sequence_id").mapInArrow(merge, T.StructType(columns))
    return first_pass.filter("closed").drop("closed").unionByName(merged)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; each piece with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
