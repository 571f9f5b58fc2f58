"""Find license notices in documents, also reworded or cut ones.

The notices' word k-grams are winnowed to a few fingerprints, which an inverted index
maps to notice and position. Fingerprints met in a document in the notice's order form a
chain, however many words are inserted in total; between two of them there may be as many
as the notice has. An alignment of the two word sequences along the chain says how much of
the notice is present and where. Words are compared without case and punctuation.

Licenses of one family differ in a word or a number. A notice is reported only if none of
``DECIDING`` stands in the passage that it doesn't have itself, and, if its name has a
version, only if the passage has the version's numbers.

Documents without a notice, null and empty texts give no row. Repeated rows give their
notices each. Notices within a longer reported notice are left out, as are those that
match at the same place no better than another.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.llm.common import LOWER, slices, span_hashes, spans, text_bytes, window_hashes
from tarmac.llm.license_texts import LICENSE_TEXTS

GRAM = 3
REACH = 3
MATCH = "license string, coverage double, matched_words int, start long, end long"

#: Words that make another license of a notice.
DECIDING = "nc nd sa noncommercial noderivatives noderivs sharealike lesser affero"

IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[128:] = True
IS_CHAR = (np.arange(256) & 0xC0) != 0x80


def _words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = spans(IS_WORD[data], offsets)
    return span_hashes(data, starts, ends), starts, ends, first, data, offsets


def winnow(grams: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Positions of the smallest hash in each run of ``reach`` grams."""
    if len(grams) <= reach:
        return grams.argmin(keepdims=True) if len(grams) else np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams, reach)
    return np.unique(runs.argmin(1) + np.arange(len(runs)))


def common(notice: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Most words that both hold in the same order: their number, and where in ``words`` they
    begin (as late as possible) and end (as early as possible)."""
    if np.array_equal(notice, words):
        return len(words), 0, len(words) - 1
    scores = np.zeros(len(words) + 1, np.int64)  # matches << 32, plus the first matched position
    places = np.arange(len(words))
    for word in notice:
        begun = np.where(scores[:-1] >> 32, scores[:-1], places)
        row = np.where(words == word, begun + (1 << 32), 0)
        scores[1:] = np.maximum.accumulate(np.maximum(row, scores[1:]))
    best = int(scores[-1])
    return best >> 32, best & 0xFFFFFFFF, int((scores >> 32 == best >> 32).argmax()) - 1


def chains(hits: list[tuple[int, int]], gap: int) -> list[list[int]]:
    """Chains of hits (position in the text and in the notice, sorted) that advance in both, the
    best first, with at most ``gap`` words inserted between two. Each hit is in one chain."""
    score, back = [1.0] * len(hits), [-1] * len(hits)
    for i, (p, q) in enumerate(hits):
        for j in range(i - 1, -1, -1):
            far, along = p - hits[j][0], q - hits[j][1]
            if far > 2 * gap:
                break
            if far > 0 and along > 0 and far - along <= gap:
                gain = score[j] + 1 - abs(far - along) / (gap + 1)
                if gain > score[i]:
                    score[i], back[i] = gain, j
    out, used = [], [False] * len(hits)
    for i in sorted(range(len(hits)), key=lambda i: (-score[i], i)):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = back[i]
        if chain:
            out.append(chain[::-1])
    return out


def align(notice: np.ndarray, words: np.ndarray, chain: list[tuple[int, int]], low: int, high: int,
          least: float) -> tuple[int, int, int]:
    """Most words of ``notice`` that ``words`` holds from ``low`` to ``high`` along the chain: their
    number, the first and the last position; or none if they can't be ``least``."""
    (p, q), (end, last) = chain[0], chain[-1]
    if np.isin(notice, words[low:high]).sum() < least:
        return 0, p, p
    n, first, _ = common(notice[:q], words[low:p])
    start = low + first if n else p
    for (a, i), (b, j) in zip(chain, chain[1:]):
        n += common(notice[i:j], words[a:b])[0]
    more, _, stop = common(notice[last:], words[end:high])
    return n + more, start, end + max(stop, 0)


def claim(taken: list[tuple[int, int]], first: int, last: int) -> bool:
    """Add a span to the sorted ``taken`` ones unless it overlaps one of them."""
    at = bisect_right(taken, (first, last))
    if (at and taken[at - 1][1] >= first) or (at < len(taken) and taken[at][0] <= last):
        return False
    taken.insert(at, (first, last))
    return True


class NoticeIndex:
    """The winnowed fingerprints of all notices, sorted by hash."""

    def __init__(self, notices: dict[str, str]):
        self.names = list(notices)
        self.words = [_words(pa.array([t]))[0] for t in notices.values()]
        deciding = _words(pa.array([DECIDING]))[0]
        digits = _words(pa.array(["0 1 2 3 4 5 6 7 8 9"]))[0]
        self.foreign = [np.setdiff1d(deciding, words) for words in self.words]
        self.version = [np.intersect1d(words, digits) if re.search(r"\d", name) else words[:0]
                        for name, words in zip(self.names, self.words)]
        found = []
        for n, words in enumerate(self.words):
            grams = window_hashes(words, min(GRAM, len(words)))
            found += [(int(grams[p]), n, int(p)) for p in winnow(grams)]
        found.sort()
        self.hashes = np.array([f[0] for f in found], np.uint64)
        self.notice, self.at = np.array([f[1] for f in found]), np.array([f[2] for f in found])

    def names_it(self, notice: int, passage: np.ndarray) -> bool:
        """Whether the words of a passage are of this license, not of another of its family."""
        return bool(np.isin(self.version[notice], passage).all() and not np.isin(self.foreign[notice], passage).any())

    def proposals(self, grams: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Position of a gram, a notice that has it, and where in the notice."""
        hits = np.flatnonzero(np.isin(grams, self.hashes))
        low, high = (np.searchsorted(self.hashes, grams[hits], side) for side in ("left", "right"))
        for p, a, b in zip(hits, low, high):
            for i in range(a, b):
                yield int(p), int(self.notice[i]), int(self.at[i])


def scan_licenses(docs: DataFrame, notices: dict[str, str] = LICENSE_TEXTS, min_coverage: float = 0.8,
                  band: int = 8) -> DataFrame:
    """Notices in the whole texts of ``docs``: doc_id, license, coverage (share of the notice's
    words), matched_words, and start and end of the passage in characters."""
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices))
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(MATCH).fields])

    def matches(words: np.ndarray, found: dict[int, list[tuple[int, int]]]) -> list[tuple]:
        """Alignments of one text in their order; of those that overlap, the longest."""
        out = []
        for notice, hits in found.items():
            own = index.value.words[notice]
            hits.sort()
            taken: list[tuple[int, int]] = []
            for chain in chains(hits, max(band, len(own))):
                (p, q), (end, last) = hits[chain[0]], hits[chain[-1]]
                # The words around the chain, up to those that the hits beside it stand for.
                low, high = max(p - 2 * q - band, 0), end + 2 * (len(own) - last) + band
                if chain[0]:
                    low = max(low, min(hits[chain[0] - 1][0] + GRAM, p))
                if chain[-1] + 1 < len(hits):
                    after, its = hits[chain[-1] + 1]
                    high = min(high, max(after - its, end + len(own) - last))
                n, first, stop = align(own, words, [hits[i] for i in chain], low, high, min_coverage * len(own))
                if (n >= min_coverage * len(own) and index.value.names_it(notice, words[first:stop + 1])
                        and claim(taken, first, stop)):
                    out.append((n, n / len(own), first, stop, notice))
        spans: list[tuple[int, int]] = []
        out.sort(key=lambda m: (-m[0], -m[1], m[2], m[4]))
        return sorted((m for m in out if claim(spans, m[2], m[3])), key=lambda m: m[2])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = index.value.names
        for part in slices(batches):
            words, starts, ends, first, data, offsets = _words(part.column("text"))
            by_text: dict[int, dict[int, list]] = {}
            for p, notice, at in index.value.proposals(window_hashes(words, GRAM)):
                text = int(np.searchsorted(first, p, side="right")) - 1
                by_text.setdefault(text, {}).setdefault(notice, []).append((p - int(first[text]), at))
            rows = []
            for text, found in by_text.items():
                a, b = first[text], first[text + 1]
                for n, coverage, start, last, notice in matches(words[a:b], found):
                    span = (int(starts[a + start]), int(ends[a + last]))
                    before = int(IS_CHAR[data[offsets[text]:span[0]]].sum())
                    rows.append((text, names[notice], coverage, n, before,
                                 before + int(IS_CHAR[data[span[0]:span[1]]].sum())))
            cols = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(cols[0], pa.int64())), pa.array(cols[1], pa.string()),
                 pa.array(cols[2], pa.float64()), pa.array(cols[3], pa.int32()), pa.array(cols[4], pa.int64()),
                 pa.array(cols[5], pa.int64())], names=schema.fieldNames())

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in every document, with its coverage and place."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
