"""Find stretches of text that repeat with a fixed period, and collapse them to one period.

A run is a stretch of words in which words one period apart are equal, and which no
neighbouring word continues. Suffixes of a text (the words from some position on) are
sorted, and neighbours in that order are joined by falling length of the words they begin
with alike, as Kruskal's algorithm joins trees by edge weight. Each class keeps its
positions in order. Two positions that become neighbours in a class begin a run if their
distance, the period, is short enough against the length they share.

Texts in which no few words occur twice can't hold a run and are passed by. Null and
empty texts have no runs; null texts stay null. Each row is looked at on its own, so
repeated rows and ids don't matter.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.common import (SPACE, annotate, inside_texts, mix, repeated, rows_of, span_hashes, spans, text_bytes,
                               window_hashes)

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Positions of ``words`` (numbers) in the order of the suffixes that start there, by doubling."""
    n, reach = len(words), 1
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[:-reach] += rank[reach:] + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order[1:]] = np.cumsum(key[1:] != key[:-1])
        rank[order[0]] = 0
        reach *= 2
        if rank[order[-1]] == n - 1:
            return order


def shared_prefixes(words: list, order: np.ndarray) -> np.ndarray:
    """How many words each suffix in ``order`` begins alike with the one before it."""
    n = len(words)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    out, shared = [0] * n, 0
    for at, other in enumerate(before.tolist()):
        if other < 0:
            shared = 0
            continue
        end = n - max(at, other)
        while shared < end and words[at + shared] == words[other + shared]:
            shared += 1
        out[at] = shared
        shared -= shared > 0
    return np.array(out)[order]


def least_shared(min_length: int, min_periods: int) -> int:
    """The fewest words that two positions one period apart in a run begin with alike."""
    return min(max(min_length, min_periods * p) - p for p in range(1, min_length + 1))


def find_runs(words: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of ``words``, in order.

    Runs have ``min_length`` words or more and span ``min_periods`` (2 or more) periods.
    """
    if len(words) < 2:
        return []
    order = suffix_order(words)
    numbers = np.unique(words, return_inverse=True)[1].tolist()
    shared = shared_prefixes(numbers, order)
    links = np.flatnonzero(shared >= least_shared(min_length, min_periods))
    links = links[np.argsort(-shared[links], kind="stable")]
    owner = list(range(len(words)))
    classes: dict[int, list[int]] = {}
    runs = []
    for one, other, length in zip(order[links - 1].tolist(), order[links].tolist(), shared[links].tolist()):
        one, other = owner[one], owner[other]
        large, small = classes.setdefault(one, [one]), classes.setdefault(other, [other])
        if len(large) < len(small):
            one, other, large, small = other, one, small, large
        for at in small:
            insort(large, at)
        for at in small:
            place = bisect_left(large, at)
            near = large[max(place - 1, 0):place + 2]
            for left, right in zip(near, near[1:]):
                period = right - left
                if (owner[left] != owner[right] and length + period >= max(min_length, min_periods * period)
                        and (left == 0 or numbers[left - 1] != numbers[right - 1])):
                    runs.append((left, length + period, period))
        for at in small:
            owner[at] = one
        del classes[other]
    return sorted(runs)


def _collapse(min_length: int, min_periods: int):
    least = least_shared(min_length, min_periods)

    def collapse(part: pa.RecordBatch) -> dict:
        texts = part.column("text")
        data, offsets = text_bytes(texts)
        starts, ends, first = spans(~SPACE[data], offsets)
        words, row = span_hashes(data, starts, ends), rows_of(first)
        out, runs = texts.to_pylist(), [[] for _ in range(len(texts))]
        whole = np.flatnonzero(inside_texts(first, least, max(len(words) - least + 1, 0)))
        again = repeated(window_hashes(words, least)[whole] ^ mix(row[whole].astype(np.uint64)))
        for i in np.unique(row[whole[again]]):
            a, b = first[i], first[i + 1]
            runs[i] = find_runs(words[a:b], min_length, min_periods)
            if not runs[i]:
                continue
            bounds = np.append(starts[a:b], offsets[i + 1]) - offsets[i]
            keep = np.ones(offsets[i + 1] - offsets[i], bool)
            for start, length, period in runs[i]:
                keep[bounds[start + period]:bounds[start + length]] = False
            out[i] = data[offsets[i]:offsets[i + 1]][keep].tobytes().decode()
        found = [[dict(zip(("start", "length", "period"), run)) for run in of_text] for of_text in runs]
        return {"text": out, "n_words": np.diff(first), "runs": found}

    return collapse


def collapse_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """``docs`` with each run cut to its first period in ``text``, and with n_words and ``runs``.

    ``runs`` holds start (word number from 0), length and period in words, by start and period.
    A run has ``min_length`` words or more and spans ``min_periods`` (2 or more) periods.
    """
    return annotate(docs, _collapse(min_length, min_periods), f"text string, n_words long, runs {RUNS}")
