"""Quality rules whose cutoffs adapt to each language and source.

Per document the text is measured whole (symbols, repeated lines, repeated words, word
length). Mergeable quantile sketches of these measures, one per language and source,
give each group its own limits, and a document is kept unless it lies far outside the
usual range of its group. Two plain rules hold everywhere: too few words, or mostly
repeated words, fail a document at once.

Null and empty texts have no words and fail. Null languages or sources form a group of
their own. Repeated rows are judged one by one, alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import (SPACE, annotate, inside_texts, mix, repeated, rows_of, span_hashes,
                               spans, stored, sums, text_bytes, window_hashes)

SYMBOLS = b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(SYMBOLS)] = True
#: UTF-8 bytes that begin a character inside a word.
IS_WORD_CHAR = ~SPACE & ((np.arange(256) & 0xC0) != 0x80)


@dataclass(frozen=True)
class Rule:
    """Keep a document while ``ratio`` is within ``reach`` spreads of its group's median.

    The spread is the distance between the quartiles, ``least`` at least, so that a
    group whose documents are all alike doesn't reject small differences.
    """

    name: str
    ratio: str
    least: float
    reach: float = 6.0
    low: bool = False


RULES = (
    Rule("symbols_per_word", "n_symbols / greatest(n_words, 1)", 0.05),
    Rule("chars_per_word", "word_chars / greatest(n_words, 1)", 0.5, low=True),
    Rule("dup_lines_per_word", "n_dup_lines / greatest(n_words, 1)", 0.01),
    Rule("repeated_share", "n_repeat_words / greatest(n_words, 1)", 0.05),
)


def measure(part: pa.RecordBatch) -> dict[str, np.ndarray]:
    """The measures of each whole text of a slice."""
    data, offsets = text_bytes(part.column("text"))
    starts, ends, first = spans(~SPACE[data], offsets)
    words = span_hashes(data, starts, ends)
    row = rows_of(first)
    n = max(len(words) - 2, 0)
    whole = inside_texts(first, 3, n)
    at = np.flatnonzero(whole)
    again = at[repeated(window_hashes(words, 3)[at] ^ mix(row[at].astype(np.uint64)))]
    covered = np.zeros(len(words) + 2, bool)
    for shift in range(3):
        covered[again + shift] = True

    lines, line_ends, line_first = spans(data != 10, offsets)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, lines)
    keys = span_hashes(data, lines, line_ends) ^ mix(rows_of(line_first).astype(np.uint64))
    firsts = np.zeros(len(keys), bool)
    firsts[np.unique(keys, return_index=True)[1]] = True
    return {
        "n_words": np.diff(first),
        "word_chars": sums(IS_WORD_CHAR[data], offsets),
        "n_symbols": sums(IS_SYMBOL[data], offsets),
        "n_dup_lines": sums(has_word & ~firsts, line_first),
        "n_repeat_words": sums(covered[:len(words)], first),
    }


def limits(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per language and source, the range in which each rule's ratio is usual."""
    sketches = measured.filter("n_words > 0").groupBy("lang", "source").agg(
        *(F.percentile_approx(F.expr(r.ratio), [0.25, 0.5, 0.75], 1000).alias(r.name) for r in rules))
    bounds = []
    for r in rules:
        low, mid, high = (F.col(r.name)[i] for i in range(3))
        spread = r.reach * F.greatest(high - low, F.lit(r.least))
        bounds += [(mid + spread).alias(f"max_{r.name}")]
        bounds += [(mid - spread).alias(f"min_{r.name}")] if r.low else []
    return sketches.select("lang", "source", *bounds)


def apply_rules(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every document: doc_id, the measures, base_failed, kept."""
    measured = stored(annotate(docs.select("doc_id", "text", "lang", "source"), measure, MEASURES,
                               keep=["doc_id", "lang", "source"]), "measures").withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    usual = stored(limits(measured.filter("NOT base_failed"), rules), "limits")
    usual = usual.withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    joined = measured.join(usual, F.col("lang").eqNullSafe(F.col("group_lang"))
                           & F.col("source").eqNullSafe(F.col("group_source")), "left")
    usual_range = F.lit(True)
    for r in rules:
        usual_range &= F.expr(f"{r.ratio} <= max_{r.name}")
        if r.low:
            usual_range &= F.expr(f"{r.ratio} >= min_{r.name}")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(usual_range, F.lit(False))).alias("kept"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and judge it against the usual range of its language and source."""
    return apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
