"""Language identification with string kernels.

Two texts are alike when they share many byte n-grams (all lengths up to ``max_n``
together, each counted once). A bounded sample of labelled texts gives the landmarks;
the kernel between a text and the landmarks, passed through the Nystrom map, feeds a
one-versus-rest kernel ridge regression. Since all of this is linear in the n-grams that
are present, scoring a slice of texts is one batched matrix product.

Texts are scored whole: a long one in pieces whose decision values are averaged, because
a long text holds nearly every n-gram of any language. Null texts and texts without a
letter get the language ``und`` and score 0, as does every text if nothing was labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import LOWER, annotate, held_out, slices, stored, text_bytes

UNKNOWN = "und"
BLOCK = 128

IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = True


@dataclass
class LanguageModel:
    """What scoring needs: the n-grams that count and their weight for each language."""

    languages: list[str]
    slots: np.ndarray
    weights: np.ndarray
    max_n: int
    piece: int

    def decisions(self, present: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
        return (present @ self.weights) / size


def _presence(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, slots: np.ndarray,
              max_n: int) -> np.ndarray:
    """Which of the numbered n-grams each piece of text holds; slots maps an n-gram's hash."""
    out = np.zeros((len(starts), int(slots.max()) + 1), np.float32)
    row = np.repeat(np.arange(len(starts)), ends - starts)
    for n, slot, at in _grams(data, max_n):
        inside = at + n <= ends[row[at]]
        found = slots[slot]
        hit = inside & (found >= 0)
        out[row[at[hit]], found[hit]] = 1
    return out


def _grams(data: np.ndarray, max_n: int):
    """For each length, the slot of the n-gram that starts at each byte."""
    code = np.zeros(len(data), np.uint32)
    for n in range(1, max_n + 1):
        size = len(data) - n + 1
        if size <= 0:
            return
        code = (code[:size] << np.uint32(8)) | data[n - 1:]
        slot = ((code ^ np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)) >> np.uint32(14)
        yield n, slot, np.arange(size)


def _pieces(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each text into pieces of at most ``size`` bytes: starts, ends, text of each piece."""
    count = np.maximum(-(-np.diff(offsets) // size), 1)
    text = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    starts = offsets[text] + nth * size
    return starts, np.minimum(starts + size, offsets[text + 1]), text


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """``per_language`` different texts of each language, chosen by their hashes: lang, nth, text."""
    rows = labelled.filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select(
        "lang", F.xxhash64("text").alias("mark"), "text")
    # First chosen within shares of the hashes, so that no task gets the candidates of all.
    by_share = Window.partitionBy("lang", F.pmod("mark", F.lit(64))).orderBy("mark")
    few = rows.select("lang", "mark").distinct().withColumn("nth", F.row_number().over(by_share)).filter(
        F.col("nth") <= per_language)
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("mark"))
    chosen = few.withColumn("nth", nth).filter(F.col("nth") <= per_language)
    return rows.join(F.broadcast(chosen), ["lang", "mark"]).groupBy("lang", "nth").agg(F.min("text").alias("text"))


def _spread(max_n: int, piece: int):
    """How many pieces of text hold each n-gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = np.zeros(1 << 18, np.int64)
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            for start, end, _ in zip(*_pieces(offsets, piece)):
                spread[np.unique(np.concatenate([s for _, s, _ in _grams(LOWER[data[start:end]], max_n)]))] += 1
        slot = np.flatnonzero(spread)
        yield pa.RecordBatch.from_pydict({"slot": slot, "pieces": spread[slot]})

    return count


def _mean_presence(slots: np.ndarray, max_n: int, piece: int):
    """Each text's normalised n-gram presence, averaged over its pieces by their size."""

    def measure(part: pa.RecordBatch) -> dict:
        data, offsets = text_bytes(part.column("text"))
        data = LOWER[data]
        starts, ends, text = _pieces(offsets, piece)
        total = np.zeros((part.num_rows, int(slots.max()) + 1))
        for at in range(0, len(starts), BLOCK):
            s, e = starts[at:at + BLOCK], ends[at:at + BLOCK]
            x = _presence(data[s[0]:e[-1]], s - s[0], e - s[0], slots, max_n)
            x *= ((e - s) / np.sqrt(np.maximum(x.sum(1), 1)))[:, None]
            np.add.at(total, text[at:at + BLOCK], x)
        total /= np.diff(offsets)[:, None]
        return {"presence": [row.astype(np.float32).tobytes() for row in total]}

    return measure


def fit(labelled: DataFrame, per_language: int = 300, landmarks: int = 64, max_n: int = 4,
        features: int = 4096, piece: int = 4096, ridge: float = 1e-2) -> LanguageModel:
    """Learn from the columns text and lang of ``labelled``.

    At most ``per_language`` different texts of a language are used, chosen by a hash of the text,
    and these as a whole: in pieces of ``piece`` bytes, as texts are scored. ``landmarks`` of them
    per language span the Nystrom map. The driver gets ``features`` numbers for each chosen text.
    """
    texts = stored(_sample(labelled, per_language), "language_sample")
    spread = texts.mapInArrow(_spread(max_n, piece), "slot long, pieces long").groupBy("slot").agg(
        F.sum("pieces").alias("pieces")).orderBy(F.desc("pieces"), "slot").limit(features)
    # The n-grams that the most pieces hold, but no more than ``features`` of them.
    top = [r.slot for r in spread.collect()]
    if not top:
        return LanguageModel([], np.zeros(1, np.int32), np.zeros((1, 0), np.float32), max_n, piece)
    slots = np.full(1 << 18, -1, np.int32)
    slots[top] = np.arange(len(top))

    rows = annotate(texts, _mean_presence(slots, max_n, piece), "presence binary", keep=["lang", "nth"]).orderBy(
        "lang", "nth").collect()
    languages = sorted({r.lang for r in rows})
    x = np.frombuffer(b"".join(r.presence for r in rows), np.float32).reshape(len(rows), -1).astype(np.float64)
    marks = x[[i for i, r in enumerate(rows) if r.nth <= landmarks]]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    good = values > 1e-6 * values.max()
    nystrom = marks.T @ (vectors[:, good] / np.sqrt(values[good]))
    z = x @ nystrom
    lang = np.array([languages.index(r.lang) for r in rows])
    targets = np.where(lang[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Each language weighs the same, however many of its texts were found.
    w = (1 / np.bincount(lang))[lang][:, None]
    krr = np.linalg.solve(z.T @ (w * z) + ridge * np.eye(z.shape[1]) / len(languages), z.T @ (w * targets))
    return LanguageModel(languages, slots, (nystrom @ krr).astype(np.float32), max_n, piece)


def predict(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None,
            names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), or as ``names`` says, for every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    languages = pa.array([*model.languages, UNKNOWN])

    def score(part: pa.RecordBatch) -> dict:
        m = shared.value
        texts = part.column("text")
        data, offsets = text_bytes(texts)
        letters = np.add.reduceat(np.append(IS_LETTER[data], False), offsets[:-1].clip(max=len(data)), dtype=np.int64)
        known = (letters > 0) & (np.diff(offsets) > 0)
        for i in np.flatnonzero(~known & (np.diff(offsets) > 0)):
            known[i] = any(c.isalpha() for c in texts[i].as_py())
        if not m.languages:
            known[:] = False
            return dict(zip(names, ([UNKNOWN] * len(known), np.zeros(len(known)))))
        starts, ends, text = _pieces(offsets, m.piece)
        total = np.zeros((len(texts), len(m.languages)))
        data = LOWER[data]
        for at in range(0, len(starts), BLOCK):
            s, e = starts[at:at + BLOCK], ends[at:at + BLOCK]
            present = _presence(data[s[0]:e[-1]], s - s[0], e - s[0], m.slots, m.max_n)
            np.add.at(total, text[at:at + BLOCK], m.decisions(present) * (e - s)[:, None])
        total /= np.maximum(np.diff(offsets), 1)[:, None]
        odds = np.exp(4 * (total - total.max(1, keepdims=True)))
        best = np.where(known, total.argmax(1), len(m.languages))
        return dict(zip(names, (languages.take(pa.array(best)), np.where(known, 1 / odds.sum(1), 0.0))))

    return annotate(docs, score, f"`{names[0]}` string, `{names[1]}` double", keep)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", held_out("doc_id", 5, 0))
    model = fit(docs.filter("NOT held_out").select("text", "lang"))
    return predict(docs.select("doc_id", "held_out", "text"), model, keep=["doc_id", "held_out"])
