"""Turn raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept and returns those it keeps,
with the same columns; the last returns pieces of token sequences. Results are written
to the shared folder between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import language_id, mixing, near_dedup, packing, substring_dedup
from tarmac.llm.common import in_stored_order, stored, tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in no language: null ones and those without a letter.

    The others get the language their text is found to be in, by which the mix is made later. A
    label only teaches what a language looks like; when no text has one, there is nothing to
    learn from and they stay without.
    """
    docs = docs.filter(F.col("text").rlike(r"\p{L}"))
    model = language_id.fit(docs.select("text", "lang"))
    found = language_id.predict(docs, model, names=("stage language", "stage score"))
    guess = F.nullif(F.col("stage language"), F.lit(language_id.UNKNOWN))
    return found.withColumn("lang", F.coalesce(guess, "lang")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles.

    Of rows that repeat both the id and the text of a document, one is kept.
    """
    surplus = near_dedup.near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop texts that end up empty."""
    cut = substring_dedup.remove_repeats(docs).filter("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use documents of small sources again, until the sources have their target weights.

    Each language of a source counts as a source of its own, so that a rare language isn't lost
    beside a common one. The rows are in the order of the mix, which keeps the uses of a document apart.
    """
    part = F.to_json(F.struct(*[c for c in ("source", "lang") if c in docs.columns]))
    parts = docs.withColumns({"whole source": F.col("source"), "source": part})
    mixed = mixing.mix_sources(parts).orderBy("position")
    return mixed.withColumn("source", F.col("whole source")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents, in their order, into sequences of 2048 tokens."""
    return packing.pack(in_stored_order(docs), tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
