"""Mix sources to target weights, with DataFrame operations only.

A source's weight is its share of all tokens raised to an exponent between 0 (all
sources alike) and 1 (as they are). The exponent is found by bisection: the lowest that
repeats no source more often than allowed, or the one whose weights have a wanted
entropy. Each source then fills its share of the token budget with passes over its
documents. A pass takes the source's blocks of documents in an order of its own, and the
last pass stops where the budget ends, within one document.

Documents with null or empty text count one token, so that they are placed too; null
sources form one source; repeated rows are dealt with one by one. An empty table gives
an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored

STEPS = 16


def _weights(sources: DataFrame, exponents: list[float]) -> DataFrame:
    """For each exponent, how often the most repeated source is used per use of the least
    repeated one, and the entropy of the weights in nats."""
    powers = sources.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("exponent")).withColumn(
        "power", F.pow("share", "exponent"))
    return powers.groupBy("exponent").agg(
        (F.max(F.col("power") / F.col("share")) / F.min(F.col("power") / F.col("share"))).alias("repeats"),
        (F.log(F.sum("power")) - F.sum(F.col("power") * F.log("power")) / F.sum("power")).alias("entropy"))


def find_exponent(sources: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """Narrow the bracket [0, 1] around the wanted exponent, ``STEPS`` cuts at a time.

    Both figures fall as the exponent rises. ``sources`` has one row per source, with its
    share of all tokens.
    """
    low, high = 0.0, 1.0
    for _ in range(5):
        grid = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        above = [r.exponent for r in _weights(sources, grid).collect()
                 if (r.entropy > entropy if max_repeats is None else r.repeats > max_repeats)]
        if not above:
            return low
        low = max(above)
        high = min([e for e in grid if e > low], default=low)
    return high


def _order(*parts: Column | str) -> Column:
    return F.xxhash64(*parts)


def mix_sources(docs: DataFrame, max_repeats: float | None = 1.5, entropy: float | None = None,
                budget: int | None = None, docs_per_block: int = 4096) -> DataFrame:
    """``docs`` in the mix: one row per use of a document, with epoch and position.

    Sorting by ``position`` (0 to 1) gives a stream that holds the target weights
    throughout. Without a ``budget`` (in tokens), the mix is the smallest that uses every
    document once at least. Set ``max_repeats`` to None to aim for an ``entropy``.
    """
    place = _order(F.col("doc_id").cast("string"))
    tokens = F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)), F.lit(1))
    sizes = stored(docs.select(F.col("source"), place.alias("place"), tokens.cast("long").alias("tokens")), "sizes")
    blocks_each = max(1, 2 ** math.ceil(math.log2(max(sizes.count(), 1) / docs_per_block)))
    block = F.pmod("place", F.lit(blocks_each))
    blocks = stored(sizes.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("tokens")), "blocks")

    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("total"))
    everything = sources.agg(F.sum("total")).first()[0] or 0
    sources = stored(sources.withColumn("share", F.col("total") / everything), "sources")
    power = F.pow("share", F.lit(find_exponent(sources, max_repeats, entropy)))
    scale = sources.agg(F.sum(power), F.max(F.col("total") / power)).first()
    each = budget / scale[0] if budget and scale[0] else scale[1] or 0.0
    quotas = sources.withColumn("quota", F.round(power * each).cast("long"))

    # Every pass over a source: its blocks in an order of their own, and where each begins.
    passes = blocks.join(quotas.withColumnsRenamed({"source": "of"}), F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "block", "tokens", "total", "quota",
        F.explode(F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("total")).cast("int"))).alias("epoch"))
    turn = Window.partitionBy("source", "epoch").orderBy(_order("block", "epoch"), "block")
    before = F.sum("tokens").over(turn.rowsBetween(Window.unboundedPreceding, -1))
    passes = stored(passes.withColumn("start", F.col("epoch") * F.col("total") + F.coalesce(before, F.lit(0)))
                    .filter("start < quota"), "passes")

    # The block in which a source's budget ends is used up to the document that fills it.
    last = passes.filter("start + tokens > quota").select(
        F.col("source").alias("of"), F.col("block").alias("last"), (F.col("quota") - F.col("start")).alias("room"))
    within = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (sizes.join(last, F.col("source").eqNullSafe(F.col("of")) & (block == F.col("last")))
            .withColumn("sum", F.sum("tokens").over(within)).filter("sum <= room")
            .groupBy("source").agg(F.max("place").alias("cut")).withColumnRenamed("source", "of"))
    lowest = F.lit(-2 ** 63)
    dealt = stored(passes.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("mix_source"), F.col("block").alias("mix_block"), F.col("epoch"),
        (F.col("start") / F.col("quota")).alias("mix_start"), (F.col("tokens") / F.col("quota")).alias("mix_part"),
        F.when(F.col("start") + F.col("tokens") > F.col("quota"), F.coalesce("cut", lowest)).alias("mix_cut")), "dealt")

    used = docs.drop("epoch", "position").withColumn("mix_place", place).join(
        dealt, F.col("source").eqNullSafe(F.col("mix_source"))
        & (F.pmod("mix_place", F.lit(blocks_each)) == F.col("mix_block"))
        & (F.col("mix_cut").isNull() | (F.col("mix_place") <= F.col("mix_cut"))))
    spot = F.pmod(_order("mix_place", "epoch"), F.lit(1 << 20)) / (1 << 20)
    return used.withColumn("position", F.least(F.col("mix_start") + spot * F.col("mix_part"), F.lit(1.0))).drop(
        "mix_source", "mix_block", "mix_start", "mix_part", "mix_cut", "mix_place")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: which ones each pass over a source uses, and where in the stream."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs.select("doc_id", "source", "text")).select("doc_id", "source", "epoch", "position")
