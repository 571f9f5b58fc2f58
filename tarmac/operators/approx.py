"""Approximate aggregates with stated error bounds.

* Quantiles use Spark's mergeable quantile summaries (``percentile_approx``):
  the returned value is a real data value whose rank is within N / accuracy of
  the exact rank.
* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a relative
  standard deviation ``rsd``.
* Heavy hitters over a stream use a Misra-Gries summary of k counters merged
  batch by batch: every estimate is at most the true count and at least the
  true count minus T / (k + 1), T being the number of items seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.aggregate import groups_where
from tarmac.sources.store import Store


def delay_quantiles(flights: DataFrame, key: str = "carrier", measure: str = "arr_delay",
                    accuracy: int = 10_000) -> DataFrame:
    """Per key: measured count and approximate 50th, 90th and 99th percentiles."""
    q = F.percentile_approx(measure, [0.5, 0.9, 0.99], accuracy)
    agg = flights.groupBy(key).agg(F.count(measure).alias("measured"), q.alias("q"))
    return (groups_where(agg, [key], F.col("measured") > 0)
            .select(key, "measured", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def distinct_routes(flights: DataFrame, key: str = "carrier", rsd: float = 0.01) -> DataFrame:
    """Per key: approximate number of distinct directed (origin, dest) routes."""
    route = F.when(F.col("origin").isNotNull() & F.col("dest").isNotNull(), F.struct("origin", "dest"))
    agg = flights.groupBy(key).agg(F.count(route).alias("_n"),
                                   F.approx_count_distinct(route, rsd).cast("long").alias("routes_estimate"))
    return groups_where(agg, [key], F.col("_n") > 0).select(key, "routes_estimate")


class MisraGries:
    """A bounded heavy-hitter summary stored below ``root``.

    Each batch is counted exactly (a distributed ``groupBy``), merged with the
    stored counters, and cut back to at most ``k`` counters by subtracting the
    (k+1)-th largest count. Only the k counters and the running total are kept.
    """

    def __init__(self, spark: SparkSession, root: str, k: int = 400):
        self.k = k
        self.store = Store(spark, root)

    def absorb_batch(self, item: str):
        def absorb(batch: DataFrame, batch_id: int) -> None:
            if batch_id > self.store.done("summary"):
                counts = (batch.where(F.col(item).isNotNull()).groupBy(F.col(item).alias("item"))
                          .agg(F.count(F.lit(1)).alias("est")))
                self.merge(counts, batch_id)
        return absorb

    def merge(self, counts: DataFrame, batch_id: int) -> None:
        """Add the counts of a micro-batch; the row without an item holds the total."""
        counts = counts.persist()
        added = counts.agg(F.sum("est").alias("est")).select(F.lit(None).cast("string").alias("item"), "est")
        before = self.store.read("summary")
        both = counts.unionByName(added) if before is None else counts.unionByName(added).unionByName(before)
        merged = both.groupBy("item").agg(F.sum("est").alias("est")).persist()
        cut_row = merged.filter("item IS NOT NULL").orderBy(F.desc("est")).offset(self.k).limit(1).collect()
        cut = F.when(F.col("item").isNotNull(), cut_row[0].est if cut_row else 0).otherwise(0)
        self.store.publish({"summary": merged.select("item", (F.col("est") - cut).alias("est")).filter("est > 0")},
                           {"summary": batch_id})
        merged.unpersist()
        counts.unpersist()

    def heavy(self, share: float) -> DataFrame:
        """Items whose share of the total may reach ``share``: estimates of at least
        ``max(share / 2, share - 1 / (k + 1))`` of the total."""
        summary = self.store.read("summary")
        if summary is None:
            return self.store.spark.createDataFrame([], "airport string, flights_estimate long")
        total = summary.filter("item IS NULL").first()
        least = (total.est if total else 0) * max(share / 2, share - 1.0 / (self.k + 1))
        return (summary.filter("item IS NOT NULL").filter(F.col("est") >= least)
                .select(F.col("item").alias("airport"), F.col("est").cast("long").alias("flights_estimate")))
