"""Running aggregates over the flight stream and how they are published.

Aggregation state lives in Spark's state store on the executors; the driver never holds it.
Each micro-batch hands its output to a ``foreachBatch`` publisher that changes tables of a
:class:`~tarmac.sources.store.Store`. A micro-batch that was published already is passed by.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.aggregate import groups_where
from tarmac.operators.rank import lowest_n_per_group
from tarmac.plans.reports import airport_endpoints
from tarmac.sources.store import Store, upsert_rows

EVERY = 2 ** 31 - 1


def running_count(flights: DataFrame, keys: Sequence[str], name: str = "flights") -> DataFrame:
    """Rows per key since the stream began."""
    return groups_where(flights.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)), list(keys))


def running_airport_counts(flights: DataFrame) -> DataFrame:
    """Departures plus arrivals per airport since the stream began."""
    return running_count(airport_endpoints(flights), ["airport"])


def running_mean(flights: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Sum and count per key since the stream began; the mean is always the total
    over all values (never a mean of batch means)."""
    agg = flights.groupBy(*keys).agg(F.sum(measure).alias("total"), F.count(measure).alias("measured"))
    return groups_where(agg, list(keys), F.col("measured") > 0)


def with_mean(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys, "measured", (F.col("total") / F.col("measured")).alias("mean_delay"))


def once(store: Store, job: str, publish: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``publish`` for micro-batches with rows whose tables were not published yet."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.done(job):
            return
        batch.persist()
        if not batch.isEmpty():
            publish(batch, batch_id)
        batch.unpersist()
    return apply


def publish_all(store: Store, name: str, shape: Callable[[DataFrame], DataFrame] = lambda df: df):
    """Publisher for complete output: the batch is the whole table."""
    return once(store, name, lambda batch, batch_id: store.publish({name: shape(batch)}, {name: batch_id}))


def publish_changed(store: Store, name: str, keys: Sequence[str],
                    shape: Callable[[DataFrame], DataFrame] = lambda df: df):
    """Publisher for update output: upsert the changed keys."""
    return once(store, name, lambda batch, batch_id: store.publish(
        {name: upsert_rows(store.read(name), shape(batch), list(keys))}, {name: batch_id}))


def newest_groups(group: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Picks each group's rows from the last part that has the group."""
    last = F.max("load").over(Window.partitionBy(*group))
    return lambda rows: rows.withColumn("last", last).filter("load = last").drop("load", "last")


def publish_ranked(store: Store, name: str, group: Sequence[str], member: str, n: int, snapshots: str | None = None):
    """Publisher for per-group rankings from update output (running sums per group and member).

    The stored ranking keeps every member, listed or not, so a member can leave a list and
    return. A micro-batch writes only the groups it changed, as a part of the table. With
    ``snapshots``, each batch's lists of ``n`` members are also written there.
    """
    group = list(group)

    def publish(batch: DataFrame, batch_id: int) -> None:
        members = changed = with_mean(batch, group + [member])
        before = store.current(name, newest_groups(group))
        if before is not None:
            others = before.join(changed.select(*group).distinct(), group, "left_semi").join(
                changed, group + [member], "left_anti")
            members = changed.unionByName(others.select(*changed.columns))
        ranking = lowest_n_per_group(members, group, member, "mean_delay", EVERY).select(
            *group, "rank", member, "mean_delay", "measured").persist()
        if snapshots:
            (ranking.filter(F.col("rank") <= n).drop("measured")
             .write.mode("overwrite").parquet(f"{snapshots}/batch_id={batch_id}"))
        store.add(name, ranking, newest_groups(group), marks={name: batch_id})
        ranking.unpersist()

    return once(store, name, publish)
