"""Alerts raised from the flight stream as soon as an airport's day runs late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.aggregate import keep_rows
from tarmac.session import run_folder
from tarmac.sources.store import Store
from tarmac.sources.tables import MESSAGE_SCHEMA, read_table
from tarmac.streaming import running
from tarmac.streaming.jobs import Topic, run_query
from tarmac.streaming.source import MESSAGE_ID, land_in_order

ALERTS = "airport string, flight_date date, alerted_at timestamp_ntz, measured long, mean_delay double"
DAY = ("airport", "flight_date")
ALERT = ("alerted_at", "measured", "mean_delay")
#: Delays are added up as whole millionths of a minute, so a mean right at the limit is met exactly.
UNIT = 1_000_000


def days_so_far(parts: DataFrame) -> DataFrame:
    """Flights and delay of each airport and day over all parts, and its alert, which one part at most has."""
    return parts.groupBy(*DAY).agg(F.sum("flights").alias("flights"), F.sum("total").alias("total"),
                                   *[F.max(c).alias(c) for c in ALERT])


def add_flights(new: DataFrame, before: DataFrame | None, min_flights: int, limit: float) -> DataFrame:
    """What ``new`` flights add to the days they belong to, with the alert if one of them raises it."""
    reported = Window.partitionBy(*DAY).orderBy("broker_time", *MESSAGE_ID).rowsBetween(Window.unboundedPreceding, 0)
    rows = new.select(*DAY, "broker_time", "delay", F.count("delay").over(reported).alias("measured"),
                      F.sum("delay").over(reported).alias("sum"))
    quiet = F.lit(True)
    if before is not None:
        rows = rows.join(before.select(*DAY, "flights", "total", "alerted_at"), list(DAY), "left").withColumns({
            "measured": F.col("measured") + F.coalesce("flights", F.lit(0)),
            "sum": F.col("sum") + F.coalesce("total", F.lit(0.0))})
        quiet = F.col("alerted_at").isNull()
    late = quiet & (F.col("measured") >= min_flights) & (F.col("sum") >= limit * UNIT * F.col("measured"))
    first = F.min(F.when(late, F.struct("measured", "broker_time", "sum"))).alias("first")
    return rows.groupBy(*DAY).agg(F.count("delay").alias("flights"), F.sum("delay").alias("total"), first).select(
        *DAY, "flights", "total", F.col("first.broker_time").alias("alerted_at"), "first.measured",
        (F.col("first.sum") / UNIT / F.col("first.measured")).alias("mean_delay"))


def disruption_alerts(spark: SparkSession, topic: Topic, root: str, min_flights: int = 5,
                      limit: float = 30.0) -> DataFrame:
    """One alert per airport and day, at the first message with which ``min_flights`` departures or
    more were reported and their mean delay is ``limit`` minutes or more.

    New alerts are published after each micro-batch, together with the sums of the days so far,
    and never change.
    """
    store = Store(spark, root)
    needed = F.col("origin").isNotNull() & F.col("flight_date").isNotNull() & F.col("dep_delay").isNotNull()
    flights = keep_rows(topic.flights(spark), needed).select(
        F.col("origin").alias("airport"), "flight_date", F.rint(F.col("dep_delay") * UNIT).alias("delay"),
        "broker_time", *MESSAGE_ID)

    def publish(new: DataFrame, batch_id: int) -> None:
        days = add_flights(new, store.current("days", days_so_far), min_flights, limit)
        store.add("days", days, days_so_far, marks={"alerts": batch_id})

    run_query(flights.writeStream.foreachBatch(running.once(store, "alerts", publish)), root, topic)
    return raised_alerts(store)


def raised_alerts(store: Store) -> DataFrame:
    days = store.current("days", days_so_far)
    if days is None:
        return store.spark.createDataFrame([], ALERTS)
    return days.filter("alerted_at IS NOT NULL").select(*DAY, *ALERT)


def stream_disruption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts over the landed topic, one micro-batch per landed batch."""
    root = run_folder(spark, "stream-alerts")
    topic = Topic(f"{root}/topic")
    landed = read_table(spark, data_dir, "landed_messages").select("landing_batch", *MESSAGE_SCHEMA.names)
    land_in_order(landed, "landing_batch", topic.source, lambda: disruption_alerts(spark, topic, root))
    return raised_alerts(Store(spark, root))
