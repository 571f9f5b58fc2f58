"""Streaming jobs. Each runs its query under its own checkpoint until the backlog
is drained (``availableNow``) and returns the table it keeps current.

Running a job again with the same ``root`` resumes from its checkpoint: messages
already processed are not read again and the published tables continue from
their last published state. With a processing-time trigger the same job keeps running, and
ends when no message has come for ``Topic.idle`` seconds.

Below ``root`` lie ``checkpoint`` (offsets, commits, aggregation state) and the published
tables, a :class:`~tarmac.sources.store.Store`.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tarmac.functions.record import FLIGHT_COLUMNS, reject_reasons
from tarmac.operators import approx, lookup, trips
from tarmac.operators.aggregate import keep_rows
from tarmac.operators.rank import first_n_by_key, highest_n, lowest_n
from tarmac.plans.reports import airport_endpoints
from tarmac.session import run_folder
from tarmac.sources.store import Store, materialize
from tarmac.sources.tables import MESSAGE_SCHEMA, read_table
from tarmac.streaming import running
from tarmac.streaming.source import distinct_messages, flight_stream, land_in_order, landed_topic, raw_messages

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROGRESS = "batch_id long, rows long, finished string"


@dataclass
class Topic:
    """Where the messages come from: a Kafka topic name or a landed folder."""
    source: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)
    # None: exact deduplication of message ids; a duration such as "1 hour": state bounded
    # by that broker-time window (see tarmac.streaming.source).
    delay: str | None = None
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    # With a processing-time trigger: seconds without a message after which the job ends.
    idle: float | None = None

    def messages(self, spark: SparkSession) -> DataFrame:
        """Each message once. Kafka delivers an offset once; landed files may repeat it."""
        raw = raw_messages(spark, self.source, self.fmt, self.options)
        return raw if self.fmt == "kafka" else distinct_messages(raw, self.delay)

    def flights(self, spark: SparkSession) -> DataFrame:
        return flight_stream(self.messages(spark))


class Progress(StreamingQueryListener):
    """Notes the micro-batches of a query, and when it last had rows."""

    def __init__(self) -> None:
        self.batches: list[tuple[str, int, int, str]] = []
        self.busy = time.monotonic()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        done = event.progress
        if done.numInputRows:
            self.busy = time.monotonic()
            self.batches.append((str(done.runId), done.batchId, done.numInputRows, done.timestamp))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def stop_when_idle(start, seconds: float, store: Store) -> None:
    """Run the query that ``start`` returns until no message came for ``seconds``.

    Its micro-batches are added to the table ``progress``.
    """
    spark, progress = store.spark, Progress()
    spark.streams.addListener(progress)
    try:
        query: StreamingQuery = start()
        while not query.awaitTermination(1):
            if time.monotonic() - progress.busy > seconds and not query.status["isTriggerActive"]:
                query.stop()
    finally:
        spark.streams.removeListener(progress)
    rows = [batch[1:] for batch in progress.batches if batch[0] == str(query.runId)]
    if rows:
        store.add("progress", spark.createDataFrame(rows, PROGRESS), lambda parts: parts)


def run_query(writer, root: str, topic: Topic) -> None:
    """Run a stream until it has caught up, with its state on the executors' disks."""
    spark = SparkSession.getActiveSession()

    def start() -> StreamingQuery:
        before = spark.conf.get(STATE_STORE, None)
        spark.conf.set(STATE_STORE, ROCKSDB)
        try:
            return writer.option("checkpointLocation", f"{root}/checkpoint").trigger(**topic.trigger).start()
        finally:
            spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)

    if topic.idle is None:
        start().awaitTermination()
    else:
        stop_when_idle(start, topic.idle, Store(spark, root))


def _run_batches(stream: DataFrame, mode: str, publish, root: str, topic: Topic) -> None:
    run_query(stream.writeStream.outputMode(mode).foreachBatch(publish), root, topic)


def _current(store: Store, name: str, like: DataFrame) -> DataFrame:
    """The published table, or no rows with the columns of ``like`` if nothing was published."""
    now = store.read(name)
    return store.spark.createDataFrame([], like.schema) if now is None else now


# --- Loading -------------------------------------------------------------------

def load_flights(spark: SparkSession, topic: Topic, root: str) -> DataFrame:
    """Append each distinct message, parsed, to the typed flight table (by year)."""
    out = f"{root}/flights"
    cols = ["kafka_partition", "kafka_offset", "broker_time", *FLIGHT_COLUMNS]
    stream = topic.flights(spark).select(*cols)
    run_query(stream.writeStream.format("parquet").outputMode("append").partitionBy("year")
              .option("path", out), root, topic)
    return spark.read.schema(stream.schema).parquet(out).select(*cols)


def quarantine_lines(spark: SparkSession, topic: Topic, root: str) -> DataFrame:
    """Append each distinct message whose line is unusable, with the reason."""
    out = f"{root}/quarantine"
    msgs = topic.messages(spark)
    stream = keep_rows(reject_reasons(msgs, "line", keep=["kafka_partition", "kafka_offset"]),
                       F.col("reason").isNotNull())
    run_query(stream.writeStream.format("parquet").outputMode("append").option("path", out), root, topic)
    return spark.read.schema(stream.schema).parquet(out).select("kafka_partition", "kafka_offset", "reason", "line")


def lateness_report(spark: SparkSession, topic: Topic, root: str) -> DataFrame:
    """Per flight year and month: messages, those over a day late, and the worst lag."""
    store = Store(spark, root)
    flights = keep_rows(topic.flights(spark), F.col("flight_date").isNotNull())
    lag = F.datediff(F.to_date("broker_time"), F.col("flight_date"))
    agg = (flights.withColumn("lag_days", lag)
           .groupBy(F.year("flight_date").alias("year"), F.month("flight_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("messages"),
                F.count(F.when(F.col("lag_days") > 1, 1)).alias("lag_over_1"),
                F.max("lag_days").alias("max_lag_days")))
    _run_batches(agg, "complete", running.publish_all(store, "lateness"), root, topic)
    return _current(store, "lateness", agg).select("year", "month", "messages", "lag_over_1", "max_lag_days")


# --- Running counts and means ----------------------------------------------------

def airport_counts(spark: SparkSession, topic: Topic, root: str, mode: str = "complete") -> DataFrame:
    """Every airport's running departures plus arrivals, published after each batch."""
    store = Store(spark, root)
    agg = running.running_airport_counts(topic.flights(spark))
    publish = (running.publish_all(store, "airports") if mode == "complete"
               else running.publish_changed(store, "airports", ["airport"]))
    _run_batches(agg, mode, publish, root, topic)
    return _current(store, "airports", agg).select("airport", "flights")


def top_airports(spark: SparkSession, topic: Topic, root: str, n: int = 10) -> DataFrame:
    counts = airport_counts(spark, topic, root, "complete")
    return highest_n(counts, "airport", "flights", n).select("airport", "flights", "rank")


def carrier_means(spark: SparkSession, topic: Topic, root: str, mode: str = "complete") -> DataFrame:
    """Every carrier's running mean arrival delay and measured flights."""
    store = Store(spark, root)
    agg = running.running_mean(topic.flights(spark), ["carrier"], "arr_delay")

    def shape(df):
        return running.with_mean(df, ["carrier"])
    publish = (running.publish_all(store, "carriers", shape) if mode == "complete"
               else running.publish_changed(store, "carriers", ["carrier"], shape))
    _run_batches(agg, mode, publish, root, topic)
    return _current(store, "carriers", shape(agg)).select("carrier", "measured", "mean_delay")


def best_carriers(spark: SparkSession, topic: Topic, root: str, n: int = 10) -> DataFrame:
    means = carrier_means(spark, topic, root, "complete")
    return lowest_n(means, "carrier", "mean_delay", n).select("carrier", "mean_delay", "rank")


def weekday_delay(spark: SparkSession, topic: Topic, root: str, n: int = 10) -> DataFrame:
    store = Store(spark, root)
    agg = running.running_mean(topic.flights(spark), ["day_of_week"], "arr_delay")

    def shape(df):
        return running.with_mean(df, ["day_of_week"])
    _run_batches(agg, "complete", running.publish_all(store, "weekdays", shape), root, topic)
    return first_n_by_key(_current(store, "weekdays", shape(agg)), "day_of_week", n).select("day_of_week", "mean_delay")


def route_delay(spark: SparkSession, topic: Topic, root: str) -> DataFrame:
    """Every directed route's running mean arrival delay; changed routes upserted."""
    store = Store(spark, root)
    keys = ["origin", "dest"]
    agg = running.running_mean(topic.flights(spark), keys, "arr_delay")
    _run_batches(agg, "update",
                 running.publish_changed(store, "routes", keys, lambda df: running.with_mean(df, keys)),
                 root, topic)
    return _current(store, "routes", running.with_mean(agg, keys)).select("origin", "dest", "mean_delay")


def busiest_routes(spark: SparkSession, topic: Topic, root: str, n: int = 10) -> DataFrame:
    store = Store(spark, root)
    agg = running.running_count(topic.flights(spark), ["origin", "dest"])
    _run_batches(agg, "complete", running.publish_all(store, "routes"), root, topic)
    return highest_n(_current(store, "routes", agg), ["origin", "dest"], "flights", n).select(
        "origin", "dest", "flights", "rank")


# --- Running rankings --------------------------------------------------------------

def ranked_lists(spark: SparkSession, topic: Topic, root: str, group: list[str], member: str,
                 measure: str, n: int = 10, snapshots: bool = False) -> DataFrame:
    """Per-group lowest-n lists of running means; each batch re-ranks the groups it changed."""
    store = Store(spark, root)
    agg = running.running_mean(topic.flights(spark), group + [member], measure)
    publish = running.publish_ranked(store, "ranked", group, member, n, f"{root}/snapshots" if snapshots else None)
    _run_batches(agg, "update", publish, root, topic)
    ranked = store.current("ranked", running.newest_groups(group))
    if ranked is None:
        ranked = spark.createDataFrame([], running.with_mean(agg, group + [member]).withColumn("rank", F.lit(1)).schema)
    return ranked.filter(F.col("rank") <= n).select(*group, "rank", member, "mean_delay")


def best_carriers_by_origin(spark, topic, root, n: int = 10) -> DataFrame:
    return ranked_lists(spark, topic, root, ["origin"], "carrier", "dep_delay", n)


def best_destinations_by_origin(spark, topic, root, n: int = 10) -> DataFrame:
    return ranked_lists(spark, topic, root, ["origin"], "dest", "dep_delay", n)


def best_carriers_by_route(spark, topic, root, n: int = 10) -> DataFrame:
    return ranked_lists(spark, topic, root, ["origin", "dest"], "carrier", "arr_delay", n)


def published_snapshots(spark: SparkSession, topic: Topic, root: str, n: int = 10) -> DataFrame:
    """Every per-origin carrier list as published after each micro-batch."""
    ranked_lists(spark, topic, root, ["origin"], "carrier", "dep_delay", n, snapshots=True)
    return _snapshots(spark, root)


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    schema = "batch_id int, origin string, rank int, carrier string, mean_delay double"
    try:
        return spark.read.schema(schema).parquet(f"{root}/snapshots").select(
            "batch_id", "origin", "rank", "carrier", "mean_delay")
    except AnalysisException:
        return spark.createDataFrame([], schema)  # nothing was published


# --- Trips -------------------------------------------------------------------------

def trips_table(spark: SparkSession, topic: Topic, root: str, year: int = 2008, most: int = 20) -> DataFrame:
    """Upsert each non-empty batch into the trips table by slot (departure delay).

    A slot keeps the message with the greatest (broker_time, partition, offset),
    then the greater delay, whatever batch it arrived in. A batch writes only its own
    slots; every ``most`` batches they are merged, so reads stay bounded.
    """
    store = Store(spark, root)
    rows = trips.trip_rows(topic.flights(spark), year, "departure")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        slots = trips.trips_table(batch, trips.MESSAGE_ORDER, keep_order=True)
        store.add("trips", slots, trips.newest_slots, most, {"trips": batch_id})

    _run_batches(rows, "append", running.once(store, "trips", upsert), root, topic)
    return trips.stored_trips(store)


# --- Heavy hitters ---------------------------------------------------------------

def heavy_airports(spark: SparkSession, topic: Topic, root: str, share: float = 0.02,
                   counters: int = 400) -> DataFrame:
    """Airports carrying at least ``share`` of departures plus arrivals, from a bounded
    summary of ``counters`` approximate counts kept across micro-batches."""
    summary = approx.MisraGries(spark, root, counters)
    ends = airport_endpoints(topic.flights(spark))
    _run_batches(ends, "append", summary.absorb_batch("airport"), root, topic)
    return summary.heavy(share)


# --- Wrappers over a landed topic in a data folder ----------------------------------

def _topic(data_dir: str) -> Topic:
    source, options = landed_topic(data_dir)
    return Topic(source, "parquet", options)


def stream_load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_flights(spark, _topic(data_dir), run_folder(spark, "stream-flights"))


def stream_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_lines(spark, _topic(data_dir), run_folder(spark, "stream-quarantine"))


def stream_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness_report(spark, _topic(data_dir), run_folder(spark, "stream-lateness"))


def stream_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_airports(spark, _topic(data_dir), run_folder(spark, "stream-q11"))


def stream_airport_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_counts(spark, _topic(data_dir), run_folder(spark, "stream-airports"), "update")


def stream_best_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_carriers(spark, _topic(data_dir), run_folder(spark, "stream-q12"))


def stream_carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_means(spark, _topic(data_dir), run_folder(spark, "stream-carriers"), "update")


def stream_weekday_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_delay(spark, _topic(data_dir), run_folder(spark, "stream-q13"))


def stream_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delay(spark, _topic(data_dir), run_folder(spark, "stream-q24"))


def stream_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_routes(spark, _topic(data_dir), run_folder(spark, "stream-routes"))


def stream_best_carriers_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_carriers_by_origin(spark, _topic(data_dir), run_folder(spark, "stream-q21"))


def stream_best_destinations_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_destinations_by_origin(spark, _topic(data_dir), run_folder(spark, "stream-q22"))


def stream_best_carriers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_carriers_by_route(spark, _topic(data_dir), run_folder(spark, "stream-q23"))


def stream_published_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lists after each quarter of broker time, which is landed and streamed as one micro-batch."""
    root = run_folder(spark, "stream-snapshots")
    messages = read_table(spark, data_dir, "flight_messages").select(*MESSAGE_SCHEMA.names)
    quarter = (4 * F.year("broker_time") + F.quarter("broker_time")).cast("long")
    topic = Topic(f"{root}/topic")
    land_in_order(messages.withColumn("quarter", quarter), "quarter", topic.source,
                  lambda: published_snapshots(spark, topic, root))
    return _snapshots(spark, root)


def stream_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_table(spark, _topic(data_dir), run_folder(spark, "stream-q32"))


def approx_heavy_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_airports(spark, _topic(data_dir), run_folder(spark, "stream-heavy"))


def all_two_leg_departure(spark: SparkSession, data_dir: str, year: int = 2008) -> DataFrame:
    """Every two-leg itinerary over the stream-filled trips table."""
    root = run_folder(spark, "stream-q32")
    table = trips_table(spark, _topic(data_dir), root, year)
    return trips.all_two_leg(materialize(trips.best_legs(table), f"{root}/legs"))


def lookup_two_leg_departure(spark: SparkSession, data_dir: str, year: int = 2008) -> DataFrame:
    """Answer every itinerary request from the stream-filled trips table."""
    root = run_folder(spark, "stream-q32")
    table = trips_table(spark, _topic(data_dir), root, year)
    requests = lookup.ok_requests(lookup.parse_requests(read_table(spark, data_dir, "lookup_requests")),
                                  "q32")
    return trips.lookup_two_leg(requests, materialize(trips.best_legs(table), f"{root}/legs"))
