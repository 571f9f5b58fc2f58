"""All eight results kept current from the message topic, and a report on repeated messages.

Both run from any topic. The registered jobs land the rows of ``landed_messages`` in a
folder, batch by batch in ascending order, and let the stream catch up after each, so a
landed batch is one micro-batch and each is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators import trips
from tarmac.operators.aggregate import keep_rows
from tarmac.plans.results import add_totals, delay_totals, result_rows, results_of, store_results, stored_results
from tarmac.session import run_folder
from tarmac.sources.store import Store, materialize
from tarmac.sources.tables import MESSAGE_SCHEMA, flights_from_text, read_table
from tarmac.streaming import running
from tarmac.streaming.jobs import Topic, run_query
from tarmac.streaming.source import EARLIER_BATCH, MESSAGE_ID, land_in_order, mark_copies, raw_messages

RUN = "stream run"


def stream_root(store: Store, fresh: bool = False) -> str:
    """The folder of the stream's checkpoint; a fresh start empties the store and takes a new one."""
    run = store.done(RUN)
    if fresh or run < 0:
        run += 1
        store.publish(dict.fromkeys(store.state()["tables"]), {RUN: run, "results": None})
    return f"{store.root}/stream-{run}"


def keep_results(spark: SparkSession, topic: Topic, store: Store, root: str, year: int = 2008, n: int = 10,
                 flights_from: str | None = None) -> None:
    """Bring all eight results up to date from the topic, micro-batch by micro-batch.

    Each adds the totals of its flights to the stored ones and publishes the results made from
    them together with its departure slots. ``flights_from`` is the first flight date that counts.
    """
    def apply(flights: DataFrame, batch_id: int) -> None:
        before = store.read("totals")
        totals = delay_totals(flights)
        totals = totals if before is None else add_totals(before, totals)
        slots = trips.trips_table(trips.trip_rows(flights, year, "departure"), trips.MESSAGE_ORDER, keep_order=True)
        store.add("trips", slots, trips.newest_slots, marks={"results": batch_id},
                  also={"totals": totals, "results": lambda written: results_of(written("totals"), n)})

    flights = topic.flights(spark)
    if flights_from is not None:
        flights = keep_rows(flights, F.col("flight_date") >= F.lit(flights_from).cast("date"))
    run_query(flights.writeStream.foreachBatch(running.once(store, "results", apply)), root, topic)


def all_results(landed: DataFrame, folder: str, fresh: bool = False, year: int = 2008, n: int = 10) -> DataFrame:
    """Keep all eight results current, landed batch by landed batch, and return their rows.

    ``fresh`` starts with empty results; otherwise the newest run goes on.
    """
    spark = landed.sparkSession
    store = Store(spark, folder)
    root = stream_root(store, fresh)
    topic = Topic(f"{root}/topic")
    land_in_order(landed.select("landing_batch", *MESSAGE_SCHEMA.names), "landing_batch", topic.source,
                  lambda: keep_results(spark, topic, store, root, year, n))
    return result_rows(*stored_results(store))


# --- Redelivered messages -------------------------------------------------------------

REPORT = ("landing_batch long, delivered long, dropped long, oldest_copy timestamp_ntz, newest timestamp_ntz")


def duplicate_report(landed: DataFrame, root: str) -> DataFrame:
    """Per landed batch: rows, dropped copies, and the watermark delay that would have caught them.

    The delay is the time from the oldest copy of an earlier batch's message back from the
    newest message of all earlier batches, in whole seconds.
    """
    spark = landed.sparkSession
    store = Store(spark, root)
    topic = Topic(f"{root}/topic")
    columns = T.StructType([f for f in MESSAGE_SCHEMA if f.name in (*MESSAGE_ID, "broker_time")])
    columns.add("landing_batch", "long")

    def apply(marked: DataFrame, batch_id: int) -> None:
        earlier = F.when(F.col("copy_of") == EARLIER_BATCH, F.col("broker_time"))
        report = marked.groupBy("landing_batch").agg(
            F.count(F.lit(1)).alias("delivered"), F.count("copy_of").alias("dropped"),
            F.min(earlier).alias("oldest_copy"), F.max("broker_time").alias("newest"))
        before = store.read("report")
        store.publish({"report": report if before is None else before.unionByName(report)}, {"report": batch_id})

    def catch_up() -> None:
        marked = mark_copies(raw_messages(spark, topic.source, schema=columns))
        run_query(marked.writeStream.outputMode("update").foreachBatch(running.once(store, "report", apply)), root, topic)

    land_in_order(landed.select("landing_batch", *MESSAGE_SCHEMA.names), "landing_batch", topic.source, catch_up)
    report = store.read("report")
    if report is None:
        report = spark.createDataFrame([], REPORT)  # no batch has landed
    # One row per landed batch, so a single ordered window stays small.
    before = Window.orderBy("landing_batch").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("newest").over(before) - F.col("oldest_copy")
    seconds = F.ceil(reach.cast("interval second").cast("decimal(18,6)")).cast("long")
    return report.select("landing_batch", "delivered", "dropped",
                         F.when(reach.isNotNull(), F.greatest(seconds, F.lit(0))).alias("needed_delay_s"))


def stream_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_results(read_table(spark, data_dir, "landed_messages"), run_folder(spark, "stream-results"), fresh=True)


def stream_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_report(read_table(spark, data_dir, "landed_messages"), run_folder(spark, "stream-duplicates"))


def continue_results_from_history(spark: SparkSession, data_dir: str, cutover: str = "2008-01-01") -> DataFrame:
    """Fill all eight results from the flight files, then keep them current from the topic.

    Files count up to the day before ``cutover``, messages from that day on, so nothing is
    counted twice and the stream never reads history.
    """
    store = Store(spark, run_folder(spark, "continued-results"))
    root = stream_root(store)
    history = flights_from_text(spark, data_dir, keep=("file_name", "line_no"))
    history = keep_rows(history, F.col("flight_date") < F.lit(cutover).cast("date"))
    store_results(materialize(history, f"{root}/history"), ("file_name", "line_no"), store, metric="departure")
    topic = Topic(f"{root}/topic")
    landed = read_table(spark, data_dir, "landed_messages").select("landing_batch", *MESSAGE_SCHEMA.names)
    land_in_order(landed, "landing_batch", topic.source,
                  lambda: keep_results(spark, topic, store, root, flights_from=cutover))
    return result_rows(*stored_results(store))
