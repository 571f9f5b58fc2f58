"""The eight results that clients ask for, stored together and answered from storage.

``q11`` flights per airport, ``q12`` delay per carrier, ``q13`` delay per weekday, ``q21``
carriers and ``q22`` destinations per origin, ``q23`` carriers per route, ``q24`` delay per
route, ``q32`` the trips table.

The first seven come from one small table of totals: counts and sums of delays per
carrier, route and weekday. Totals of two sets of flights add up to those of both, so the
flights are read once, and a stream only adds the totals of its new messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.record import composite_key
from tarmac.operators import archives, lookup, text_outputs, trips
from tarmac.operators.aggregate import groups_where
from tarmac.operators.rank import lowest_n_per_group
from tarmac.plans.batch import store_flight_table
from tarmac.session import run_folder
from tarmac.sources.store import Store, materialize
from tarmac.sources.tables import flights_from_text, read_table

CELL = ["carrier", "origin", "dest", "day_of_week"]
SUMS = ["flights", "dep_n", "dep_sum", "arr_n", "arr_sum"]


def delay_totals(flights: DataFrame) -> DataFrame:
    """Flights, measured delays and their sums per carrier, route and weekday."""
    return flights.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("dep_delay").alias("dep_n"), F.sum("dep_delay").alias("dep_sum"),
        F.count("arr_delay").alias("arr_n"), F.sum("arr_delay").alias("arr_sum"))


def add_totals(one: DataFrame, other: DataFrame) -> DataFrame:
    """The totals of both sets of flights together."""
    return one.unionByName(other).groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in SUMS])


def _means(totals: DataFrame, keys: list[str], delay: str) -> DataFrame:
    n, total = F.sum(f"{delay}_n"), F.sum(f"{delay}_sum")
    means = totals.groupBy(*keys).agg(n.alias("n"), F.try_divide(total, n).alias("value"))
    return groups_where(means, keys, F.col("n") > 0)


def _result(rows: DataFrame, task: str, key: str, dest: str | None = None, rank: Column | None = None,
            member: str | None = None) -> DataFrame:
    none = F.lit(None).cast("string")
    return rows.select(
        F.lit(task).alias("task"), F.col(key).cast("string").alias("key"),
        (F.col(dest) if dest else none).alias("dest"),
        (F.lit(1) if rank is None else rank).cast("int").alias("rank"),
        (F.col(member) if member else none).alias("member"), F.col("value").cast("double").alias("value"))


def results_of(totals: DataFrame, n: int = 10) -> DataFrame:
    """task, key, dest, rank, member, value of q11 to q24 from stored totals.

    ``key`` is the airport, carrier, weekday or origin; ``dest`` is set for routes.
    """
    ends = totals.filter("origin IS NOT NULL AND dest IS NOT NULL").select(
        F.explode(F.array("origin", "dest")).alias("airport"), "flights")

    def best(group: list[str], member: str, delay: str) -> DataFrame:
        return lowest_n_per_group(_means(totals, [*group, member], delay), group, member, "value", n)

    rank, route = F.col("rank"), ["origin", "dest"]
    return reduce(DataFrame.unionByName, [
        _result(ends.groupBy("airport").agg(F.sum("flights").alias("value")), "q11", "airport"),
        _result(_means(totals, ["carrier"], "arr"), "q12", "carrier"),
        _result(_means(totals, ["day_of_week"], "arr"), "q13", "day_of_week"),
        _result(best(["origin"], "carrier", "dep"), "q21", "origin", rank=rank, member="carrier"),
        _result(best(["origin"], "dest", "dep"), "q22", "origin", rank=rank, member="dest"),
        _result(best(route, "carrier", "arr"), "q23", "origin", "dest", rank, "carrier"),
        _result(_means(totals, route, "arr"), "q24", "origin", "dest"),
    ])


def result_rows(results: DataFrame, trips_table: DataFrame) -> DataFrame:
    """task, result_key, rank, member, value of all eight results."""
    time = F.format_string("%04d", "dep_time")
    slots = trips_table.select(
        F.lit("q32").alias("task"),
        composite_key("origin", "dest", F.col("flight_date").cast("string"), time).alias("result_key"),
        F.lit(1).alias("rank"), F.lit(None).cast("string").alias("member"),
        F.col("delay").cast("double").alias("value"))
    # The key text leaves out a missing dest.
    return results.select("task", composite_key("key", "dest").alias("result_key"), "rank", "member",
                          "value").unionByName(slots)


def store_results(flights: DataFrame, order: tuple[str, ...], store: Store, year: int = 2008, n: int = 10,
                  metric: str = "arrival") -> None:
    """Replace all eight stored results at once. ``metric`` is the delay that the trips hold.

    The trips are stored in the order of their routes and dates, so a few requests read
    little of them.
    """
    slots = trips.with_stored_columns(trips.trips_table(trips.trip_rows(flights, year, metric), order))
    parts = [name for name in store.state()["tables"] if name.startswith("trips/")]
    store.publish(dict.fromkeys(parts) | {"totals": delay_totals(flights),
                                          "results": lambda written: results_of(written("totals"), n),
                                          "trips/0": slots.orderBy(*trips.SLOT)})


RESULTS = "task string, key string, dest string, rank int, member string, value double"


def stored_results(store: Store) -> tuple[DataFrame, DataFrame]:
    """The stored results and trips table."""
    results = store.read("results")
    if results is None:
        results = store.spark.createDataFrame([], RESULTS)
    return results, trips.stored_trips(store)


def refresh(archive_lines: DataFrame, folder: str, read: Observation | None = None,
            extracted: Observation | None = None) -> DataFrame:
    """Lines of on-time archives to the typed flight table and all eight results below ``folder``.

    The results switch together, when all are written. The observations count what is loaded.
    """
    store = Store(archive_lines.sparkSession, folder)
    flights = store_flight_table(archives.ingest_flights(archive_lines, read, extracted), f"{folder}/flights")
    store_results(flights, (*archives.MEMBER, "line_no"), store)
    return result_rows(*stored_results(store))


def answer_requests(requests: DataFrame, folder: str) -> DataFrame:
    """request_id, line_no, text: what the client prints for each request, from stored results only."""
    spark = requests.sparkSession
    results, trips_table = stored_results(Store(spark, folder))
    parsed = lookup.parse_requests(requests)
    asked = lookup.ok_requests(parsed, "q32")

    def ranked(task: str, *keys: str) -> DataFrame:
        names = [F.col(c).alias(k) for c, k in zip(("key", "dest"), keys)]
        return results.filter(F.col("task") == task).select(
            *names, "rank", "member", F.col("value").alias("mean_delay"))

    lists = {
        "q21": lookup.answer_by_origin(parsed, "q21", ranked("q21", "origin"), "member"),
        "q22": lookup.answer_by_origin(parsed, "q22", ranked("q22", "origin"), "member"),
        "q23": lookup.answer_by_route(parsed, "q23", ranked("q23", "origin", "dest"), "member"),
    }
    flown = lookup.only_wanted(trips_table, trips.wanted_legs(asked), ["origin", "dest", "flight_date"])
    legs = materialize(trips.best_legs(flown), run_folder(spark, "best-legs"))
    others = ~F.col("task").isin(*lists) | F.col("task").isNull()
    return reduce(DataFrame.unionByName, [
        text_outputs.lookup_display_lines(parsed, lists),
        text_outputs.route_delay_lines(lookup.ok_requests(parsed, "q24"), ranked("q24", "origin", "dest")),
        text_outputs.itinerary_lines(trips.itineraries(asked, legs)),
        text_outputs.unanswerable_lines(lookup.rejected_requests(parsed).filter(others)),
    ])


def refresh_all_results(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """All eight results from the archive lines in ``data_dir``."""
    return refresh(read_table(spark, data_dir, "archive_lines"), store or run_folder(spark, "results"))


def serve_lookup_requests(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the results of the flight text, then answer every lookup request from them."""
    store = store or run_folder(spark, "results")
    flights = materialize(flights_from_text(spark, data_dir, keep=("file_name", "line_no")),
                          run_folder(spark, "flights"))
    store_results(flights, ("file_name", "line_no"), Store(spark, store))
    return answer_requests(read_table(spark, data_dir, "lookup_requests"), store)
