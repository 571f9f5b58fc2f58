"""Batch jobs as functions of ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Each job
reads only the columns it needs (Catalyst prunes the Parquet scan) and returns
the result as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import approx, archives, graph, lookup, models, quality, text_outputs, trips
from tarmac.plans import reports
from tarmac.session import run_folder, settings
from tarmac.sources.store import Store, materialize, replace_table
from tarmac.sources.tables import flights_from_text, parse_flights, read_table


def top_airports(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.top_airports(flights_from_text(spark, data_dir), n)


def airport_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_flight_counts(flights_from_text(spark, data_dir))


def best_carriers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.best_carriers(flights_from_text(spark, data_dir), n)


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_performance(flights_from_text(spark, data_dir))


def weekday_delay(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.weekday_delay(flights_from_text(spark, data_dir), n)


def best_carriers_by_origin(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.best_carriers_by_origin(flights_from_text(spark, data_dir), n)


def best_destinations_by_origin(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.best_destinations_by_origin(flights_from_text(spark, data_dir), n)


def best_carriers_by_route(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.best_carriers_by_route(flights_from_text(spark, data_dir), n)


def route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_delay(flights_from_text(spark, data_dir))


def route_delay_min_count(spark: SparkSession, data_dir: str, m: int = 100) -> DataFrame:
    return reports.route_delay_min_count(flights_from_text(spark, data_dir), m)


def busiest_routes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.busiest_routes(flights_from_text(spark, data_dir), n)


def worst_routes(spark: SparkSession, data_dir: str, m: int = 100, n: int = 10) -> DataFrame:
    return reports.worst_routes(flights_from_text(spark, data_dir), m, n)


def best_carriers_by_origin_min_count(spark: SparkSession, data_dir: str, m: int = 100,
                                      n: int = 10) -> DataFrame:
    return reports.best_carriers_by_origin_min_count(flights_from_text(spark, data_dir), m, n)


def monthly_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_carrier_delay(flights_from_text(spark, data_dir))


def hourly_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_departure_delay(flights_from_text(spark, data_dir))


def carrier_weekday_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_weekday_delay(flights_from_text(spark, data_dir))


def daily_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_airport_traffic(flights_from_text(spark, data_dir))


def origin_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.origin_departure_delay(flights_from_text(spark, data_dir))


# --- Loading and validation -------------------------------------------------

def parse_flight_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flights keyed by (file_name, line_no), one row per text row."""
    return flights_from_text(spark, data_dir, keep=("file_name", "line_no"))


def store_flight_table(flights: DataFrame, path: str) -> DataFrame:
    """Write the typed flight table partitioned by year and return the stored table."""
    return replace_table(flights, path, partition_by=["year"])


def load_flights(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse every flight_text line and store the typed table partitioned by year.

    (file_name, line_no) is kept as the write order of each flight.
    """
    out = out or run_folder(spark, "flights")
    return store_flight_table(parse_flight_text(spark, data_dir), out)


def quarantine_flight_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lines that cannot give a usable record, with the first broken rule, stored aside."""
    out = out or run_folder(spark, "quarantine")
    rejects = quality.quarantine_lines(read_table(spark, data_dir, "flight_text"),
                                       keep=("file_name", "line_no"))
    return replace_table(rejects, out)


def flight_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.line_quality(read_table(spark, data_dir, "flight_text"))


def duplicate_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_lines(read_table(spark, data_dir, "flight_text"))


# --- Trips and itineraries ---------------------------------------------------

WRITE_ORDER = ("file_name", "line_no")


def trips_from_flights(flights: DataFrame, year: int = 2008, metric: str = "arrival") -> DataFrame:
    """One row per departure slot of ``year``; the latest write (file, line) wins."""
    return trips.trips_table(trips.trip_rows(flights, year, metric), WRITE_ORDER)


def trips_arrival(spark: SparkSession, data_dir: str, year: int = 2008,
                  store: str | None = None) -> DataFrame:
    """The trips table of ``year`` with rounded arrival delays, upserted into the store."""
    table = Store(spark, store or run_folder(spark, "trips-arrival"))
    trips.add_trips(table, trips_from_flights(parse_flight_text(spark, data_dir), year, "arrival"))
    return trips.stored_trips(table)


def trips_departure(spark: SparkSession, data_dir: str, year: int = 2008,
                    store: str | None = None) -> DataFrame:
    """The trips table of ``year`` with rounded departure delays (missing counted as 0)."""
    table = Store(spark, store or run_folder(spark, "trips-departure"))
    trips.add_trips(table, trips_from_flights(parse_flight_text(spark, data_dir), year, "departure"))
    return trips.stored_trips(table)


def slot_mean_delay(spark: SparkSession, data_dir: str, year: int = 2008) -> DataFrame:
    rows = trips.trip_rows(flights_from_text(spark, data_dir), year, "arrival")
    return trips.slot_mean_delay(rows)


def trips_slot_collisions(spark: SparkSession, data_dir: str, year: int = 2008) -> DataFrame:
    return trips.slot_collisions(flights_from_text(spark, data_dir), year)


def best_legs(spark: SparkSession, data_dir: str, year: int = 2008) -> DataFrame:
    return trips.best_legs(trips_from_flights(parse_flight_text(spark, data_dir), year))


def stored_legs(spark: SparkSession, trips_table: DataFrame) -> DataFrame:
    """Best legs written once to the shared folder: both sides of the itinerary join
    read them instead of recomputing the trips table per side."""
    return materialize(trips.best_legs(trips_table), run_folder(spark, "best-legs"))


def all_two_leg(spark: SparkSession, data_dir: str, year: int = 2008) -> DataFrame:
    legs = stored_legs(spark, trips_from_flights(parse_flight_text(spark, data_dir), year))
    return trips.all_two_leg(legs)


def incremental_trips_upsert(spark: SparkSession, data_dir: str, year: int = 2008,
                             split_month: str = "2008-06", store: str | None = None) -> DataFrame:
    """Store the trips of the files up to ``split_month``, then upsert the other files.

    The second load is applied twice to show the upsert is idempotent; the result
    is the stored table afterwards.
    """
    table = Store(spark, store or run_folder(spark, "trips-incremental"))
    lines = read_table(spark, data_dir, "flight_text")
    # File names carry the flight month: ontime_YYYY_MM_NNN.txt.
    pattern = r"ontime_([0-9]{4})_([0-9]{2})_"
    month = F.concat_ws("-", F.regexp_extract("file_name", pattern, 1),
                        F.regexp_extract("file_name", pattern, 2))
    early = (month != "-") & (month <= split_month)
    first = lines.where(early)
    second = lines.where(~early)

    def load(part: DataFrame) -> DataFrame:
        flights = parse_flights(part, keep=WRITE_ORDER)
        return trips_from_flights(flights, year, "arrival")

    for part in (first, second, second):
        trips.add_trips(table, load(part))
    return trips.stored_trips(table)


# --- Lookup client -------------------------------------------------------------

def parse_lookup_requests(spark: SparkSession, data_dir: str,
                          quarantine: str | None = None) -> DataFrame:
    """Validated, normalized requests; those that cannot be answered are stored aside."""
    parsed = lookup.parse_requests(read_table(spark, data_dir, "lookup_requests"))
    replace_table(lookup.rejected_requests(parsed), quarantine or run_folder(spark, "bad-requests"))
    return parsed


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.parse_requests(read_table(spark, data_dir, "lookup_requests"))


def lookup_origin_carriers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return lookup.answer_by_origin(_requests(spark, data_dir), "q21",
                                   best_carriers_by_origin(spark, data_dir, n), "carrier")


def lookup_origin_destinations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return lookup.answer_by_origin(_requests(spark, data_dir), "q22",
                                   best_destinations_by_origin(spark, data_dir, n), "dest")


def lookup_route_carriers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return lookup.answer_by_route(_requests(spark, data_dir), "q23",
                                  best_carriers_by_route(spark, data_dir, n), "carrier")


def lookup_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.answer_by_route(_requests(spark, data_dir), "q24",
                                  route_delay(spark, data_dir), None)


def lookup_two_leg(spark: SparkSession, data_dir: str, year: int = 2008) -> DataFrame:
    req = lookup.ok_requests(_requests(spark, data_dir), "q32")
    legs = stored_legs(spark, trips_from_flights(parse_flight_text(spark, data_dir), year))
    return trips.lookup_two_leg(req, legs)


def shared_rankings(spark: SparkSession, data_dir: str, n: int = 10) -> dict[str, DataFrame]:
    """The q21 to q24 results from one pass over the flights (grouping sets).

    The aggregate is bounded by routes times carriers, so it is kept in executor
    storage and read four ways; lost blocks are recomputed from lineage.
    """
    means = reports.delay_means(flights_from_text(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    return reports.rankings_from_means(means, n)


def lookup_display_text(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    parsed = _requests(spark, data_dir)
    ranked = shared_rankings(spark, data_dir, n)
    answers = {
        "q21": lookup.answer_by_origin(parsed, "q21", ranked["q21"], "carrier"),
        "q22": lookup.answer_by_origin(parsed, "q22", ranked["q22"], "dest"),
        "q23": lookup.answer_by_route(parsed, "q23", ranked["q23"], "carrier"),
    }
    return text_outputs.lookup_display_lines(parsed, answers)


# --- Text outputs --------------------------------------------------------------

def report_text(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    flights = flights_from_text(spark, data_dir)
    return text_outputs.report_lines(reports.top_airports(flights, n),
                                     reports.best_carriers(flights, n),
                                     reports.weekday_delay(flights, n))


def published_lists(ranked: dict[str, DataFrame]) -> DataFrame:
    """task, result_key, result_value for q21 to q24 from :func:`shared_rankings`."""
    return (text_outputs.ranked_values(ranked["q21"], ["origin"], "carrier", "q21")
            .unionByName(text_outputs.ranked_values(ranked["q22"], ["origin"], "dest", "q22"))
            .unionByName(text_outputs.ranked_values(ranked["q23"], ["origin", "dest"], "carrier", "q23"))
            .unionByName(text_outputs.scalar_values(ranked["q24"], ["origin", "dest"], "q24")))



def publish_ranked_lists(spark: SparkSession, data_dir: str, n: int = 10,
                         out: str | None = None) -> DataFrame:
    """Per-key results as text, each task's folder replaced with ``key<TAB>value`` lines."""
    out = out or run_folder(spark, "published")
    published = published_lists(shared_rankings(spark, data_dir, n))
    text_outputs.write_kv_text(published, out)
    return published


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Published ``key value`` lines of every task folder below ``root``, parsed."""
    lines = spark.read.text(root)
    if "task" not in lines.columns:  # nothing was published, so there is no task folder
        lines = lines.withColumn("task", F.lit(None).cast("string"))
    return text_outputs.parse_kv_lines(lines.select("task", "value"))


def load_ranked_lists(spark: SparkSession, data_dir: str, n: int = 10,
                      store: str | None = None) -> DataFrame:
    """Publish the lists, read the text back and reload the keyed result table."""
    root = store or run_folder(spark, "ranked-lists")
    publish_ranked_lists(spark, data_dir, n, out=f"{root}/text")
    return replace_table(read_published(spark, f"{root}/text"), f"{root}/table", partition_by=["task"]).select(
        "task", "result_key", "rank", "member", "value")


# --- Archives ------------------------------------------------------------------

def extract_archives(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean records from the CSV members of the archives, written as text files."""
    records = archives.extract_records(read_table(spark, data_dir, "archive_lines"))
    write_record_text(records, out or run_folder(spark, "records"))
    return records


def write_record_text(records: DataFrame, path: str) -> None:
    """Records as text files, one folder per archive member."""
    (records.select("record", "archive_path", "member_name")
     .withColumn("member", F.concat_ws("/", "archive_path", "member_name"))
     .select("record", "member")
     .write.mode("overwrite").partitionBy("member").text(path))


def ingest_archives_to_flights(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Archive members straight to the typed flight table, stored partitioned by year."""
    flights = archives.ingest_flights(read_table(spark, data_dir, "archive_lines"))
    return store_flight_table(flights, out or run_folder(spark, "archive-flights"))


def archive_ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.ingest_totals(read_table(spark, data_dir, "archive_lines"))


def archive_member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.member_report(read_table(spark, data_dir, "archive_lines"))


# --- Approximate, network and model jobs ------------------------------------------

def approx_delay_quantiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.delay_quantiles(flights_from_text(spark, data_dir))


def approx_distinct_routes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_routes(flights_from_text(spark, data_dir))


def reachable_airports(spark: SparkSession, data_dir: str, year: int = 2008, k: int = 3) -> DataFrame:
    return graph.reachable(graph.route_edges(flights_from_text(spark, data_dir), year), k)


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.airport_rank(flights_from_text(spark, data_dir))


#: Model rows take few bytes in a file and many in memory, so a task that learns gets one file of so many rows.
SMALL_FILES = {"spark.sql.files.maxRecordsPerFile": 500_000}
SMALL_PARTS = {"spark.sql.files.maxPartitionBytes": "4m"}
SCORED = ("file_name", "line_no", "carrier", "origin", "dest", "arr_delay", "is_training")


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and score every flight with a complete schedule.

    The model rows are written once to the shared folder: tuning fits the model
    several times and each fit passes over the rows many times. Without flights to score
    there are no rows.
    """
    rows = _model_rows(spark, data_dir)
    if rows.isEmpty():
        return rows.select(*SCORED, F.lit(0.0).alias("predicted_delay"))
    with settings(spark, SMALL_PARTS):
        model = models.arrival_delay_model(rows)
    return models.score_delay(model, rows)


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of arriving at least 15 minutes late, fitted and scored like the delay model."""
    rows = _model_rows(spark, data_dir)
    if rows.isEmpty():
        return rows.select(*SCORED, F.lit(0.0).alias("late_probability"), F.lit(False).alias("predicted_late"))
    with settings(spark, SMALL_PARTS):
        model = models.late_arrival_model(rows)
    return models.score_late(model, rows)


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = models.model_rows(parse_flight_text(spark, data_dir))
    with settings(spark, SMALL_FILES):
        return materialize(rows, run_folder(spark, "model-rows"))


def carrier_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_cancellation_rate(flights_from_text(spark, data_dir))


def carrier_route_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_route_monthly_delay(flights_from_text(spark, data_dir))


def airport_delay_vs_recent(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    return reports.airport_delay_vs_recent(flights_from_text(spark, data_dir), days)


def carrier_service_periods(spark: SparkSession, data_dir: str, gap: int = 30) -> DataFrame:
    return reports.carrier_service_periods(flights_from_text(spark, data_dir), gap)


def monthly_delay_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_delay_revisions(flights_from_text(spark, data_dir, keep=("file_name",)))


def best_carrier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_carrier_backtest(flights_from_text(spark, data_dir))
