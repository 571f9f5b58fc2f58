"""Worked answers on the hand-made edge lines: ties, NULLs, rounding, boundaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tarmac.plans import batch, reports
from tarmac.sources.tables import parse_flights
from tests.fixture import edge_text


@pytest.fixture(scope="module")
def flights(spark):
    return parse_flights(edge_text(spark), keep=("file_name", "line_no")).cache()


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def approx_rows(df, *cols):
    return [tuple(round(x, 3) if isinstance(x, float) else x for x in r)
            for r in rows(df, *cols)]


def test_top_airports(flights):
    got = rows(reports.top_airports(flights).orderBy("rank"), "airport", "flights", "rank")
    assert got == [("ATL", 10, 1), ("BOS", 9, 2), ("LAX", 4, 3), ("JFK", 1, 4)]


def test_best_carriers(flights):
    got = approx_rows(reports.best_carriers(flights).orderBy("rank"), "carrier", "mean_delay")
    assert got == [("PA~(1)", 2.0), ("FL", 4.667), ("AA", 5.0), ("DL", 5.125)]


def test_weekday_delay(flights):
    got = approx_rows(reports.weekday_delay(flights).orderBy("day_of_week"), "day_of_week", "mean_delay")
    assert got == [(2, 6.0), (3, 2.0), (4, 4.3), (5, 3.0), (6, 7.0)]


def test_best_carriers_by_origin(flights):
    got = approx_rows(reports.best_carriers_by_origin(flights).orderBy("origin", "rank"),
                      "origin", "rank", "carrier", "mean_delay")
    assert got == [("ATL", 1, "FL", 1.0), ("ATL", 2, "DL", 2.5),
                   ("BOS", 1, "AA", -1.333), ("BOS", 2, "FL", 1.5), ("BOS", 3, "DL", 6.333),
                   ("JFK", 1, "PA~(1)", 0.0)]


def test_best_destinations_by_origin(flights):
    got = approx_rows(reports.best_destinations_by_origin(flights).orderBy("origin", "rank"),
                      "origin", "dest", "mean_delay")
    assert got == [("ATL", "LAX", 1.75), ("BOS", "ATL", 1.714), ("BOS", "LAX", 6.0), ("JFK", "BOS", 0.0)]


def test_best_carriers_by_route_ties_to_smaller_code(flights):
    got = approx_rows(reports.best_carriers_by_route(flights).orderBy("origin", "dest", "rank"),
                      "origin", "dest", "carrier", "mean_delay")
    assert got == [("ATL", "LAX", "DL", 7.0), ("ATL", "LAX", "FL", 7.0),
                   ("BOS", "ATL", "FL", 3.5), ("BOS", "ATL", "DL", 3.75), ("BOS", "ATL", "AA", 5.0),
                   ("BOS", "LAX", "DL", 6.0), ("JFK", "BOS", "PA~(1)", 2.0)]


def test_route_delay_and_min_count(flights):
    got = approx_rows(reports.route_delay(flights).orderBy("origin", "dest"), "origin", "dest", "mean_delay")
    assert got == [("ATL", "LAX", 7.0), ("BOS", "ATL", 4.083), ("BOS", "LAX", 6.0), ("JFK", "BOS", 2.0)]
    trusted = rows(reports.route_delay_min_count(flights, m=2).orderBy("origin"), "origin", "dest", "measured")
    assert trusted == [("ATL", "LAX", 2), ("BOS", "ATL", 6)]


def test_trips_arrival_rounds_half_up_and_latest_write_wins(flights):
    table = batch.trips_from_flights(flights, 2008, "arrival")
    assert table.count() == 8
    got = dict(rows(table.where((F.col("origin") == "BOS") & (F.col("flight_date") == dt.date(2008, 4, 3))),
                    "dep_time", "delay"))
    assert got[600] == 30 and got[1200] == -2


def test_trips_departure_rounds_half_even_missing_is_zero(flights):
    table = batch.trips_from_flights(flights, 2008, "departure")
    assert table.count() == 10
    got = dict(rows(table.where((F.col("origin") == "ATL") & (F.col("flight_date") == dt.date(2008, 4, 5))),
                    "dep_time", "delay"))
    assert got[1200] == 2 and got[2400] == 0


def test_short_and_lower_case_lines(flights):
    parsed = {r["line_no"]: r for r in flights.collect()}
    assert parsed[11]["carrier"] == "DL" and parsed[11]["origin"] == "BOS"
    assert parsed[13]["carrier"] is None and parsed[13]["flight_date"] == dt.date(2008, 4, 3)
    assert parsed[7]["dep_delay"] is None and parsed[7]["arr_delay"] is None
    assert parsed[9]["flight_date"] == dt.date(2008, 1, 30) and parsed[9]["dep_time"] == 700
