"""Every batch query with a reference SQL statement matches it in DuckDB."""

import os

import pytest

from tarmac.plans import batch
from tarmac.plans import reference_sql as sql
from tarmac.streaming import jobs as stream_jobs
from tests.compare import assert_matches_sql

CASES = [
    ("top_airports", sql.TOP_AIRPORTS_SQL),
    ("airport_flight_counts", sql.AIRPORT_FLIGHT_COUNTS_SQL),
    ("best_carriers", sql.BEST_CARRIERS_SQL),
    ("carrier_performance", sql.CARRIER_PERFORMANCE_SQL),
    ("weekday_delay", sql.WEEKDAY_DELAY_SQL),
    ("best_carriers_by_origin", sql.BEST_CARRIERS_BY_ORIGIN_SQL),
    ("best_destinations_by_origin", sql.BEST_DESTINATIONS_BY_ORIGIN_SQL),
    ("best_carriers_by_route", sql.BEST_CARRIERS_BY_ROUTE_SQL),
    ("route_delay", sql.ROUTE_DELAY_SQL),
    ("route_delay_min_count", sql.ROUTE_DELAY_MIN_COUNT_SQL),
    ("busiest_routes", sql.BUSIEST_ROUTES_SQL),
    ("worst_routes", sql.WORST_ROUTES_SQL),
    ("best_carriers_by_origin_min_count", sql.BEST_CARRIERS_BY_ORIGIN_MIN_COUNT_SQL),
    ("monthly_carrier_delay", sql.MONTHLY_CARRIER_DELAY_SQL),
    ("hourly_departure_delay", sql.HOURLY_DEPARTURE_DELAY_SQL),
    ("carrier_weekday_delay", sql.CARRIER_WEEKDAY_DELAY_SQL),
    ("daily_airport_traffic", sql.DAILY_AIRPORT_TRAFFIC_SQL),
    ("origin_departure_delay", sql.ORIGIN_DEPARTURE_DELAY_SQL),
    ("load_flights", sql.LOAD_FLIGHTS_SQL),
    ("quarantine_flight_lines", sql.QUARANTINE_FLIGHT_LINES_SQL),
    ("flight_line_quality", sql.FLIGHT_LINE_QUALITY_SQL),
    ("duplicate_flight_lines", sql.DUPLICATE_FLIGHT_LINES_SQL),
    ("trips_arrival", sql.TRIPS_ARRIVAL_SQL),
    ("trips_departure", sql.TRIPS_DEPARTURE_SQL),
    ("incremental_trips_upsert", sql.TRIPS_ARRIVAL_SQL),
    ("slot_mean_delay", sql.SLOT_MEAN_DELAY_SQL),
    ("trips_slot_collisions", sql.TRIPS_SLOT_COLLISIONS_SQL),
    ("best_legs", sql.BEST_LEGS_SQL),
    ("all_two_leg", sql.ALL_TWO_LEG_SQL),
    ("parse_lookup_requests", sql.PARSE_LOOKUP_REQUESTS_SQL),
    ("lookup_origin_carriers", sql.LOOKUP_ORIGIN_CARRIERS_SQL),
    ("lookup_route_delay", sql.LOOKUP_ROUTE_DELAY_SQL),
    ("lookup_two_leg", sql.LOOKUP_TWO_LEG_SQL),
    ("lookup_origin_destinations", sql.LOOKUP_ORIGIN_DESTINATIONS_SQL),
    ("lookup_route_carriers", sql.LOOKUP_ROUTE_CARRIERS_SQL),
    ("reachable_airports", sql.REACHABLE_AIRPORTS_SQL),
    ("publish_ranked_lists", sql.PUBLISH_RANKED_LISTS_SQL),
    ("load_ranked_lists", sql.LOAD_RANKED_LISTS_SQL),
    ("report_text", sql.REPORT_TEXT_SQL),
    ("extract_archives", sql.EXTRACT_ARCHIVES_SQL),
    ("ingest_archives_to_flights", sql.INGEST_ARCHIVES_TO_FLIGHTS_SQL),
    ("archive_ingest_totals", sql.ARCHIVE_INGEST_TOTALS_SQL),
    ("archive_member_report", sql.ARCHIVE_MEMBER_REPORT_SQL),
    ("lookup_display_text", sql.LOOKUP_DISPLAY_TEXT_SQL),
    ("carrier_cancellation_rate", sql.CARRIER_CANCELLATION_RATE_SQL),
    ("carrier_route_monthly_delay", sql.CARRIER_ROUTE_MONTHLY_DELAY_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, statement):
    assert_matches_sql(getattr(batch, name)(spark, sf001), sf001, statement)


@pytest.mark.parametrize("name,statement", CASES[:6] + CASES[18:22], ids=[c[0] for c in CASES[:6] + CASES[18:22]])
def test_odd_tables(spark, data_root, name, statement):
    """The small tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_matches_sql(getattr(batch, name)(spark, odd), odd, statement)


STREAM_CASES = [
    ("stream_load_flights", sql.STREAM_LOAD_FLIGHTS_SQL),
    ("stream_quarantine_lines", sql.STREAM_QUARANTINE_LINES_SQL),
    ("stream_lateness_report", sql.STREAM_LATENESS_REPORT_SQL),
    ("stream_top_airports", sql.STREAM_TOP_AIRPORTS_SQL),
    ("stream_airport_flight_counts", sql.STREAM_AIRPORT_FLIGHT_COUNTS_SQL),
    ("stream_best_carriers", sql.STREAM_BEST_CARRIERS_SQL),
    ("stream_carrier_performance", sql.STREAM_CARRIER_PERFORMANCE_SQL),
    ("stream_weekday_delay", sql.STREAM_WEEKDAY_DELAY_SQL),
    ("stream_best_carriers_by_origin", sql.STREAM_BEST_CARRIERS_BY_ORIGIN_SQL),
    ("stream_best_destinations_by_origin", sql.STREAM_BEST_DESTINATIONS_BY_ORIGIN_SQL),
    ("stream_best_carriers_by_route", sql.STREAM_BEST_CARRIERS_BY_ROUTE_SQL),
    ("stream_route_delay", sql.STREAM_ROUTE_DELAY_SQL),
    ("stream_busiest_routes", sql.STREAM_BUSIEST_ROUTES_SQL),
    ("stream_trips", sql.STREAM_TRIPS_SQL),
    ("all_two_leg_departure", sql.ALL_TWO_LEG_DEPARTURE_SQL),
    ("lookup_two_leg_departure", sql.LOOKUP_TWO_LEG_DEPARTURE_SQL),
]


@pytest.mark.parametrize("name,statement", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_matches_reference_sql(spark, sf001, name, statement):
    assert_matches_sql(getattr(stream_jobs, name)(spark, sf001), sf001, statement)
