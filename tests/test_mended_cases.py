"""Worked answers: large delays, empty CSV fields, streams without measured flights, filters after parsing."""

import datetime

import pytest
from tarmac.functions.rounding import round_half_even_or_zero, round_half_up
from tarmac.operators.graph import airport_rank
from tarmac.plans import batch
from tarmac.sources.tables import MESSAGE_SCHEMA
from tarmac.streaming import jobs


def test_delays_up_to_the_integer_limit_are_kept(spark):
    df = spark.createDataFrame([(2.1e9,), (-2.1e9,), (3.0e9,)], "x double")
    rows = df.select(round_half_up("x").alias("up"), round_half_even_or_zero("x").alias("even")).collect()
    assert [tuple(r) for r in rows] == [(2100000000, 2100000000), (-2100000000, -2100000000), (None, None)]


# Made-up messages: one flight without any delay, and one that is no flight record.
FLIGHT, NO_FLIGHT = "2008 1 5 6 AA JFK LAX 0900   ", "no flight"


@pytest.mark.parametrize("line", [FLIGHT, NO_FLIGHT])
@pytest.mark.parametrize("job,of_flight,of_no_flight", [
    (jobs.airport_counts, 2, 0), (jobs.top_airports, 2, 0), (jobs.carrier_means, 0, 0), (jobs.best_carriers, 0, 0),
    (jobs.weekday_delay, 0, 0), (jobs.route_delay, 0, 0), (jobs.best_carriers_by_origin, 0, 0),
    (jobs.best_carriers_by_route, 0, 0), (jobs.published_snapshots, 0, 0), (jobs.quarantine_lines, 0, 1),
    (jobs.lateness_report, 1, 0)])
def test_streams_without_measured_flights(spark, scratch, job, of_flight, of_no_flight, line):
    row = (0, 0, None, line, datetime.datetime(2008, 1, 6))
    spark.createDataFrame([row], MESSAGE_SCHEMA).write.parquet(f"{scratch}/topic")
    rows = job(spark, jobs.Topic(f"{scratch}/topic"), f"{scratch}/run").count()
    assert rows == (of_flight if line == FLIGHT else of_no_flight)


def test_rank_that_does_not_converge_raises(spark):
    flights = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "A"), ("A", "C")], "origin string, dest string")
    with pytest.raises(RuntimeError):
        airport_rank(flights, max_iter=2)


def test_filters_do_not_repeat_the_parse(spark, sf001):
    for job in (batch.quarantine_flight_lines, batch.slot_mean_delay, batch.trips_slot_collisions):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString().splitlines()
        assert not any("split(" in line for line in plan if "Filter" in line), job.__name__
