"""Plan shape: pruned scans, map-side combining, bounded top-n, no Python in the hot path."""

from tarmac.plans import batch


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_the_line(spark, sf001):
    text = plan(batch.best_carriers(spark, sf001))
    assert "ReadSchema: struct<line:string>" in text


def test_global_top_n_is_take_ordered(spark, sf001):
    df = batch.top_airports(spark, sf001)
    df.collect()
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().optimizedPlan().toString() or \
        "TakeOrderedAndProject" in plan(df)


def test_group_top_n_uses_window_group_limit(spark, sf001):
    df = batch.best_carriers_by_origin(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text or "WindowGroupLimit" in final


def test_partial_aggregation_and_no_python(spark, sf001):
    for fn in (batch.route_delay, batch.trips_arrival, batch.flight_line_quality, batch.best_legs):
        text = plan(fn(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text
    assert "partial_avg" in plan(batch.route_delay(spark, sf001))


def test_parse_is_not_repeated_in_pushed_filters(spark, sf001):
    """NULL keys are dropped after aggregation, so no filter re-runs the record split."""
    for fn in (batch.best_carriers, batch.route_delay, batch.best_carriers_by_route,
               batch.top_airports, batch.hourly_departure_delay, batch.daily_airport_traffic):
        lines = plan(fn(spark, sf001)).splitlines()
        filters = [ln for ln in lines if "Filter" in ln or "DataFilters" in ln]
        assert not any("split(" in ln for ln in filters), fn.__name__
        assert sum("split(" in ln for ln in lines) == 1, fn.__name__
