"""The results that are stored together, and the streams over landed batches."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tarmac.plans import batch, results
from tarmac.plans import reference_sql as sql
from tarmac.sources.store import Store
from tarmac.sources.tables import read_table
from tarmac.streaming import alerts, landed
from tests.compare import assert_matches_sql
from tests.fixture import edge_text

CASES = [
    (batch.airport_delay_vs_recent, sql.AIRPORT_DELAY_VS_RECENT_SQL),
    (batch.carrier_service_periods, sql.CARRIER_SERVICE_PERIODS_SQL),
    (batch.monthly_delay_revisions, sql.MONTHLY_DELAY_REVISIONS_SQL),
    (batch.best_carrier_backtest, sql.BEST_CARRIER_BACKTEST_SQL),
    (results.refresh_all_results, sql.REFRESH_ALL_RESULTS_SQL),
]
LANDED = [
    (landed.stream_all_results, sql.STREAM_ALL_RESULTS_SQL),
    (landed.continue_results_from_history, sql.CONTINUE_RESULTS_FROM_HISTORY_SQL),
    (landed.stream_duplicate_report, sql.STREAM_DUPLICATE_REPORT_SQL),
    (alerts.stream_disruption_alerts, sql.STREAM_DISRUPTION_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, statement):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    assert_matches_sql(job(spark, path), path, statement)


@pytest.fixture(scope="module")
def some_batches(spark, data_root, tmp_path_factory):
    """The tables with four landed batches, two of which repeat messages of others."""
    source, folder = os.path.join(data_root, "sf0.01"), str(tmp_path_factory.mktemp("landed"))
    rows = read_table(spark, source, "landed_messages")
    numbers = [r[0] for r in rows.select("landing_batch").distinct().orderBy("landing_batch").collect()]
    rows.filter(F.col("landing_batch").isin(numbers[5:9])).write.parquet(f"{folder}/landed_messages.parquet")
    os.symlink(os.path.join(source, "flight_text.parquet"), f"{folder}/flight_text.parquet")
    return folder


@pytest.mark.parametrize("job,statement", LANDED, ids=[c[0].__name__ for c in LANDED])
def test_landed_stream_matches_reference_sql(spark, some_batches, job, statement):
    assert_matches_sql(job(spark, some_batches), some_batches, statement)


def test_served_lists_match_the_computed_ones(spark, sf0001):
    served = results.serve_lookup_requests(spark, sf0001)
    requests = read_table(spark, sf0001, "lookup_requests")
    lists = served.join(requests.filter("task IN ('q21', 'q22', 'q23')"), "request_id", "left_semi")
    computed = batch.lookup_display_text(spark, sf0001)
    assert sorted(map(tuple, lists.collect())) == sorted(map(tuple, computed.collect()))
    assert served.select("request_id").distinct().count() == requests.count()


def test_served_route_and_itinerary_lines(spark, scratch):
    flights = batch.parse_flights(edge_text(spark), keep=("file_name", "line_no"))
    results.store_results(flights, ("file_name", "line_no"), Store(spark, scratch))
    asked = ["q24|atl lax", "q24|atl zzz", "q32|bos atl lax 2008-04-03", "q32|bos atl zzz 2008-04-03",
             "q32|bos atl", "q99|atl"]
    requests = spark.createDataFrame([(i, *a.split("|")) for i, a in enumerate(asked)],
                                     "request_id long, task string, input_text string")
    lines = {}
    for r in results.answer_requests(requests, scratch).orderBy("request_id", "line_no").collect():
        lines.setdefault(r.request_id, []).append(r.text)
    assert lines == {
        0: ["Mean Arrival Delay for route ATL -> LAX", "7.00"],
        1: ["Nothing found"],
        2: ["BOS->ATL date 2008-04-03 time 1200, Delay -2", "ATL->LAX date 2008-04-05 time 1200, Delay 7"],
        3: ["BOS->ATL date 2008-04-03 time 1200, Delay -2", "Not found"],
        4: ["Nothing found"],
        5: ["Nothing found"],
    }


def test_landed_stream_resumes_and_starts_afresh(spark, sf0001, scratch):
    rows = read_table(spark, sf0001, "landed_messages")
    first = [r[0] for r in rows.select("landing_batch").distinct().orderBy("landing_batch").limit(3).collect()]
    rows = rows.filter(F.col("landing_batch").isin(first))
    early = rows.filter(F.col("landing_batch") == first[0])

    def shown(df):
        return sorted((r.task, r.result_key, r["rank"], r.member or "", round(r.value, 6)) for r in df.collect())

    before = shown(landed.all_results(early, scratch))
    resumed = shown(landed.all_results(rows, scratch))
    assert resumed == shown(landed.all_results(rows, f"{scratch}/other")) != before
    assert shown(landed.all_results(early, scratch, fresh=True)) == before
    assert landed.all_results(rows.limit(0), f"{scratch}/none").count() == 0


def test_alert_days_are_summed_without_python_calls(spark):
    # Made-up delays: the fifth flight of 1 May raises the alert, later ones change nothing.
    def reported(hour, *delays):
        rows = [("ATL", datetime.date(2008, 5, 1), d * 1e6, datetime.datetime(2008, 5, 1, hour, i), 0, 100 * hour + i)
                for i, d in enumerate(delays)]
        return spark.createDataFrame(rows, "airport string, flight_date date, delay double, broker_time timestamp_ntz, "
                                           "kafka_partition int, kafka_offset long")

    parts = None
    for new in (reported(8, 40.0, 20.0, 30.0), reported(9, 30.0, 30.0, 90.0), reported(10, -500.0)):
        before = None if parts is None else alerts.days_so_far(parts)
        part = alerts.add_flights(new, before, 5, 30.0)
        assert "Python" not in part._jdf.queryExecution().executedPlan().toString()
        parts = part if parts is None else parts.unionByName(part)
    day = alerts.days_so_far(parts).collect()
    assert [tuple(r)[2:] for r in day] == [(7, -260e6, datetime.datetime(2008, 5, 1, 9, 1), 5, 30.0)]


def test_backtest_parses_the_lines_once(spark, sf0001):
    # The result is made from stored monthly sums, so its own plan has no parse left to repeat.
    plan = batch.best_carrier_backtest(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "split(" not in plan
