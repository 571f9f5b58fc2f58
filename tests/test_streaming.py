"""Streaming jobs equal their batch twins over distinct messages, across several
micro-batches, a restart from the checkpoint and redelivered copies."""

import datetime as dt
import os
import threading

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.plans import reports
from tarmac.sources.store import Store
from tarmac.sources.tables import MESSAGE_SCHEMA, parse_flights, read_table
from tarmac.streaming import jobs
from tarmac.streaming.jobs import Topic
from tarmac.streaming.running import newest_groups, publish_ranked
from tarmac.streaming.source import BLOCK, SeenOffsets
from tests.compare import assert_same_rows
from tests.fixture import EDGE_LINES

BASE = dt.datetime(2008, 4, 6, 8, 0, 0)


def messages(lines, start):
    """Messages made up for the test: partition 0, consecutive offsets, a minute apart."""
    return [(0, start + i, None, line, BASE + dt.timedelta(minutes=start + i))
            for i, line in enumerate(lines)]


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name))


def topic(folder):
    return Topic(folder, "parquet", {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"})


@pytest.fixture()
def landed(spark, scratch):
    """Three landed files: lines 1-3, 4-7 and 8-13; the last repeats message 0 (a copy)."""
    folder = os.path.join(scratch, "topic")
    batches = [messages(EDGE_LINES[0:3], 0), messages(EDGE_LINES[3:7], 3),
               messages(EDGE_LINES[7:13], 7)]
    batches[2].append(batches[0][0])
    return folder, batches


def distinct_flights(spark, batches):
    rows = {(r[0], r[1]): r for b in batches for r in b}
    df = spark.createDataFrame(list(rows.values()), MESSAGE_SCHEMA)
    return parse_flights(df, keep=("kafka_partition", "kafka_offset", "broker_time"))


def test_ranked_stream_restart_and_member_return(spark, scratch, landed):
    folder, batches = landed
    root = os.path.join(scratch, "q23")
    land(spark, folder, "b0", batches[0])
    land(spark, folder, "b1", batches[1])
    jobs.ranked_lists(spark, topic(folder), root, ["origin", "dest"], "carrier", "arr_delay",
                      n=1, snapshots=True)
    land(spark, folder, "b2", batches[2])
    final = jobs.ranked_lists(spark, topic(folder), root, ["origin", "dest"], "carrier",
                              "arr_delay", n=1, snapshots=True)
    snaps = (spark.read.parquet(os.path.join(root, "snapshots"))
             .where((F.col("origin") == "BOS") & (F.col("dest") == "ATL")).orderBy("batch_id"))
    leaders = [(r["carrier"], round(r["mean_delay"], 3)) for r in snaps.collect()]
    assert leaders == [("DL", 3.75), ("AA", -20.0), ("FL", 3.5)]
    expected = reports.best_carriers_by_route(distinct_flights(spark, batches), 1)
    assert_same_rows(final, expected.columns, [tuple(r) for r in expected.collect()])


def test_running_means_equal_batch_after_restart(spark, scratch, landed):
    folder, batches = landed
    root = os.path.join(scratch, "q24")
    land(spark, folder, "b0", batches[0])
    jobs.route_delay(spark, topic(folder), root)
    land(spark, folder, "b1", batches[1])
    land(spark, folder, "b2", batches[2])
    final = jobs.route_delay(spark, topic(folder), root)
    expected = reports.route_delay(distinct_flights(spark, batches))
    assert_same_rows(final, expected.columns, [tuple(r) for r in expected.collect()])


def test_stream_trips_and_counts(spark, scratch, landed):
    folder, batches = landed
    for i, b in enumerate(batches):
        land(spark, folder, f"b{i}", b)
    trips = jobs.trips_table(spark, topic(folder), os.path.join(scratch, "q32"), most=2)
    got = {(r["origin"], r["flight_date"], r["dep_time"]): r["delay"] for r in trips.collect()}
    assert len(got) == 10
    assert got[("BOS", dt.date(2008, 4, 3), 600)] == 1
    assert got[("ATL", dt.date(2008, 4, 5), 1200)] == 2
    assert got[("ATL", dt.date(2008, 4, 5), 2400)] == 0
    counts = jobs.airport_counts(spark, topic(folder), os.path.join(scratch, "q11"), "update")
    assert dict(counts.collect()) == {"ATL": 10, "BOS": 9, "LAX": 4, "JFK": 1}


def test_stream_load_is_exactly_once(spark, scratch, landed):
    folder, batches = landed
    land(spark, folder, "b0", batches[0])
    root = os.path.join(scratch, "load")
    jobs.load_flights(spark, topic(folder), root)
    land(spark, folder, "b1", batches[1])
    land(spark, folder, "b2", batches[2])
    table = jobs.load_flights(spark, topic(folder), root)
    assert table.count() == 13
    assert table.select("kafka_partition", "kafka_offset").distinct().count() == 13


@pytest.mark.parametrize("name,twin", [
    ("stream_best_carriers_by_origin", reports.best_carriers_by_origin),
    ("stream_top_airports", reports.top_airports),
    ("stream_best_carriers", reports.best_carriers),
    ("stream_route_delay", reports.route_delay),
    ("stream_carrier_performance", reports.carrier_performance),
])
def test_registered_stream_equals_batch_twin(spark, sf001, name, twin):
    msgs = read_table(spark, sf001, "flight_messages").dropDuplicates(["kafka_partition", "kafka_offset"])
    expected = twin(parse_flights(msgs))
    got = getattr(jobs, name)(spark, sf001)
    assert_same_rows(got, expected.columns, [tuple(r) for r in expected.collect()])


def test_state_has_a_row_per_block_of_offsets(spark, scratch, landed):
    """Not one per message; and the session keeps its own state store setting."""
    folder, batches = landed
    for i, b in enumerate(batches):
        land(spark, folder, f"b{i}", b)
    far = [(1, 40_000 + i, None, line, BASE) for i, line in enumerate(EDGE_LINES[:5])]
    land(spark, folder, "far", far)
    root = os.path.join(scratch, "blocks")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    assert jobs.load_flights(spark, topic(folder), root).count() == 18
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == before
    state = spark.read.format("statestore").option("stateVarName", "bits").load(f"{root}/checkpoint")
    assert sorted(tuple(r.key) for r in state.collect()) == [(0, 0), (1, 9)]


def test_copies_are_told_apart():
    """A block of offsets that was seen whole needs one byte."""
    class Value:
        bits = None

        def exists(self):
            return self.bits is not None

        def get(self):
            return self.bits

        def update(self, bits):
            self.bits = bits

    seen = SeenOffsets()
    seen.bits = Value()

    def copies(*offsets):
        rows = pd.DataFrame({"kafka_offset": offsets, "block": 3})
        return [c for part in seen.handleInputRows((0, 3), iter([rows]), None) for c in part.copy_of]

    start = 3 * BLOCK
    assert copies(start + 1, start + 2, start + 1) == [None, None, "same batch"]
    assert copies(start + 2, start, start) == ["earlier batch", None, "same batch"]
    copies(*range(start, start + BLOCK))
    assert len(seen.bits.get()[0]) == 1
    assert copies(start + 9) == ["earlier batch"]


def test_kafka_topics_need_no_deduplication(monkeypatch):
    """No broker is asked: the raw stream is replaced by a marker."""
    monkeypatch.setattr(jobs, "raw_messages", lambda *args: args)
    assert Topic("flights", "kafka").messages(None) == (None, "flights", "kafka", {})


def test_replayed_batch_is_passed_by(spark, scratch):
    """A micro-batch that is run again after a failure changes nothing; a batch writes its own groups only."""
    store = Store(spark, scratch)
    publish = publish_ranked(store, "ranked", ["origin"], "carrier", n=1)
    schema = "origin string, carrier string, total double, measured long"

    def current():
        return sorted(tuple(r) for r in store.current("ranked", newest_groups(["origin"])).collect())

    publish(spark.createDataFrame([("BOS", "DL", 10.0, 2), ("BOS", "AA", 9.0, 1), ("LAX", "AA", 1.0, 1)], schema), 0)
    second = spark.createDataFrame([("BOS", "AA", 2.0, 2), ("JFK", "DL", 1.0, 1)], schema)
    publish(second, 1)
    first_run = current()
    publish(second, 1)
    assert current() == first_run == [("BOS", 1, "AA", 1.0, 2), ("BOS", 2, "DL", 5.0, 2), ("JFK", 1, "DL", 1.0, 1),
                                      ("LAX", 1, "AA", 1.0, 1)]
    assert {r.origin for r in store.read("ranked/1").collect()} == {"BOS", "JFK"}


def test_processing_time_stream_ends_after_an_idle_period(spark, scratch):
    """Two bursts of messages, the second while the stream is running."""
    folder, root = os.path.join(scratch, "topic"), os.path.join(scratch, "idle")
    land(spark, folder, "b0", messages(EDGE_LINES[0:3], 0))
    t = topic(folder)
    t.trigger, t.idle = {"processingTime": "1 second"}, 12
    second = threading.Timer(6, land, (spark, folder, "b1", messages(EDGE_LINES[3:7], 3)))
    second.start()
    assert jobs.load_flights(spark, t, root).count() == 7
    second.join()
    progress = Store(spark, root).current("progress", lambda parts: parts)
    assert [r.rows for r in progress.orderBy("batch_id").collect()] == [3, 4]


def test_snapshots_show_changing_leaders(spark, sf0001, scratch):
    (read_table(spark, sf0001, "flight_messages").filter("broker_time < '2008-07-01'")
     .write.parquet(os.path.join(scratch, "flight_messages.parquet")))
    lists = jobs.stream_published_snapshots(spark, scratch)
    leaders = lists.filter("rank = 1").groupBy("origin").agg(F.count_distinct("carrier").alias("leaders"))
    assert lists.select("batch_id").distinct().count() > 2
    assert leaders.filter("leaders > 1").count() > 0


def test_bounded_deduplication_window(spark, scratch, landed):
    """With a broker-time window the copies (a minute apart here) are still dropped."""
    folder, batches = landed
    for i, b in enumerate(batches):
        land(spark, folder, f"b{i}", b)
    t = topic(folder)
    t.delay = "1 hour"
    final = jobs.route_delay(spark, t, os.path.join(scratch, "bounded"))
    expected = reports.route_delay(distinct_flights(spark, batches))
    assert_same_rows(final, expected.columns, [tuple(r) for r in expected.collect()])
