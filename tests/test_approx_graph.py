"""Approximate aggregates within their stated error, graph jobs against brute force."""

import collections
import math

import numpy as np

from tarmac.operators import approx, graph
from tarmac.plans import batch
from tarmac.sources.tables import flights_from_text, read_table, parse_flights


def test_quantiles_rank_error(spark, sf001):
    flights = flights_from_text(spark, sf001)
    got = {r["carrier"]: r for r in approx.delay_quantiles(flights).collect()}
    values = collections.defaultdict(list)
    for r in flights.select("carrier", "arr_delay").collect():
        if r[0] is not None and r[1] is not None:
            values[r[0]].append(r[1])
    assert set(got) == set(values)
    for carrier, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[carrier]["measured"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got[carrier][col]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_distinct_routes_within_five_percent(spark, sf001):
    flights = flights_from_text(spark, sf001)
    got = {r[0]: r[1] for r in approx.distinct_routes(flights).collect()}
    exact = collections.defaultdict(set)
    for r in flights.select("carrier", "origin", "dest").collect():
        if all(x is not None for x in r):
            exact[r[0]].add((r[1], r[2]))
    assert set(got) == set(exact)
    for c, routes in exact.items():
        assert abs(got[c] - len(routes)) <= 0.05 * len(routes)


def test_misra_gries_bounds(spark, scratch):
    # Item counts made up for the test: a few heavy items and a long tail, in three batches.
    items = ["H1"] * 300 + ["H2"] * 120 + [f"T{i}" for i in range(600)] + ["H3"] * 25
    summary = approx.MisraGries(spark, scratch, k=50)
    for v, chunk in enumerate((items[0::3], items[1::3], items[2::3])):
        df = spark.createDataFrame([(x,) for x in chunk], "airport string")
        summary.absorb_batch("airport")(df, v)
    total = len(items)
    got = {r["airport"]: r["flights_estimate"] for r in summary.heavy(0.02).collect()}
    exact = collections.Counter(items)
    for item, count in exact.items():
        if count >= 0.02 * total:
            assert item in got
        if count < 0.01 * total:
            assert item not in got
    for item, est in got.items():
        assert exact[item] - total / 51 <= est <= exact[item]


def test_reachable_against_breadth_first_search(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in batch.reachable_airports(spark, sf001, 2008, 3).collect()}
    edges = collections.defaultdict(set)
    for r in graph.route_edges(flights_from_text(spark, sf001), 2008).collect():
        edges[r[0]].add(r[1])
    expected = {}
    for start in list(edges):
        seen, frontier = {start: 0}, [start]
        for step in range(1, 4):
            nxt = []
            for a in frontier:
                for b in edges.get(a, ()):
                    if b not in seen:
                        seen[b] = step
                        nxt.append(b)
            frontier = nxt
        expected.update({(start, b): d for b, d in seen.items() if b != start})
    assert got == expected


def test_airport_rank_against_dense_solution(spark):
    # A small route network made up for the test, with a dangling airport (DDD) and a self loop.
    lines = ["2008 1 1 2 XX AAA BBB 0600 1.00 1.00 ", "2008 1 1 2 XX AAA BBB 0700 1.00 1.00 ",
             "2008 1 1 2 XX BBB CCC 0600 1.00 1.00 ", "2008 1 1 2 XX CCC AAA 0600 1.00 1.00 ",
             "2008 1 1 2 XX CCC DDD 0600 1.00 1.00 ", "2008 1 1 2 XX AAA AAA 0600 1.00 1.00 "]
    df = spark.createDataFrame([(f"f{i}", i, x) for i, x in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r[0]: r[1] for r in graph.airport_rank(parse_flights(df)).collect()}
    names = ["AAA", "BBB", "CCC", "DDD"]
    w = np.zeros((4, 4))
    for a, b in [("AAA", "BBB"), ("AAA", "BBB"), ("BBB", "CCC"), ("CCC", "AAA"), ("CCC", "DDD"), ("AAA", "AAA")]:
        w[names.index(a), names.index(b)] += 1
    n = 4
    m = np.zeros((n, n))
    for a in range(n):
        out = w[a].sum()
        m[:, a] = w[a] / out if out > 0 else 1.0 / n
    a_mat = np.eye(n) - 0.85 * m
    score = np.linalg.solve(a_mat, np.full(n, 0.15 / n))
    score /= score.sum()
    for i, name in enumerate(names):
        assert math.isclose(got[name], score[i], rel_tol=1e-6)


def test_models_on_held_out_flights(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F
    delays = batch.arrival_delay_model(spark, sf001).cache()
    train_mean = delays.where("is_training AND arr_delay IS NOT NULL").agg(F.avg("arr_delay")).first()[0]
    held = delays.where("NOT is_training AND arr_delay IS NOT NULL")
    mse = held.agg(F.avg((F.col("arr_delay") - F.col("predicted_delay")) ** 2)).first()[0]
    base = held.agg(F.avg((F.col("arr_delay") - F.lit(train_mean)) ** 2)).first()[0]
    assert mse <= 1.02 * base
    late = batch.late_arrival_classifier(spark, sf001).where("NOT is_training AND arr_delay IS NOT NULL")
    late = late.withColumn("late", (F.col("arr_delay") >= 15).cast("double"))
    auc = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="late_probability").evaluate(late)
    assert auc > 0.5
    total = read_table(spark, sf001, "flight_text").count()
    assert delays.count() <= total


def test_heavy_airports_stream_within_bounds(spark, sf001):
    from tarmac.streaming import jobs
    got = {r[0]: r[1] for r in jobs.approx_heavy_airports(spark, sf001).collect()}
    msgs = read_table(spark, sf001, "flight_messages").dropDuplicates(["kafka_partition", "kafka_offset"])
    flights = parse_flights(msgs).select("origin", "dest").collect()
    exact = collections.Counter()
    for o, d in flights:
        if o is not None and d is not None:
            exact[o] += 1
            exact[d] += 1
    total = sum(exact.values())
    for airport, count in exact.items():
        if count >= 0.02 * total:
            assert airport in got
        if count < 0.01 * total:
            assert airport not in got
    for airport, est in got.items():
        assert abs(est - exact[airport]) <= 0.005 * total


def test_models_learn_from_narrow_rows_in_small_parts(spark, sf0001, monkeypatch):
    from tarmac.operators import models
    from tarmac.session import settings
    monkeypatch.setattr(batch, "SMALL_FILES", {"spark.sql.files.maxRecordsPerFile": 200})
    seen = []
    monkeypatch.setattr(models.TrainValidationSplit, "fit", lambda self, rows: seen.append(rows))
    rows = batch._model_rows(spark, sf0001)
    with settings(spark, batch.SMALL_PARTS):
        models.arrival_delay_model(rows)
        models.late_arrival_model(rows)
        assert [df.columns for df in seen] == [["features", "arr_delay"], ["features", "late"]]
        assert seen[0].rdd.getNumPartitions() >= rows.count() / 200
