"""Result tables that are published together."""

import datetime as dt
import os

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tarmac.operators.aggregate import latest_by_key
from tarmac.sources.store import Store, replace_table

SCHEMA = "origin string, dest string, flight_date date, dep_time int, delay int"


def table(spark, *rows):
    return spark.createDataFrame(list(rows), "k string, n long")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_tables_switch_together_and_failed_writes_are_not_seen(spark, scratch, monkeypatch):
    store = Store(spark, scratch)
    store.publish({"a": table(spark, ("A", 1)), "b": table(spark, ("B", 1))})
    reading = store.read("a")
    seen = []
    write = store._path

    def path(name, turn):
        seen.append((rows_of(Store(spark, scratch).read("a")), rows_of(Store(spark, scratch).read("b"))))
        return write(name, turn)

    monkeypatch.setattr(store, "_path", path)
    store.publish({"a": table(spark, ("A", 2)), "b": table(spark, ("B", 2))})
    assert seen == [([("A", 1)], [("B", 1)])] * 2        # while the new tables are written, readers see the old ones
    monkeypatch.undo()
    broken = table(spark, ("C", 3)).selectExpr("k", "raise_error('made to fail') AS n")
    with pytest.raises(Exception, match="made to fail"):
        store.publish({"a": table(spark, ("A", 3)), "b": broken})
    assert rows_of(store.read("a")) == [("A", 2)] and rows_of(store.read("b")) == [("B", 2)]
    assert rows_of(reading) == [("A", 1)]                # what is being read stays


def test_a_fixed_number_of_folders_is_used(spark, scratch):
    store = Store(spark, scratch, turns=3)
    for n in range(7):
        store.publish({"a": table(spark, ("A", n))}, {"job": n})
    assert len(os.listdir(f"{scratch}/tables/a")) == len(os.listdir(f"{scratch}/records")) == 3
    assert rows_of(store.read("a")) == [("A", 6)] and store.done("job") == 6 and store.done("other") == -1
    store.publish({"a": None}, {"job": None})
    assert store.read("a") is None and store.done("job") == -1


def test_empty_tables_keep_their_columns(spark, scratch):
    store = Store(spark, scratch)
    store.publish({"a": table(spark)}, partition_by={"a": ["k"]})
    assert store.read("a").dtypes == [("k", "string"), ("n", "bigint")] and store.read("a").count() == 0
    stored = replace_table(table(spark), f"{scratch}/plain", ["k"])
    assert stored.columns == ["k", "n"] and stored.count() == 0


def test_a_table_made_from_another_one(spark, scratch):
    store = Store(spark, scratch)
    store.publish({"a": table(spark, ("A", 1))})
    store.publish({"a": table(spark, ("A", 2)), "b": lambda written: written("a").selectExpr("n + 1 AS m")})
    assert rows_of(store.read("b")) == [(3,)]


def test_parts_are_merged_by_order(spark, scratch):
    store = Store(spark, scratch)

    def newest(rows):
        return latest_by_key(rows, ["k"], ["o"], ["o", "v"])

    def current():
        return {r.k: r.v for r in store.current("t", newest).collect()}

    def add(*rows):
        store.add("t", spark.createDataFrame(list(rows), "k string, o long, v long"), newest, most=3)

    add(("s1", 5, 10), ("s2", 1, 20))
    add(("s1", 3, 99))                                    # an older order
    add(("s2", 4, 40))
    assert current() == {"s1": 10, "s2": 40}
    add(("s1", 9, 90), ("s3", 1, 1))
    assert list(store.state()["tables"]) == ["t/0"] and current() == {"s1": 90, "s2": 40, "s3": 1}
    add(("s3", 2, 2))
    assert current() == {"s1": 90, "s2": 40, "s3": 2}


def rows_scanned(df):
    """The rows that the scan of a plan without exchanges passed on."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    leaves = plan.collectLeaves()
    return leaves.apply(0).metrics().apply("numOutputRows").value()


def test_partitioned_tables_are_written_without_a_sort(spark, scratch, monkeypatch):
    # Spark leaves out the sort by partition if a task may keep several files open.
    key, at_write = "spark.sql.maxConcurrentOutputFileWriters", []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: (at_write.append(int(spark.conf.get(key))), write(*a, **k)))
    before = spark.conf.get(key)
    stored = replace_table(table(spark, ("a", 1), ("b", 2), ("a", 3)), f"{scratch}/by-k", partition_by=["k"])
    assert rows_of(stored) == [("a", 1), ("a", 3), ("b", 2)]
    assert at_write[0] > 1 and spark.conf.get(key) == before
