"""Plain-file readers and writers round-trip."""

import os

from tarmac.sources.files import (numbered_lines, read_csv_columns, read_record_files, record_text,
                                  typed_record_text, write_record_files)
from tarmac.sources.tables import parse_flights
from tests.fixture import EDGE_LINES, edge_text


def test_typed_flights_round_trip_through_text(spark, scratch):
    flights = parse_flights(edge_text(spark, EDGE_LINES[:12]), keep=("line_no",))
    out = os.path.join(scratch, "records")
    write_record_files(typed_record_text(flights.drop("line_no")), out)
    back = read_record_files(spark, out).drop("file_name", "line_no", "flight_date")
    assert sorted(map(tuple, back.collect())) == sorted(
        map(tuple, flights.drop("line_no", "flight_date").collect()))


def test_read_csv_columns_keeps_positions(spark, scratch):
    # A CSV file made up for the test: header, a quoted comma, a doubled quote, a short row.
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('"A","B","C","D"\n')
        fh.write('1,"x, y","say ""hi""",4\n')
        fh.write('5,6\n')
    got = read_csv_columns(spark, folder, positions=(3, 1, 2), names=("d", "b", "c")).collect()
    assert [tuple(r) for r in got] == [("4", "x, y", 'say "hi"'), (None, "6", None)]
    line = record_text(spark.createDataFrame([("a b", None, "c")], "x string, y string, z string"),
                       ("x", "y", "z")).first()["line"]
    assert line == "a~b  c "


def test_reports_over_the_stored_table_equal_reports_over_text(spark, sf0001, scratch):
    from tarmac.plans import batch, reports
    from tarmac.sources.tables import read_flight_table
    stored = os.path.join(scratch, "flights")
    batch.load_flights(spark, sf0001, out=stored)
    table = read_flight_table(spark, stored)
    text = batch.parse_flight_text(spark, sf0001)
    for report in (reports.best_carriers_by_route, reports.top_airports, reports.weekday_delay):
        assert sorted(map(tuple, report(table).collect())) == sorted(map(tuple, report(text).collect()))
    plan = reports.route_delay(table.where("year = 2008"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_lines_of_split_files_keep_their_numbers(spark, scratch):
    """Two files made up for the test, each read in many splits."""
    for name, n in (("a.txt", 3000), ("b.txt", 500)):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.writelines(f"{name} {i} {'x' * (i % 50)}\n" for i in range(1, n + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        rows = numbered_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 3500
    assert all(r.line.split(" ")[:2] == [os.path.basename(r.file_name), str(r.line_no)] for r in rows)
