"""Report lines, display lines and the published key/value text round trip."""

import os

from pyspark.sql import functions as F

from tarmac.functions.rounding import two_decimals_text, zero_padded_value
from tarmac.operators import text_outputs
from tarmac.plans import batch, reports
from tarmac.sources.tables import parse_flights
from tests.fixture import edge_text


def test_value_formats(spark):
    df = spark.createDataFrame([(3.25,), (-1.5,), (12.0,), (-0.004,), (0.125,), (1234.567,)], "x double")
    got = [(r[0], r[1]) for r in df.select(two_decimals_text("x"), zero_padded_value("x")).collect()]
    assert got == [("3.25", "03.25"), ("-1.50", "-1.50"), ("12.00", "12.00"), ("0.00", "00.00"),
                   ("0.13", "00.13"), ("1234.57", "1234.57")]


def test_report_lines(spark):
    flights = parse_flights(edge_text(spark))
    lines = text_outputs.report_lines(reports.top_airports(flights), reports.best_carriers(flights),
                                      reports.weekday_delay(flights))
    got = {(r["report"], r["line_no"]): r["text"] for r in lines.collect()}
    assert got[("q11", 1)] == " ATL:       10"
    assert got[("q12", 1)] == "  PA~(1): 02.00"
    assert got[("q13", 3)] == "   4: 04.30"


def test_published_lists_round_trip(spark, scratch):
    # A carrier code with '=' and '~' is made up to check the name split.
    lines = ["2008 4 3 4 A=B~(1) BOS ATL 0600 5.00 10.00 ",
             "2008 4 3 4 DL BOS ATL 0700 -1.25 -2.00 "]
    flights = parse_flights(edge_text(spark, lines))
    published = batch.published_lists(reports.rankings_from_means(reports.delay_means(flights), 10))
    text_outputs.write_kv_text(published, scratch)
    back = batch.read_published(spark, scratch)
    got = {(r["task"], r["result_key"], r["rank"]): (r["member"], r["value"]) for r in back.collect()}
    assert got[("q21", "BOS", 1)] == ("DL", -1.25)
    assert got[("q21", "BOS", 2)] == ("A=B~(1)", 5.0)
    assert got[("q23", "BOS_ATL", 1)] == ("DL", -2.0)
    assert got[("q24", "BOS_ATL", 1)] == (None, 4.0)
    value = published.where((F.col("task") == "q21")).first()["result_value"]
    assert value == "DL=-1.25 A=B~(1)=5.00"
    with open(next(os.path.join(scratch, "task=q24", f) for f in os.listdir(os.path.join(scratch, "task=q24"))
                   if f.startswith("part-"))) as fh:
        assert fh.read() == "BOS_ATL\t4.00\n"
