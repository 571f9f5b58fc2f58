"""Input tables and the typed flight table.

Inputs are Parquet tables in one folder, one ``<name>.parquet`` each:

* ``flight_text``      clean record lines of the batch files (file_name, line_no, line)
* ``flight_messages``  the same lines landed from a message topic
* ``landed_messages``  the same, each row with the number of the batch that landed it
* ``archive_lines``    raw lines of the members of ZIP archives
* ``lookup_requests``  what users typed into the lookup client
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.functions.record import parse_lines

FLIGHT_TEXT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("broker_time", T.TimestampNTZType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def parse_flights(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed flights from record lines: the ``keep`` columns then the parsed fields.

    One output row per input row, whatever the line holds; unusable parts are NULL.
    """
    return parse_lines(lines, line_col, keep)


def flights_from_text(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed flights parsed from ``flight_text``; every row counts, repeats included."""
    return parse_flights(read_table(spark, data_dir, "flight_text"), keep=keep)


def read_flight_table(spark: SparkSession, path: str) -> DataFrame:
    """The typed flight table written by ``load_flights`` (partitioned by year).

    Reports run on it unchanged; filters on ``year`` prune partitions and the other
    columns are read only when a report needs them, so a warehouse that loads once
    and reports many times never parses text again.
    """
    return spark.read.parquet(path)
