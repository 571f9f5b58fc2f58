"""Plain files: on-time CSV files, clean record text files, typed flights as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.csv import RECORD_COLUMNS
from tarmac.functions.record import FLIGHT_FIELDS, escape_spaces, parse_lines
from tarmac.session import run_folder
from tarmac.sources.store import materialize


def read_csv_columns(spark: SparkSession, path: str, positions: Sequence[int] = RECORD_COLUMNS,
                     names: Sequence[str] = FLIGHT_FIELDS) -> DataFrame:
    """Quoted CSV files with a header: the given zero-based columns, in the given order,
    as strings. Only the header is dropped; a column past the end of a short row is NULL.

    Columns are read positionally with a generated all-string schema wide enough
    for the last wanted position, so no schema inference pass is needed.
    """
    width = max(positions) + 1
    schema = ", ".join(f"_c{i} string" for i in range(width))
    raw = (spark.read.schema(schema)
           .option("header", "true").option("escape", '"').option("mode", "PERMISSIVE")
           .option("enforceSchema", "true")
           .csv(path))
    return raw.select(*[F.col(f"_c{p}").alias(n) for p, n in zip(positions, names)])


def record_text(df: DataFrame, fields: Sequence[str] = FLIGHT_FIELDS) -> DataFrame:
    """One ``line`` per row: each field as text, spaces as ``~``, each followed by one space.

    Missing values are empty; ``concat_ws`` is not used because it skips NULLs and
    would shift the following fields.
    """
    parts = []
    for f in fields:
        parts.append(F.coalesce(escape_spaces(F.col(f).cast("string")), F.lit("")))
        parts.append(F.lit(" "))
    return df.select(F.concat(*parts).alias("line"))


def typed_record_text(flights: DataFrame) -> DataFrame:
    """Typed flights back to clean record lines (times zero padded, delays with two decimals)."""
    text = flights.select(
        *[F.col(c) for c in ("year", "month", "day", "day_of_week", "carrier", "origin", "dest")],
        F.when(F.col("dep_time").isNotNull(), F.format_string("%04d", "dep_time")).alias("dep_time"),
        *[F.when(F.col(c).isNotNull(), F.format_string("%.2f", c)).alias(c)
          for c in ("dep_delay", "arr_delay")])
    return record_text(text)


def write_record_files(lines: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with text files of record lines."""
    lines.select("line").write.mode("overwrite").text(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """file_name, line_no (from 1), line of the text files in the folder ``path``.

    Large files are read in splits, side by side. The lines are written once to the shared
    folder with their place within their split; the lines of the splits before it then
    give each its number.
    """
    split = ["file_name", "split_start"]
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    rows = materialize(rows, run_folder(spark, "lines"))
    sizes = rows.groupBy(*split).agg(F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"))
    before = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0))).drop("lines")
    return rows.join(starts, split).select(
        "file_name", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed flights from a folder of clean record text files, with file and line number."""
    return parse_lines(numbered_lines(spark, path), keep=("file_name", "line_no"))
