"""Line-level validation of flight record text: rejects, per-file quality, duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.record import parse_lines, reject_reasons
from tarmac.operators.aggregate import keep_rows


def quarantine_lines(lines: DataFrame, keep: Sequence[str], line_col: str = "line") -> DataFrame:
    """Rows whose line cannot give a usable record: ``keep`` columns, reason, original line."""
    return keep_rows(reject_reasons(lines, line_col, keep), F.col("reason").isNotNull())


def first_occurrences(lines: DataFrame, order: Sequence[str], line_col: str = "line") -> DataFrame:
    """For every distinct line text, the least ``order`` position where it occurs.

    A grouped ``min`` is combined map side, so a text repeated many times costs
    one row per partition in the shuffle, not one per copy.
    """
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("first")
    return lines.groupBy(line_col).agg(first)


def line_quality(lines: DataFrame) -> DataFrame:
    """Per text file: lines, rejected lines, missing delays among accepted lines,
    repeated texts (copies after the first anywhere) and the flight date range."""
    per_file = (
        parse_lines(lines, "line", keep=["file_name"], with_reason=True)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.count("reason").alias("rejected"),
             F.count(F.when(F.col("reason").isNull() & F.col("dep_delay").isNull(), 1))
             .alias("missing_dep_delay"),
             F.count(F.when(F.col("reason").isNull() & F.col("arr_delay").isNull(), 1))
             .alias("missing_arr_delay"),
             F.min("flight_date").alias("earliest_date"),
             F.max("flight_date").alias("latest_date"))
    )
    firsts = (first_occurrences(lines, ["file_name", "line_no"])
              .groupBy(F.col("first.file_name").alias("file_name"))
              .agg(F.count(F.lit(1)).alias("firsts")))
    return (per_file.join(firsts, "file_name", "left")
            .select("file_name", "lines", "rejected", "missing_dep_delay", "missing_arr_delay",
                    (F.col("lines") - F.coalesce(F.col("firsts"), F.lit(0))).alias("repeated"),
                    "earliest_date", "latest_date"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Exact line texts occurring in two or more rows, with their first and last places.

    Blank lines (only spaces) are ignored.
    """
    pos = F.struct("file_name", "line_no")
    return (lines.where(~F.col("line").rlike("^ *$"))
            .groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(pos).alias("lo"), F.max(pos).alias("hi"))
            .where(F.col("copies") >= 2)
            .select("line", "copies",
                    F.col("lo.file_name").alias("first_file"), F.col("lo.line_no").alias("first_line_no"),
                    F.col("hi.file_name").alias("last_file"), F.col("hi.line_no").alias("last_line_no")))
