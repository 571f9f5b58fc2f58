"""Parsing of the clean ten-field flight record.

A record is ten fields, each followed by exactly one space::

    year month day day_of_week carrier origin dest dep_time dep_delay arr_delay

A space inside a value is written as ``~``. Every expression here is a plain
Spark ``Column`` so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ten record fields, in record order.
FLIGHT_FIELDS = (
    "year", "month", "day", "day_of_week", "carrier",
    "origin", "dest", "dep_time", "dep_delay", "arr_delay",
)
INT_FIELDS = ("year", "month", "day", "day_of_week", "dep_time")
CODE_FIELDS = ("carrier", "origin", "dest")
DELAY_FIELDS = ("dep_delay", "arr_delay")
# Typed columns of a parsed record, in table order.
FLIGHT_COLUMNS = FLIGHT_FIELDS + ("flight_date",)

# Plain decimal notation: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_DIGITS = r"^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_record(line) -> Column:
    """Pieces of a record split on single spaces; empty pieces keep their place."""
    return F.split(_col(line), " ", -1)


def field_at(pieces, i: int) -> Column:
    """Field ``i`` of split pieces, NULL when absent or empty."""
    return F.nullif(F.get(_col(pieces), i), F.lit(""))


def digits_to_int(s) -> Column:
    """Integer value of text made only of ASCII digits (``0630`` is 630), else NULL."""
    s = _col(s)
    return F.when(s.rlike(_DIGITS), s.try_cast("int"))


def parse_decimal(s) -> Column:
    """Decimal value of plain decimal text, else NULL (``NA`` and ``NaN`` are not decimals).

    Text so large that it overflows to infinity is nulled by :func:`finite`.
    """
    s = _col(s)
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def finite(x) -> Column:
    """NULL for NaN and infinities."""
    x = _col(x)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def normalize_code(s) -> Column:
    """Upper-cased code, NULL when empty. Keeps ``~`` and any other character."""
    return F.upper(F.nullif(_col(s), F.lit("")))


def flight_date(year, month, day) -> Column:
    """Calendar date from its parts; NULL if a part is NULL or no such date exists."""
    y, m, d = _col(year), _col(month), _col(day)
    ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(y.between(1, 9999), F.to_date(ts))


def escape_spaces(s) -> Column:
    """Each space in a value becomes ``~`` so the record stays space separated."""
    return F.translate(_col(s), " ", "~")


def parse_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = (),
                with_reason: bool = False) -> DataFrame:
    """Typed flights from record lines: ``keep`` columns, the ten fields and ``flight_date``.

    One output row per input row. Parsing runs as stacked projections (split,
    then raw fields, then typed values, then derived values) so that every
    intermediate is computed once per row; written as one nested expression the
    split would be repeated inside every conditional branch.

    With ``with_reason`` a ``reason`` column tells why the line cannot give a
    usable record (NULL if it can): the first broken rule of ``empty`` (only
    spaces), ``malformed`` (not ten fields each ended by one space), ``bad_date``,
    ``bad_time`` (missing or above 2400) and ``bad_code`` (carrier, origin or dest
    missing). Delays are never a reason.
    """
    keep = list(keep)
    extra = [line_col] if with_reason and line_col not in keep else []
    split = lines.select(*keep, *extra, split_record(line_col).alias("_p"))
    raw = split.select(*keep, *extra,
                       *[field_at("_p", i).alias(f"_f{i}") for i in range(len(FLIGHT_FIELDS))],
                       F.size("_p").alias("_n"), F.get(F.col("_p"), 10).alias("_last"))
    typed_cols = []
    for i, name in enumerate(FLIGHT_FIELDS):
        f = F.col(f"_f{i}")
        if name in INT_FIELDS:
            typed_cols.append(digits_to_int(f).alias(name))
        elif name in DELAY_FIELDS:
            typed_cols.append(parse_decimal(f).alias(name))
        else:
            typed_cols.append(normalize_code(f).alias(name))
    typed = raw.select(*keep, *extra, "_n", "_last", *typed_cols)
    out_cols = [F.col(c) if c not in DELAY_FIELDS else finite(c).alias(c) for c in FLIGHT_FIELDS]
    out_cols.append(flight_date("year", "month", "day").alias("flight_date"))
    final = typed.select(*keep, *extra, "_n", "_last", *out_cols)
    if not with_reason:
        return final.select(*keep, *FLIGHT_COLUMNS)
    line = F.col(line_col)
    reason = (
        F.when(line.rlike("^ *$"), F.lit("empty"))
        .when((F.col("_n") != 11) | (F.col("_last") != F.lit("")), F.lit("malformed"))
        .when(F.col("flight_date").isNull(), F.lit("bad_date"))
        .when(F.col("dep_time").isNull() | (F.col("dep_time") > 2400), F.lit("bad_time"))
        .when(F.col("carrier").isNull() | F.col("origin").isNull() | F.col("dest").isNull(),
              F.lit("bad_code")))
    return final.select(*keep, *extra, *FLIGHT_COLUMNS, reason.alias("reason"))


def reject_reasons(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, ``reason`` (NULL for a usable record) and the original line."""
    parsed = parse_lines(lines, line_col, keep, with_reason=True)
    cols = list(keep) + (["reason"] if line_col in keep else ["reason", line_col])
    return parsed.select(*cols)


def composite_key(*cols, sep: str = "_") -> Column:
    """Text key built from parts, e.g. ``ORIGIN_DEST`` for a route."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def split_key(key, sep: str = "_", part: int = 1) -> Column:
    """Part ``part`` (1-based) of a text key built by :func:`composite_key`."""
    return F.split_part(_col(key), F.lit(sep), F.lit(part))
