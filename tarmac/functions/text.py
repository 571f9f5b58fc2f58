"""Text forms of results: display labels, ranked lists and report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.rounding import two_decimals_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_label(s) -> Column:
    """A code cut before its first ``~`` (display only; grouping uses the full code)."""
    return F.substring_index(_col(s), "~", 1)


def encode_ranked(items, name_field: str, value_field: str) -> Column:
    """``NAME=V NAME=V ...`` from an array of structs already in rank order."""
    return F.array_join(
        F.transform(_col(items), lambda it: F.concat(it[name_field], F.lit("="),
                                                     two_decimals_text(it[value_field]))),
        " ")


def decode_ranked(value) -> Column:
    """Array of (rank, name, value) structs from ``NAME=V NAME=V`` text.

    The name is the part before the last ``=``, so a name may itself hold ``=``.
    """
    items = F.split(_col(value), " ")
    return F.transform(
        items,
        lambda it, i: F.struct(
            (i + 1).cast("int").alias("rank"),
            F.regexp_extract(it, r"^(.*)=[^=]*$", 1).alias("member"),
            F.regexp_extract(it, r"=([^=]*)$", 1).try_cast("double").alias("value")))


def right_aligned(s, width: int) -> Column:
    """Text right-aligned in ``width`` characters; longer text is never cut."""
    return F.format_string(f"%{width}s", _col(s).cast("string"))
