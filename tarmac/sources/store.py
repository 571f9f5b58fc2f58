"""Stored result tables on plain Parquet.

A :class:`Store` is a folder of tables that change together. :meth:`Store.publish` writes
each new table to a folder of its own and then records, in one small file, which folder
every table is in now. Readers follow the newest record, so they see all changes at once or
none, and a write that died half-way is never seen. The record also keeps each table's
columns, so an empty table reads back as one.

The folders of a table are used in turn, ``turns`` of them: a table that is being read
stays whole until it was published that many times again. One writer at a time is expected.

Streams record the number of their last micro-batch with the tables (``marks``), which makes
applying a micro-batch twice harmless: the second time, :meth:`Store.done` says so.

A table that only grows or is upserted is kept in parts (:meth:`Store.add`), so a write costs
the size of the new rows. Every ``most`` parts they are merged into one.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import settings

OPEN_FILES = 16
RECORD = "version long, state string"
#: New contents of a table: rows, None to drop it, or a function of the reader of the tables written before.
Table = DataFrame | None | Callable[[Callable[[str], DataFrame]], DataFrame]


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Truncate the table at ``path``, load ``df`` into it and return the stored table.

    A task keeps the files of up to ``OPEN_FILES`` partitions open and writes rows as they come;
    only the rows after that are sorted by partition first, which takes memory for all of them.
    """
    with settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES}):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: a lineage cut that survives the loss
    of executors, since the rows live in the shared folder rather than in their memory."""
    return replace_table(df, path)


class Store:
    """Tables below ``root`` that are published together."""

    def __init__(self, spark: SparkSession, root: str, turns: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        self.turns = turns

    def state(self) -> dict:
        """The newest record: version, marks, and per table its turn, columns and version."""
        records = self.spark.read.schema(RECORD).option("recursiveFileLookup", True).option("ignoreMissingFiles", True)
        try:
            newest = records.parquet(f"{self.root}/records").orderBy(F.desc("version")).first()
        except AnalysisException:  # nothing was published yet
            newest = None
        return json.loads(newest.state) if newest else {"version": 0, "marks": {}, "tables": {}}

    def _path(self, name: str, turn: int) -> str:
        return f"{self.root}/tables/{name}/{turn}"

    def _read(self, name: str, table: dict) -> DataFrame:
        schema = T.StructType.fromJson(table["schema"])
        return self.spark.read.schema(schema).parquet(self._path(name, table["turn"])).select(*schema.names)

    def read(self, name: str) -> DataFrame | None:
        """The table as last published, or None if it never was."""
        table = self.state()["tables"].get(name)
        return self._read(name, table) if table else None

    def done(self, job: str) -> int:
        """The last micro-batch of ``job`` whose tables were published, or -1."""
        return self.state()["marks"].get(job, -1)

    def publish(self, tables: dict[str, Table], marks: dict[str, int | None] | None = None,
                partition_by: dict[str, Sequence[str]] | None = None) -> None:
        """Replace the given tables, all at once; None drops a table or a mark.

        A function makes its table from the new ones before it, as they were written.
        """
        self._publish(self.state(), tables, marks, partition_by)

    def _publish(self, state: dict, tables: dict, marks: dict | None, partition_by: dict | None = None) -> None:
        version = state["version"] + 1
        for name, df in tables.items():
            old = state["tables"].pop(name, None)
            if df is None:
                continue
            if not isinstance(df, DataFrame):
                df = df(lambda other: self._read(other, state["tables"][other]))
            turn = ((old["turn"] if old else version) + 1) % self.turns
            (df.write.mode("overwrite").partitionBy(*(partition_by or {}).get(name, ()))
             .parquet(self._path(name, turn)))
            state["tables"][name] = {"turn": turn, "schema": df.schema.jsonValue(), "version": version}
        kept = state["marks"] | (marks or {})
        state |= {"version": version, "marks": {job: at for job, at in kept.items() if at is not None}}
        (self.spark.range(1, numPartitions=1).select(F.lit(version).cast("long").alias("version"),
                                                     F.lit(json.dumps(state)).alias("state"))
         .write.mode("overwrite").parquet(f"{self.root}/records/{version % self.turns}"))

    # --- Tables in parts ---------------------------------------------------------

    def _parts(self, state: dict, name: str) -> dict[str, DataFrame]:
        return {part: self._read(part, table).withColumn("load", F.lit(table["version"]).cast("long"))
                for part, table in state["tables"].items() if part.startswith(f"{name}/")}

    def add(self, name: str, rows: DataFrame, current: Callable[[DataFrame], DataFrame], most: int = 20,
            marks: dict[str, int | None] | None = None, also: dict[str, Table] | None = None) -> None:
        """Add ``rows`` as a part of ``name``, and publish the tables ``also`` with it.

        ``current`` picks the rows that count among those of all parts; their column ``load``
        is greater for parts added later.
        """
        state = self.state()
        parts = self._parts(state, name)
        tables = {f"{name}/{len(parts)}": rows}
        if len(parts) >= most:
            newest = rows.withColumn("load", F.lit(state["version"] + 1).cast("long"))
            merged = current(reduce(DataFrame.unionByName, parts.values(), newest)).select(*rows.columns)
            tables = dict.fromkeys(parts) | {f"{name}/0": merged}
        self._publish(state, tables | (also or {}), marks)

    def current(self, name: str, current: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
        """The rows of all parts of ``name`` that count, or None if there is no part."""
        parts = list(self._parts(self.state(), name).values())
        if len(parts) < 2:  # a single part holds what counts
            return parts[0].drop("load") if parts else None
        return current(reduce(DataFrame.unionByName, parts))


def upsert_rows(old: DataFrame | None, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``old`` whose key is not in ``new``, plus all of ``new``.

    ``new`` must hold one row per key. Applying the same ``new`` twice gives the
    same result, so an upsert is idempotent.
    """
    if old is None:
        return new
    kept = old.join(new.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(new.select(*old.columns))
