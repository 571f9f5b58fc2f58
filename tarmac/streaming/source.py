"""The flight message stream.

Messages come from a Kafka topic (``fmt="kafka"``) or from a folder where a topic is landed
as files with the columns kafka_partition, kafka_offset, msg_key, line and broker_time. A
message is identified by (kafka_partition, kafka_offset).

Landed files may hold a message again, after a consumer restart, however much later. Such
copies are recognised exactly: the stream's state has a bitmap for each 4096 offsets of a
topic partition, one bit per message, and a single byte once all of them were seen. Spark
reads each offset of a Kafka topic once, so that needs no state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tarmac.sources.tables import MESSAGE_SCHEMA, parse_flights

MESSAGE_ID = ("kafka_partition", "kafka_offset")
BLOCK = 1 << 12
#: What ``copy_of`` says of a message seen before.
SAME_BATCH, EARLIER_BATCH = "same batch", "earlier batch"


def raw_messages(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                 schema: T.StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Streaming rows of the topic from the earliest offset."""
    options = dict(options or {})
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka")
               .option("subscribe", source)
               .option("startingOffsets", "earliest")
               .options(**options).load())
        return raw.select(
            F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
            F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("line"),
            F.col("timestamp").cast("timestamp_ntz").alias("broker_time"))
    return spark.readStream.schema(schema).options(**options).format(fmt).load(source)


class SeenOffsets(StatefulProcessor):
    """Says of each message of a block of offsets whether, and when, it was seen before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.bits = handle.getValueState("bits", "bits binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        stored = self.bits.get()[0] if self.bits.exists() else bytes(BLOCK // 8)
        earlier = np.unpackbits(np.frombuffer(stored, np.uint8)) if len(stored) > 1 else np.ones(BLOCK, np.uint8)
        seen = earlier.copy()
        for part in rows:
            place = (part.kafka_offset % BLOCK).to_numpy()
            first = np.zeros(len(part), bool)
            first[np.unique(place, return_index=True)[1]] = True
            copy_of = np.where(earlier[place] > 0, EARLIER_BATCH, SAME_BATCH).astype(object)
            copy_of[first & (seen[place] == 0)] = None
            seen[place] = 1
            yield part.drop(columns="block").assign(copy_of=copy_of)
        self.bits.update((b"1" if seen.all() else np.packbits(seen).tobytes(),))

    def close(self) -> None:
        pass


def mark_copies(messages: DataFrame) -> DataFrame:
    """``messages`` with ``copy_of``: null for the first copy of each message."""
    marked = T.StructType(messages.schema.fields + [T.StructField("copy_of", T.StringType())])
    return (messages.withColumn("block", F.floor(F.col("kafka_offset") / BLOCK))
            .groupBy("kafka_partition", "block")
            .transformWithStateInPandas(SeenOffsets(), marked, "update", "none"))


def distinct_messages(messages: DataFrame, delay: str | None = None) -> DataFrame:
    """One row per message id, or, with a broker-time ``delay``, per id within that time.

    The delay bounds the state, but is exact only while copies and the partitions of the
    topic stay within it; rows older than the watermark are dropped as late.
    """
    if delay is None:
        return mark_copies(messages).filter("copy_of IS NULL").drop("copy_of")
    return (messages.withColumn("event_time", F.col("broker_time").cast("timestamp"))
            .withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(list(MESSAGE_ID)))


def flight_stream(messages: DataFrame) -> DataFrame:
    """Typed flights of the messages, keyed by message id, with broker_time."""
    return parse_flights(messages, keep=(*MESSAGE_ID, "broker_time", "line"))


def land_in_order(rows: DataFrame, number: str, topic: str, catch_up: Callable[[], None]) -> None:
    """Land the rows of each ``number`` in the folder ``topic``, in order, and catch up after each.

    With a stream that takes all new files at once, each number is one micro-batch. Numbers
    landed before are left alone, so calling this again goes on with the new ones. A filter on
    ``number`` reads little of a table that is stored in the order of its numbers.
    """
    spark = rows.sparkSession
    new = rows.select(F.col(number).cast("long")).distinct()
    try:
        new = new.join(spark.read.schema(f"{number} long").parquet(topic).distinct(), number, "left_anti")
        catch_up()  # what was landed before a stop
    except AnalysisException:
        pass  # nothing was landed yet
    for at in sorted(r[0] for r in new.collect()):
        (rows.filter(F.col(number) == at).drop(number)
         .write.mode("overwrite").parquet(f"{topic}/{number}={at}"))
        catch_up()


def landed_topic(data_dir: str, table: str = "flight_messages") -> tuple[str, dict]:
    """Source folder and options for a topic landed as ``<table>.parquet`` in ``data_dir``."""
    return data_dir, {"pathGlobFilter": f"{table}.parquet"}
