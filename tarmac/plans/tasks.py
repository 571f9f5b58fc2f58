"""One entry point that starts a job by its task name.

``q11`` busiest airports, ``q12`` most punctual carriers, ``q13`` weekday delay,
``q21`` carriers per origin, ``q22`` destinations per origin, ``q23`` carriers per
route, ``q24`` route delay, ``q32`` the trips table. A batch run replaces the stored result
of the task (q32 upserts the trips table by slot).

``stream`` keeps all eight current from the message topic: landed files in ``--data``, or a
Kafka topic. It goes on where it stopped; ``--fresh`` empties the results first. By default
it ends when it has caught up; with ``--interval`` it looks for messages that often, and with
``--idle`` it ends when none came for so many seconds.

``refresh`` turns a folder of ZIP archives into the flight table and all eight results;
``serve`` prints the answers to the lookup requests in ``--data``. All commands share the
results in ``--store``.

    python -m tarmac q21 --data /path/to/tables --store /shared/results
    python -m tarmac stream --brokers host:9092 --topic flights --interval "5 seconds" --store /shared/results
    python -m tarmac refresh --data /path/to/archives --store /shared/results
    python -m tarmac serve --data /path/to/tables --store /shared/results
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import batch, results
from tarmac.session import run_folder
from tarmac.sources.archives import scan_zip_archives
from tarmac.sources.store import Store, materialize
from tarmac.sources.tables import flights_from_text, read_table
from tarmac.streaming.jobs import Topic
from tarmac.streaming.landed import keep_results, stream_root
from tarmac.streaming.source import landed_topic

TASKS = ("q11", "q12", "q13", "q21", "q22", "q23", "q24", "q32")


def run_batch(spark: SparkSession, task: str, data_dir: str, folder: str, n: int = 10) -> DataFrame:
    """Run a batch task and replace (or, for q32, upsert) its stored result; the others stay."""
    store = Store(spark, folder)
    if task == "q32":
        return batch.trips_arrival(spark, data_dir, store=folder)
    rows = results.results_of(results.delay_totals(flights_from_text(spark, data_dir)), n).filter(F.col("task") == task)
    others = results.stored_results(store)[0].filter(F.col("task") != task)
    store.publish({"results": others.unionByName(rows)})
    return results.stored_results(store)[0].filter(F.col("task") == task)


def run_stream(spark: SparkSession, topic: Topic, folder: str, fresh: bool = False, n: int = 10) -> DataFrame:
    """Bring all eight results up to date from a topic and return their rows."""
    store = Store(spark, folder)
    keep_results(spark, topic, store, stream_root(store, fresh), n=n)
    return results.result_rows(*results.stored_results(store))


def topic_of(args: argparse.Namespace) -> Topic:
    """The topic that the command line names."""
    trigger = {"processingTime": args.interval} if args.interval else {"availableNow": True}
    if args.brokers:
        return Topic(args.topic, "kafka", {"kafka.bootstrap.servers": args.brokers}, trigger=trigger, idle=args.idle)
    source, options = landed_topic(args.data, args.topic)
    return Topic(source, options=options, trigger=trigger, idle=args.idle)


def arguments(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tarmac", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("task", choices=[*TASKS, "stream", "refresh", "serve"])
    parser.add_argument("--data", help="folder with the input tables or archives")
    parser.add_argument("--store", required=True, help="shared folder of result tables")
    parser.add_argument("--n", type=int, default=10, help="length of the ranked lists")
    stream = parser.add_argument_group("stream")
    stream.add_argument("--brokers", help="Kafka brokers, host:port, separated by commas")
    stream.add_argument("--topic", default="flight_messages", help="Kafka topic, or table in --data")
    stream.add_argument("--interval", help='time between micro-batches, such as "5 seconds"')
    stream.add_argument("--idle", type=float, help="end after so many seconds without a message")
    stream.add_argument("--fresh", action="store_true", help="start with empty results")
    args = parser.parse_args(argv)
    if not args.data and not (args.task == "stream" and args.brokers):
        parser.error("--data is needed")
    if args.idle is not None and not args.interval:
        parser.error("--idle needs --interval")
    return args


def main(argv=None) -> None:
    args = arguments(argv)
    spark = SparkSession.builder.appName(f"tarmac-{args.task}").getOrCreate()
    if args.task == "serve":
        answers = results.answer_requests(read_table(spark, args.data, "lookup_requests"), args.store)
        for line in answers.orderBy("request_id", "line_no").toLocalIterator():
            print(line.request_id, line.text, sep="\t")
    elif args.task == "refresh":
        lines = materialize(scan_zip_archives(spark, args.data), run_folder(spark, "archive-lines"))
        read, extracted = Observation("read"), Observation("extracted")
        stored = results.refresh(lines, args.store, read, extracted)
        unread = lines.filter("error IS NOT NULL").count()
        print(f"refresh: {read.get['bytes']} bytes read, {extracted.get['bytes']} bytes in "
              f"{extracted.get['lines']} records extracted")
        print(f"refresh: {stored.count()} rows stored, {unread} archives or members not readable")
    else:
        stored = (run_stream(spark, topic_of(args), args.store, args.fresh, args.n) if args.task == "stream"
                  else run_batch(spark, args.task, args.data, args.store, args.n))
        print(f"{args.task}: {stored.count()} rows stored")
