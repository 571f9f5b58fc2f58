"""Commands by task name, which share one store of results."""

import pytest

from tarmac.plans.tasks import arguments, main, run_batch, run_stream, topic_of
from tarmac.sources.store import Store


def test_batch_tasks_replace_their_own_result(spark, sf0001, scratch):
    first = run_batch(spark, "q21", sf0001, scratch)
    other = run_batch(spark, "q24", sf0001, scratch)
    again = run_batch(spark, "q21", sf0001, scratch)
    assert first.count() == again.count() > 0 and other.count() > 0
    trips = run_batch(spark, "q32", sf0001, scratch)
    assert trips.count() > 0
    assert {r.task for r in Store(spark, scratch).read("results").select("task").distinct().collect()} == {"q21", "q24"}


def test_stream_resumes_or_starts_afresh(spark, sf0001, scratch, capsys):
    topic = topic_of(arguments(["stream", "--data", sf0001, "--store", scratch]))
    one = run_stream(spark, topic, scratch).count()
    assert run_stream(spark, topic, scratch).count() == one > 0
    assert run_stream(spark, topic, scratch, fresh=True).count() == one
    main(["serve", "--data", sf0001, "--store", scratch])  # answers come from what the stream stored
    assert "Mean Arrival Delay for route" in capsys.readouterr().out


def test_stream_options():
    args = arguments(["stream", "--store", "s", "--brokers", "b:9092", "--topic", "flights", "--interval", "5 seconds",
                      "--idle", "60", "--n", "3", "--fresh"])
    topic = topic_of(args)
    assert (topic.source, topic.fmt, topic.options) == ("flights", "kafka", {"kafka.bootstrap.servers": "b:9092"})
    assert (topic.trigger, topic.idle, args.n, args.fresh) == ({"processingTime": "5 seconds"}, 60, 3, True)
    for wrong in (["stream", "--store", "s"], ["q21", "--store", "s"], ["stream", "--store", "s", "--data", "d", "--idle", "5"]):
        with pytest.raises(SystemExit):
            arguments(wrong)


def test_refresh_of_broken_archives_only(spark, scratch, capsys):
    """Archives made up for the test; none can be read."""
    for name in ("a.zip", "b.zip"):
        with open(f"{scratch}/{name}", "w") as fh:
            fh.write("not an archive, though long enough to be one")
    main(["refresh", "--data", scratch, "--store", f"{scratch}/store"])
    assert "0 rows stored, 2 archives or members not readable" in capsys.readouterr().out
