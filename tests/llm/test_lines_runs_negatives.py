"""Shared lines, periodic runs and hard negatives on small rows made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives
from tarmac.llm.hard_negatives import Mining, mine
from tarmac.llm.line_dedup import drop_shared_lines
from tarmac.llm.periodic_runs import collapse_runs, find_runs


def test_shared_lines_go_and_others_keep_their_order(spark):
    rows = [(i, f"Home\n first {i}\n\n\tHOME \nlast {i}", "x") for i in range(4)]
    rows += [(9, "home\nonly\n", "x"), (10, None, "x"), (11, "", "x"), (12, "Home", "x"), (12, "Home", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, drops string")
    out = drop_shared_lines(docs, min_docs=5)
    assert out.columns == ["doc_id", "drops", "text", "n_lines", "n_dropped"]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.drops) for r in out.collect()}
    assert out.count() == len(rows)
    assert got[2] == (" first 2\n\nlast 2", 5, 2, "x")
    assert got[9] == ("only\n", 3, 1, "x")
    assert got[10] == (None, 1, 0, "x") and got[11] == ("", 1, 0, "x") and got[12] == ("", 1, 1, "x")


def test_short_keys_stay(spark):
    docs = spark.createDataFrame([(i, "é!\nsame\nend") for i in range(3)], "doc_id long, text string")
    assert {r.text for r in drop_shared_lines(docs, min_docs=3, min_chars=4).collect()} == {"é!\nend"}


def test_lines_of_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (1, "a\nc")], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in drop_shared_lines(docs, min_docs=2).collect()} == {(None, "b"), (1, "c")}
    assert drop_shared_lines(docs.limit(0)).count() == 0


def plain_runs(words, min_length, min_periods):
    """Every period is tried at every place."""
    runs, n = [], len(words)
    for period in range(1, n // min_periods + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            part = words[start:end + period]
            if end > start and len(part) >= max(min_length, min_periods * period) and all(
                    part[q:] != part[:-q] for q in range(1, period)):
                runs.append((start, len(part), period))
            start = end + 1
    return sorted(runs)


@pytest.mark.parametrize("min_length,min_periods", [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_plain_search(min_length, min_periods):
    draw = random.Random(5)
    for _ in range(800):
        n, kinds = draw.randrange(45), draw.choice([1, 2, 3])
        words = [draw.randrange(kinds) for _ in range(n)]
        if n and draw.random() < 0.5:
            start, period = draw.randrange(n), draw.randint(1, 7)
            words = [words[i] if i < start + period else words[start + (i - start) % period] for i in range(n)]
        assert find_runs(np.array(words), min_length, min_periods) == plain_runs(words, min_length, min_periods)


def test_runs_are_collapsed(spark):
    long = "start " + " ".join(["the  same\nthree"] * 4000) + " end"
    docs = spark.createDataFrame(
        [(1, "well no no no no no no\tthen"), (2, None), (3, ""), (4, "no run here at all"), (5, long), (5, long)],
        "doc_id long, text string").withColumn("runs", F.lit("old"))
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert got[1].text == "well no then" and [tuple(r) for r in got[1].runs] == [(1, 6, 1)]
    assert got[2].text is None and got[2].runs == [] and got[3].text == "" and got[4].text == "no run here at all"
    assert got[5].text == "start the  same\nthree end" and [tuple(r) for r in got[5].runs] == [(1, 12000, 3)]
    assert collapse_runs(docs.limit(0)).count() == 0


def plain_negatives(rows, mining):
    out = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        ranked = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:mining.positives]:
            inside = [(-s, i) for s, i, other in ranked if other != label
                      and mining.low * -minus <= -100 * s <= mining.high * -minus][:mining.negatives]
            out += [(anchor, positive, k, i, -minus, s) for k, (s, i) in enumerate(inside, 1)]
    return sorted(out)


def test_hard_negatives_equal_plain_search(spark, monkeypatch):
    """Clusters, so that parts of the tree are passed over; many equal vectors; small blocks and groups."""
    for name, value in (("BLOCK", 40), ("GROUP", 16), ("SAMPLE", 200)):
        monkeypatch.setattr(hard_negatives, name, value)
    draw = np.random.default_rng(3)
    centres = draw.integers(-200, 200, (12, 6))
    rows = [(i, int(draw.integers(4)), centres[i % 12] + draw.integers(-20, 20, 6)) for i in range(600)]
    rows += [(i, int(i % 3 == 0), centres[0]) for i in range(600, 900)]
    table = [(i, label, [float(x) for x in v]) for i, label, v in rows]
    odd = [(1001, None, [1.0] * 6), (1010, 1, None), (1020, 1, [float("nan")] * 6), (None, 1, [1.0] * 6),
           (1030, 1, [1.0, None, 2.0, 3.0, 4.0, 5.0]), table[0], table[3]]
    vectors = spark.createDataFrame(table + odd, "vec_id long, label int, vector array<double>")
    for mining in (Mining(), Mining(positives=2, negatives=3, low=80, high=100)):
        got = mine(vectors, F.col("vec_id") % 10 == 0, mining)
        assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows, mining)


def test_search_passes_over_far_parts():
    draw = np.random.default_rng(4)
    centres = draw.integers(-2000, 2000, (30, 8))
    vectors = (centres[draw.integers(30, size=3000)] + draw.integers(-9, 9, (3000, 8))).astype(float)
    root, leaves = hard_negatives.grow(vectors[:500], 100_000)
    leaf, ranges = hard_negatives.place(vectors, root)
    for node in hard_negatives.nodes(root):
        k = len(node.points)
        node.near, node.far = np.full((k, k), np.inf), np.full((k, k), -np.inf)
    for node, part, near, far in ranges:
        hard_negatives.nodes(root)[node].near[:, part] = near
        hard_negatives.nodes(root)[node].far[:, part] = far
    anchors, longest = vectors[:50], np.sqrt((vectors ** 2).sum(1).max())
    scores = anchors @ vectors.T
    low = np.sort(scores, 1)[:, -10]
    high = np.full(50, np.inf)
    found = [(a, part) for rows, part in hard_negatives.reached(anchors, root, longest, low, high) for a in rows]
    assert {(a, leaf[i]) for a, i in zip(*np.nonzero(scores >= low[:, None]))} <= set(found)
    assert len(found) < 50 * leaves / 2


def test_hard_negatives_without_anchors_or_rows(spark):
    vectors = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [])], "vec_id long, label int, vector array<double>")
    assert mine(vectors, F.col("vec_id") == 1).count() == 0
    assert mine(vectors, F.col("vec_id") == 7).count() == 0
    assert mine(vectors.limit(0), F.col("vec_id") == 1).count() == 0
