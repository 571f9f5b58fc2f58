"""Route-network analyses: reachability within k legs and airport rank.

Both iterate DataFrame joins. The working sets are bounded by the route network
(pairs of airports), not by the number of flights, and each iteration's result
is written to a folder below the shared root and read back, so lineage stays
short and a lost executor never forces a recomputation from the flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.aggregate import groups_where, keep_rows
from tarmac.session import run_folder
from tarmac.sources.store import materialize


def route_edges(flights: DataFrame, year: int | None = None) -> DataFrame:
    """Distinct directed (origin, dest) pairs with different ends."""
    rows = flights if year is None else keep_rows(flights, F.col("year") == year)
    pairs = rows.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("_n"))
    return groups_where(pairs, ["origin", "dest"], F.col("origin") != F.col("dest")).select(
        "origin", "dest")


def reachable(edges: DataFrame, k: int = 3) -> DataFrame:
    """(origin, dest, legs): dest reachable from origin in at most k legs, fewest legs.

    Breadth-first: each step extends only the pairs first reached in the previous
    step, and drops pairs already known, so every pair is produced once.
    """
    work = run_folder(edges.sparkSession, "reachable")
    edges = materialize(edges, f"{work}/edges")
    reach = materialize(edges.select("origin", "dest", F.lit(1).alias("legs")), f"{work}/reach1")
    frontier = reach
    for step in range(2, k + 1):
        nxt = (frontier.alias("f").join(edges.alias("e"), F.col("f.dest") == F.col("e.origin"))
               .select(F.col("f.origin").alias("origin"), F.col("e.dest").alias("dest"))
               .where(F.col("origin") != F.col("dest")).distinct())
        frontier = materialize(
            nxt.join(reach.select("origin", "dest"), ["origin", "dest"], "left_anti")
            .select("origin", "dest", F.lit(step).alias("legs")), f"{work}/frontier{step}")
        reach = materialize(reach.unionByName(frontier), f"{work}/reach{step}")
    return reach.select("origin", "dest", F.col("legs").cast("int").alias("legs"))


def airport_rank(flights: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                 steps: int = 8, max_iter: int = 320) -> DataFrame:
    """Stationary score of a random walk over flights (PageRank with teleport).

    ``score(b) = (1 - d) / N + d * (sum over a of score(a) * w(a, b) / W(a)
    + dangling mass / N)``. The dangling mass reaches all airports alike, so the steps leave it
    out and the scores are scaled to a sum of 1 once, at the end. A round of ``steps`` steps is
    one Spark job, each step a join with the edges and a grouped sum. Rounds end when one changes
    the scores by less than ``tol`` (L1, relative); what is left is smaller still, as every
    step shrinks it by ``d`` at least. If that takes more than ``max_iter`` steps, it raises.
    """
    spark = flights.sparkSession
    work = run_folder(spark, "airport-rank")
    w = materialize(groups_where(flights.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("w")),
                                 ["origin", "dest"]), f"{work}/weights")
    out_weight = w.groupBy("origin").agg(F.sum("w").alias("out_w"))
    edges = materialize(w.join(out_weight, "origin").select(
        F.col("origin").alias("src"), F.col("dest").alias("dst"),
        (damping * F.col("w") / F.col("out_w")).alias("p")), f"{work}/edges")
    nodes = materialize(w.select(F.explode(F.array("origin", "dest")).alias("airport"))
                        .distinct(), f"{work}/nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "airport string, score double")
    teleport = nodes.select("airport", F.lit((1 - damping) / n).alias("score"))
    score = nodes.select("airport", F.lit(1 / n).alias("score"))
    for done in range(0, max_iter, steps):
        after = score
        for _ in range(min(steps, max_iter - done)):
            moved = after.join(edges, F.col("airport") == F.col("src")).select(
                F.col("dst").alias("airport"), (F.col("score") * F.col("p")).alias("score"))
            after = moved.unionByName(teleport).groupBy("airport").agg(F.sum("score").alias("score"))
        after = materialize(after, f"{work}/step{done}")
        total, change = after.join(score.withColumnRenamed("score", "before"), "airport").agg(
            F.sum("score"), F.sum(F.abs(F.col("score") - F.col("before")))).first()
        if change < tol * total:
            return after.select("airport", (F.col("score") / total).alias("score"))
        score = after
    raise RuntimeError(f"airport_rank did not converge to {tol} in {max_iter} steps")
