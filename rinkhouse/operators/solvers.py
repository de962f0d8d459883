"""Iterative solvers over many separate problems at once, as joins and sums.

Vectors and matrices are DataFrames with a ``part`` column that numbers the problem, so
neither a problem nor a vector has to fit into one task.  Rounds are written to the shared
folder: the lineage stays short and a lost executor costs part of a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.storage.tables import written


def conjugate_gradients(matrix: DataFrame, right: DataFrame, tolerance: float = 1e-6, max_rounds: int = 200) -> DataFrame:
    """``(part, i, x)`` with ``matrix`` times ``x`` equal to ``right``, for symmetric positive definite matrices.

    ``matrix`` has ``part, i, j, v`` with both halves and a full diagonal, ``right`` has ``part, i, b``.  Residuals
    are scaled by the diagonal; the greatest is below ``tolerance`` in the end, or ``ArithmeticError`` is raised.
    Each round sums up the residuals anew: a sum carried from round to round loses its digits in problems that
    are solved long before the others, and their solutions would drift away again.
    """
    matrix = written(matrix, "matrix")
    state = written(matrix.filter("i = j").select("part", "i", F.col("v").alias("d")).join(right, ["part", "i"]).select(
        "part", "i", "d", F.lit(0.0).alias("x"), F.col("b").alias("r"), (F.col("b") / F.col("d")).alias("p")), "solution")
    for _ in range(max_rounds):
        if (state.agg(F.max(F.abs(F.col("r") / F.col("d")))).first()[0] or 0.0) < tolerance:
            return state.select("part", "i", "x")
        step = matrix.join(state.select("part", F.col("i").alias("j"), "p"), ["part", "j"]).groupBy("part", "i").agg(
            F.sum(F.col("v") * F.col("p")).alias("q"))
        moved = state.join(step, ["part", "i"])
        r, p, q, d = F.col("r"), F.col("p"), F.col("q"), F.col("d")
        # one row per problem: how far to go, and how much of the direction to keep
        sums = moved.groupBy("part").agg(F.sum(r * r / d).alias("rr"), F.sum(r * p).alias("rp"), F.sum(p * q).alias("pq"),
                                         F.sum(r * q / d).alias("rq"), F.sum(q * q / d).alias("qq"))
        far = F.coalesce(F.try_divide("rp", "pq"), F.lit(0.0))
        left = F.greatest(F.lit(0.0), F.col("rr") - 2 * F.col("far") * F.col("rq") + F.col("far") * F.col("far") * F.col("qq"))
        sums = sums.withColumn("far", far).withColumn("left", left).select(
            "part", "far", F.coalesce(F.try_divide("left", "rr"), F.lit(0.0)).alias("keep"))
        rest = r - F.col("far") * q
        state = written(moved.join(F.broadcast(sums), "part").select(
            "part", "i", "d", (F.col("x") + F.col("far") * p).alias("x"), rest.alias("r"),
            (rest / d + F.col("keep") * p).alias("p")), "solution")
    raise ArithmeticError(f"no solution within {max_rounds} rounds")


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 2e-6, steps: int = 12) -> DataFrame:
    """``(part, i, rank)`` for ``nodes(part, i)``: the rank of each node in its network ``edges(part, i, j, w)``.

    A node passes its rank on in proportion to ``w``, or evenly to all nodes if it has no edges; ranks sum to 1.
    Spreading evenly changes all ranks by the same factor, so it is left to the last division.  Each written
    round takes ``steps`` steps; the last one changes no rank by more than a share of ``tolerance``, and
    all further ones together would change it by a sixth of that.
    """
    out = edges.groupBy("part", "i").agg(F.sum("w").alias("total"))
    ways = edges.join(out, ["part", "i"]).groupBy("part", "i").agg(
        F.collect_list(F.struct("j", (damping * F.col("w") / F.col("total")).alias("share"))).alias("to"))
    # every node also sends nothing to itself, which keeps those that nobody links to
    ways = written(nodes.join(ways, ["part", "i"], "left").select("part", "i", F.concat(
        F.array(F.struct(F.col("i").alias("j"), F.lit(0.0).alias("share"))), F.coalesce("to", F.array())).alias("to")), "network")
    ranks = written(nodes.select("part", "i", F.lit(1.0).alias("rank")), "ranks")
    while True:
        new = ranks.select("part", "i", "rank")
        for _ in range(steps):
            new = ways.join(new, ["part", "i"]).select("part", "rank", F.explode("to").alias("e")).groupBy(
                "part", F.col("e.j").alias("i")).agg((1 - damping + F.sum(F.col("rank") * F.col("e.share"))).alias("rank"))
        ranks = written(new.join(ranks.select("part", "i", F.col("rank").alias("old")), ["part", "i"]), "ranks")
        change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
        if change is None or change < tolerance:
            total = ranks.groupBy("part").agg(F.sum("rank").alias("total"))
            return ranks.join(F.broadcast(total), "part").select("part", "i", (F.col("rank") / F.col("total")).alias("rank"))
