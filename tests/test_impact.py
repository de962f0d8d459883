"""Ratings and line results compared with dense algebra and row-by-row sums."""

from __future__ import annotations

import numpy as np
import pytest

from rinkhouse.operators.solvers import conjugate_gradients, page_rank
from rinkhouse.plans import impact


def _ids(text):
    return [int(p) for p in text.split(",") if p]


def test_line_results_read_shift_charts_once_and_keep_players_in_place(spark, sf001, capsys):
    lines = impact.line_results(spark, sf001)
    assert not [f for f in lines.inputFiles() if "shift_docs" in f]  # parsed before, into a table that is read instead
    lines.explain()
    assert "Exchange" in (plan := capsys.readouterr().out)
    assert not [row for row in plan.splitlines() if "Exchange hashpartitioning" in row and "side#" in row]


def test_a_solved_problem_stays_solved_while_others_go_on(spark):
    chain = 2.1 * np.eye(14) - np.eye(14, k=1) - np.eye(14, k=-1)
    problems = {1: (np.array([[4.0, 1, 0], [1, 3, 1], [0, 1, 2]]), np.array([1.0, 2, 3])), 2: (chain, np.eye(14)[0]),
                3: (np.array([[2.0, 1], [1, 2]]), np.array([1e6, 1e6 + 0.01]))}
    matrix = [(part, i, j, float(a[i, j])) for part, (a, _) in problems.items() for i in range(len(a)) for j in range(len(a)) if a[i, j]]
    right = [(part, i, float(v)) for part, (_, b) in problems.items() for i, v in enumerate(b)]
    got = conjugate_gradients(spark.createDataFrame(matrix, "part int, i bigint, j bigint, v double"),
                              spark.createDataFrame(right, "part int, i bigint, b double"), max_rounds=20).collect()
    expected = {(part, i): x for part, (a, b) in problems.items() for i, x in enumerate(np.linalg.solve(a, b))}
    assert {(r.part, r.i) for r in got} == set(expected)
    assert all(abs(r.x - expected[r.part, r.i]) < 1e-4 for r in got)


def test_ranks_of_nodes_without_links(spark):
    nodes = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 5)], "part int, i bigint")
    edges = spark.createDataFrame([(1, 1, 2, 3.0)], "part int, i bigint, j bigint, w double")
    got = {(r.part, r.i): r.rank for r in page_rank(nodes, edges).collect()}
    # 2 gets what 1 passes on; what 2 and 3 hold is spread over all three
    a = 1 / 3.85
    assert got[2, 5] == 1 and all(abs(got[1, i] - w) < 1e-9 for i, w in ((1, a), (2, 1.85 * a), (3, a)))
