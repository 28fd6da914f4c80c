import heapq
import math

import numpy as np
import pytest

from orchard.operators import graphs as G


def test_components_on_made_up_graph(spark):
    v = spark.createDataFrame([(i,) for i in range(1, 10)], "id long")
    e = spark.createDataFrame([(9, 8), (8, 7), (7, 6), (2, 3), (3, 2), (5, 5)], "src long, dst long")
    got = {r.id: (r.component, r.size) for r in G.connected_components(v, e).collect()}
    assert got == {1: (1, 1), 2: (2, 2), 3: (2, 2), 4: (4, 1), 5: (5, 1), 6: (6, 4), 7: (6, 4), 8: (6, 4), 9: (6, 4)}


def _baskets(duck):
    rows = duck.sql("""SELECT list_distinct(list_transform(list_filter(string_split(pay_product_ids, ','),
                 lambda x: trim(x) <> ''), lambda x: CAST(trim(x) AS BIGINT))) FROM visit_actions
                 WHERE pay_product_ids IS NOT NULL""").fetchall()
    return [set(r[0]) for r in rows]


@pytest.mark.parametrize("edges_per_task", [50, 10 ** 6])
def test_triangles_are_closed_within_tasks(spark, edges_per_task):
    rng = np.random.default_rng(3)
    adjacent = np.triu(rng.random((40, 40)) < 0.3, 1)
    edges = spark.createDataFrame([(10 ** 10 + int(a), 10 ** 10 + int(b)) for a, b in zip(*np.nonzero(adjacent))], "src long, dst long")
    got = G.triangle_count(spark.range(10 ** 10, 10 ** 10 + 41), edges, edges_per_task)
    both = (adjacent | adjacent.T).astype(int)
    want = {10 ** 10 + i: (int(d), int(t)) for i, (d, t) in enumerate(zip(both.sum(axis=1), np.diag(both @ both @ both) // 2))}
    assert {r.id: (r.degree, r.triangles) for r in got.collect()} == want | {10 ** 10 + 40: (0, 0)}
    # No join makes a row for each pair of neighbours.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInPandas" in plan and "(p#" not in "".join(x for x in plan.splitlines() if "Join" in x)
