"""Records that chains of equal values connect, compared with a union of sets in plain Python."""

from __future__ import annotations

import random

import pytest
from oracle import duckdb_rows

from shardwise.operators import components
from shardwise.plans import loads
from shardwise.sources.tables import PROJECTS_SCHEMA


def smallest(links):
    """Smallest reachable node per node, by merging sets."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def expected(rows):
    links = []
    for i, name, website in rows:
        links.append((i, i))
        for kind, value in (("name", name), ("website", website)):
            if value and (value := value.rstrip(" ").lower()):
                links.append((i, (10**15, kind, value)))
    # Values sort above all ids.
    found = smallest([((a, "", "") if isinstance(a, int) else a, (b, "", "") if isinstance(b, int) else b) for a, b in links])
    return {i: found[i, "", ""][0] for i, _, _ in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_project(spark, data_root, folder):
    rows = duckdb_rows(f"{data_root}/{folder}", "SELECT id, name, website FROM projects")
    got = loads.same_project(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(rows) and {r.id: r.project_id for r in got} == expected(rows)


def test_chains_and_blanks(spark, tmp_path):
    # A chain of 400 rows in mixed order, whose neighbours share a name or a website in turn.
    order = random.Random(5).sample(range(1000, 1400), 400)
    chain = [(i, f"n{k // 2}", f"w{(k + 1) // 2}".upper() + " " * (k % 3)) for k, i in enumerate(order)]
    rows = [*chain, (1, None, None), (2, None, ""), (3, "  ", None), (4, " x", "x"), (5, "X ", None), (6, "x", " "), (7, "É", None), (8, "é", "w"), (-9, None, "W")]
    spark.createDataFrame([(*r, "m") for r in rows], PROJECTS_SCHEMA).repartition(4).write.parquet(f"{tmp_path}/projects.parquet")
    got = {r.id: r.project_id for r in loads.same_project(spark, str(tmp_path)).collect()}
    assert got == expected(rows)
    assert {got[i] for i in order} == {1000} and got[7] == -9 and got[6] == 5 and got[4] == 4


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], PROJECTS_SCHEMA).write.parquet(f"{tmp_path}/projects.parquet")
    assert loads.same_project(spark, str(tmp_path)).count() == 0


def test_random_links(spark):
    pick = random.Random(8)
    for nodes, number in ((300, 200), (300, 600), (50, 5)):
        links = [(pick.randrange(nodes), pick.randrange(nodes)) for _ in range(number)]
        linked = {(a, b) for a, b in links if a != b}
        got = components.connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()
        assert len(got) == len({r.node for r in got}) and {r.node: r.component for r in got} == smallest(linked)
