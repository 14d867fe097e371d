"""Reachability on made-up graphs, against a search from every node."""

from __future__ import annotations

import random

import pytest

from custodia import storage
from custodia.operators import access, reach
from test_entitlements import brute_closure


def made_up_graph(spark, size):
    r = random.Random(size)
    names = [f"R{i}" for i in range(size)]
    edges = [(r.choice(names[:-3]), r.choice(names)) for _ in range(2 * size)]
    roles = spark.createDataFrame([(n,) for n in names], "role string")
    return names, edges, roles, spark.createDataFrame(edges, "role string, inherits string")


@pytest.mark.parametrize("bits", [reach.BITS, 8])
def test_closure_equals_a_search_from_every_role(spark, monkeypatch, bits):
    monkeypatch.setattr(reach, "BITS", bits)
    monkeypatch.setattr(reach, "_PAIRS", 100)
    names, edges, roles, steps = made_up_graph(spark, 40)
    rows = access.role_closure(roles, steps).collect()
    got = {(r.role, r.inherited_role): r.depth for r in rows}
    assert len(got) == len(rows)
    expected = brute_closure(edges, names)
    assert got == expected and max(expected.values()) > 2


def test_no_round_of_the_closure_is_broadcast(spark, monkeypatch):
    plans, write = [], storage.write_table

    def watched(df, path, *rest):
        plans.append(df._jdf.queryExecution().toString())
        return write(df, path, *rest)

    monkeypatch.setattr(storage, "write_table", watched)
    _, _, roles, steps = made_up_graph(spark, 12)
    access.role_closure(roles, steps).collect()
    assert any("Join" in plan for plan in plans)
    assert not any("BroadcastHashJoin" in plan for plan in plans)
