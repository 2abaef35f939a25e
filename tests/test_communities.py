"""Tests that community detection broadcasts little data through the driver when reassigning nodes."""

from itertools import combinations

from playmart.graphs import communities
from playmart.storage.scratch import spill
from tests.support import collect_multiset, make_df


def test_each_iteration_broadcasts_one_node_table(spark, monkeypatch):
    plans = []

    def record_plan_and_spill(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return spill(df)

    monkeypatch.setattr(communities, "spill", record_plan_and_spill)
    edges = [
        (f"{clique}{a}", f"{clique}{b}", 3)
        for clique in "xy"
        for a, b in combinations(range(3), 2)
    ]
    communities_df = communities.detect_communities(
        make_df(spark, edges, "source string, target string, weight bigint")
    )
    assert collect_multiset(communities_df, "strength", "community") == {
        (6, "x0"): 3,
        (6, "y0"): 3,
    }
    assert {
        plan.count("BroadcastHashJoin") for plan in plans if "min(struct(" in plan
    } == {1}
