"""Tests for connected components and partner counts against a brute-force implementation."""

import random

import pytest

from tallyhouse.operators import graph
from tests.support import assert_rows_equal, override_conf, table

LARGE_TEAM = [f"m{n}" for n in range(400)]


def brute_force_components(teams):
    partners, components = {}, {}
    for team in filter(None, teams):
        merged = set(team).union(*[components.get(member, ()) for member in team])
        components.update(dict.fromkeys(merged, merged))
        for member in team:
            partners.setdefault(member, set()).update(team)
    return [
        (member, min(component), len(component), len(partners[member]) - 1)
        for member, component in components.items()
    ]


def generate_random_teams():
    rng = random.Random(4)
    names = ["hub"] * 30 + [f"m{n}" for n in range(300)]
    return [rng.choices(names, k=rng.randint(0, 4)) for _ in range(150)]


@pytest.mark.parametrize(
    "teams",
    [
        [*generate_random_teams(), None],
        [
            LARGE_TEAM,
            [*LARGE_TEAM[5:], "late"],
            ["m0", "m9", "guest"],
            ["m1", "m0"],
            ["alone", "alone"],
        ],
    ],
    ids=["random", "huge teams"],
)
def test_components_and_partner_counts_match_brute_force(spark, any_scale, teams):
    memberships_df = graph.explode_memberships(
        table(spark, "names array<string>", [(team,) for team in teams]), "names"
    )
    assert_rows_equal(
        graph.find_connected_components(memberships_df), brute_force_components(teams)
    )


def test_long_chain_contracts_to_single_node_in_few_passes(spark):
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        passes = graph.contract_components(spark.range(3000).selectExpr("id", "id + 1"))
    assert len(passes) <= 20
    nodes = set(range(3001))
    for merges in passes:
        parent_by_node = dict(merges.rows.collect())
        nodes = {parent_by_node.get(node, node) for node in nodes}
    assert len(nodes) == 1


def test_count_partners_scales_to_large_overlapping_teams(spark):
    first_team, second_team = (
        [f"m{n}" for n in range(start, start + 20_000)] for start in (0, 10_000)
    )
    pairs = [[f"m{n}", f"guest{n}"] for n in range(30_000)]
    memberships_df = graph.explode_memberships(
        table(spark, "names array<string>", zip([first_team, second_team, *pairs])),
        "names",
    )
    counts_df = graph.count_partners(memberships_df).groupBy("partners").count()
    assert_rows_equal(counts_df, [(1, 30_000), (20_000, 20_000), (30_000, 10_000)])
