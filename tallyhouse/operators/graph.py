"""Connected components and node degrees for a graph in which each row links all the members it lists."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.functions.columns import quoted_col, zero_if_null
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.operators.joins import Lookup, union_all
from tallyhouse.session import run_concurrently, register_for_pickling
from tallyhouse.workspace import materialize, materialize_to_parquet

register_for_pickling(__name__)

# Maximum team size for which member pairs are enumerated.
_MAX_PAIRWISE_TEAM_SIZE = 32


def explode_memberships(df: DataFrame, members_col: str) -> DataFrame:
    """Explode each distinct set in the array column ``members_col`` into one row per ``member``.

    ``team`` identifies the set, ``size`` is its member count and ``leader`` is its smallest member.
    """
    member_sets = df.select(
        F.sort_array(F.array_distinct(quoted_col(members_col))).alias("members")
    ).distinct()
    teams = member_sets.select(
        "members",
        F.unhex(F.sha2(F.to_json("members"), 256)).alias("team"),
        F.size("members").alias("size"),
        F.get("members", 0).alias("leader"),
    )
    return materialize(
        teams.select("team", "size", "leader", F.explode("members").alias("member"))
    )


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with its component's smallest member and size, and its number of ``partners``.

    ``memberships`` comes from :func:`explode_memberships`. A component contains all members transitively connected
    by shared teams. Linking each member to its team's leader gives the same components as linking all pairs.
    """
    merge_passes, partner_counts = run_concurrently(
        memberships.sparkSession,
        [
            lambda: contract_components(memberships.select("leader", "member")),
            lambda: materialize(count_partners(memberships)),
        ],
    )
    assignments = _apply_merge_passes(
        partner_counts.withColumn("component", F.col("member")),
        "component",
        merge_passes,
    )
    aggregates = {"group_name": F.min("member"), "group_size": F.count("*")}
    member_stats = with_group_aggregates(
        materialize(assignments), "component", aggregates
    )
    return member_stats.select("member", *aggregates, "partners")


def map_to_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with the representative of its component in a two-column edge table."""
    return _apply_merge_passes(df, node_col, contract_components(edges))


def contract_components(edges: DataFrame) -> list[Lookup]:
    """Contract each connected component of a two-column edge table to one node, and return each pass's merges.

    In each pass, every ``node`` is ``merged_into`` the lowest-hashed node it is known to be connected to, and the
    edges are rewritten between the merged nodes (after Łącki, Mirrokni and Włodarczyk 2018). The graph shrinks
    geometrically, so even a long chain takes few passes.
    """
    merge_passes, edges = [], edges.toDF("a", "b")
    for salt in count():
        canonical_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        # A checkpoint would keep Spark's size estimate, which is cubed by each pass's joins until planning stalls.
        edges = materialize_to_parquet(
            canonical_edges.filter(F.col("a") != F.col("b")).distinct(), "edges"
        )
        if edges.isEmpty():
            break
        merge_passes.append(Lookup(_find_merges(edges, salt), "node"))
        edges = _apply_merges(
            _apply_merges(edges, "a", merge_passes[-1]), "b", merge_passes[-1]
        )
    return merge_passes


def _find_merges(edges: DataFrame, salt: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.withColumns(
            {f"hash_{endpoint}": F.xxhash64(F.lit(salt), endpoint) for endpoint in "ab"}
        )
        .mapInArrow(
            _find_merges_within_batches,
            f"node {node_type}, target {node_type}, hash bigint",
        )
        .groupBy("node")
        .agg(F.min_by("target", "hash").alias("merged_into"))
    )


def _find_merges_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hashed node in its connected component within each Arrow batch."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices] = np.concatenate([batch["hash_a"], batch["hash_b"]])
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        hashes = hashes[hash_order]

        a, b = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)
        parents = np.arange(len(nodes))
        while (a != b).any():
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            while (parents[parents] != parents).any():
                parents = parents[parents]
            a, b = parents[a], parents[b]

        sources = np.flatnonzero(parents != np.arange(len(nodes)))
        targets = parents[sources]
        yield pa.record_batch(
            {
                "node": nodes.take(sources),
                "target": nodes.take(targets),
                "hash": hashes[targets],
            }
        )


def _apply_merges(df: DataFrame, node_col: str, merges: Lookup) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, if it has one."""
    return (
        merges.join(df, on=node_col)
        .withColumn(node_col, F.coalesce("merged_into", node_col))
        .drop("merged_into")
    )


def _apply_merge_passes(
    df: DataFrame, node_col: str, merge_passes: list[Lookup]
) -> DataFrame:
    for merges in merge_passes:
        df = _apply_merges(df if merges.is_small else materialize(df), node_col, merges)
    return df


def count_partners(memberships: DataFrame) -> DataFrame:
    """Return the exact number of distinct ``partners`` that share a team with each ``member``.

    ``memberships`` comes from :func:`explode_memberships`. Pairs are enumerated only for small teams. Members of
    exactly the same large teams form an equivalence class (a ``circle``) and have the same partners in those teams,
    so these partners are counted from circle sizes.
    """
    is_small = F.col("size") <= min(
        _MAX_PAIRWISE_TEAM_SIZE, settings.get_max_group_rows(memberships.sparkSession)
    )
    small_teams = memberships.filter(is_small).select("team", "member")
    large_teams = memberships.filter(~is_small)
    pairs = (
        small_teams.join(small_teams.toDF("team", "partner"), "team")
        .filter("member != partner")
        .drop("team")
        .distinct()
    )
    partial_counts = [
        memberships.select("member", F.lit(0).alias("partners")),
        pairs.select("member", F.lit(1).alias("partners")),
    ]
    if not large_teams.isEmpty():
        partial_counts += _count_large_team_partners(large_teams, pairs)
    return (
        union_all(partial_counts)
        .groupBy("member")
        .agg(F.sum("partners").alias("partners"))
    )


def _count_large_team_partners(
    large_teams: DataFrame, pairs: DataFrame
) -> list[DataFrame]:
    """Count each member's ``partners`` in ``large_teams``, with a -1 correction for each one already in ``pairs``.

    A circle's largest team (``home``) is counted by size. Only partner circles outside that team are enumerated.
    """
    teams_hash = F.concat_ws(
        ":", *[F.bit_xor(F.xxhash64(F.lit(salt), "team")) for salt in range(2)]
    )
    assignments = large_teams.groupBy("member").agg(
        teams_hash.alias("circle"), F.max(F.struct("size", "team")).alias("largest")
    )
    circle_lookup = Lookup(
        assignments.select(
            "member", "circle", F.col("largest.team").alias("home"), "largest.size"
        ),
        "member",
    )
    team_circles = materialize(
        circle_lookup.join(large_teams.select("team", "member"))
        .groupBy("team", "circle", "home")
        .count()
    )
    home_circles = team_circles.select(
        F.col("team").alias("home"), F.col("circle").alias("other")
    )
    external_partners = materialize(
        _find_partners_outside_largest_team(team_circles, home_circles)
    )

    external_counts = Lookup(
        external_partners.groupBy("circle").agg(F.sum("count").alias("elsewhere")),
        "circle",
    )
    partner_count = (F.col("size") - 1 + zero_if_null("elsewhere")).alias("partners")
    partner_aliases = {"circle": "other", "home": "other_home", "size": "other_size"}
    enriched_pairs = materialize(
        circle_lookup.join(
            materialize(circle_lookup.join(pairs, "inner")),
            "inner",
            "partner",
            partner_aliases,
        )
    )
    double_counted = [
        enriched_pairs.join(home_circles, ["home", "other"], "left_semi"),
        enriched_pairs.join(external_partners, ["circle", "other"], "left_semi"),
    ]
    corrections = union_all(double_counted).select(
        "member", F.lit(-1).alias("partners")
    )
    return [
        external_counts.join(circle_lookup.rows).select("member", partner_count),
        corrections,
    ]


def _find_partners_outside_largest_team(
    team_circles: DataFrame, home_circles: DataFrame
) -> DataFrame:
    """Pair each ``circle`` with every ``other`` circle (of size ``count``) that shares a team but not its largest."""
    bucket = F.pmod(
        F.xxhash64("circle"),
        F.lit(settings.get_shuffle_partitions(team_circles.sparkSession)),
    )
    secondary_teams = team_circles.filter("team != home").select(
        "home", "team", "circle", bucket.alias("piece")
    )
    external_circles = (
        secondary_teams.groupBy("home", "team")
        .agg(F.collect_set("piece").alias("pieces"))
        .join(
            team_circles.select("team", F.col("circle").alias("other"), "count"), "team"
        )
        .join(home_circles, ["home", "other"], "left_anti")
        .withColumn("piece", F.explode("pieces"))
    )
    return (
        secondary_teams.join(external_circles, ["home", "team", "piece"])
        .select("circle", "other", "count")
        .distinct()
    )
