"""Tests for the graph algorithms, compared with plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from classreel.operators.network import pagerank, reach
from classreel.plans import network
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    bfs_levels,
    to_sorted_tuples,
    write_tables,
)


def write_network_tables(folder, talks, links, **tables):
    return write_tables(
        folder,
        talks=[(str(talk), f"s{talk}", None, None, None) for talk in talks],
        related_videos=[(str(source), f"s{target}") for source, target in links],
        **tables,
    )


def make_class_row(talks):
    return (
        "c1",
        None,
        None,
        [(None, None, str(talk), None) for talk in talks],
        None,
        None,
    )


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory):
    """Write a long chain ending in a cycle, plus a sparse random graph with an unclassified hub and few classified talks."""
    rng = random.Random(1)
    links = [*pairwise(range(300)), (299, 263)]
    links += [(rng.randrange(300, 420), rng.randrange(300, 420)) for _ in range(170)]
    links += [(talk, 400) for talk in range(300, 420, 3)]
    return write_network_tables(
        tmp_path_factory.mktemp("sparse"),
        range(425),
        links,
        talk_tags=[
            (str(talk), rng.choice("abc")) for talk in range(300, 316) for _ in range(2)
        ],
        taxonomy=[(0, "A", "a"), (1, "B", "b"), (2, "C", "c")],
        classrooms=[make_class_row([*range(301, 330, 4), 999])],
    )


@pytest.fixture(scope="module")
def stringy_dir(tmp_path_factory):
    """Write long chains with branches, merges and shortcuts; only three endpoints are classified and assigned."""
    rng = random.Random(2)
    links = [
        *pairwise(range(400)),
        *pairwise([*range(500, 650), 150]),
        *pairwise([*range(700, 760), 380]),
    ]
    links += [
        (talk, talk + rng.randint(2, 9)) for talk in rng.sample(range(160, 370), 12)
    ]
    return write_network_tables(
        tmp_path_factory.mktemp("stringy"),
        range(780),
        [*links, *pairwise(range(420, 480))],
        talk_tags=[("0", "b"), ("500", "a"), ("700", "b")],
        taxonomy=[(0, "A", "a"), (1, "B", "b")],
        classrooms=[make_class_row([0, 500, 700])],
    )


@pytest.fixture(params=["sample", "awkward", "sparse", "stringy"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def build_adjacency_list(folder, both_ways):
    neighbours = {talk: set() for (talk,) in run_sql_definition(folder, "talk_ids")}
    for source, target, *_ in run_sql_definition(folder, "scored_candidates"):
        if source != target:
            neighbours[source].add(target)
            if both_ways:
                neighbours[target].add(source)
    return neighbours


def load_watch_lists(folder):
    watch_lists = {talk: [] for (talk,) in run_sql_definition(folder, "talk_ids")}
    for source, _, target, *_ in run_sql_definition(folder, "watch_next"):
        watch_lists[source].append(target)
    return watch_lists


def compute_modularity(neighbours, communities):
    total_degree = sum(map(len, neighbours.values()))
    volumes = Counter(
        communities[talk] for talk, adjacent in neighbours.items() for _ in adjacent
    )
    internal_degree = sum(
        communities[talk] == communities[other]
        for talk, adjacent in neighbours.items()
        for other in adjacent
    )
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def test_pagerank_approximates_exact_solution(spark, folder):
    outgoing = build_adjacency_list(folder, both_ways=False)
    adjacency = np.array(
        [[target in outgoing[source] for source in outgoing] for target in outgoing],
        dtype=float,
    )
    transition = np.where(
        adjacency.any(axis=0),
        adjacency / np.maximum(adjacency.sum(axis=0), 1),
        1 / len(outgoing),
    )
    exact = np.linalg.solve(
        np.eye(len(outgoing)) - 0.85 * transition, np.full(len(outgoing), 0.15)
    )
    result = to_sorted_tuples(network.related_pagerank(spark, folder))
    assert [row[:3] for row in result] == list(
        zip(outgoing, adjacency.sum(axis=1), adjacency.sum(axis=0))
    )
    assert [row[3] for row in result] == pytest.approx(exact, rel=0.005)


def test_pagerank_is_unchanged_when_adjacency_lists_are_split(
    spark, awkward_dir, monkeypatch, request
):
    expected = to_sorted_tuples(network.related_pagerank(spark, awkward_dir))
    request.getfixturevalue("large_table_plans")
    monkeypatch.setattr(pagerank, "LIST_TARGETS", 2)
    assert_same_rows(network.related_pagerank(spark, awkward_dir), expected)


def test_search_traverses_long_chain_in_few_iterations(spark):
    """Search a chain that would take hours at one hop per iteration."""
    talks_df = spark.range(20_000).selectExpr("string(id) AS talk_id")
    links_df = spark.range(19_999).selectExpr(
        "string(id) AS source", "string(id + 1) AS target"
    )
    result = reach.find_nearest_origins(
        talks_df, talks_df.filter("talk_id = '0'"), links_df, least_only=True
    )
    assert result.filter("hops = int(talk_id) AND origin = '0'").count() == 20_000


def test_search_falls_back_to_single_hops_when_jump_budget_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(reach, "SINGLE_HOPS", 1)
    monkeypatch.setattr(reach, "MIN_JUMP_BUDGET", 0)
    layers = [[f"{hops}{name}" for name in "abcdef"] for hops in range(8)]
    talks_df = spark.createDataFrame(
        [(talk,) for layer in layers for talk in layer], ["talk_id"]
    )
    links = [
        (source, target)
        for layer, next_layer in pairwise(layers)
        for source in layer
        for target in next_layer
    ]
    origins_df = talks_df.filter("talk_id IN ('0a', '0b')")
    result = reach.find_nearest_origins(
        talks_df,
        origins_df,
        spark.createDataFrame(links, ["source", "target"]),
        least_only=False,
    )
    expected = [
        (talk, hops, origin)
        for hops in range(1, 8)
        for talk in layers[hops]
        for origin in ("0a", "0b")
    ]
    assert_same_rows(result.filter("hops > 0"), expected)


def test_connected_components_match_bfs(spark, folder):
    neighbours = build_adjacency_list(folder, both_ways=True)
    expected = {}
    for talk in neighbours:
        if talk not in expected:
            component = set().union(*bfs_levels(talk, neighbours))
            expected |= {
                member: (member, min(component), len(component)) for member in component
            }
    assert_same_rows(network.related_components(spark, folder), list(expected.values()))


def test_reachability_matches_bfs_from_every_assigned_talk(spark, folder):
    watch_lists = load_watch_lists(folder)
    routes = defaultdict(list)
    for origin in {
        video for _, video in run_sql_definition(folder, "class_videos")
    } & set(watch_lists):
        for hops, frontier in enumerate(bfs_levels(origin, watch_lists)):
            for talk in frontier:
                routes[talk].append((hops, origin))
    expected = [
        (talk, *min(routes[talk], default=(None, None))) for talk in watch_lists
    ]
    assert_same_rows(network.student_reachable_talks(spark, folder), expected)


def compute_expected_suggestions(folder):
    neighbours = build_adjacency_list(folder, both_ways=True)
    classified = {
        talk: subjects
        for talk, subjects, is_fallback in run_sql_definition(folder, "talk_subjects")
        if not is_fallback
    }

    def suggest_subject(talk):
        for hops, frontier in enumerate(bfs_levels(talk, neighbours)):
            if nearest := frontier & set(classified):
                support = Counter(
                    subject for seed in nearest for subject in classified[seed]
                )
                return (
                    talk,
                    hops,
                    len(nearest),
                    *min(support.items(), key=lambda item: (-item[1], item[0])),
                )
        return talk, None, 0, None, 0

    return [suggest_subject(talk) for talk in neighbours if talk not in classified]


def test_propagation_matches_bfs_from_every_unclassified_talk(spark, folder):
    assert_same_rows(
        network.subject_propagation(spark, folder), compute_expected_suggestions(folder)
    )


def test_propagation_deduplicates_classified_talks_reached_via_multiple_hubs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reach, "HUB_CONTACTS", 10)
    rng = random.Random(3)
    sizes = {"p": 25, "q": 20, "r": 12, "s": 6, "t": 3}
    links = [
        (gateway, talk)
        for gateway, size in sizes.items()
        for talk in rng.sample(range(40), size)
    ]
    links += [
        (talk, gateway)
        for talk in range(40, 90)
        for gateway in rng.sample(list(sizes), rng.randint(1, 4))
    ]
    folder = write_network_tables(
        tmp_path,
        [*range(90), *sizes],
        links,
        talk_tags=[(str(talk), rng.choice("ab")) for talk in range(40)],
        taxonomy=[(0, "A", "a"), (1, "B", "b")],
    )
    assert_same_rows(
        network.subject_propagation(spark, folder), compute_expected_suggestions(folder)
    )


def test_propagation_does_not_fan_out_hub_gateways_to_downstream_talks(
    spark, tmp_path, scratch_rows
):
    links = [(f"g{n}", seed) for n in range(200) for seed in (n % 50, n % 7)]
    links += [("hub", f"{prefix}{n}") for n in range(200) for prefix in "gb"]
    links += [("second hub", f"g{n}") for n in range(150, 190)] + [
        ("second hub", "b0"),
        ("b0", "far"),
    ]
    folder = write_network_tables(
        tmp_path / "in",
        {talk for link in links for talk in link},
        links,
        talk_tags=[(str(talk), "ab"[talk % 3 > 0]) for talk in range(50)],
        taxonomy=[(0, "A", "a"), (1, "B", "b")],
    )
    assert_same_rows(
        network.subject_propagation(spark, folder), compute_expected_suggestions(folder)
    )
    assert max(scratch_rows().values()) < 20 * 200


def test_watch_next_loops_match_sequential_traversal(spark, folder):
    watch_lists = load_watch_lists(folder)

    def trace_path(talk):
        path = [talk]
        while watch_lists[path[-1]] and watch_lists[path[-1]][0] not in path:
            path.append(watch_lists[path[-1]][0])
        if not watch_lists[path[-1]]:
            return talk, len(path), "dead_end", path[-1], 0
        cycle = path[path.index(watch_lists[path[-1]][0]) :]
        return talk, len(path), "loop", min(cycle), len(cycle)

    assert_same_rows(
        network.watch_next_loops(spark, folder),
        [trace_path(talk) for talk in watch_lists],
    )


def test_planted_communities_are_detected_despite_a_hub(spark, tmp_path):
    groups = [range(start, start + 10) for start in range(10, 70, 10)]
    links = [pair for group in groups for pair in combinations(group, 2)]
    links += [(a[0], b[1]) for a, b in pairwise(groups)] + [
        (talk, "hub") for talk in range(10, 70, 2)
    ]
    folder = write_network_tables(tmp_path, [*range(10, 70), "hub", "alone"], links)
    actual = {
        row[0]: row[1:]
        for row in to_sorted_tuples(network.related_communities(spark, folder))
    }
    for group in groups:
        assert {actual[str(talk)][0] for talk in group} == {str(group[0])}
    assert actual["alone"] == ("alone", 1, 0, 0)


def test_sample_communities_are_connected_with_high_modularity_and_correct_stats(
    spark, sample_dir, scratch_rows
):
    neighbours = build_adjacency_list(sample_dir, both_ways=True)
    result = to_sorted_tuples(network.related_communities(spark, sample_dir))
    communities = {row[0]: row[1] for row in result}
    sizes = Counter(communities.values())
    assert compute_modularity(neighbours, communities) > 0.7
    assert [row[2:] for row in result] == [
        (
            sizes[communities[talk]],
            len(adjacent),
            sum(communities[other] == communities[talk] for other in adjacent),
        )
        for talk, adjacent in neighbours.items()
    ]
    internal_neighbours = {
        talk: [n for n in adjacent if communities[n] == communities[talk]]
        for talk, adjacent in neighbours.items()
    }
    assert all(
        sum(map(len, bfs_levels(community, internal_neighbours))) == size
        for community, size in sizes.items()
    )
    assert len(scratch_rows()) <= 4
