"""Check the rating graph's support core and connected components against brute-force references."""

import random

import pytest

from reelrank import operators as ops
from reelrank.operators import graph
from reelrank.plans import preparing, summaries
from reelrank.sources.literals import create_profile_ratings
from tests import brute_force
from tests.helpers import read_input, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def make_chain_edges(length: int, first: int) -> list[tuple[int, int]]:
    """Return the edges of a path graph with shuffled IDs, where each user rates two adjacent movies."""
    ids = random.Random(length).sample(range(first, first + length + 1), length + 1)
    return [
        (ids[index], ids[index + offset])
        for index in range(length)
        for offset in (0, 1)
    ]


def test_support_core(spark, data_dir):
    rows = list(read_input(data_dir, "ratings").itertuples(index=False, name=None))
    core = brute_force.compute_support_core({row[1:3] for row in rows}, 25, 10)
    assert collect_sorted_rows(preparing.support_core(spark, data_dir)) == sorted(
        row for row in rows if row[1:3] in core
    )


@pytest.mark.parametrize("limits, length", [("spark", 2000), ("outgrown", 24)])
def test_support_core_prunes_long_chain(spark, request, limits, length):
    request.getfixturevalue(limits)
    core_edges = [(user, movie) for user in range(6) for movie in range(6)]
    chain_edges = make_chain_edges(length, first=100)
    pairs = [*core_edges, *core_edges[:3], (0, chain_edges[0][1]), *chain_edges]
    core = ops.support_core(
        create_profile_ratings(spark, [(*pair, 3) for pair in pairs]),
        more_than=1,
        min_movies=2,
    )
    assert [row[:2] for row in collect_sorted_rows(core)] == sorted(
        core_edges + core_edges[:3]
    )


def test_connected_components(spark, data_dir):
    pairs = list(
        read_input(data_dir, "ratings")[["user_id", "movie_id"]].itertuples(
            index=False, name=None
        )
    )
    assert collect_sorted_rows(
        summaries.rating_graph_components(spark, data_dir)
    ) == brute_force.summarize_components(pairs)


@pytest.mark.parametrize("task_edges", [graph.TASK_EDGES, 40, 0])
def test_chain_and_star_components_are_independent_of_contraction_threshold(
    spark, monkeypatch, task_edges
):
    monkeypatch.setattr(graph, "TASK_EDGES", task_edges)
    star_edges = [(-1, -movie) for movie in range(1, 60)] + [
        (-user, -1) for user in range(1, 60)
    ]
    pairs = [
        *make_chain_edges(150, first=1000),
        *make_chain_edges(7, first=2**40),
        *star_edges,
        (5, 6),
        (6, 5),
        (6, 5),
    ]
    components = ops.rating_components(
        create_profile_ratings(spark, [(*pair, 3) for pair in pairs])
    )
    assert collect_sorted_rows(components) == brute_force.summarize_components(pairs)
