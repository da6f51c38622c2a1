"""Tests for connected components, validated against a simple graph search."""

import itertools
import random

import pytest

from platewise.llm.links import connected_components
from tests.llm.corpus import build_expected_clusters
from tests.support import assert_same_rows


@pytest.mark.usefixtures("no_broadcast")
def test_assigns_min_component_id_in_path_star_and_random_graphs(table):
    rng = random.Random(1)
    path_edges = list(itertools.pairwise(rng.sample(range(-30, 30), 60)))
    star_edges = [(5_000, leaf) for leaf in range(1_000, 4_000)]
    random_edges = [
        (rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)
    ]
    edges = [*path_edges, *star_edges, *random_edges, *path_edges[:5], (999, 999)]
    clusters = build_expected_clusters(set(itertools.chain(*edges)), edges)
    expected = [(node, root) for node, _, root, is_root in clusters if not is_root]
    assert_same_rows(connected_components(table(edges, "a bigint, b bigint")), expected)
