"""Tests for connected components against a reference implementation that merges sets edge by edge."""

import pytest

from tastegraph.operators.components import connected_components
from tests.samples import make_edge_case_ratings, make_ratings_df, collect_sorted_rows


def reference_connected_components(ratings):
    components = []
    for user, item in ratings:
        edge = {("user", user), ("item", item)}
        overlapping = [component for component in components if component & edge]
        components = [
            component for component in components if component not in overlapping
        ] + [edge.union(*overlapping)]
    rows = []
    for component in components:
        users = [node_id for kind, node_id in component if kind == "user"]
        rows += [
            (*node, min(users), len(users), len(component) - len(users))
            for node in component
        ]
    return sorted(rows)


@pytest.mark.usefixtures("either_scale")
def test_user_and_item_with_same_id_are_distinct_nodes(spark):
    ratings = make_edge_case_ratings() | {
        (700, 701): 1.0,
        (701, 700): 0.0,
        (702, 700): 1.0,
    }
    assert collect_sorted_rows(
        connected_components(make_ratings_df(spark, ratings))
    ) == reference_connected_components(ratings)


def test_long_chains_each_form_one_component(spark):
    ratings = {
        (item + offset, item): 1.0
        for item in range(400)
        for offset in (0, 1)
        if item != 333
    }
    assert collect_sorted_rows(
        connected_components(make_ratings_df(spark, ratings))
    ) == reference_connected_components(ratings)
