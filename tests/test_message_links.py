"""Test service dependencies and error precursors derived from log messages against hand-computed results."""

import pytest

from logweir.operators.graph import shortest_paths
from logweir.operators.mentions import build_dependency_map
from logweir.operators.precursors import find_error_precursors
from logweir.session import create_local_df
from tests.support.logs import make_clean_df, log, make_raw_df
from tests.support.results import collect_sorted_tuples


def test_dependencies_require_whole_word_match_on_another_known_service(spark):
    logs = [
        log(service="shop", message="shop calls cart and cart", level="ERROR"),
        log(service="shop", message="failed\n\tcart\r", timestamp=None),
        log(service="shop", message="mail: Mail  nobody"),
        log(service="cart", message="shop mail"),
        log(service="mail", message=None),
        log(service="", message="shop"),
        log(service=None, message="shop"),
    ]
    result_df = build_dependency_map(make_raw_df(spark, logs))
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        ("cart", "mail", 1, 1, 0, False),
        ("cart", "shop", 1, 1, 0, True),
        ("shop", "cart", 1, 2, 1, True),
        ("shop", "mail", 2, 0, 0, False),
    ]


@pytest.mark.parametrize("size", [9, 20])
def test_shortest_paths_cover_all_pairs_in_cycle_graph(spark, size):
    edges_df = create_local_df(
        spark, [(node, (node + 1) % size) for node in range(size)], "a int, b int"
    )
    expected = [
        (a, b, (b - a) % size) for a in range(size) for b in range(size) if a != b
    ]
    assert collect_sorted_tuples(shortest_paths(edges_df), "a", "b", "hops") == expected


def test_precursors_require_strictly_later_error_within_horizon_on_same_host(spark):
    logs = [
        log(39.999999, message="slow 1"),
        log(40, message="slow 22\ntrace", level=None),
        log(90, message="slow x3", level="error"),
        log(90, message="slow 4", host="h2"),
        log(90, message="slow 5", host=None),
        log(95, message=None),
        log(100, message="tied"),
        log(100, level="ERROR", message=None),
        log(105, level="ERROR"),
        log(105, message="tied"),
        log(99, service="cart"),
    ]
    result_df = find_error_precursors(make_clean_df(spark, logs))
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        ("cart", "served", 1, 0, None, None),
        ("shop", "slow #", 4, 2, 35.0, 1.0),
        ("shop", "tied", 2, 1, 5.0, 1.0),
    ]


def test_single_error_matches_precursors_across_chunks(spark, small_chunks):
    logs = [
        *[log(0, message="retrying")] * 150,
        log(30, level="ERROR"),
        *[log(31)] * 50,
    ]
    result_df = find_error_precursors(make_clean_df(spark, logs))
    assert collect_sorted_tuples(
        result_df, "template", "followed_logs", "mean_lead_seconds", "lift"
    ) == [
        ("retrying", 150, 30.0, pytest.approx(4 / 3)),
        ("served", 0, None, 0.0),
    ]
