import math
import random
from collections import Counter, defaultdict

import pytest

from basketloom.operators import neighbors
from basketloom.operators.neighbors import (
    NeighborSearch,
    approximate_neighbors,
    exact_neighbors,
)
from basketloom.plans import ratings as rating_queries
from basketloom.plans import ratings_sql
from basketloom.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    run_checks_concurrently,
)

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"


def compute_cosine_similarities(ratings):
    vectors = defaultdict(dict)
    for user, item, rating in ratings:
        vectors[user][item] = rating
    norms = {user: math.hypot(*vector.values()) for user, vector in vectors.items()}
    return {
        (u, v): sum(vectors[u][item] * vectors[v][item] for item in shared_items)
        / (norms[u] * norms[v])
        for u in vectors
        for v in vectors
        if u != v
        and norms[u]
        and norms[v]
        and (shared_items := vectors[u].keys() & vectors[v].keys())
    }


def brute_force_neighbors(ratings, k=5):
    candidates_by_user = defaultdict(list)
    for (user, neighbor), sim in compute_cosine_similarities(ratings).items():
        candidates_by_user[user].append((-round(sim, 9), neighbor, sim))
    return [
        (user, neighbor, sim, rank)
        for user, candidates in candidates_by_user.items()
        for rank, (_, neighbor, sim) in enumerate(sorted(candidates)[:k], 1)
    ]


def make_skewed_ratings(seed, rating_values, users=150, items=60):
    """Generate ratings with a few hot items, plus groups of users who rate those identically and share no other items."""
    rng = random.Random(seed)
    popularity = [1 / rank**1.2 for rank in range(1, items + 1)]
    ratings = {
        (user, item): rng.choice(rating_values)
        for user in range(users)
        for item in rng.choices(
            range(items), popularity, k=rng.choice([1, 2, 3, 6, 15])
        )
    }
    for i in range(20):
        ratings[1000 + i, 0] = rating_values[-1]
        ratings[-1 - i, 0], ratings[-1 - i, 1], ratings[-1 - i, 500 + i] = (
            rating_values[-1],
            rating_values[0],
            1.0,
        )
    return [(user, item, rating) for (user, item), rating in ratings.items()]


def stored(spark, ratings):
    return materialize(make_dataframe(spark, ratings, RATINGS_SCHEMA))


@pytest.mark.parametrize(
    "values",
    [
        [1.0, 2.0, 3.0, 4.0, 5.0],
        [0.0, 1.0],
        [-3.0, -1.0, 0.0, 2.0, 5.0],
        [step / 97 for step in range(1, 400)],
    ],
    ids=["stars", "zeros and ones", "signed", "continuous"],
)
def test_exact_neighbors_match_brute_force_across_hot_item_thresholds(spark, values):
    ratings = make_skewed_ratings(len(values), values)
    ratings_df = stored(spark, ratings)

    def check(hot_item_threshold, k):
        assert_same_rows(
            exact_neighbors(ratings_df, k, hot_item_threshold),
            brute_force_neighbors(ratings, k),
        )

    run_checks_concurrently(
        check,
        {
            "all hits": (0, 5),
            "many hits": (6, 1),
            "few hits": (40, 5),
            "no hits": (1000, 5),
        },
    )


def test_item_rated_by_all_users_does_not_cause_join_explosion(spark):
    """A full self-join of 60,000 raters would produce 3.6 billion rows, too many for this test to finish."""
    users = 60_000
    ratings = [(user, 0, 1.0 + user % 5) for user in range(users)]
    ratings += [
        (user, 1 + user // 4, 1.0 + user % 3) for user in range(users) if user % 3
    ]
    actual_df = exact_neighbors(stored(spark, ratings)).filter(
        "user_id IN (0, 3, 59997)"
    )
    hot_item_only_users = [0, 3, 6, 9, 12, 15]
    expected = [
        (user, neighbor, 1.0, rank)
        for user in (0, 3, 59997)
        for rank, neighbor in enumerate(
            [neighbor for neighbor in hot_item_only_users if neighbor != user][:5], 1
        )
    ]
    assert_same_rows(actual_df, expected)


def test_hot_item_rater_pairs_are_unique_and_cell_size_is_bounded(
    unbroadcast, monkeypatch
):
    monkeypatch.setattr(neighbors, "CELL_SIDE", 8)
    schema = (
        "user_id bigint, item_id bigint, weight double, tail double, tail_hash bigint"
    )
    raters_df = materialize(
        make_dataframe(
            unbroadcast,
            [(user, 0, 1 / user, 1 / user, user) for user in range(1, 101)],
            schema,
        )
    )
    empty_lower_bounds_df = make_dataframe(
        unbroadcast, [], "user_id bigint, floor double"
    )
    pairs = (
        NeighborSearch(stored(unbroadcast, []))
        .hit_meetings(raters_df, raters_df, empty_lower_bounds_df)
        .collect()
    )
    assert len(pairs) == len({(row.user_id, row.user_v) for row in pairs}) == 100 * 99
    assert max(Counter(row.cell for row in pairs).values()) == 8 * 8


def test_incremental_refresh_matches_full_rebuild(spark):
    initial_ratings = make_skewed_ratings(3, [1.0, 2.0, 5.0])
    upserts = [
        (4, 0, 5.0),
        (4, 33, 4.0),
        (9, 1, 0.0),
        (1000, 7, 5.0),
        (7777, 0, 5.0),
        (7777, 2, 1.0),
    ]
    updated_ratings = list({row[:2]: row for row in initial_ratings + upserts}.values())
    initial_neighbors_df = make_dataframe(
        spark,
        brute_force_neighbors(initial_ratings),
        "user_id bigint, user_v bigint, sim double, neighbor_rank int",
    )
    changed_users_df = make_dataframe(
        spark, {(user,) for user, _, _ in upserts}, "user_id bigint"
    )

    def check(hot_item_threshold):
        search = NeighborSearch(
            stored(spark, updated_ratings), hit_raters=hot_item_threshold
        )
        assert_same_rows(
            search.refresh(initial_neighbors_df, changed_users_df),
            brute_force_neighbors(updated_ratings),
        )

    run_checks_concurrently(check, {"hits": (20,), "no hits": (1000,)})


def assert_near_optimal_neighbors(actual, similarities, optimal):
    assert all(
        sim == pytest.approx(similarities[user, neighbor])
        for user, neighbor, sim, _ in actual
    )
    assert {user for user, *_ in actual} == {user for user, *_ in optimal}
    assert max(rank for *_, rank in actual) == 5
    assert sum(max(sim, 0) for _, _, sim, _ in actual) >= 0.95 * sum(
        max(sim, 0) for _, _, sim, _ in optimal
    )


def test_approximate_neighbors_are_near_optimal_with_exact_similarities(
    spark, data_dir
):
    similarities = {
        (user, neighbor): sim
        for user, neighbor, _, _, sim in collect_sorted_rows(
            run_sql(ratings_sql.USER_COSINE, data_dir)
        )
    }
    optimal = collect_sorted_rows(run_sql(ratings_sql.TOP_NEIGHBORS, data_dir))
    assert_near_optimal_neighbors(
        collect_sorted_rows(rating_queries.top_neighbors_approx(spark, data_dir)),
        similarities,
        optimal,
    )


@pytest.mark.parametrize("universal_item", [False, True])
def test_approximate_neighbors_handle_hot_items(spark, universal_item):
    ratings = make_skewed_ratings(8, [1.0, 2.0, 3.0, 4.0, 5.0], users=600, items=300)
    if universal_item:
        ratings += [(user, 9999, 1.0 + user % 5) for user in range(600)]
    actual = collect_sorted_rows(approximate_neighbors(stored(spark, ratings)))
    assert_near_optimal_neighbors(
        actual, compute_cosine_similarities(ratings), brute_force_neighbors(ratings)
    )


def test_approximate_neighbors_handle_edge_cases_and_empty_input(
    spark, odd_dir, empty_dir
):
    similarities = {
        (user, neighbor): sim
        for user, neighbor, _, _, sim in collect_sorted_rows(
            run_sql(ratings_sql.USER_COSINE, odd_dir)
        )
    }
    optimal = collect_sorted_rows(run_sql(ratings_sql.TOP_NEIGHBORS, odd_dir))
    assert_near_optimal_neighbors(
        collect_sorted_rows(rating_queries.top_neighbors_approx(spark, odd_dir)),
        similarities,
        optimal,
    )
    assert rating_queries.top_neighbors_approx(spark, empty_dir).count() == 0
