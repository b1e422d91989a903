import random

import pytest

from basketloom.jobs import recommender
from basketloom.operators import candidates, recommendations
from basketloom.plans import ratings as rating_queries
from basketloom.plans import ratings_sql
from basketloom.sources.tables import table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    run_checks_concurrently,
    write_tables,
)

# L2 norms are 5, 5, 3 and 5. Cosine similarities are 12/25 for (ann, bo), 4/15 for (ann, cy) and 2/5 for (bo, cy).
RATINGS = [
    ("ann", "a", 3.0),
    ("ann", "b", 4.0),
    ("bo", "a", 4.0),
    ("bo", "c_1", 3.0),
    ("cy", "b", 1.0),
    ("cy", "c_1", 2.0),
    ("cy", "d", 2.0),
    ("di", "z", 5.0),
]


@pytest.fixture(scope="module")
def lists(spark):
    ratings_df = make_dataframe(
        spark, RATINGS, "user_id string, item_id string, rating double"
    )
    return collect_sorted_rows(
        recommendations.recommend(
            ratings_df, strategies=list(recommendations.STRATEGIES)
        )
    )


def test_sum_strategy_scores_with_string_ids(lists):
    assert_same_rows(
        [row[1:] for row in lists if row[0] == "sum"],
        [
            ("ann", "c_1", 3 * 12 / 25 + 2 * 4 / 15, 1),
            ("ann", "d", 2 * 4 / 15, 2),
            ("bo", "b", 2.32, 1),
            ("bo", "d", 0.8, 2),
            ("cy", "a", 2.4, 1),
        ],
    )


def test_scores_for_each_aggregation_strategy(lists):
    scores = {
        strategy: score
        for strategy, user, item, score, _ in lists
        if (user, item) == ("ann", "c_1")
    }
    assert scores == pytest.approx(
        {"sum": 1.973333, "avg": 0.986667, "max": 1.44, "min": 0.533333}, abs=1e-6
    )


def test_scores_rank_numerically_and_tie_at_nine_decimal_places(spark):
    scores = [
        ("sum", 1, item, score)
        for item, score in enumerate([0.0005, 9.8, 9.8 + 1e-12, 10.5])
    ]
    scores = make_dataframe(
        spark, scores, "strategy string, user_id int, item_id int, score double"
    )
    ranked_df = recommendations.top_items(scores, 3)
    assert collect_sorted_rows(ranked_df.select("item_rank", "item_id")) == [
        (1, 3),
        (2, 1),
        (3, 2),
    ]


@pytest.mark.parametrize(
    "values",
    [[1.0, 2.0, 5.0], [-2.0, 0.0, 3.0], [3.0, 3.0 + 1e-11, 3.0 + 2e-11]],
    ids=["stars", "signed", "near ties"],
)
def test_recommendations_are_exact_when_neighbors_rated_most_items(
    spark, tmp_path, monkeypatch, values
):
    monkeypatch.setattr(candidates, "LONG_LIST", 40)
    rng = random.Random(6)
    rating_counts = {
        **{user: rng.randint(1, 6) for user in range(80)},
        100: 480,
        101: 90,
        102: 60,
    }
    rated_pairs = [
        (user, item)
        for user, count in rating_counts.items()
        for item in rng.sample(range(500), count)
    ]
    input_dir = write_tables(
        tmp_path, ratings=[(*key, rng.choice(values), None) for key in rated_pairs]
    )

    def check(query, statement):
        assert_matches_sql(query(spark, input_dir), statement, input_dir)

    cases = {
        "sum": (rating_queries.recommend_items, ratings_sql.RECOMMEND_ITEMS),
        "other strategies": (
            rating_queries.recommend_by_strategy,
            ratings_sql.RECOMMEND_BY_STRATEGY,
        ),
        "all offers": (
            rating_queries.neighbor_candidates,
            ratings_sql.NEIGHBOR_CANDIDATES,
        ),
    }
    run_checks_concurrently(check, cases)


def test_candidates_are_pruned_when_neighbor_rated_every_item(spark):
    ratings = [(0, item, 1.0 + item % 5) for item in range(10_000)] + [
        (user, user, 1.0) for user in range(1, 101)
    ]
    neighbors_df = make_dataframe(
        spark,
        [(user, 0, 0.5) for user in range(1, 101)],
        "user_id int, user_v int, sim double",
    )
    candidate_dfs = candidates.CandidateGenerator(
        make_dataframe(spark, ratings, "user_id int, item_id int, rating double")
    ).for_top(neighbors_df, 50)
    assert 100 * 50 <= sum(df.count() for df in candidate_dfs) <= 100 * 51


def test_unknown_strategy_raises(spark):
    with pytest.raises(ValueError, match="median"):
        recommendations.combine_scores(
            make_dataframe(spark, [], "user_id int, item_id int, score double"),
            ["median"],
        )


def test_export_lines_are_loaded_or_quarantined(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "ratings")
    quarantine_path = str(tmp_path / "quarantine")
    validation_df = recommender.load_export(
        spark, table_path(odd_dir, "rating_file"), output_path, quarantine_path
    )
    rejected_rows = collect_sorted_rows(spark.read.parquet(quarantine_path))
    assert (15, "1\t2\t4,5\t4", "rating") in rejected_rows
    assert spark.read.parquet(output_path).count() == 8
    assert validation_df.count() == 8 + len(rejected_rows)
    recommender.load_export(
        spark,
        table_path(odd_dir, "rating_file"),
        output_path + "_again",
        quarantine_path,
    )
    assert collect_sorted_rows(spark.read.parquet(quarantine_path)) == rejected_rows


def test_merge_is_idempotent_and_refreshed_neighbors_match_full_rebuild(
    spark, odd_dir, tmp_path
):
    store_path, neighbors_path, quarantine_path = [
        str(tmp_path / name) for name in ("store", "links", "quarantine")
    ]
    export_path = table_path(odd_dir, "rating_file")
    recommender.store_ratings(spark, table_path(odd_dir, "ratings"), store_path)
    recommender.refresh_neighbors(spark, store_path, neighbors_path)

    first_merge = collect_sorted_rows(
        recommender.merge_export(spark, export_path, store_path, quarantine_path)
    )
    second_merge = collect_sorted_rows(
        recommender.merge_export(spark, export_path, store_path, quarantine_path)
    )
    assert {row[-1] for row in first_merge} == {"inserted", "updated", "kept"}
    assert_same_rows(second_merge, [(*row[:-1], "kept") for row in first_merge])

    recommender.refresh_neighbors(spark, store_path, neighbors_path)
    changes = collect_sorted_rows(run_sql(ratings_sql.REFRESH_NEIGHBORS, odd_dir))
    expected = [
        (user, neighbor, sim)
        for user, neighbor, outcome, _, sim in changes
        if outcome != "removed"
    ]
    assert_same_rows(
        recommender.read_current_neighbors(spark, neighbors_path).drop("neighbor_rank"),
        expected,
    )
