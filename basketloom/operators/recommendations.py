"""User-based collaborative filtering: top-N recommendations of unseen items from nearest neighbors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from basketloom.operators.candidates import CandidateGenerator
from basketloom.operators.joins import join_lookup
from basketloom.operators.neighbors import NEIGHBORS, exact_neighbors
from basketloom.operators.ranking import order_by_score_desc, top_per_group
from basketloom.operators.ratings import RATING_KEY, rater_counts
from basketloom.sources.scratch import materialize

LIST_LENGTH = 50
STRATEGIES = {"sum": F.sum, "avg": avg, "max": F.max, "min": F.min}


def combine_scores(
    candidates: DataFrame, strategies: Sequence[str] = ("sum",)
) -> DataFrame:
    """Aggregate neighbor scores per user and item, computing all strategies in a single aggregation."""
    unknown = [name for name in strategies if name not in STRATEGIES]
    if unknown:
        raise ValueError(
            f"unknown strategy {unknown[0]!r}; choose from {', '.join(STRATEGIES)}"
        )
    aggregated = candidates.groupBy(RATING_KEY).agg(
        *[STRATEGIES[name]("score").alias(name) for name in strategies]
    )
    scores = [
        struct(lit(name).alias("strategy"), col(name).alias("score"))
        for name in strategies
    ]
    return aggregated.select(*RATING_KEY, inline(array(*scores))).select(
        "strategy", *RATING_KEY, "score"
    )


def top_items(scores: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``n`` items per user and strategy, breaking ties by lowest ``item_id``."""
    return top_per_group(
        scores,
        ["user_id", "strategy"],
        order_by_score_desc("score", "item_id"),
        n,
        "item_rank",
    )


def recommend(
    ratings: DataFrame,
    k: int = NEIGHBORS,
    n: int = LIST_LENGTH,
    strategies: Sequence[str] = ("sum",),
    neighbors: DataFrame | None = None,
) -> DataFrame:
    """Return recommendations as ``strategy, user_id, item_id, score, item_rank`` rows.

    ``ratings`` should be materialized, with one row per user and item. Uses each user's ``k`` exact
    nearest neighbors unless ``neighbors`` is provided.
    """
    neighbors = exact_neighbors(ratings, k) if neighbors is None else neighbors
    ranked_dfs = [
        top_items(combine_scores(candidates, strategies), n)
        for candidates in CandidateGenerator(ratings).for_top(neighbors, n)
    ]
    return reduce(DataFrame.unionByName, ranked_dfs)


def recommend_by_niche_taste(
    ratings: DataFrame, max_raters: int = 100, k: int = NEIGHBORS, n: int = LIST_LENGTH
) -> DataFrame:
    """Like :func:`recommend`, but compute user similarity only on items with at most ``max_raters`` raters.

    Popular items carry little signal about user preferences. They can still be recommended.
    """
    niche_items = (
        rater_counts(ratings).filter(col("raters") <= max_raters).select("item_id")
    )
    niche_ratings = materialize(
        join_lookup(ratings, niche_items, "item_id"), "niche_ratings"
    )
    return recommend(ratings, n=n, neighbors=exact_neighbors(niche_ratings, k))


def latest_items(ratings: DataFrame) -> DataFrame:
    """Return the latest rated item per user with at least two ratings, breaking ties by highest ``item_id``."""
    return (
        ratings.groupBy("user_id")
        .agg(
            F.max(struct("rated_at", "item_id")).alias("latest"),
            count("*").alias("rating_cnt"),
        )
        .filter(col("rating_cnt") >= 2)
        .select("user_id", "latest.item_id")
    )


def holdout_quality(
    ratings: DataFrame, cutoffs: Sequence[int] = (10, LIST_LENGTH), k: int = NEIGHBORS
) -> DataFrame:
    """Run a leave-one-out evaluation that holds out each user's latest rating.

    Returns the hit rate and mean reciprocal rank (MRR) for every strategy and cutoff.
    """
    holdout = materialize(latest_items(ratings), "hidden_ratings")
    train_ratings = materialize(
        ratings.join(holdout, RATING_KEY, "left_anti"), "visible_ratings"
    )
    hits = recommend(train_ratings, k, max(cutoffs), list(STRATEGIES)).join(
        holdout, RATING_KEY, "left_semi"
    )

    metric_exprs = []
    for strategy in STRATEGIES:
        for cutoff in cutoffs:
            is_hit = (col("strategy") == strategy) & (col("item_rank") <= cutoff)
            metric_exprs.append(
                struct(
                    lit(strategy).alias("strategy"),
                    lit(cutoff).alias("cutoff"),
                    count_if(is_hit).alias("hits"),
                    F.sum(when(is_hit, 1 / col("item_rank"))).alias("reciprocal_ranks"),
                )
            )
    test_user_count = lit(holdout.count()).cast("long")
    return (
        hits.agg(array(*metric_exprs).alias("outcomes"))
        .select(inline("outcomes"))
        .select(
            "strategy",
            "cutoff",
            test_user_count.alias("test_users"),
            "hits",
            try_divide("hits", test_user_count).alias("hit_rate"),
            try_divide(coalesce("reciprocal_ranks", lit(0.0)), test_user_count).alias(
                "mrr"
            ),
        )
    )
