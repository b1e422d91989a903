"""Candidate generation and scoring for user-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from basketloom.operators.joins import join_lookup, materialize_if_large
from basketloom.operators.pair_blocks import TIE_MARGIN
from basketloom.operators.partitioning import task_count
from basketloom.operators.ranking import number_rows
from basketloom.operators.ratings import RATING_KEY, user_item_lists
from basketloom.sources.scratch import materialize

OFFER = ["user_id", "user_v", "item_id", "sim", "rating"]
# A user's rating list is considered long above this length.
LONG_LIST = 2_000
# Each rating fans out into several candidates, so keep the input per task small.
RATING_BYTES_PER_TASK = 256 * 1024


class CandidateGenerator:
    """Generates candidates by joining neighbor pairs to materialized ratings (one per user and item).

    Results have ``user_id, user_v, item_id, sim, rating`` and ``score`` (``sim * rating``), for
    items that the neighbor ``user_v`` rated and the user did not.
    """

    def __init__(self, ratings: DataFrame) -> None:
        self._ratings = ratings
        self._lists = ratings.select(
            col("user_id").alias("user_v"), "item_id", "rating"
        )
        self._lengths = self._lists.groupBy("user_v").agg(count("*").alias("length"))
        self._tasks = task_count(ratings, RATING_BYTES_PER_TASK)
        self._has_long_lists = (
            self._lengths.agg(F.max("length")).first()[0] or 0
        ) > LONG_LIST
        if self._has_long_lists:
            self._lengths = materialize(self._lengths, "list_lengths")

    def all(self, neighbors: DataFrame) -> DataFrame:
        """Return all candidates from all neighbors, without pruning."""
        if self._has_long_lists:
            return self._score_unseen(self._whole_lists(neighbors))
        return self._from_short_lists(neighbors, self._ratings)

    def for_top(self, neighbors: DataFrame, n: int) -> list[DataFrame]:
        """Return all candidate rows for items that can reach a user's top ``n``, however scores are aggregated.

        The returned DataFrames cover disjoint users. Rank them separately, as their partitioning differs.

        A user who rated nearly everything can be everyone's neighbor, making the whole catalog a
        candidate for each of them. However, items contributed only by that neighbor rank in rating
        order. A user's longest neighbor list is therefore pruned to a prefix deep enough to leave ``n``
        items after excluding those the user has seen or other neighbors contribute. The other
        neighbors' items are still looked up in the rest of the list, so aggregated scores stay exact.
        """
        if not self._has_long_lists:
            return [self.all(neighbors)]
        heavy_raters = self._lengths.filter(col("length") > LONG_LIST).select("user_v")
        long_lists = join_lookup(self._lists, heavy_raters, "user_v")
        ranked = number_rows(
            long_lists, [desc("rating"), col("item_id")], "place", ["user_v"]
        )
        ranked = materialize(ranked, "long_lists")
        pairs = materialize(self._with_depth(neighbors, ranked, n), "links")
        short_lists = self._ratings.join(
            heavy_raters.toDF("user_id"), "user_id", "left_anti"
        )
        return [
            self._from_short_lists(pairs.filter(col("all_short")), short_lists),
            self._from_long_lists(pairs.filter(~col("all_short")), ranked),
        ]

    def _from_short_lists(self, pairs: DataFrame, ratings: DataFrame) -> DataFrame:
        """Repartition by user before exploding lists, so aggregating and ranking candidates needs no shuffle."""
        lists = materialize_if_large(user_item_lists(ratings))
        return (
            join_lookup(pairs, lists.toDF("user_v", "offered"), "user_v")
            .repartition(self._tasks, "user_id")
            .join(
                lists.select("user_id", col("item_rating_arr.item_id").alias("seen")),
                "user_id",
            )
            .select("user_id", "user_v", "sim", "seen", inline("offered"))
            .filter(~array_contains("seen", col("item_id")))
            .select(*OFFER, _score())
        )

    def _from_long_lists(self, pairs: DataFrame, ranked: DataFrame) -> DataFrame:
        unpruned = self._whole_lists(pairs.filter(col("depth").isNull()))
        pruned_pairs = pairs.filter(col("depth").isNotNull())
        ranks = pruned_pairs.repartition(self._tasks, "user_id").withColumn(
            "place", explode(sequence(lit(1), "depth"))
        )
        top_rated = ranks.join(ranked, ["user_v", "place"])
        tail_matches = (
            unpruned.select(RATING_KEY)
            .join(pruned_pairs, "user_id")
            .join(ranked, ["user_v", "item_id"])
            .filter(col("place") > col("depth"))
        )
        return self._score_unseen(
            unpruned.union(top_rated.select(OFFER)).union(
                tail_matches.select(OFFER).distinct()
            )
        )

    def _with_depth(
        self, neighbors: DataFrame, long_lists: DataFrame, n: int
    ) -> DataFrame:
        """Add ``depth``, the number of top-rated items to read for each neighbor pair; null means all.

        ``all_short`` is true when neither the user nor any of their neighbors has a long list.
        """
        rating_gap = col("rating") - lag("rating").over(
            Window.partitionBy("user_v").orderBy("rating")
        )
        min_rating_gaps = (
            long_lists.select("user_v", "rating")
            .distinct()
            .select("user_v", coalesce(rating_gap, lit(1.0)).alias("step"))
            .groupBy("user_v")
            .agg(F.min("step").alias("least_step"))
        )
        pairs = join_lookup(
            neighbors, self._lengths.join(min_rating_gaps, "user_v", "left"), "user_v"
        )
        pairs = join_lookup(pairs, self._lengths.toDF("user_id", "seen_cnt"), "user_id")

        user_window = Window.partitionBy("user_id")
        depth = n + col("seen_cnt") + F.sum("length").over(user_window) - col("length")
        # Distinct ratings must not tie after scaling by similarity, or ids would determine their order.
        preserves_order = col("sim") * col("least_step") > TIE_MARGIN
        # Only a list longer than all of the user's other neighbor lists combined can exceed its depth.
        can_prune = preserves_order & (depth < col("length"))
        all_short = (
            greatest("seen_cnt", F.max("length").over(user_window)) <= LONG_LIST
        ).alias("all_short")
        return pairs.select(
            "user_id",
            "user_v",
            "sim",
            when(can_prune, depth).cast("int").alias("depth"),
            all_short,
        )

    def _whole_lists(self, pairs: DataFrame) -> DataFrame:
        # Salt long lists so that a popular neighbor's candidates are spread across many tasks.
        num_buckets = ceil(col("length") / LONG_LIST)
        lists = join_lookup(self._lists, self._lengths, "user_v", frequency="length")
        lists = lists.withColumn("piece", pmod(xxhash64("item_id"), num_buckets))
        pairs = join_lookup(pairs, self._lengths, "user_v").withColumn(
            "piece", explode(sequence(lit(0), num_buckets - 1))
        )
        return (
            pairs.repartition(self._tasks, "user_v", "piece")
            .join(lists, ["user_v", "piece"])
            .select(OFFER)
        )

    def _score_unseen(self, candidates: DataFrame) -> DataFrame:
        return candidates.join(self._ratings, RATING_KEY, "left_anti").select(
            *OFFER, _score()
        )


def _score() -> Column:
    return (col("sim") * col("rating")).alias("score")
