"""Top-k most similar users by cosine similarity: exact, capped or approximate.

All functions take one stored rating per user and item and return ``user_id, user_v, sim,
neighbor_rank``. Ratings are first L2-normalized into *weights*, so cosine similarity reduces to
a dot product over shared items.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from basketloom.operators.joins import join_lookup
from basketloom.operators.pair_blocks import NO_FLOOR, TIE_MARGIN
from basketloom.operators.partitioning import adjust_task_count, repartition_if_small
from basketloom.operators.ranking import (
    order_by_score_desc,
    running_totals,
    top_per_group,
)
from basketloom.operators.ratings import RATING_KEY, with_rater_counts, with_user_norms
from basketloom.operators.similarity import LIST_LENGTH, USER_PAIR, dot_products
from basketloom.sources.scratch import materialize

NEIGHBORS = 5
# An item with more raters than this is a "hit" (a hot key) and is never fully self-joined.
HIT_RATERS = LIST_LENGTH
# Hit items are joined in grid cells of at most this many query users by this many candidates.
CELL_SIDE = 512


def rank_neighbors(similarities: DataFrame, k: int = NEIGHBORS) -> DataFrame:
    """Keep each user's ``k`` highest non-null ``sim`` rows; ties go to the smaller ``user_v``."""
    scored_pairs = similarities.select(*USER_PAIR, "sim").filter(col("sim").isNotNull())
    return top_per_group(
        scored_pairs,
        ["user_id"],
        order_by_score_desc("sim", "user_v"),
        k,
        "neighbor_rank",
    )


def exact_neighbors(
    ratings: DataFrame, k: int = NEIGHBORS, hit_raters: int = HIT_RATERS
) -> DataFrame:
    """Return the exact ``k`` nearest neighbors, using all shared items regardless of popularity."""
    return NeighborSearch(ratings, k, hit_raters).run()


def capped_neighbors(
    ratings: DataFrame, k: int = NEIGHBORS, max_raters: int = 50
) -> DataFrame:
    """Return the nearest neighbors using only each item's ``max_raters`` most recent raters.

    Norms still cover all ratings. Each rating generates at most ``max_raters`` pairs.
    """
    recent_first = [col("rated_at").desc_nulls_last(), col("user_id")]
    recent_ratings = top_per_group(
        with_user_norms(ratings), ["item_id"], recent_first, max_raters
    )
    weights = materialize(
        _unit_weights(recent_ratings.withColumn("raters", lit(max_raters))), "weights"
    )
    return rank_neighbors(_candidate_pairs(weights, weights, k), k)


def approximate_neighbors(
    ratings: DataFrame,
    k: int = NEIGHBORS,
    max_raters: int = 64,
    shortlist: int | None = None,
) -> DataFrame:
    """Return approximate nearest neighbors in time linear in the ratings, regardless of skew.

    High similarity requires large weights, so each rating is paired only with its item's top
    ``max_raters`` raters by weight. The skipped products are estimated from both users' bias
    towards popular items. The top ``shortlist`` candidates (default ``3 * k``) are then rescored
    with the skipped products, so every reported ``sim`` is the exact cosine similarity.
    """
    weights = _materialize_weights(ratings)
    is_popular = col("raters") > max_raters
    is_skipped = col("is_skipped")
    top_raters = _top_raters_per_item(weights.filter(is_popular), max_raters).select(
        *RATING_KEY, lit(False).alias("is_skipped")
    )
    weights = weights.join(top_raters, RATING_KEY, "left").withColumn(
        "is_skipped", coalesce(is_skipped, is_popular)
    )
    weights = materialize(weights, "weights")
    popular = weights.filter(is_popular)

    # Popularity bias is the projection onto the normalized vector of the popular items' rater counts.
    bias = (
        col("weight")
        * col("raters")
        / math.sqrt(popular.agg(F.sum("raters")).first()[0] or 1)
    )
    query_weights = _with_scale(weights, popular, F.sum(bias)).withColumn(
        "raters", least("raters", lit(max_raters))
    )
    candidate_weights = _with_scale(
        weights.filter(~is_skipped), popular.filter(is_skipped), F.sum(bias)
    )
    shortlist = shortlist or 3 * k
    estimates = dot_products(
        query_weights, candidate_weights, shortlist, least_share=1
    ).withColumn("sim", col("dot") + col("scale"))
    top_candidates = top_per_group(
        estimates, ["user_id"], order_by_score_desc("sim", "user_v"), shortlist
    )
    pairs = _add_products(
        top_candidates.withColumn("sim", col("dot")),
        popular,
        popular.filter(is_skipped),
    )
    return rank_neighbors(pairs, k)


def link_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two neighbor tables, setting each link's ``outcome`` to added, removed or kept."""
    before = old.withColumnsRenamed({"sim": "old_sim", "neighbor_rank": "old_rank"})
    after = new.withColumnsRenamed({"sim": "new_sim", "neighbor_rank": "new_rank"})
    outcome = (
        when(col("old_rank").isNull(), "added")
        .when(col("new_rank").isNull(), "removed")
        .otherwise("kept")
    )
    return before.join(after, USER_PAIR, "full").withColumn("outcome", outcome)


class NeighborSearch:
    """Exact top-k cosine search that avoids enumerating all rater pairs of hit (very popular) items.

    1. Non-hit items have few raters, so their partial dot products are computed directly. The
       contribution of hit items is bounded by the product of the two users' norms over those
       items, which prunes most pairs.
    2. The remaining pairs, plus a few seed candidates from each hit's highest-weight raters, are
       scored in full. A user's k-th best score is the threshold (``floor``) for further candidates.
    3. Pairs that share only hits are found by prefix filtering (Bayardo et al., 2007). With hits
       ordered from least to most popular, a rating's suffix norm (``tail``) is the norm of its
       user's weights from that item on. At a pair's first common item, the product of the suffix
       norms bounds the similarity, so a rating is joined only to raters for which that bound
       reaches the threshold. Pairs are scored in bounded grid cells and reduced to each user's best.

    Pruning never drops a true neighbor. Its effectiveness depends on the data: users with no close
    neighbors have low thresholds and are compared with many raters.
    """

    def __init__(
        self, ratings: DataFrame, k: int = NEIGHBORS, hit_raters: int = HIT_RATERS
    ) -> None:
        weights = _materialize_weights(ratings)
        max_raters, min_weight = weights.agg(F.max("raters"), F.min("weight")).first()
        self.k, self._users = k, weights.select("user_id")
        self._signed = (min_weight or 0) < 0
        self._ordinary, self._hits = weights, None
        if (max_raters or 0) > hit_raters:
            is_hit = col("raters") > hit_raters
            self._hits = materialize(
                _with_tail_stats(weights.filter(is_hit)), "hit_weights"
            )
            self._ordinary = materialize(
                _with_scale(weights.filter(~is_hit), self._hits, F.max("tail")),
                "weights",
            )

    def run(
        self, seekers: DataFrame | None = None, candidates: DataFrame | None = None
    ) -> DataFrame:
        """Find neighbors of ``seekers`` among ``candidates``; both are ``user_id`` tables and default to all users."""
        k, non_hits = self.k, self._ordinary
        non_hit_pairs = _candidate_pairs(
            _filter_by_users(non_hits, seekers),
            _filter_by_users(non_hits, candidates),
            k,
            self._signed,
        )
        if self._hits is None:
            return rank_neighbors(non_hit_pairs, k)

        query_weights = _filter_by_users(self._hits, seekers)
        candidate_weights = _filter_by_users(self._hits, candidates)
        seed_pairs = _candidate_pairs(
            query_weights.withColumn("raters", lit(k + 1)),
            _top_raters_per_item(candidate_weights, k + 1),
            k,
        )
        initial_pairs = (
            non_hit_pairs.union(_with_zero_similarity(seed_pairs))
            .groupBy(USER_PAIR)
            .agg(F.sum("sim").alias("sim"))
        )
        scored_pairs = materialize(
            _add_products(initial_pairs, query_weights, candidate_weights),
            "scored_pairs",
        )
        top_k = materialize(rank_neighbors(scored_pairs, k), "first_neighbors")

        thresholds = top_k.filter(col("neighbor_rank") == k).select(
            "user_id", (col("sim") - TIE_MARGIN).alias("floor")
        )
        hit_pairs = self.hit_meetings(
            query_weights, candidate_weights, thresholds
        ).filter(col("sim") >= col("floor"))
        if not self._signed:
            # Other shared items can only increase these scores, so pairs outside the top k can be pruned.
            hit_pairs = top_per_group(
                hit_pairs, RATING_KEY, order_by_score_desc("sim", "user_v"), k
            )
        hit_pairs = (
            hit_pairs.groupBy(USER_PAIR)
            .agg(F.max("sim").alias("sim"))
            .join(scored_pairs, USER_PAIR, "left_anti")
        )
        return rank_neighbors(top_k.drop("neighbor_rank").union(hit_pairs), k)

    def refresh(self, links: DataFrame, changed_users: DataFrame) -> DataFrame:
        """Incrementally update ``links``, a previous :meth:`run` result, after some users' ratings changed.

        Only changed users, and users with a changed neighbor, need a full search. All other links
        remain valid and can be displaced only by a changed user.
        """
        affected_users = links.join(
            changed_users.toDF("user_v"), "user_v", "left_semi"
        ).select("user_id")
        stale_users = materialize(
            changed_users.union(affected_users).distinct(), "stale_users"
        )
        unaffected_users = materialize(
            self._users.distinct().join(stale_users, "user_id", "left_anti"),
            "settled_users",
        )
        candidate_links = links.join(stale_users, "user_id", "left_anti").unionByName(
            self.run(unaffected_users, changed_users)
        )
        return rank_neighbors(candidate_links, self.k).unionByName(
            self.run(seekers=stale_users)
        )

    def hit_meetings(
        self,
        query_weights: DataFrame,
        candidate_weights: DataFrame,
        thresholds: DataFrame,
    ) -> DataFrame:
        """Return pairs sharing a hit at which the product of their suffix norms reaches the user's ``floor``.

        Each row includes its grid ``cell`` and the pair's ``sim`` over all hit items.
        """
        raters = candidate_weights
        if not self._signed:
            # Raters with identical suffixes differ only by id, and any other item they share with
            # a user can only increase their score. Keeping the k + 1 smallest ids among these
            # duplicates is therefore enough, even if the query user is one of them.
            raters = top_per_group(
                candidate_weights,
                ["item_id", "tail", "tail_hash"],
                [col("user_id")],
                self.k + 1,
            )

        # Bucket each item's raters, by descending suffix norm, into tiers of size 1, 2, 4, ... Joining
        # only the tiers whose first rater qualifies scans fewer than twice the qualifying raters.
        raters = raters.select(
            "item_id", col("user_id").alias("user_v"), col("tail").alias("tail_v")
        )
        ranked = running_totals(
            raters, [desc("tail_v"), col("user_v")], {"place": lit(1)}, ["item_id"]
        )
        index = materialize(
            ranked.withColumn("tier", length(F.bin("place")) - 1), "hit_index"
        )
        tiers = (
            index.groupBy("item_id", "tier")
            .agg(
                F.max("tail_v").alias("top_tail"),
                ceil(F.count("*") / CELL_SIDE).alias("columns"),
            )
            .groupBy("item_id")
            .agg(collect_list(struct("tier", "top_tail", "columns")).alias("tiers"))
        )
        probes = join_lookup(
            repartition_if_small(query_weights), thresholds, "user_id", "left"
        ).fillna(NO_FLOOR, ["floor"])
        probes = join_lookup(probes, tiers, "item_id").select(
            *RATING_KEY, "tail", "floor", inline("tiers")
        )
        probes = probes.filter(col("tail") * col("top_tail") >= col("floor")).drop(
            "top_tail"
        )
        pairs = _grid_join(probes, index, query_weights, candidate_weights)
        pairs = pairs.filter(
            (col("tail") * col("tail_v") >= col("floor"))
            & (col("user_id") != col("user_v"))
        )
        # Use a generator to evaluate the dot product once; a projection would be inlined into every filter.
        return pairs.select(
            *USER_PAIR,
            "item_id",
            "cell",
            "floor",
            explode(array(_dot_product())).alias("sim"),
        )


def _grid_join(
    probes: DataFrame,
    index: DataFrame,
    query_weights: DataFrame,
    candidate_weights: DataFrame,
) -> DataFrame:
    """Join each tier's probes to its raters by grid cell, attaching ``_vectors`` to both sides."""
    tier_key = ["item_id", "tier"]
    probes = materialize(
        running_totals(
            materialize(probes, "probes"), [col("user_id")], {"seat": lit(1)}, tier_key
        )
    )
    grids = probes.groupBy(*tier_key, "columns").agg(
        ceil(F.count("*") / CELL_SIDE).alias("rows")
    )
    grids = materialize(grids, "grids")
    tasks = adjust_task_count(
        probes.sparkSession,
        grids.agg(F.sum(col("rows") * col("columns"))).first()[0] or 1,
    )

    def replicate_to_cells(
        df: DataFrame, split_axis: str, position: Column, replicate_axis: str
    ) -> DataFrame:
        bucketed = df.withColumn(split_axis, floor(position / CELL_SIDE))
        replicated = bucketed.withColumn(
            replicate_axis, explode(sequence(lit(0), col(f"{replicate_axis}s") - 1))
        )
        return replicated.withColumn(
            "cell", struct(*tier_key, "row", "column")
        ).repartition(tasks, "cell")

    queries = join_lookup(
        probes, _vectors(query_weights, "user_id", "vector"), "user_id"
    )
    raters = join_lookup(
        join_lookup(index, grids, tier_key, frequency="columns"),
        _vectors(candidate_weights, "user_v", "vector_v"),
        "user_v",
    )
    queries = replicate_to_cells(queries, "row", col("seat") - 1, "column")
    raters = replicate_to_cells(
        raters, "column", expr("place - shiftleft(1L, tier)"), "row"
    )
    return queries.join(
        raters.select("cell", "user_v", "tail_v", "vector_v").hint("shuffle_hash"),
        "cell",
    )


def _unit_weights(ratings: DataFrame) -> DataFrame:
    """L2-normalize each user's ratings, dropping users whose norm is zero."""
    weight = (col("rating") / col("norm")).alias("weight")
    valid_ratings = ratings.filter(col("norm") > 0)
    return valid_ratings.select(
        *RATING_KEY, "rating_cnt", "raters", weight, lit(0.0).alias("scale")
    )


def _materialize_weights(ratings: DataFrame) -> DataFrame:
    return materialize(
        _unit_weights(with_rater_counts(with_user_norms(ratings), ratings)), "weights"
    )


def _with_scale(weights: DataFrame, source: DataFrame, agg_expr: Column) -> DataFrame:
    """Set each user's ``scale`` to an aggregate of their rows in ``source``, defaulting to 0."""
    scales = source.groupBy("user_id").agg(agg_expr.alias("scale"))
    return join_lookup(weights.drop("scale"), scales, "user_id", "left").fillna(
        0.0, ["scale"]
    )


def _with_tail_stats(hit_weights: DataFrame) -> DataFrame:
    """Add the norm and hash of each suffix: the user's weights on this hit and all more popular ones."""
    suffix_window = (
        Window.partitionBy("user_id")
        .orderBy(desc("raters"), "item_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return hit_weights.withColumns(
        {
            "tail": sqrt(F.sum(col("weight") * col("weight")).over(suffix_window)),
            "tail_hash": bit_xor(xxhash64("item_id", "weight")).over(suffix_window),
        }
    )


def _filter_by_users(weights: DataFrame, users: DataFrame | None) -> DataFrame:
    return weights if users is None else weights.join(users, "user_id", "left_semi")


def _top_raters_per_item(weights: DataFrame, count: int) -> DataFrame:
    return top_per_group(
        weights, ["item_id"], order_by_score_desc("weight", "user_id"), count
    ).drop("rank")


def _candidate_pairs(
    query_weights: DataFrame, candidate_weights: DataFrame, k: int, signed: bool = False
) -> DataFrame:
    return dot_products(
        query_weights, candidate_weights, k, -1 if signed else 0
    ).select(*USER_PAIR, col("dot").alias("sim"))


def _with_zero_similarity(pairs: DataFrame) -> DataFrame:
    return pairs.select(*USER_PAIR, lit(0.0).alias("sim"))


def _add_products(
    pairs: DataFrame, query_weights: DataFrame, candidate_weights: DataFrame
) -> DataFrame:
    """Add the dot product of each pair's query and candidate weights to its ``sim``.

    A hit's top raters appear as candidates for almost every user, so candidates are counted and hot keys salted.
    """
    pairs = materialize(pairs.select(*USER_PAIR, "sim"), "pairs")
    candidates = (
        pairs.groupBy("user_v")
        .count()
        .join(_vectors(candidate_weights, "user_v", "vector_v"), "user_v", "left")
    )
    pairs = join_lookup(pairs, candidates, "user_v", "left", frequency="count")
    pairs = join_lookup(
        pairs, _vectors(query_weights, "user_id", "vector"), "user_id", "left"
    )
    return pairs.select(
        *USER_PAIR, (col("sim") + coalesce(_dot_product(), lit(0.0))).alias("sim")
    )


def _vectors(weights: DataFrame, user_col: str, vector_col: str) -> DataFrame:
    """Collect each user's weights on popular items into an item-to-weight map."""
    weight_map = map_from_entries(collect_list(struct("item_id", "weight")))
    return weights.groupBy(col("user_id").alias(user_col)).agg(
        weight_map.alias(vector_col)
    )


def _dot_product() -> Column:
    products = map_values(
        map_zip_with("vector", "vector_v", lambda _, left, right: left * right)
    )
    return aggregate(
        products, lit(0.0), lambda acc, product: acc + coalesce(product, lit(0.0))
    )
