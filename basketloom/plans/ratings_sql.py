"""DuckDB reference SQL for the ratings queries, written for clarity rather than performance."""

from basketloom.plans.baskets_sql import PURCHASES


def _current_ratings(source: str) -> str:
    return f"""(
        SELECT user_id, item_id, rating, rated_at FROM {source}
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
        QUALIFY row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""


def _cosines(ratings: str, pairing_ratings: str | None = None) -> str:
    return f"""(
        WITH norms AS (SELECT user_id, sqrt(sum(rating * rating)) AS norm FROM {ratings} GROUP BY 1),
        dots AS (
            SELECT a.user_id, b.user_id AS user_v, count(*) AS shared_items,
                   sum(a.rating * b.rating) AS rating_dot
            FROM {pairing_ratings or ratings} a JOIN {pairing_ratings or ratings} b
              ON a.item_id = b.item_id AND a.user_id <> b.user_id
            GROUP BY 1, 2)
        SELECT dots.*, rating_dot / nullif(u.norm * v.norm, 0) AS cosine_sim
        FROM dots JOIN norms u ON u.user_id = dots.user_id JOIN norms v ON v.user_id = dots.user_v)"""


def _neighbors(ratings: str, pairing_ratings: str | None = None) -> str:
    return f"""(
        SELECT user_id, user_v, cosine_sim AS sim,
               CAST(row_number() OVER (
                   PARTITION BY user_id ORDER BY round(cosine_sim, 9) DESC, user_v) AS INT) AS neighbor_rank
        FROM {_cosines(ratings, pairing_ratings)} WHERE cosine_sim IS NOT NULL
        QUALIFY neighbor_rank <= 5)"""


def _candidates(ratings: str, similarity_ratings: str | None = None) -> str:
    return f"""(
        SELECT n.user_id, n.user_v, r.item_id, n.sim, r.rating, n.sim * r.rating AS score
        FROM {_neighbors(similarity_ratings or ratings)} n JOIN {ratings} r ON r.user_id = n.user_v
        ANTI JOIN {ratings} seen ON seen.user_id = n.user_id AND seen.item_id = r.item_id)"""


def _lists(ratings: str, similarity_ratings: str | None = None) -> str:
    return f"""(
        SELECT strategy, user_id, item_id, score,
               CAST(row_number() OVER (
                   PARTITION BY strategy, user_id ORDER BY round(score, 9) DESC, item_id) AS INT) AS item_rank
        FROM (SELECT user_id, item_id, unnest(['sum', 'avg', 'max', 'min']) AS strategy,
                     unnest([sum(c.score), avg(c.score), max(c.score), min(c.score)]) AS score
              FROM {_candidates(ratings, similarity_ratings)} c GROUP BY user_id, item_id)
        QUALIFY item_rank <= 50)"""


_CURRENT_RATINGS = f"kept AS {_current_ratings('ratings')}"

USER_RATINGS_LOOKUP = (
    "SELECT user_id, item_id, rating, rated_at FROM ratings WHERE user_id = 196"
)

USER_PAIR_SHARED_RATINGS = f"""
WITH {_CURRENT_RATINGS}
SELECT a.user_id, b.user_id AS user_v, item_id, a.rating, b.rating AS rating_v, a.rating * b.rating AS prod
FROM kept a JOIN kept b USING (item_id) WHERE a.user_id = 196 AND b.user_id = 721
"""

USER_NORMS = f"""
WITH {_CURRENT_RATINGS}
SELECT user_id, sum(rating * rating) AS sum_pow_rating, sqrt(sum(rating * rating)) AS sqrt_rating
FROM kept GROUP BY user_id
"""

USER_ITEM_LISTS = f"""
WITH {_CURRENT_RATINGS}
SELECT user_id, list(struct_pack(item_id, rating) ORDER BY item_id) AS item_rating_arr
FROM kept GROUP BY user_id
"""

USER_COSINE = f"WITH {_CURRENT_RATINGS} SELECT * FROM {_cosines('kept')}"

TOP_NEIGHBORS = f"WITH {_CURRENT_RATINGS} SELECT * FROM {_neighbors('kept')}"

TOP_NEIGHBORS_CAPPED = f"""
WITH {_CURRENT_RATINGS},
active AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY rated_at DESC NULLS LAST, user_id) <= 50)
SELECT * FROM {_neighbors('kept', 'active')}
"""

NEIGHBOR_CANDIDATES = f"WITH {_CURRENT_RATINGS} SELECT * FROM {_candidates('kept')}"

RECOMMEND_ITEMS = f"""
WITH {_CURRENT_RATINGS} SELECT user_id, item_id, score, item_rank FROM {_lists('kept')} WHERE strategy = 'sum'
"""

RECOMMEND_BY_STRATEGY = (
    f"WITH {_CURRENT_RATINGS} SELECT * FROM {_lists('kept')} WHERE strategy <> 'sum'"
)

RECOMMEND_HOLDOUT_QUALITY = f"""
WITH {_CURRENT_RATINGS},
hidden AS (
    SELECT user_id, item_id FROM kept
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 2
        AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, item_id DESC) = 1),
visible AS (SELECT * FROM kept ANTI JOIN hidden USING (user_id, item_id)),
found AS (SELECT strategy, item_rank FROM {_lists('visible')} JOIN hidden USING (user_id, item_id)),
settings AS (
    SELECT strategy, unnest([10, 50]) AS cutoff, (SELECT count(*) FROM hidden) AS test_users
    FROM (SELECT unnest(['sum', 'avg', 'max', 'min']) AS strategy))
SELECT s.strategy, cutoff, test_users, count(item_rank) AS hits,
       count(item_rank) / nullif(test_users, 0) AS hit_rate,
       coalesce(sum(1 / item_rank), 0) / nullif(test_users, 0) AS mrr
FROM settings s LEFT JOIN found f ON f.strategy = s.strategy AND item_rank <= cutoff
GROUP BY s.strategy, cutoff, test_users
"""

RECOMMEND_FROM_BASKETS = f"""
WITH {PURCHASES},
bought AS (
    SELECT user_id, product_id AS item_id, CAST(count(*) AS DOUBLE) AS rating FROM purchases GROUP BY 1, 2),
niche AS (SELECT * FROM bought QUALIFY count(*) OVER (PARTITION BY item_id) <= 100)
SELECT user_id, item_id AS product_id, score, item_rank AS product_rank
FROM {_lists('bought', 'niche')} WHERE strategy = 'sum'
"""

LOAD_RATING_FILE = """
SELECT line_no,
       CASE WHEN reject_reason IS NULL THEN CAST(f[1] AS BIGINT) END AS user_id,
       CASE WHEN reject_reason IS NULL THEN CAST(f[2] AS BIGINT) END AS item_id,
       CASE WHEN reject_reason IS NULL THEN CAST(f[3] AS DOUBLE) END AS rating,
       CASE WHEN reject_reason IS NULL THEN to_timestamp(CAST(f[4] AS BIGINT)) END AS rated_at,
       reject_reason
FROM (
    SELECT line_no, string_split(line_text, chr(9)) AS f,
           CASE WHEN len(f) <> 4 THEN 'field_count'
                WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'user_id'
                WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'item_id'
                WHEN NOT regexp_full_match(f[3], '[0-9]{1,9}([.][0-9]+)?') THEN 'rating'
                WHEN NOT regexp_full_match(f[4], '[0-9]{1,10}') THEN 'rated_at' END AS reject_reason
    FROM rating_file)
"""

_MERGED = f"""{_CURRENT_RATINGS},
both_sides AS (
    SELECT * FROM kept UNION ALL SELECT user_id, item_id, rating, rated_at FROM ({LOAD_RATING_FILE})),
merged AS {_current_ratings('both_sides')}"""

UPSERT_RATINGS = f"""
WITH {_MERGED}
SELECT m.*, CASE WHEN k.rating IS NULL THEN 'inserted'
                 WHEN k.rating <> m.rating OR k.rated_at IS DISTINCT FROM m.rated_at THEN 'updated'
                 ELSE 'kept' END AS outcome
FROM merged m LEFT JOIN kept k ON k.user_id = m.user_id AND k.item_id = m.item_id
"""

REFRESH_NEIGHBORS = f"""
WITH {_MERGED},
old_links AS {_neighbors('kept')},
new_links AS {_neighbors('merged')}
SELECT user_id, user_v,
       CASE WHEN o.sim IS NULL THEN 'added' WHEN n.sim IS NULL THEN 'removed' ELSE 'kept' END AS outcome,
       o.sim AS old_sim, n.sim AS new_sim
FROM old_links o FULL JOIN new_links n USING (user_id, user_v)
"""
