"""DuckDB reference SQL for the purchase queries with exact, deterministic results."""

from basketloom.plans.baskets_sql import PRODUCT_FEATURES, USER_FEATURES

_FEATURES = """u_avg_day_gap, u_ord_cnt, u_prod_size, u_prod_uni_size, u_avg_ord_prods,
               prod_sum_rod, prod_rod_rate, prod_cnt"""
_FEATURE_NAMES = [name.strip() for name in _FEATURES.split(",")]

LABEL_PAIRS = """
SELECT user_id, product_id, max(label) AS label
FROM (SELECT order_id, product_id, 0 AS label FROM priors
      UNION ALL SELECT order_id, product_id, 1 FROM trains)
JOIN basket_orders USING (order_id)
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_id, product_id
"""

PURCHASE_TRAINING_SET = f"""
SELECT user_id, product_id, label, {_FEATURES}, CAST([{_FEATURES}] AS DOUBLE[]) AS features
FROM ({LABEL_PAIRS}) JOIN ({USER_FEATURES}) USING (user_id) JOIN ({PRODUCT_FEATURES}) USING (product_id)
WHERE list_count(features) = 8
"""

PURCHASE_ROC_CURVE = f"""
WITH pairs AS ({PURCHASE_TRAINING_SET}),
steps AS (
    SELECT CAST(round(CAST(prod_rod_rate AS DECIMAL(38, 15)), 9) AS DOUBLE) AS threshold,
           sum(label) AS positives, sum(1 - label) AS negatives
    FROM pairs GROUP BY 1),
points AS (
    SELECT row_number() OVER best AS point_no, threshold,
           CAST(sum(positives) OVER best AS BIGINT) AS true_pos,
           CAST(sum(negatives) OVER best AS BIGINT) AS false_pos
    FROM steps WINDOW best AS (ORDER BY threshold DESC)
    UNION ALL SELECT 0, NULL, 0, 0)
SELECT *, true_pos / max(true_pos) OVER () AS tpr, false_pos / max(false_pos) OVER () AS fpr
FROM points QUALIFY max(true_pos) OVER () > 0 AND max(false_pos) OVER () > 0
"""

PURCHASE_FEATURE_AUC = f"""
WITH scored AS (
    SELECT label, unnest({_FEATURE_NAMES}) AS feature, round(unnest(features), 9) AS score
    FROM ({PURCHASE_TRAINING_SET})),
ranked AS (
    SELECT feature, label, rank() OVER (PARTITION BY feature ORDER BY score)
                           + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mid_rank
    FROM scored)
SELECT feature, count(*) FILTER (label = 1) AS positive_cnt, count(*) FILTER (label = 0) AS negative_cnt,
       (sum(mid_rank * label) - positive_cnt * (positive_cnt + 1) / 2)
           / nullif(positive_cnt * negative_cnt, 0) AS auc
FROM (SELECT unnest({_FEATURE_NAMES}) AS feature) LEFT JOIN ranked USING (feature)
GROUP BY feature
"""
