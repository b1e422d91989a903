"""DuckDB SQL reference implementations of the basket queries, written for clarity rather than performance."""


def gap_days(column: str) -> str:
    """Return a SQL expression that parses a string order gap into an integer number of days."""
    return f"""CASE WHEN {column} = '' THEN 0
                    WHEN regexp_full_match({column}, '-?[0-9]{{1,9}}([.][0-9]*)?')
                    THEN CAST(split_part({column}, '.', 1) AS INT) END"""


PURCHASES = """purchases AS (
    SELECT user_id, product_id, order_number, order_id, order_hour_of_day, add_to_cart_order
    FROM priors JOIN basket_orders USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL)"""

CLEAN_ORDER_GAPS = f"""
SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       {gap_days('days_since_prior_order')} AS dspo
FROM basket_orders
"""

PURCHASE_LINES = f"WITH {PURCHASES} SELECT * FROM purchases"

PRODUCT_SALES = """
SELECT product_id, count(*) AS prod_cnt, rank() OVER (ORDER BY count(*) DESC) AS sales_rank
FROM priors WHERE product_id IS NOT NULL GROUP BY product_id
"""

PRODUCT_FEATURES = """
SELECT product_id, CAST(sum(reordered) AS BIGINT) AS prod_sum_rod, count(*) AS prod_cnt,
       CAST(sum(reordered) AS DOUBLE) / count(reordered) AS prod_rod_rate
FROM priors WHERE product_id IS NOT NULL GROUP BY product_id
"""

EXACT_PRODUCT_BUYERS = f"""
WITH {PURCHASES}
SELECT product_id, count(*) AS purchase_cnt, count(DISTINCT user_id) AS buyers FROM purchases GROUP BY 1
"""

USER_ORDER_GAPS = f"""
SELECT user_id, count(*) AS u_ord_cnt, avg(dspo) AS u_avg_day_gap,
       count(*) FILTER (eval_set = 'prior') AS prior_ord_cnt,
       avg(dspo) FILTER (eval_set = 'prior') AS prior_avg_day_gap
FROM ({CLEAN_ORDER_GAPS}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_FEATURES = f"""
WITH {PURCHASES},
bought AS (
    SELECT user_id, list_sort(list(DISTINCT product_id)) AS u_prod_records,
           CAST(count(DISTINCT product_id) AS INT) AS u_prod_uni_size, count(*) AS u_prod_size,
           count(*) / count(DISTINCT order_id) AS u_avg_ord_prods
    FROM purchases GROUP BY user_id)
SELECT user_id, u_avg_day_gap, u_ord_cnt, u_prod_records, u_prod_uni_size, u_prod_size, u_avg_ord_prods
FROM bought JOIN ({USER_ORDER_GAPS}) USING (user_id)
"""

USER_BASKET_SIZE = f"SELECT user_id, u_avg_ord_prods FROM ({USER_FEATURES})"

USER_PRODUCT_RECORDS_TABLE = f"""
SELECT user_id, u_prod_uni_size AS prod_uni_size, array_to_string(u_prod_records, ',') AS prod_records,
       u_prod_size AS prod_size
FROM ({USER_FEATURES})
"""

USER_PRODUCT_STATS = f"""
WITH {PURCHASES}
SELECT user_id, product_id, count(*) AS orders_cnt, count(DISTINCT order_id) AS distinct_orders,
       avg(add_to_cart_order) AS avg_pos_in_cart,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS purchase_share
FROM purchases GROUP BY user_id, product_id
"""

USER_PRODUCT_LAST_ORDER = f"""
WITH {PURCHASES}
SELECT user_id, product_id, order_number AS max_ord_num, order_id AS last_order_id,
       order_hour_of_day AS last_order_hour
FROM purchases
QUALIFY row_number() OVER (
    PARTITION BY user_id, product_id ORDER BY order_number DESC NULLS LAST, order_id DESC) = 1
"""

USER_PRODUCT_FEATURES = f"""
SELECT user_id, product_id, orders_cnt, avg_pos_in_cart, max_ord_num, last_order_id, last_order_hour,
       CASE WHEN max_ord_num > 0 THEN 100 * orders_cnt / max_ord_num END AS user_prod_pct,
       CAST(round(user_prod_pct) AS BIGINT) || '.0%' AS user_prod_rate
FROM ({USER_PRODUCT_STATS}) JOIN ({USER_PRODUCT_LAST_ORDER}) USING (user_id, product_id)
"""

PURCHASE_HISTORY_LOOKUP = f"""
WITH {PURCHASES}
SELECT user_id || '_' || product_id AS user_prod, order_id, order_number, order_hour_of_day, add_to_cart_order,
       CAST(dense_rank() OVER (ORDER BY order_id DESC) AS INT) AS id_rank,
       CAST(dense_rank() OVER (ORDER BY CAST(order_id AS VARCHAR) DESC) AS INT) AS id_text_rank
FROM purchases WHERE starts_with(user_prod, '163668')
"""


def _check_query(table: str, check_name: str, bad_rows_expr: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{check_name}' AS check_name, {bad_rows_expr} AS bad_rows,
                      count(*) AS total_rows FROM {table}"""


def _count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def _count_duplicates(first_key: str, second_key: str) -> str:
    not_null_filter = f"FILTER ({first_key} IS NOT NULL AND {second_key} IS NOT NULL)"
    return f"count(*) {not_null_filter} - count(DISTINCT ({first_key}, {second_key})) {not_null_filter}"


_NO_LINES = """eval_set = 'prior' AND order_id NOT IN (SELECT order_id FROM priors)
            OR eval_set = 'train' AND order_id NOT IN (SELECT order_id FROM trains)"""
_NO_HEADER = "order_id NOT IN (SELECT order_id FROM basket_orders)"

VALIDATE_BASKET_TABLES = "\nUNION ALL\n".join(
    [
        _check_query("basket_orders", "null_user", _count_if("user_id IS NULL")),
        _check_query(
            "basket_orders",
            "null_gap",
            _count_if(f"{gap_days('days_since_prior_order')} IS NULL"),
        ),
        _check_query(
            "basket_orders",
            "repeated_number",
            _count_duplicates("user_id", "order_number"),
        ),
        _check_query("basket_orders", "no_lines", _count_if(_NO_LINES)),
        _check_query("priors", "null_product", _count_if("product_id IS NULL")),
        _check_query("priors", "no_header", _count_if(_NO_HEADER)),
        _check_query(
            "priors", "repeated_line", _count_duplicates("order_id", "product_id")
        ),
        _check_query(
            "priors",
            "bad_reordered",
            _count_if("reordered IS NULL OR reordered NOT IN (0, 1)"),
        ),
        _check_query("trains", "null_product", _count_if("product_id IS NULL")),
        _check_query("trains", "no_header", _count_if(_NO_HEADER)),
        _check_query(
            "trains", "repeated_line", _count_duplicates("order_id", "product_id")
        ),
    ]
)
