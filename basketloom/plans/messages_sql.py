"""DuckDB SQL reference implementations of the message queries.

DuckDB re-serializes JSON numbers and nested values, and keeps the first value of a duplicate key.
These queries are therefore valid only for canonically formatted messages; the tests cover other
cases with hand-written expected values.
"""

_FIELDS = (
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "hour",
    "day",
)
_MEMBERS = ", ".join(
    f"json_extract_string(object, '$.{field}') AS {field}" for field in _FIELDS
)

EVENTS = f"""events AS (
    SELECT * EXCLUDE (object), {_MEMBERS}, object IS NULL AS is_corrupt
    FROM (SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^[ \\t\\n\\r]*[{{]')
                         THEN msg_value END AS object
          FROM order_messages))"""

PARSE_ORDER_EVENTS = f"""
WITH {EVENTS} SELECT topic, msg_partition, msg_offset, {', '.join(_FIELDS)}, is_corrupt FROM events
"""

CORRUPT_MESSAGE_REPORT = f"""
WITH {EVENTS}
SELECT topic, date_trunc('minute', received_at) AS minute_start, count(*) AS message_cnt,
       count(*) FILTER (is_corrupt) AS corrupt_cnt, count(*) FILTER (coalesce(msg_value, '') = '') AS empty_cnt,
       corrupt_cnt / message_cnt AS corrupt_share
FROM events GROUP BY 1, 2
"""

CURRENT_ORDERS = f"""
WITH {EVENTS}
SELECT {', '.join(_FIELDS)}, sent_at, count(*) OVER (PARTITION BY order_id) AS message_cnt
FROM events WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
    sent_at DESC NULLS LAST, received_at DESC, topic DESC, msg_partition DESC, msg_offset DESC) = 1
"""

RECONCILE_STREAMED_ORDERS = f"""
SELECT order_id, CASE WHEN is_new THEN 'new' WHEN len(differing) = 0 THEN 'same' ELSE 'changed' END AS outcome,
       CASE WHEN is_new THEN [] ELSE differing END AS changed_fields
FROM (
    SELECT s.order_id, h.order_id IS NULL AS is_new,
           list_where(['user_id', 'eval_set', 'order_number', 'order_dow', 'hour'], [
               s.user_id IS DISTINCT FROM CAST(h.user_id AS VARCHAR),
               s.eval_set IS DISTINCT FROM h.eval_set,
               s.order_number IS DISTINCT FROM CAST(h.order_number AS VARCHAR),
               s.order_dow IS DISTINCT FROM CAST(h.order_dow AS VARCHAR),
               s.hour IS DISTINCT FROM CAST(h.order_hour_of_day AS VARCHAR)]) AS differing
    FROM ({CURRENT_ORDERS}) s LEFT JOIN basket_orders h ON CAST(h.order_id AS VARCHAR) = s.order_id)
"""

RESUME_OFFSETS = """
WITH bounds AS (
    SELECT topic, msg_partition, min(msg_offset) AS earliest_offset, max(msg_offset) + 1 AS latest_offset
    FROM order_messages GROUP BY 1, 2),
commits AS (
    SELECT group_id, topic, msg_partition, next_offset AS stored_offset
    FROM offset_commits WHERE next_offset IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, msg_partition ORDER BY committed_at DESC, next_offset DESC) = 1),
positions AS (
    SELECT *, bool_or(stored_offset IS NULL) OVER (PARTITION BY group_id, topic) AS is_reset
    FROM (SELECT unnest((SELECT list(DISTINCT group_id) FROM offset_commits)) AS group_id, * FROM bounds)
    LEFT JOIN commits USING (group_id, topic, msg_partition)),
starts AS (
    SELECT * EXCLUDE (is_reset),
           CASE WHEN is_reset THEN latest_offset
                ELSE greatest(earliest_offset, least(stored_offset, latest_offset)) END AS start_offset,
           CASE WHEN is_reset THEN 'reset' WHEN stored_offset < earliest_offset THEN 'too_low'
                WHEN stored_offset > latest_offset THEN 'too_high' ELSE 'stored' END AS reason
    FROM positions)
SELECT s.*, count(m.msg_offset) AS unread_cnt
FROM starts s LEFT JOIN order_messages m
  ON m.topic = s.topic AND m.msg_partition = s.msg_partition AND m.msg_offset >= s.start_offset
GROUP BY ALL
"""

REPLAY_UNREAD_MESSAGES = f"""
SELECT m.* FROM order_messages m JOIN ({RESUME_OFFSETS}) USING (topic, msg_partition)
WHERE group_id = 'group1' AND msg_offset >= start_offset
"""
