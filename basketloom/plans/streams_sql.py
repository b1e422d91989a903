"""DuckDB reference SQL for each streaming job's expected output after consuming its entire source."""

from basketloom.plans.baskets_sql import PRODUCT_FEATURES, gap_days
from basketloom.plans.messages_sql import CURRENT_ORDERS, EVENTS, REPLAY_UNREAD_MESSAGES
from basketloom.plans.news_sql import LINE_SECTIONS


def _window_start(timestamp_expr: str, window_seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({timestamp_expr}) / {window_seconds * 1_000_000}) * {window_seconds})"


def _words(text_col: str) -> str:
    return f"""unnest(CASE WHEN {text_col} = '' THEN [''] WHEN rtrim({text_col}, ' ') = '' THEN []
                           ELSE string_split(rtrim({text_col}, ' '), ' ') END)"""


_BATCH = f"{_window_start('received_at', 2)} AS batch_start"
_WORDS = f"(SELECT received_at, {_words('line_text')} AS word FROM text_lines)"


def _sliding_counts(source: str, key_col: str, window_seconds: int) -> str:
    return f"""
SELECT batch_start - to_seconds(back) AS window_start, batch_start + to_seconds({window_seconds} - back) AS window_end,
       {key_col}, count(*) AS cnt
FROM (SELECT {_BATCH}, {key_col}, unnest(range(0, {window_seconds}, 2)) AS back FROM {source} WHERE {key_col} IS NOT NULL)
GROUP BY 1, 2, 3
"""


def _weekday_counts(events: str) -> str:
    return f"""
WITH {EVENTS}
SELECT batch_start, piece AS order_dow, count(*) AS cnt
FROM (SELECT {_BATCH}, {_words('order_dow')} AS piece FROM {events}) GROUP BY 1, 2
"""


STREAM_RUNNING_WORD_COUNT = f"SELECT word, count(*) AS cnt FROM {_WORDS} GROUP BY word"

STREAM_BATCH_WORD_COUNTS = (
    f"SELECT {_BATCH}, word, count(*) AS cnt FROM {_WORDS} GROUP BY 1, 2"
)

STREAM_SLIDING_WORD_COUNTS = _sliding_counts(_WORDS, "word", 10)

STREAM_CLASSIFY_LINES = f"""
SELECT {_window_start('received_at', 60)} AS minute_start, pre_label, count(*) AS line_cnt
FROM text_lines JOIN ({LINE_SECTIONS}) USING (line_text) GROUP BY 1, 2
"""

STREAM_WEEKDAY_COUNTS = _weekday_counts("events")

STREAM_WEEKDAY_COUNTS_RESUMED = _weekday_counts(
    f"events SEMI JOIN ({REPLAY_UNREAD_MESSAGES}) USING (topic, msg_partition, msg_offset)"
)

STREAM_OFFSET_LEDGER = f"""
SELECT 'group1' AS group_id, {_BATCH}, topic, msg_partition, min(msg_offset) AS from_offset,
       max(msg_offset) + 1 AS until_offset, count(*) AS message_cnt
FROM order_messages GROUP BY 1, 2, 3, 4
"""

STREAM_BATCH_MESSAGE_COUNTS = f"""
SELECT {_BATCH}, msg_value, count(*) AS cnt FROM order_messages WHERE msg_value IS NOT NULL GROUP BY 1, 2
"""

STREAM_SLIDING_WEEKDAY_COUNTS = (
    f"WITH {EVENTS} {_sliding_counts('events', 'order_dow', 300)}"
)

STREAM_SLIDING_ORDER_REPEATS = (
    f"WITH {EVENTS} {_sliding_counts('events', 'order_id', 300)} HAVING count(*) >= 2"
)

STREAM_EVENT_TIME_HOUR_COUNTS = f"""
WITH {EVENTS}
SELECT {_window_start('coalesce(sent_at, received_at)', 300)} AS window_start, hour,
       count(*) FILTER (NOT is_late) AS on_time_cnt, count(*) FILTER (is_late) AS late_cnt
FROM (SELECT *, coalesce(received_at > sent_at + INTERVAL 60 SECOND, false) AS is_late FROM events)
WHERE hour IS NOT NULL GROUP BY 1, 2
"""

STREAM_INGEST_ORDERS = f"""
WITH {EVENTS}
SELECT CASE WHEN is_corrupt THEN 'wrong' ELSE order_id END AS order_id,
       CASE WHEN is_corrupt THEN msg_value ELSE user_id END AS user_id, is_corrupt
FROM events
"""

STREAM_INGEST_ORDERS_STRICT = f"""
WITH {EVENTS}
SELECT {_BATCH}, order_id, user_id FROM events QUALIFY NOT bool_or(is_corrupt) OVER (PARTITION BY batch_start)
"""

STREAM_UPSERT_ORDERS = CURRENT_ORDERS

STREAM_USER_ORDER_GAPS = f"""
SELECT user_id, count(*) AS u_ord_cnt, avg({gap_days('day')}) AS u_avg_day_gap
FROM ({CURRENT_ORDERS}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

STREAM_PRODUCT_FEATURES = PRODUCT_FEATURES
