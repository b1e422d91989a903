"""Explicit schemas for the input tables. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING, TIMESTAMP = StringType(), TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def document_schema(text_column: str) -> StructType:
    """Return the schema of a document table whose text is in ``text_column``."""
    return _schema(doc_id=LONG, **{text_column: STRING})


RATINGS = _schema(user_id=LONG, item_id=LONG, rating=DOUBLE, rated_at=TIMESTAMP)
RATING_FILE = _schema(line_no=LONG, line_text=STRING)
BASKET_ORDERS = _schema(
    order_id=LONG,
    user_id=LONG,
    eval_set=STRING,
    order_number=INT,
    order_dow=INT,
    order_hour_of_day=INT,
    days_since_prior_order=STRING,
)
PRIORS = _schema(order_id=LONG, product_id=LONG, add_to_cart_order=INT, reordered=INT)
TRAINS = _schema(order_id=LONG, product_id=LONG)
NEWS = document_schema("sentence")
DICTIONARY = _schema(term=STRING, freq=LONG)
TEXT_LINES = _schema(received_at=TIMESTAMP, line_text=STRING)
ORDER_MESSAGES = _schema(
    topic=STRING,
    msg_partition=LONG,
    msg_offset=LONG,
    msg_key=STRING,
    msg_value=STRING,
    sent_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
OFFSET_COMMITS = _schema(
    group_id=STRING,
    topic=STRING,
    msg_partition=LONG,
    next_offset=LONG,
    committed_at=TIMESTAMP,
)

# Columns that may be missing from an input table.
OPTIONAL_COLUMNS = frozenset({"rated_at"})

BY_TABLE = {
    "ratings": RATINGS,
    "rating_file": RATING_FILE,
    "basket_orders": BASKET_ORDERS,
    "priors": PRIORS,
    "trains": TRAINS,
    "news_labeled": NEWS,
    "news_raw": NEWS,
    "seg_dictionary": DICTIONARY,
    "text_lines": TEXT_LINES,
    "order_messages": ORDER_MESSAGES,
    "offset_commits": OFFSET_COMMITS,
}
