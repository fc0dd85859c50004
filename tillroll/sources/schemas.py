"""Declared schemas of the six raw retail sources, so nothing is ever inferred.

Text stays text: values such as ``NULL`` or ``N/A`` and awkward names such as ``EAN`` reach the
cleaning jobs exactly as the sources hold them.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


LEGACY_USERS = T.StructType(
    [T.StructField("index", T.LongType(), False)]
    + _text("first_name", "last_name", "date_of_birth", "company", "email_address", "address",
            "country", "country_code", "phone_number", "join_date", "user_uuid")
)

CARD_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("page_no", T.IntegerType(), False),
    T.StructField("page_text", T.StringType(), False),
])

STORE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("store_number", T.LongType(), False),
    T.StructField("status", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("body", T.StringType(), True),
])

PRODUCT_SHEET = T.StructType(
    [T.StructField("row_label", T.LongType(), False)]
    + _text("product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid",
            "removed", "product_code")
)

ORDER_TIMES = T.StructType(
    [T.StructField("row_label", T.LongType(), False)]
    + _text("timestamp", "month", "year", "day", "time_period", "date_uuid")
)

ORDER_ROWS = T.StructType(
    [T.StructField("row_label", T.LongType(), False),
     T.StructField("old_label", T.LongType(), False)]
    + _text("date_uuid", "first_name", "last_name", "user_uuid", "card_number", "store_code",
            "product_code")
    + [T.StructField("product_quantity", T.LongType(), True),
       T.StructField("extra_value", T.DoubleType(), True)]
)

# Raw source name -> declared schema.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "legacy_users": LEGACY_USERS,
    "card_pages": CARD_PAGES,
    "store_responses": STORE_RESPONSES,
    "product_sheet": PRODUCT_SHEET,
    "order_times": ORDER_TIMES,
    "order_rows": ORDER_ROWS,
}

# Raw source name -> the column that defines its source order.
RAW_ORDINALS: dict[str, str] = {
    "legacy_users": "index",
    "card_pages": "page_id",
    "store_responses": "response_id",
    "product_sheet": "row_label",
    "order_times": "row_label",
    "order_rows": "row_label",
}

# Sources that live in the operational database rather than in files.
DATABASE_SOURCES = ("legacy_users", "order_rows")
