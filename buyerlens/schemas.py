"""Declared schemas of the inputs and outputs, and the purchase column limits."""

from __future__ import annotations

from pyspark.sql import types as T

# Character limits of the relational purchase table: varchar(10), varchar(20),
# varchar(1000) and varchar(20).
VARCHAR_LIMITS = {"invoice_number": 10, "stock_code": 20, "detail": 1000, "country": 20}

# DECIMAL(8,3): the largest price magnitude that fits.
PRICE_PRECISION, PRICE_SCALE = 8, 3

PURCHASE_COLUMNS = (
    "invoice_number",
    "stock_code",
    "detail",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

USER_PURCHASE = T.StructType(
    [
        T.StructField("invoice_number", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(PRICE_PRECISION, PRICE_SCALE)),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
    ]
)

# The same eight fields as text, as they arrive in landed CSV files.
PURCHASE_FILE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("file_date", T.DateType()),
        *[T.StructField(c, T.StringType()) for c in PURCHASE_COLUMNS],
    ]
)

MOVIE_REVIEW_RAW = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("cid", T.IntegerType()),
        T.StructField("review_str", T.StringType()),
    ]
)

REVIEW_LABELS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("positive", T.BooleanType()),
        T.StructField("labeled_at", T.TimestampNTZType()),
    ]
)

MOVIE_REVIEW = T.StructType(
    [T.StructField("cid", T.IntegerType()), T.StructField("positive_review", T.BooleanType())]
)

USER_BEHAVIOUR_METRICS = T.StructType(
    [
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("amount_spent", T.DecimalType(38, 3)),
        T.StructField("num_positive_reviews", T.LongType()),
        T.StructField("num_reviews", T.LongType()),
    ]
)

INPUT_SCHEMAS = {
    "user_purchase": USER_PURCHASE,
    "purchase_file_lines": PURCHASE_FILE_LINES,
    "movie_review_raw": MOVIE_REVIEW_RAW,
    "review_labels": REVIEW_LABELS,
}

# Column DDL of the relational purchase table.
USER_PURCHASE_DDL = (
    "invoice_number VARCHAR(10), stock_code VARCHAR(20), detail VARCHAR(1000), "
    "quantity INTEGER, invoice_date TIMESTAMP, unit_price NUMERIC(8,3), "
    "customer_id INTEGER, country VARCHAR(20)"
)
