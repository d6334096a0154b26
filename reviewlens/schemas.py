"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

RAW_REVIEW = T.StructType([
    T.StructField("reviewId", T.StringType()),
    T.StructField("userName", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("thumbsUpCount", T.LongType()),
    T.StructField("reviewCreatedVersion", T.StringType()),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("replyContent", T.StringType()),
    T.StructField("repliedAt", T.TimestampNTZType()),
    T.StructField("appVersion", T.StringType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
])

APP_CATALOG = T.StructType([
    T.StructField("app_name", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lang", T.StringType()),
])

# Exported reviews as read back from text files: every value is text.
REVIEW_TEXT = T.StructType([
    T.StructField("bank", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("review_date", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("source", T.StringType()),
])

SCORED_REVIEW = T.StructType([
    T.StructField("bank", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("sentiment_label", T.StringType()),
])

# Display headers of exported review files, and our column names for them.
EXPORT_HEADERS = {
    "Bank/App Name": "bank",
    "Rating": "rating",
    "Date": "review_date",
    "Review Text": "review_text",
    "Review ID": "review_id",
    "Source": "source",
}

EXPORT_SOURCE = "Google Play Store"

# Warehouse tables: column, Spark SQL type, nullable.
WAREHOUSE_BANKS = [
    ("id", "BIGINT", False),
    ("name", "VARCHAR(100)", False),
    ("country", "VARCHAR(50)", True),
    ("website", "VARCHAR(200)", True),
    ("created_at", "TIMESTAMP_NTZ", True),
    ("updated_at", "TIMESTAMP_NTZ", True),
]

WAREHOUSE_REVIEWS = [
    ("id", "BIGINT", False),
    ("bank_id", "BIGINT", False),
    ("review_text", "STRING", False),
    ("rating", "DOUBLE", True),
    ("sentiment_score", "DOUBLE", True),
    ("sentiment_label", "VARCHAR(20)", True),
    ("source", "VARCHAR(50)", True),
    ("created_at", "TIMESTAMP_NTZ", True),
    ("updated_at", "TIMESTAMP_NTZ", True),
]

# Scored reviews with the file each row came from.
SCORED_FILE_REVIEW = T.StructType(SCORED_REVIEW.fields + [T.StructField("file_name", T.StringType())])
