"""Fixed names, parameters and raw schemas shared by the pricing jobs.

Operators take column names as arguments; only the job modules and this
file know the shuttle-pricing tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Text values that the raw readers treat as missing (exact match, no trimming).
# These are the default missing-value markers of common CSV/Excel readers.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Model parameters: the eight price features in order, the label, and the split.
FEATURES = (
    "engines",
    "passenger_capacity",
    "crew",
    "d_check_complete",
    "moon_clearance_complete",
    "iata_approved",
    "company_rating",
    "review_scores_rating",
)
LABEL = "price"
TEST_SIZE = 0.2
SEED = 3

# Raw table schemas as delivered.
COMPANIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("company_rating", T.StringType()),
        T.StructField("company_location", T.StringType()),
        T.StructField("total_fleet_count", T.DoubleType()),
        T.StructField("iata_approved", T.StringType()),
    ]
)

SHUTTLES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("shuttle_location", T.StringType()),
        T.StructField("shuttle_type", T.StringType()),
        T.StructField("engine_type", T.StringType()),
        T.StructField("engine_vendor", T.StringType()),
        T.StructField("engines", T.DoubleType()),
        T.StructField("passenger_capacity", T.LongType()),
        T.StructField("cancellation_policy", T.StringType()),
        T.StructField("crew", T.DoubleType()),
        T.StructField("d_check_complete", T.StringType()),
        T.StructField("moon_clearance_complete", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("company_id", T.LongType()),
    ]
)

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("shuttle_id", T.LongType()),
        T.StructField("review_scores_rating", T.DoubleType()),
        T.StructField("review_scores_comfort", T.DoubleType()),
        T.StructField("review_scores_amenities", T.DoubleType()),
        T.StructField("review_scores_trip", T.DoubleType()),
        T.StructField("review_scores_crew", T.DoubleType()),
        T.StructField("review_scores_location", T.DoubleType()),
        T.StructField("review_scores_price", T.DoubleType()),
        T.StructField("number_of_reviews", T.LongType()),
        T.StructField("reviews_per_month", T.DoubleType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("review_text", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "companies": COMPANIES_SCHEMA,
    "shuttles": SHUTTLES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
}

# Columns the preparation and modelling jobs name, per raw table.
REQUIRED_COLUMNS = {
    "companies": ("id", "company_rating", "iata_approved"),
    "shuttles": (
        "id",
        "company_id",
        "shuttle_type",
        "engines",
        "passenger_capacity",
        "crew",
        "d_check_complete",
        "moon_clearance_complete",
        "price",
    ),
    "reviews": ("shuttle_id", "review_scores_rating"),
}
