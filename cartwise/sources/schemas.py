"""Declared schemas of the five raw feeds.

Files are always read with these schemas, never inferred, so a feed whose
columns drift fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "DOUBLE": DoubleType(),
          "STRING": StringType(), "TIMESTAMP_NTZ": TimestampNTZType()}


def _schema(ddl: str) -> StructType:
    """A StructType from a flat ``name TYPE, ...`` list, without a Spark session."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

RAW_DDL = {
    "restaurants": (
        "restaurant_id BIGINT, city STRING, cuisine_type STRING, price_range STRING, "
        "rating DOUBLE, is_chain INT"
    ),
    "menu_items": (
        "item_id BIGINT, restaurant_id BIGINT, item_name STRING, category STRING, "
        "veg_or_nonveg STRING, price DOUBLE, popularity_score DOUBLE"
    ),
    "diners": (
        "user_id BIGINT, city STRING, signup_date TIMESTAMP_NTZ, total_orders BIGINT, "
        "avg_order_value DOUBLE, order_frequency DOUBLE, budget_segment STRING, "
        "veg_preference STRING"
    ),
    "food_orders": (
        "order_id BIGINT, user_id BIGINT, restaurant_id BIGINT, "
        "order_timestamp TIMESTAMP_NTZ, city STRING"
    ),
    "order_lines": (
        "order_id BIGINT, line_no INT, item_id BIGINT, quantity INT, item_price DOUBLE"
    ),
}

RAW_SCHEMAS = {name: _schema(ddl) for name, ddl in RAW_DDL.items()}

# Columns of the labelled training table, in the order the ranker's tools expect.
TRAINING_COLUMNS = [
    "snapshot_id", "order_id", "order_timestamp", "user_id", "restaurant_id",
    "cart_value", "cart_item_count", "has_drink", "has_dessert", "hour_of_day",
    "weekday", "candidate_item_id", "candidate_price", "candidate_category",
    "candidate_popularity", "matches_user_veg_pref", "label",
]

# The ranker's features, in their stored order.
FEATURE_COLUMNS = [
    "cart_value", "cart_item_count", "has_drink", "has_dessert", "hour_of_day",
    "weekday", "candidate_price", "candidate_category", "candidate_popularity",
    "matches_user_veg_pref",
]
