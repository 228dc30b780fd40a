"""Table schemas and the limits of the metrics table.

The metrics table keeps one row per 30-second event-time window and product
category.  Its column types and limits are fixed by the table definition; the
order schemas describe the typed order archive and the raw broker records.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Window length of the metrics table.
WINDOW = "30 seconds"

# Key and column order of the metrics table.
METRICS_KEY = ("window_start", "product_category")
METRICS_VALUES = (
    "revenue_per_window_per_category",
    "avg_order_value_per_category",
    "order_volume_per_continent",
    "unique_products_ordered_per_window",
)
METRICS_COLUMNS = METRICS_KEY + METRICS_VALUES + ("loaded_at",)

# Limits of the metrics table: VARCHAR(400), NUMERIC(15,2), NUMERIC(10,2), INTEGER.
MAX_CATEGORY_CHARS = 400
MAX_REVENUE = "9999999999999.99"
MAX_AVERAGE = "99999999.99"
MAX_VOLUME = 2147483647

# Largest absolute order amount that fits decimal(12,2).
MAX_AMOUNT = "9999999999.99"

ORDER_FIELDS = ("order_id", "event_time", "product", "product_category", "continent", "amount")

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("revenue_per_window_per_category", T.DecimalType(15, 2)),
        T.StructField("avg_order_value_per_category", T.DecimalType(10, 2)),
        T.StructField("order_volume_per_continent", T.IntegerType()),
        T.StructField("unique_products_ordered_per_window", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ORDER_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("product", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Raw broker records, as a Kafka source delivers them.
ORDER_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Decoded orders: broker position plus the six order fields.
DECODED_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("product", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
    ]
)

# Declared body of an order message.  ``event_time`` travels as text
# (``YYYY-MM-DDTHH:MM:SS[.ffffff]``, UTC) and ``amount`` as a JSON number.
ORDER_BODY_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("event_time", T.StringType(), False),
        T.StructField("product", T.StringType(), False),
        T.StructField("product_category", T.StringType(), False),
        T.StructField("continent", T.StringType(), False),
        T.StructField("amount", T.DecimalType(12, 2), False),
    ]
)

# Sender of each broker record.
MESSAGE_CLIENTS_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("client_id", T.StringType()),
    ]
)

# Log of the raw topic backup: length and CRC-32 of each body written.
BACKUP_LOG_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value_bytes", T.LongType()),
        T.StructField("value_crc32", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)
