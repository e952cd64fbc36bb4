"""The declared shapes of messages, tables and requests."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The transaction contract: the categories and quantities that producers agree to send.
KNOWN_CATEGORIES = ("electronics", "clothing", "books", "home", "sports")
QUANTITY_RANGE = (1, 5)

# The fields of a transaction message, which are also the columns of bronze.
TRANSACTION_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("price", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("timestamp", StringType()),
    ]
)
TRANSACTION_COLUMNS = tuple(TRANSACTION_SCHEMA.names)

SILVER_SCHEMA = StructType([*TRANSACTION_SCHEMA, StructField("date", DateType())])

GOLD_SCHEMA = StructType(
    [TRANSACTION_SCHEMA["category"], StructField("total_sales", DoubleType())]
)

POSITION_SCHEMA = StructType(
    [StructField("partition_id", LongType()), StructField("msg_offset", LongType())]
)
POSITION_COLUMNS = tuple(POSITION_SCHEMA.names)
POSITIONED_TRANSACTION_SCHEMA = StructType([*POSITION_SCHEMA, *TRANSACTION_SCHEMA])
POSITIONED_SILVER_SCHEMA = StructType([*POSITION_SCHEMA, *SILVER_SCHEMA])

MESSAGE_SCHEMA = StructType(
    [
        *POSITION_SCHEMA,
        StructField("broker_time", TimestampNTZType()),
        StructField("value", BinaryType()),
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

ANSWER_SCHEMA = StructType(
    [
        REQUEST_SCHEMA["request_id"],
        REQUEST_SCHEMA["received_at"],
        StructField("question", StringType()),
        StructField("status", StringType()),
        StructField("answer", StringType()),
        StructField("error", StringType()),
    ]
)
