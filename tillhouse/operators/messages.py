"""Serialize and deserialize transactions as JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lit,
    lower,
    map_entries,
    regexp_extract,
    replace,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType

from tillhouse.functions.binding import expand_struct
from tillhouse.functions.money import round_to_cents
from tillhouse.functions.payloads import to_json_object, parse_object, decode_utf8
from tillhouse.functions.rules import is_incomplete
from tillhouse.functions.times import format_iso_timestamp
from tillhouse.schemas import POSITION_COLUMNS, TRANSACTION_SCHEMA, TRANSACTION_COLUMNS

_RAW_NUMBERS_SCHEMA = (
    StructType().add("price", StringType()).add("quantity", StringType())
)
_DECIMAL_PATTERN = r"^\s*(-?\d+(\.\d+)?([eE][-+]?\d+)?)\s*$"
_INTEGER_PATTERN = r"^\s*(-?\d+)(\.0+)?\s*$"


def encode(records: DataFrame) -> DataFrame:
    """Encode each record as a UTF-8 JSON `value`, with price rounded to cents and ISO timestamp."""
    fields = {
        "user_id": col("user_id"),
        "product_id": col("product_id"),
        "category": col("category"),
        "price": round_to_cents(col("price")),
        "quantity": col("quantity"),
        "timestamp": format_iso_timestamp(col("created_at")),
    }
    return records.select(
        to_json_object(fields, number="price").cast("binary").alias("value")
    )


def decode(
    messages: DataFrame,
    keep: Sequence[str] = (),
    schema: StructType = TRANSACTION_SCHEMA,
) -> DataFrame:
    """Return one row per message with the `keep` columns, then the fields parsed from `value`.

    Only mistyped or absent fields become null. A payload that isn't a JSON object gives all nulls.
    """
    fields = parse_object(decode_utf8(col("value")), schema)
    return messages.select(*keep, expand_struct(fields))


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the original messages rejected from silver, with the first `reason` that applies.

    empty: null or blank payload. corrupt: not a JSON object. mistyped: a price or quantity is
    present but unparseable. incomplete: a field is absent or null, or the price is NaN.
    """
    text = decode_utf8(col("value"))
    raw_numbers = col("sent")
    parse_failures = [
        raw_numbers[name].isNotNull() & isnull(name)
        for name in _RAW_NUMBERS_SCHEMA.names
    ]
    reason = (
        when(isnull("value") | text.rlike(r"(?U)\A\s*\z"), "empty")
        .when(raw_numbers.isNull(), "corrupt")
        .when(greatest(*parse_failures), "mistyped")
        .otherwise("incomplete")
    )
    return (
        decode(messages, keep=messages.columns)
        .filter(is_incomplete())
        .withColumn("sent", parse_object(text, _RAW_NUMBERS_SCHEMA))
        .select(*messages.columns, reason.alias("reason"))
    )


def repair_messages(quarantined: DataFrame) -> DataFrame:
    """Return the position and transaction of each message that lenient parsing fully recovers.

    Field matching ignores case and underscores (`userId` matches `user_id`) and uses the last
    non-null match. Numbers may be quoted, and a quantity may end in `.0`. No values are imputed.
    """

    def extract_field(name: str) -> Column:
        def matches(field: Column) -> Column:
            normalized_name = replace(lower(field["key"]), lit("_"))
            return (normalized_name == name.replace("_", "")) & field[
                "value"
            ].isNotNull()

        return try_element_at(F.filter("fields", matches), lit(-1))["value"]

    values = {name: extract_field(name) for name in TRANSACTION_COLUMNS}
    values["price"] = regexp_extract(values["price"], _DECIMAL_PATTERN, 1).try_cast(
        "double"
    )
    values["quantity"] = regexp_extract(
        values["quantity"], _INTEGER_PATTERN, 1
    ).try_cast("int")

    raw_fields = parse_object(
        decode_utf8(col("value")), MapType(StringType(), StringType())
    )
    transaction = struct(*(value.alias(name) for name, value in values.items()))
    parsed = quarantined.withColumn("fields", map_entries(raw_fields))
    return parsed.select(*POSITION_COLUMNS, expand_struct(transaction)).filter(
        ~is_incomplete()
    )
