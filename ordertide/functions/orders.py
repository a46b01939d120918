"""The order and message data model, with parsing and encoding expressions.

One schema is declared for an order and everything else derives from it:
parsing message values (``from_json``), encoding orders (``to_json``) and
validation of drafts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four fields of an order as published in a message value.
ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.IntegerType(), True),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

ORDER_FIELDS = [f.name for f in ORDER_SCHEMA.fields]

# A topic as a message source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# Encoded times keep microseconds and carry no zone.
ENCODE_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def as_text(col: Column | str) -> Column:
    """Bytes decoded as UTF-8 text; invalid bytes become U+FFFD, null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


# What a value is read as: itself, then a mark of our own.  A field whose JSON type matters is
# kept as it stands.  The mark is missing if the value closes the list or adds elements to it.
_READ_AS = "array<struct<order_id int, customer_id variant, amount double, timestamp variant, _end boolean>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FULL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _read(value: Column | str) -> Column:
    return F.from_json(F.concat(F.lit("["), as_text(value), F.lit(',{"_end":true}]')), _READ_AS, _STRICT)


def _is_one_object(read: Column) -> Column:
    return F.coalesce((F.size(read) == 2) & F.get(read, 1)["_end"] & F.get(read, 0).isNotNull(), F.lit(False))


def _text_of(field: Column, name: str, value: Column) -> Column:
    """A text field; a number keeps its digits as written, anything else but text is null."""
    kind, text = F.schema_of_variant(field), F.try_variant_get(field, "$", "string")
    written = F.filter(F.regexp_extract_all(value, F.lit(f'"{name}"\\s*:\\s*({_NUMBER})'), F.lit(1)),
                       lambda w: w.try_cast("double") == text.try_cast("double"))
    return (F.when(kind.isin("STRING", "BIGINT"), text)
            .when(kind.startswith("DECIMAL") | (kind == "DOUBLE"), F.coalesce(F.get(written, 0), text)))


def _time_of(field: Column) -> Column:
    """A full date and time, in UTC unless it has an offset, or a number of epoch seconds."""
    kind, text = F.schema_of_variant(field), F.trim(F.try_variant_get(field, "$", "string"))
    zoned = F.when(text.rlike(_FULL_TIME + "$"), F.concat(text, F.lit("Z"))).when(text.rlike(_FULL_TIME), text)
    seconds = F.try_variant_get(field, "$", "decimal(20,6)")
    return (F.when(kind == "STRING", zoned.try_cast("timestamp"))
            .when(kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL"), F.timestamp_micros((seconds * 1_000_000).try_cast("bigint"))))


def parse_value(value: Column | str) -> Column:
    """The value parsed as an order struct; null unless the value is one JSON object.

    An ill-typed, out-of-range, missing or null field becomes null on its own.  Broken syntax,
    text after the object, an array, a scalar, an empty or a null value give null.  Numbers as
    ``customer_id`` keep their digits.  A ``timestamp`` is a full date and time, in UTC unless
    it has an offset, or a number of epoch seconds.
    """
    def order(read: Column) -> Column:
        one = F.get(read, 0)
        return F.when(_is_one_object(read), F.struct(
            one["order_id"].alias("order_id"), _text_of(one["customer_id"], "customer_id", as_text(value)).alias("customer_id"),
            F.when(finite(one["amount"]), one["amount"]).alias("amount"), _time_of(one["timestamp"]).alias("timestamp")))

    # The parsed value is bound to a name, so it is parsed once however often it is used.
    return F.get(F.transform(F.array(_read(value)), order), 0)


def is_json_object(value: Column | str) -> Column:
    """True when the value is one JSON object (``{}`` included) and nothing else."""
    return F.get(F.transform(F.array(_read(value)), _is_one_object), 0)


def field_types(value: Column | str) -> Column:
    """(field, json_type) of each field of the value itself; null unless the value is one JSON object.

    Types are 'string', 'number', 'boolean', 'null', 'object' and 'array', as written.  Spark can't
    read an object that repeats a name inside one of its fields, so such a value gives null too,
    unless the session sets ``spark.sql.variant.allowDuplicateKeys``.
    """
    def json_type(field: Column) -> Column:
        kind = F.coalesce(F.schema_of_variant(field), F.lit("VOID"))
        named = F.when(kind == "VOID", "null")
        for name in ("string", "boolean", "object", "array"):
            named = named.when(kind.startswith(name.upper()), name)
        return named.otherwise("number")

    def types(read: Column) -> Column:
        one = (F.size(read) == 2) & F.get(read, 1)["_end"].isNotNull()
        return F.when(one, F.transform(F.map_entries(F.get(read, 0)), lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type"))))

    marked = F.concat(F.lit("["), as_text(value), F.lit(',{"_end":true}]'))
    return F.get(F.transform(F.array(F.from_json(marked, "array<map<string, variant>>", _STRICT)), types), 0)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value bytes as text, message metadata dropped."""
    return messages.select(as_text("key").alias("key"), as_text("value").alias("value"))


def parse_orders(messages: DataFrame, keep: list[str] | None = None,
                 decode_key: bool = True) -> DataFrame:
    """Messages as typed orders with their event time, one row per message.

    Returns ``keep`` columns (message metadata to carry along, by default
    the key, decoded as text unless ``decode_key`` is false) followed by the
    four order fields and ``event_time``, which equals the payload
    timestamp: Kafka's own timestamp is send time.

    The parsed struct is unpacked with ``inline`` over a one-element array.
    That keeps every message (a null value gives a row of nulls) and, being
    a generator, stops the optimizer from copying ``from_json`` into filters
    pushed below it, so each value is parsed exactly once.
    """
    keep = ["key"] if keep is None else keep
    carried = [as_text("key").alias("key") if c == "key" and decode_key else F.col(c) for c in keep]
    clash = [c for c in keep if c in ORDER_FIELDS]
    if clash:
        raise ValueError(f"kept columns clash with order fields: {clash}")
    return (messages
            .select(*carried, F.inline(F.array(parse_value("value"))))
            .withColumn("event_time", F.col("timestamp")))


def finite(c: Column) -> Column:
    """True for a number that is neither NaN nor infinite (quoted "NaN" or 1e400 are not amounts)."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def readable_object(value: Column | str) -> Column:
    """True when the value is a JSON object, for rows already parsed by ``parse_orders``.

    A row with any non-null order field came from an object; only rows whose
    fields are all null need the second look (``is_json_object``), which
    tells ``{}`` or an object of bad fields apart from broken text.
    """
    any_field = (F.col("order_id").isNotNull() | F.col("customer_id").isNotNull()
                 | F.col("amount").isNotNull() | F.col("timestamp").isNotNull())
    return F.when(any_field, F.lit(True)).otherwise(
        F.coalesce(is_json_object(value), F.lit(False)))


def encode_order(order_id: Column, customer_id: Column, amount: Column,
                 timestamp: Column) -> Column:
    """Compact JSON text of an order, time to the microsecond without zone."""
    return F.to_json(
        F.struct(order_id.alias("order_id"), customer_id.alias("customer_id"),
                 amount.alias("amount"), timestamp.alias("timestamp")),
        ENCODE_OPTIONS)


def key_messages(encoded: DataFrame, value_col: str = "value",
                 field: str = "customer_id") -> DataFrame:
    """Messages keyed by a payload field, key and value as UTF-8 bytes."""
    return encoded.select(
        F.get_json_object(F.col(value_col), f"$.{field}").cast("binary").alias("key"),
        F.col(value_col).cast("binary").alias("value"),
        *[c for c in encoded.columns if c != value_col])
