"""Topic records (Kafka-style rows: key, value, topic, partition, offset, timestamp, timestampType).

``parse_messages`` decodes the value bytes and parses the JSON event payload with
Spark's JSON parser; it works the same on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.frames import evaluate_once
from strata.functions.jsontext import holds_one_value
from strata.functions.timefmt import instant_or_epoch_millis

CORRUPT = "_corrupt_record"

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Fields of the event payload; read as text first and cast, so a stray type never
# makes the whole record unparsable.
PAYLOAD_FIELDS = ["event_id", "user_id", "event_type", "event_time", "session", "amount"]


def decode_value(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The value as UTF-8 text (invalid bytes are kept, not nulled) plus the ``keep`` columns."""
    return df.select(*keep, F.col("value").cast("string").alias("value"))


def payload_struct(text: Column, fields: tuple[str, ...] = tuple(PAYLOAD_FIELDS)) -> Column:
    schema = T.StructType([T.StructField(f, T.VariantType() if f == "event_time" else T.StringType()) for f in fields] + [T.StructField(CORRUPT, T.StringType())])
    return F.from_json(text, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def parse_messages(df: DataFrame, carry: tuple[str, ...] = ("topic", "partition", "offset", "timestamp"),
                   fields: tuple[str, ...] = tuple(PAYLOAD_FIELDS)) -> DataFrame:
    """One row per record with a non-null value: ``carry`` columns, ``parse_ok`` and typed payload ``fields``.

    ``parse_ok`` is true when the value is valid UTF-8 holding one JSON object;
    when false every payload field is null.  ``event_time`` is ISO-8601 text or
    epoch milliseconds.  The whole value is checked whichever fields are taken; fewer take less time.
    """
    text = F.col("value").cast("string")
    rows = df.where(F.col("value").isNotNull()).select(
        *carry, (F.is_valid_utf8(text) & holds_one_value(text)).alias("_whole"), payload_struct(text, fields).alias("_p"))
    ok = F.col("_whole") & F.col("_p").isNotNull() & F.col(f"_p.{CORRUPT}").isNull()
    rows = rows.select(*carry, ok.alias("parse_ok"), "_p")

    def field(name: str) -> Column:
        return F.when(F.col("parse_ok"), F.col(f"_p.{name}"))

    typed = {
        "event_id": lambda: field("event_id").try_cast("bigint"),
        "user_id": lambda: field("user_id").try_cast("bigint"),
        "event_time": lambda: instant_or_epoch_millis(field("event_time")),
        "amount": lambda: field("amount").try_cast("double"),
    }
    return evaluate_once(rows.select(*carry, "parse_ok", *[typed.get(f, lambda: field(f))().alias(f) for f in fields]))


def parsed_events(messages: DataFrame, topic: str | None = "ops-events", require: tuple[str, ...] = ()) -> DataFrame:
    """Parsed records of one topic with ``parse_ok`` and the ``require`` fields not null."""
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
    out = parse_messages(messages).where(F.col("parse_ok"))
    for c in require:
        out = out.where(F.col(c).isNotNull())
    return out


def read_topic_stream(spark: SparkSession, source: str, options: dict[str, str] | None = None,
                      path: str | None = None) -> DataFrame:
    """Subscribe to a topic as a stream.

    ``source='kafka'`` takes the usual Kafka options (``kafka.bootstrap.servers``,
    ``subscribe``, ``startingOffsets``).  Any file format instead reads record
    files with the same columns from ``path`` (a landing folder of topic segments).
    """
    reader = spark.readStream.format(source)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if source != "kafka":
        reader = reader.schema(MESSAGE_SCHEMA)
        return reader.load(path)
    return reader.load()
