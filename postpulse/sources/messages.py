"""Decoding raw broker messages into typed posts.

Each message value should be one post as a JSON object. Decoding is strict and
never raises: a message is *good* only when its value is UTF-8 text holding
one JSON object with a non-null integer ``id`` and, where present and not
null, a ``date`` string that is an ISO-8601 instant with 'Z' or a +hh:mm /
-hh:mm offset, an integer ``retweets`` that fits 32 bits, and string
``name``, ``text``, ``country`` and ``hashtags``. Unknown fields are ignored;
missing or null fields decode to null. Anything else is *bad* and gives a row
with ``valid`` false and all post columns null.

The JSON is parsed once into a VARIANT value, whose per-field types let the
checks tell a quoted or fractional number from an integer, all with built-in
expressions on either a batch or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .posts import POST_COLUMNS, POST_SCHEMA

MESSAGE_SCHEMA = T.StructType(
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

# An ISO-8601 instant with an explicit zone: 'Z' or a +hh:mm / -hh:mm offset.
# Seconds may be missing, and fractions have up to nine digits.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})\z"

_STRING_FIELDS = ("name", "text", "country", "hashtags")
_JSON = "__json"
_VALID = "__valid"


def _kind(field: str) -> Column:
    """Type name of a JSON field: null when missing, 'VOID' when JSON null."""
    return F.schema_of_variant(F.variant_get(F.col(_JSON), f"$.{field}", "variant"))


def _absent(field: str) -> Column:
    k = _kind(field)
    return k.isNull() | (k == F.lit("VOID"))


def _one_json_value(text: Column) -> Column:
    """The JSON value of ``text``, null unless the text holds one value and nothing else.

    The parser stops at the end of a value, so the text is parsed as the only
    element of an array. Text that closes the array itself must also parse as a
    field of an object.
    """
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    alone = F.variant_get(array, "$[1]", "variant").isNull() & (~F.contains(text, F.lit("]")) | field.isNotNull())
    return F.when(alone, F.variant_get(array, "$[0]", "variant"))


def with_decoded_post(messages: DataFrame) -> DataFrame:
    """Append ``valid`` and the seven typed post columns to each message row.

    All input columns are kept, so bad messages can be set aside unchanged.
    The JSON is parsed once per message. The decoded row is emitted through a
    one-row ``inline`` generator: Catalyst never pushes a filter on generator
    output below the generator, so a later filter such as ``valid`` cannot be
    rewritten into copies of the parse placed before the decode.
    """
    text = F.col("value").cast("string")
    parsed = F.when(F.col("value").isNotNull() & F.is_valid_utf8(text), _one_json_value(text))
    staged = messages.withColumn(_JSON, parsed)

    date_text = F.variant_get(F.col(_JSON), "$.date", "string")
    date_value = F.when(_kind("date") == F.lit("STRING"), date_text)
    with_seconds = F.regexp_replace(date_value, r"T(\d{2}:\d{2})(?=[Z+-])", "T$1:00")
    date_ts = F.when(date_value.rlike(ISO_INSTANT_PATTERN), with_seconds.try_cast("timestamp"))
    retweets = F.try_variant_get(F.col(_JSON), "$.retweets", "int")

    checks = [
        F.col(_JSON).isNotNull(),
        _kind("id") == F.lit("BIGINT"),
        _absent("date") | date_ts.isNotNull(),
        _absent("retweets") | ((_kind("retweets") == F.lit("BIGINT")) & retweets.isNotNull()),
    ] + [_absent(f) | (_kind(f) == F.lit("STRING")) for f in _STRING_FIELDS]
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    checked = staged.withColumn(_VALID, F.coalesce(valid, F.lit(False)))

    values = {
        "id": F.variant_get(F.col(_JSON), "$.id", "bigint"),
        "date": date_ts,
        "retweets": retweets,
        **{f: F.variant_get(F.col(_JSON), f"$.{f}", "string") for f in _STRING_FIELDS},
    }
    post = F.struct(
        F.col(_VALID).alias("valid"),
        *[F.when(F.col(_VALID), values[f.name]).cast(f.dataType).alias(f.name) for f in POST_SCHEMA.fields],
    )
    # Input columns pass beside the generator, so unused ones are still pruned from the scan.
    return checked.select(*[F.col(c) for c in messages.columns], F.inline(F.array(post)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message: topic, partition, offset, valid, then the post.

    The topic name does not change decoding and the key is ignored.
    """
    return with_decoded_post(messages).select("topic", "partition", "offset", "valid", *POST_COLUMNS)


def good_posts(decoded: DataFrame) -> DataFrame:
    """Rows of :func:`with_decoded_post` that decoded, as typed posts plus
    their log position (partition, offset, timestamp)."""
    return decoded.where(F.col("valid")).select("partition", "offset", "timestamp", *POST_COLUMNS)


def quarantine(decoded: DataFrame) -> DataFrame:
    """Messages that did not decode, exactly as read, for inspection."""
    return decoded.where(~F.col("valid")).select("key", "value", "topic", "partition", "offset", "timestamp")


def message_decode_stats(decoded: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, good and bad rows, null values and
    offset range. One partial aggregation, so a hot partition is pre-combined
    on every executor before the shuffle."""
    return decoded.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("valid")).alias("good"),
        F.count_if(~F.col("valid")).alias("bad"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def latest_post_versions(decoded: DataFrame) -> DataFrame:
    """The post of each id's latest good message (greatest timestamp, then
    greatest offset), when it was seen and how many good messages carry the id.

    ``max`` over a (timestamp, offset, post) struct is a partial aggregate, so
    an id with very many messages is reduced map-side rather than in one task.
    """
    good = good_posts(decoded)
    latest = F.max(F.struct("timestamp", "offset", *POST_COLUMNS)).alias("latest")
    return good.groupBy("id").agg(latest, F.count(F.lit(1)).alias("messages")).select(
        *[F.col(f"latest.{c}").alias(c) for c in POST_COLUMNS],
        F.col("latest.timestamp").alias("seen_at"),
        "messages",
    )


def late_messages(decoded: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Good messages logged more than ``threshold_seconds`` after the post's
    date, with the lateness in seconds; used to size stream lateness limits."""
    from ..functions.dates import seconds_between

    lateness = seconds_between("timestamp", "date")
    return (
        good_posts(decoded)
        .where(F.col("date").isNotNull())
        .select("partition", "offset", "id", "date", "timestamp", lateness.alias("lateness_seconds"))
        .where(F.col("lateness_seconds") > F.lit(float(threshold_seconds)))
    )


# Upper bounds, in seconds, of the lateness buckets of ``lateness_profile``.
LATENESS_BUCKETS = (("within_minute", 60.0), ("within_hour", 3600.0), ("within_day", 86400.0))


def lateness_profile(decoded: DataFrame) -> DataFrame:
    """Per UTC day of the post's date: distinct good messages, how many were
    logged before the post's date (clock skew), within a minute, an hour or
    a day of it, or later, and the largest lateness in seconds.

    Copies of a message (same topic, partition and offset) count once; the
    de-duplication and the per-day counts are both partial aggregations, so
    a replayed message or a busy day is pre-combined on every executor.
    Used to choose the lateness bound of the event-time streams.
    """
    from ..functions.dates import seconds_between, utc_day

    messages = (
        decoded.where(F.col("valid") & F.col("date").isNotNull())
        .select("topic", "partition", "offset", "timestamp", "date")
        .dropDuplicates(["topic", "partition", "offset"])
        .select(utc_day("date").alias("day"), seconds_between("timestamp", "date").alias("__late"))
    )
    late = F.col("__late")
    counts = [F.count_if(late < F.lit(0.0)).alias("early")]
    lower = None
    for name, upper in LATENESS_BUCKETS:
        above = late >= F.lit(0.0) if lower is None else late > F.lit(lower)
        counts.append(F.count_if(above & (late <= F.lit(upper))).alias(name))
        lower = upper
    counts.append(F.count_if(late > F.lit(lower)).alias("later"))
    return messages.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"), *counts, F.max(late).alias("max_lateness_seconds")
    )


def set_aside_bad_messages(decoded: DataFrame, quarantine_path: str, fmt: str = "parquet") -> DataFrame:
    """Write the messages that did not decode to a quarantine table (a new
    folder) and return the good ones as typed posts with their log position."""
    quarantine(decoded).write.mode("errorifexists").format(fmt).save(quarantine_path)
    return good_posts(decoded)
