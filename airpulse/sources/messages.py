"""Parsing raw gateway messages (JSON payloads) into typed readings.

The payload is parsed once with a declared schema; only messages that lack a required
field are looked at again, to tell broken JSON from a missing field. Numeric fields are read as their
JSON text and cast afterwards, so that a number sent as a quoted string still counts
and a malformed field only invalidates its own message. Each message gets either a
parsed reading or a quarantine reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("device", T.LongType()),
    T.StructField("ts", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("co2_ppm", T.StringType()),
    T.StructField("temp_c", T.StringType()),
    T.StructField("rh", T.StringType()),
])

# ISO-8601 with a zone: 'Z' or a +hh:mm offset, optional fraction of a second.
ISO_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
ISO_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][.SSSSSS][.SSS]XXX"
NUMBER_PATTERN = r"^\s*-?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"
INTEGER_PATTERN = r"^-?\d+$"

READING_COLUMNS = ["message_id", "device_id", "ts", "interval", "co2_ppm", "temperature_c",
                   "humidity_pct", "received_at", "gateway_id"]


def _number(text: Column, cast: str) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast(cast))


def parse_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed reading columns and ``reason`` (NULL for a valid message)."""
    raw = F.col(payload)
    # A generator of one element keeps the parsed payload as a column. As a plain column
    # the optimizer would copy the parsing into every expression and filter that uses it.
    df = df.select("*", F.explode_outer(F.array(F.from_json(raw, PAYLOAD_SCHEMA))).alias("_parsed"))
    p = F.col("_parsed")
    ts_text = p["ts"]
    ts = F.when(ts_text.rlike(ISO_TS_PATTERN), F.try_to_timestamp(ts_text, F.lit(ISO_TS_FORMAT)))
    co2 = _number(p["co2_ppm"], "double")
    incomplete = p["device"].isNull() | ts_text.isNull() | p["co2_ppm"].isNull()
    broken = incomplete & F.json_object_keys(raw).isNull()
    reason = (F.when(raw.isNull(), F.lit("null_payload"))
              .when(F.trim(raw) == "", F.lit("empty_payload"))
              .when(broken, F.lit("malformed_json"))
              .when(p["device"].isNull(), F.lit("missing_device"))
              .when(ts_text.isNull(), F.lit("missing_ts"))
              .when(ts.isNull(), F.lit("bad_ts"))
              .when(p["co2_ppm"].isNull(), F.lit("missing_co2"))
              .when(co2.isNull(), F.lit("bad_co2"))
              .otherwise(F.lit(None).cast("string")))
    interval_text = p["interval"]
    return df.withColumns({
        "device_id": p["device"],
        "ts": ts,
        "interval": F.when(interval_text.rlike(INTEGER_PATTERN), interval_text.try_cast("int")),
        "co2_ppm": co2,
        "temperature_c": _number(p["temp_c"], "double"),
        "humidity_pct": _number(p["rh"], "double"),
        "reason": reason,
    }).drop("_parsed")


def valid_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*READING_COLUMNS)


def quarantined_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "message_id", "received_at", "gateway_id", "payload", "reason")
