"""Parsing raw lines and topic records into typed rows.

Strict parsing keeps well-formed records and sends the rest, with a reason,
to a quarantine output; it never fails the job.  Lenient parsing keeps every
record and leaves null in each field that does not parse.  Both cut
payloads with ``split_fields`` (leading and inner empty fields kept,
trailing ones dropped).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.functions.numbers import decimal_text_to_double, integer_text_to_long
from keyflux.functions.text import COMMA, SPACE, split_fields

RECORD_KEY = ["topic", "part_no", "msg_offset"]

# Quarantine reasons, in the order they are tested.
NULL_PAYLOAD = "null payload"
TOO_FEW_FIELDS = "fewer than 3 fields"
BAD_TIMESTAMP = "field 2 is not an integer"
BAD_TEMPERATURE = "field 3 is not a number"
NOT_RECORD_TEXT = "not a reading in record text"


def distinct_records(messages: DataFrame, key=RECORD_KEY) -> DataFrame:
    """One row per topic record: landed copies share ``(topic, part_no, msg_offset)``.

    Works on batches and on streams (where it keeps state per record key).
    """
    return messages.dropDuplicates(list(key))


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def parse_reading_fields(payload: Column, delimiter: str = COMMA) -> dict[str, Column]:
    """Typed columns of an ``id,ts_ms,temperature`` payload, plus the reject reason."""
    fields = split_fields(payload, delimiter)
    n = F.size(fields)
    f1, f2, f3 = _field(fields, 0), _field(fields, 1), _field(fields, 2)
    ts = integer_text_to_long(f2)
    temp = decimal_text_to_double(F.trim(f3))
    reason = (
        F.when(payload.isNull(), F.lit(NULL_PAYLOAD))
        .when(n < 3, F.lit(TOO_FEW_FIELDS))
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
        .when(temp.isNull(), F.lit(BAD_TEMPERATURE))
    )
    return {"fields": fields, "id": f1, "ts_ms": ts, "temperature": temp, "reason": reason}


def parse_readings_checked(records: DataFrame, payload_col: str = "payload", delimiter: str = COMMA) -> DataFrame:
    """Every record with typed ``id, ts_ms, temperature`` and ``reason`` (null when valid)."""
    p = parse_reading_fields(F.col(payload_col), delimiter)
    return records.select(
        "*",
        p["id"].alias("id"),
        p["ts_ms"].alias("ts_ms"),
        p["temperature"].alias("temperature"),
        p["reason"].alias("reason"),
    )


def valid_readings(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).drop("reason")


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def parse_readings_lenient(records: DataFrame, payload_col: str = "payload", delimiter: str = COMMA) -> DataFrame:
    """Every record with each field typed or null, and ``valid`` when all three parse.

    An empty payload is one empty field, so its id is an empty text; one of
    delimiters only has no fields.
    """
    fields = split_fields(F.col(payload_col), delimiter)
    f1, f2, f3 = _field(fields, 0), _field(fields, 1), _field(fields, 2)
    ts = integer_text_to_long(f2)
    temp = decimal_text_to_double(F.trim(f3))
    return records.select(
        "*",
        f1.alias("id"),
        ts.alias("ts_ms"),
        temp.alias("temperature"),
        (f1.isNotNull() & ts.isNotNull() & temp.isNotNull()).alias("valid"),
    )


RECORD_TEXT = r"(?s)^SensorReading\{id='(.*)', timestamp=([^,]*), temperature=([^,]*)\}\z"
SECONDS_BELOW = 10**11  # smaller times are in epoch seconds, others in milliseconds


def parse_mixed_readings(records: DataFrame, text_topic: str = "sensor-text") -> DataFrame:
    """Every record with ``id, ts_ms, temperature`` and ``reason`` (null when valid), whatever its format and time unit.

    Records of ``text_topic`` are in record-text form, all others are CSV, of which
    the first three fields count.  The id is kept as it is.
    """
    payload, is_text = F.col("payload"), F.col("topic") == text_topic
    text = F.when(payload.rlike(RECORD_TEXT), F.array(*[F.regexp_extract(payload, RECORD_TEXT, n) for n in (1, 2, 3)]))
    csv = F.split(payload, COMMA, -1)
    parts = records.withColumn("__f", F.when(is_text, text).otherwise(F.when(F.size(csv) >= 3, csv)))
    time = integer_text_to_long(F.get("__f", F.lit(1)))
    in_ms = F.when(time.between(1 - SECONDS_BELOW, SECONDS_BELOW - 1), time * 1000).otherwise(time)
    value = decimal_text_to_double(F.trim(F.get("__f", F.lit(2))))
    reason = (F.when(payload.isNull(), NULL_PAYLOAD).when(F.col("__f").isNull() & is_text, NOT_RECORD_TEXT)
              .when(F.col("__f").isNull(), TOO_FEW_FIELDS).when(time.isNull(), BAD_TIMESTAMP).when(value.isNull(), BAD_TEMPERATURE))
    return parts.select(*records.columns, F.get("__f", F.lit(0)).alias("id"), in_ms.alias("ts_ms"), value.alias("temperature"),
                        reason.alias("reason"))


def parse_members(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``id name dept`` lines cut at single spaces; lines with < 3 tokens get a reason."""
    toks = split_fields(F.col(line_col), SPACE)
    return lines.select(
        "*",
        _field(toks, 0).alias("id"),
        _field(toks, 1).alias("name"),
        _field(toks, 2).alias("dept"),
        F.when(F.size(toks) < 3, F.lit(TOO_FEW_FIELDS)).alias("reason"),
    )
