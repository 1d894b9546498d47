"""Encoding alerts as JSON messages and decoding alert messages into Gold rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.sources.tables import GOLD_ALERT_COLUMNS, TOTAL

#: ISO-8601 date-time: date, 'T' or space, time, optional fraction, optional Z or +hh:mm.
ISO_TS = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
#: JSON options that keep microseconds and write null fields explicitly.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """One JSON ``value`` per alert, with microsecond UTC times and explicit nulls."""
    return alerts.select(F.to_json(F.struct(*GOLD_ALERT_COLUMNS), JSON_OPTIONS).alias("value"))


def json_type(v: Column, field: str) -> Column:
    """Type name of a field of a parsed JSON object (``STRING``, ``BIGINT``, ``VOID``
    for JSON null, null when absent)."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def is_json_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _string(v: Column, field: str) -> Column:
    return F.when(json_type(v, field) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))


def _timestamp(v: Column, field: str) -> Column:
    s = _string(v, field)
    return F.when(s.rlike(ISO_TS), F.try_to_timestamp(s))


def _int(v: Column, field: str) -> Column:
    t = json_type(v, field)
    return F.when(t.isin(*_INT_TYPES), F.try_variant_get(v, f"$.{field}", "int"))


def _number_as_total(v: Column, field: str) -> Column:
    """A JSON number rounded half up to cents; null when it is not a number or
    does not fit DECIMAL(28,2)."""
    t = json_type(v, field)
    is_num = t.isin(*_INT_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return F.when(is_num, _round_half_up(F.try_variant_get(v, f"$.{field}", "string")))


def _round_half_up(text: Column) -> Column:
    # The third fraction digit alone decides, so the others can go: that leaves room for every whole digit of a total.
    exact = F.regexp_replace(text, r"^(-?[0-9]+\.[0-9]{3})[0-9]+$", "$1").try_cast("decimal(38,3)")
    # Numbers with an exponent.
    wide = F.coalesce(text.try_cast("decimal(38,18)"), text.try_cast("double").try_cast("decimal(38,6)"))
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), exact).otherwise(wide).try_cast(TOTAL)


def _list(v: Column, field: str) -> Column:
    return F.try_variant_get(v, f"$.{field}", "array<string>")


def decode_alerts(messages: DataFrame, strict: bool = True) -> DataFrame:
    """Decode ``msg_value`` JSON alerts into the ten Gold columns.

    ``strict`` (the Gold sink): adds ``__ok``, true only when the value is one
    JSON object whose ``user_id`` and ``alert_type`` are strings, whose three
    times are ISO-8601 text, ``txn_count`` an integer fitting INT and
    ``total_amount`` a number that fits. Otherwise (the quality suite) every
    missing or mistyped field is simply null. Strings are kept exactly as sent.
    """
    v = F.try_parse_json(F.col("msg_value"))
    parsed = messages.withColumn("__v", v)
    v = F.col("__v")
    cols = {
        "user_id": _string(v, "user_id"),
        "window_start": _timestamp(v, "window_start"),
        "window_end": _timestamp(v, "window_end"),
        "txn_count": _int(v, "txn_count"),
        "total_amount": _number_as_total(v, "total_amount"),
        "transaction_ids": _list(v, "transaction_ids"),
        "sources": _list(v, "sources"),
        "cities": _list(v, "cities"),
        "alert_type": _string(v, "alert_type"),
        "detected_at": _timestamp(v, "detected_at"),
    }
    obj = is_json_object(v)
    carried = [c for c in ("topic", "topic_partition", "msg_offset", "broker_ts") if c in messages.columns]
    out = parsed.select(*carried, obj.alias("__obj"),
                        *[c.alias(k) for k, c in cols.items()])
    if not strict:
        return out.where("__obj").select(*GOLD_ALERT_COLUMNS)
    required = ["user_id", "alert_type", "window_start", "window_end", "detected_at", "txn_count",
                "total_amount"]
    ok = F.col("__obj")
    for name in required:
        ok = ok & F.col(name).isNotNull()
    return out.withColumn("__ok", ok)


def gold_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where("__ok").select(*GOLD_ALERT_COLUMNS)


def quarantined(decoded: DataFrame) -> DataFrame:
    """Undecodable alert messages, kept by position only."""
    return decoded.where(~F.col("__ok")).select("topic", "topic_partition", "msg_offset")
