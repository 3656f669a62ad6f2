"""Decoding and encoding of device usage messages and telemetry lines.

A message value is one UTF-8 JSON object with ``bytes``, ``timestamp``,
``app``, ``id`` and ``antenna_id``. Decoding is typed by the JSON token, not
coerced: an integer ``timestamp`` is epoch seconds, a string ``timestamp`` only
counts when it is ISO-8601 with a zone, ``bytes`` must be a JSON integer and
the three names must be JSON strings. A field of the wrong type decodes to null
while the other fields are kept; a value that is not a JSON object decodes to
all nulls.

The value is parsed once into a Spark VARIANT, whose per-field type is then
inspected with ``schema_of_variant``. Everything stays JVM-side.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 date-time that carries a zone (Z or a numeric offset).
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Largest magnitude of epoch seconds that Spark's microsecond timestamps hold.
MAX_EPOCH_SECONDS = 9_223_372_036_854

# Accepted event times for validation: [2000-01-01, 2100-01-01) UTC.
VALID_FROM = "2000-01-01 00:00:00"
VALID_UNTIL = "2100-01-01 00:00:00"

TRAFFIC_FIELDS = ["bytes", "timestamp", "app", "id", "antenna_id"]
# The key under which some devices send the time.
MISSPELLED_TIMESTAMP = "timestmap"
# The same range as above for devices that send milliseconds.
VALID_MILLIS = (946_684_800_000, 4_102_444_800_000)


def as_text(value: str | Column) -> Column:
    """Binary value as text; a value that is not valid UTF-8 becomes null."""
    c = F.col(value) if isinstance(value, str) else value
    text = c.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$[0].{name}", "variant")


def _is_integer(kind: Column) -> Column:
    """A JSON integer: stored as an integer type, or as a scale-0 decimal when beyond 64 bits.

    Shorter scale-0 decimals are fractions such as ``12.0``.
    """
    return kind.isin(*INTEGER_KINDS) | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$")


def _int_or_null(field: Column, kind: Column) -> Column:
    """The integer as BIGINT; null for other types and for integers beyond 64 bits."""
    return F.when(_is_integer(kind), F.try_variant_get(field, "$", "bigint"))


def _string_or_null(field: Column, kind: Column) -> Column:
    return F.when(kind == "STRING", F.try_variant_get(field, "$", "string"))


def _epoch_seconds(seconds: Column) -> Column:
    return F.when(F.abs(seconds) <= MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds))


def observed(df: DataFrame, label: str, *metrics: Column) -> DataFrame:
    """Attach named row metrics (reported with each action or micro-batch).

    The metrics node also stops the optimizer from pushing later filters into
    the decoding projections below it, which would otherwise inline the JSON
    parse into every filter predicate and evaluate it many times per row.
    """
    return df.observe(f"{label}_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"), *metrics)


def _typed_fields(df: DataFrame, text: Column, names: list[str]) -> tuple[DataFrame, list[str]]:
    """Add the parsed object ``_v``, each field as a VARIANT and its JSON type ``_k_<name>``.

    Each step is its own projection over the previous one's columns, so the
    JSON text is parsed once per row: the optimizer does not inline a costly
    expression into several references when it collapses projections.
    """
    keep = df.columns
    # The parser ignores whatever follows the first JSON value. Inside a list closed by a 0, the text
    # must be that one value for the 0 to come second. If it opens with a brace, it is an object.
    listed = F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))))
    df = df.select(*keep, listed.alias("_l"))
    df = df.select(*keep, F.when(F.try_variant_get("_l", "$[1]", "string") == "0", F.col("_l")).alias("_v"))
    df = df.select(*keep, "_v", *[_field(F.col("_v"), n).alias(f"_f_{n}") for n in names])
    df = df.select(*keep, "_v", *[f"_f_{n}" for n in names],
                   *[F.schema_of_variant(f"_f_{n}").alias(f"_k_{n}") for n in names])
    return observed(df, "json", F.count("_v").alias("objects")), keep


def _with_time_parts(df: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``_ts_int`` / ``_ts_str``: the timestamp field read as integer or as string, by its type."""
    f, k = F.col("_f_timestamp"), F.col("_k_timestamp")
    cols = [c for c in df.columns if c not in keep]
    return df.select(*keep, *cols, _int_or_null(f, k).alias("_ts_int"), _string_or_null(f, k).alias("_ts_str"))


def _repaired(df: DataFrame) -> DataFrame:
    """Time under its misspelled key, and time and bytes sent as a string of digits, as if sent correctly."""
    misspelled = F.col("_k_timestamp").isNull() | (F.col("_k_timestamp") == "VOID")
    df = df.withColumn("_f_timestamp", F.when(misspelled, F.col(f"_f_{MISSPELLED_TIMESTAMP}")).otherwise(F.col("_f_timestamp")))
    df = df.withColumn("_k_timestamp", F.schema_of_variant("_f_timestamp"))
    names = ["timestamp", "bytes"]
    text = {n: _string_or_null(F.col(f"_f_{n}"), F.col(f"_k_{n}")) for n in names}
    # JSON numbers have no leading zeros.
    number = {n: F.when(text[n].rlike(r"\A-?[0-9]+\z"), F.regexp_replace(text[n], r"\A(-?)0+(?=[0-9])", "$1")) for n in names}
    df = df.withColumns({f"_f_{n}": F.coalesce(F.try_parse_json(number[n]), F.col(f"_f_{n}")) for n in names})
    return df.withColumns({f"_k_{n}": F.schema_of_variant(f"_f_{n}") for n in names})


def _traffic_columns(millis: bool = False) -> list[Column]:
    f = {n: F.col(f"_f_{n}") for n in TRAFFIC_FIELDS}
    k = {n: F.col(f"_k_{n}") for n in TRAFFIC_FIELDS}
    as_int, as_str = F.col("_ts_int"), F.col("_ts_str")
    iso = F.coalesce(as_str.rlike(ISO_WITH_ZONE), F.lit(False))
    ts = F.when(as_int.isNotNull(), _epoch_seconds(as_int)).when(iso, F.try_to_timestamp(as_str))
    if millis:
        sent_millis = (as_int >= VALID_MILLIS[0]) & (as_int < VALID_MILLIS[1])
        ts = F.when(sent_millis, F.timestamp_millis(as_int)).otherwise(ts)

    def present(n):
        return k[n].isNotNull() & (k[n] != "VOID")

    def is_string(n):
        return ~present(n) | (k[n] == "STRING")

    ts_ok = ~present("timestamp") | _is_integer(k["timestamp"]) | iso
    types_ok = ts_ok & (~present("bytes") | _is_integer(k["bytes"])) & is_string("id") \
        & is_string("antenna_id") & is_string("app")
    return [
        ts.alias("timestamp"),
        _string_or_null(f["id"], k["id"]).alias("id"),
        _string_or_null(f["antenna_id"], k["antenna_id"]).alias("antenna_id"),
        _int_or_null(f["bytes"], k["bytes"]).alias("bytes"),
        _string_or_null(f["app"], k["app"]).alias("app"),
        F.col("_v").isNotNull().alias("is_object"),
        types_ok.alias("types_ok"),
        present("timestamp").alias("has_timestamp"),
        present("id").alias("has_id"),
    ]


def with_decoded(messages: DataFrame, value: str = "value", repair: bool = False) -> DataFrame:
    """Messages plus a ``decoded`` struct and the ``reason`` a message is rejected (null if accepted).

    ``decoded`` holds timestamp, id, antenna_id, bytes, app (null when absent
    or ill-typed), ``is_object``, ``types_ok`` (every present non-null field
    has an acceptable type) and ``has_timestamp`` / ``has_id``.

    With ``repair``, known device faults are put right first: the misspelled key
    ``timestmap``, digits sent as a string, and times in milliseconds.
    """
    df, keep = _typed_fields(messages, as_text(value), TRAFFIC_FIELDS + ([MISSPELLED_TIMESTAMP] if repair else []))
    if repair:
        df = _repaired(df)
    df = _with_time_parts(df, keep).select(*keep, F.struct(*_traffic_columns(millis=repair)).alias("decoded"))
    df = df.select(*keep, "decoded", reject_reason(F.col("decoded")).alias("reason"))
    return observed(df, "validated", F.count("reason").alias("rejected"))


def parse_traffic(messages: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One traffic row (timestamp, id, antenna_id, bytes, app) per message, bad input as nulls.

    ``keep`` names message columns to carry along in front of the traffic columns.
    """
    keep = keep or []
    df, _ = _typed_fields(messages.select(*keep, value), as_text(value), TRAFFIC_FIELDS)
    df = _with_time_parts(df, keep)
    return observed(df.select(*keep, *_traffic_columns()[:5]), "decoded")


def reject_reason(decoded: Column) -> Column:
    """First failing check of a decoded message, or null when it is accepted.

    Order: malformed, missing_timestamp, missing_id, out_of_range.
    """
    ts = decoded["timestamp"]
    in_range = (ts >= F.lit(VALID_FROM).cast("timestamp")) & (ts < F.lit(VALID_UNTIL).cast("timestamp"))
    return (F.when(~decoded["is_object"] | ~decoded["types_ok"], F.lit("malformed"))
            .when(~decoded["has_timestamp"], F.lit("missing_timestamp"))
            .when(~decoded["has_id"], F.lit("missing_id"))
            .when(ts.isNull() | ~in_range, F.lit("out_of_range")))


def encode_traffic(traffic: DataFrame) -> DataFrame:
    """Compact JSON message per traffic row; null columns are left out, time is epoch seconds."""
    body = F.struct(
        F.col("bytes").alias("bytes"),
        F.unix_seconds(F.col("timestamp")).alias("timestamp"),
        F.col("app").alias("app"),
        F.col("id").alias("id"),
        F.col("antenna_id").alias("antenna_id"),
    )
    return traffic.select(F.to_json(body, {"ignoreNullFields": "true"}).alias("value"))


TELEMETRY_FIELDS = ["timestamp", "id", "metric", "value"]


def decode_telemetry(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines plus decoded ``timestamp``, ``id``, ``metric``, ``value`` and ``is_object``.

    ``value`` and ``timestamp`` must be JSON integers (timestamp in epoch
    seconds), ``id`` and ``metric`` JSON strings; anything else is null. A line
    that is not a JSON object gives four nulls.
    """
    df, keep = _typed_fields(lines, F.col(line), TELEMETRY_FIELDS)
    f = {n: F.col(f"_f_{n}") for n in TELEMETRY_FIELDS}
    k = {n: F.col(f"_k_{n}") for n in TELEMETRY_FIELDS}
    return observed(df.select(*keep,
                     _epoch_seconds(_int_or_null(f["timestamp"], k["timestamp"])).alias("timestamp"),
                     _string_or_null(f["id"], k["id"]).alias("id"),
                     _string_or_null(f["metric"], k["metric"]).alias("metric"),
                     _int_or_null(f["value"], k["value"]).alias("value"),
                     F.col("_v").isNotNull().alias("is_object")), "telemetry")
