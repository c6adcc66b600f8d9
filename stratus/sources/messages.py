"""The observation message codec: replay, coercion, validation, encoding,
publishing and decoding.

A message is keyed ``station_id|date`` and carries one UTF-8 JSON object
with the 16 wire fields.  Decoding checks each field's JSON type with
Spark's variant functions, so malformed messages are found by built-in
expressions rather than per-row Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import strip_whitespace
from stratus.schemas import MEASURES, WIRE_FIELDS

WIRE_TEXT = ["station_id", "date", "name"]
WIRE_NUMBERS = ["lat", "lon", "elevation"]
REPLAY_COLUMNS = ["station_id", "date", *MEASURES, "lon", "lat", "elevation", "name"]


def location_columns(df: DataFrame, column: str = "location") -> tuple[Column, Column]:
    """(lon, lat) from a location column of any of the shapes sources use.

    A struct keyed ``lon``/``lat`` or ``1``/``2``, a map with those keys, or
    a list of at least two numbers (lon first).  A shorter list or any
    other shape gives nulls, which coercion turns into (0.0, 0.0).  The
    accessor is chosen from the schema, so it costs nothing per row.
    """
    from pyspark.sql import types as T

    if column not in df.columns:
        return F.lit(None).cast("double"), F.lit(None).cast("double")
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.StructType):
        names = [f.name for f in dtype.fields]
        for lon_key, lat_key in (("lon", "lat"), ("1", "2")):
            if lon_key in names and lat_key in names:
                return c.getField(lon_key).cast("double"), c.getField(lat_key).cast("double")
        if len(names) >= 2:
            return c.getField(names[0]).cast("double"), c.getField(names[1]).cast("double")
    if isinstance(dtype, T.MapType):
        lon = F.coalesce(F.try_element_at(c, F.lit("lon")), F.try_element_at(c, F.lit("1")))
        lat = F.coalesce(F.try_element_at(c, F.lit("lat")), F.try_element_at(c, F.lit("2")))
        return lon.cast("double"), lat.cast("double")
    if isinstance(dtype, T.ArrayType):
        two = F.size(c) >= 2
        return (F.when(two, F.try_element_at(c, F.lit(1))).cast("double"),
                F.when(two, F.try_element_at(c, F.lit(2))).cast("double"))
    return F.lit(None).cast("double"), F.lit(None).cast("double")


def replay_extract(
    hist_source: DataFrame,
    years: Sequence[int] | None = None,
    max_rows: int = 0,
    ordered: bool = True,
) -> DataFrame:
    """Source rows of ``min(years)..max(years)`` in date order, for replay.

    Rows with a null date are left out (the filter runs before any
    defaulting); ``max_rows`` > 0 keeps only the first rows of the order.
    Nulls stay; the date is rendered as ``yyyy-MM-dd`` text.  With
    ``ordered=False`` and no cap the global sort is skipped, for consumers
    that only need the set of rows.
    """
    df = hist_source.where(F.col("date").isNotNull())
    if years:
        lo, hi = min(years), max(years)
        df = df.where(
            F.col("date").between(F.lit(f"{lo:04d}-01-01").cast("date"), F.lit(f"{hi:04d}-12-31").cast("date"))
        )
    if ordered or (max_rows and max_rows > 0):
        df = df.orderBy("date", "station_id")
    if max_rows and max_rows > 0:
        df = df.limit(max_rows)
    lon, lat = location_columns(df)
    return df.select(
        "station_id",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        *MEASURES,
        lon.alias("lon"),
        lat.alias("lat"),
        "elevation",
        "name",
    )


def to_wire_records(replay: DataFrame, missing: str = "zero") -> DataFrame:
    """Coerce replay rows into the 16 message fields; nothing is rejected.

    Nulls take '', 0 or 0.0 and the name loses surrounding white space of
    every kind.  With ``missing="null"`` absent measures stay null instead
    of counting as 0 readings.
    """
    if missing not in ("zero", "null"):
        raise ValueError("missing must be 'zero' or 'null'")

    def measure(m: str) -> Column:
        return F.col(m).cast("int") if missing == "null" else F.coalesce(F.col(m), F.lit(0)).cast("int")

    return replay.select(
        F.coalesce(F.col("station_id"), F.lit("")).alias("station_id"),
        F.col("date"),
        *[measure(m).alias(m) for m in MEASURES],
        F.coalesce(F.col("lat"), F.lit(0.0)).cast("double").alias("lat"),
        F.coalesce(F.col("lon"), F.lit(0.0)).cast("double").alias("lon"),
        F.coalesce(F.col("elevation").cast("double"), F.lit(0.0)).alias("elevation"),
        F.coalesce(strip_whitespace("name"), F.lit("")).alias("name"),
    )


def record_is_valid() -> Column:
    """A wire record may be sent when it has an id and a weather code 0-20."""
    return (F.col("station_id") != "") & F.col("weatherType").between(0, 20)


def validate_records(records: DataFrame) -> DataFrame:
    """Wire records with a ``valid`` flag; only id and weather code are checked."""
    return records.withColumn("valid", F.coalesce(record_is_valid(), F.lit(False)))


def encode_messages(valid_records: DataFrame) -> DataFrame:
    """Messages for valid records: key ``station_id|date``, JSON value (UTF-8)."""
    return valid_records.select(
        F.encode(F.concat_ws("|", "station_id", "date"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*WIRE_FIELDS)), "UTF-8").alias("value"),
    )


def publish_replay_messages(
    spark: SparkSession,
    hist_source: DataFrame,
    sink_path: str | None,
    years: Sequence[int] | None = None,
    max_rows: int = 0,
    dry_run: bool = False,
    sink_format: str = "parquet",
    sink_options: dict[str, str] | None = None,
) -> DataFrame:
    """Replay historical years to the topic and report sent and rejected counts.

    Records flow extract -> coerce -> validate -> encode in one plan; the
    counts are collected while the messages are written.  ``sink_format``
    is any batch sink (``kafka`` with its options on a cluster, ``parquet``
    offline); a dry run writes to the ``noop`` sink and only counts.
    """
    checked = validate_records(
        to_wire_records(replay_extract(hist_source, years, max_rows, ordered=False))
    )
    obs = Observation("publish")
    checked = checked.observe(
        obs,
        F.count_if(F.col("valid")).alias("sent"),
        F.count_if(~F.col("valid")).alias("errors"),
    )
    messages = encode_messages(checked.where(F.col("valid")))
    if dry_run:
        messages.write.format("noop").mode("overwrite").save()
    else:
        if sink_path is None and sink_format != "kafka":
            raise ValueError("a sink path is required unless dry_run")
        writer = messages.write.format(sink_format).options(**(sink_options or {})).mode("append")
        writer.save() if sink_path is None else writer.save(sink_path)
    m = obs.get
    return spark.createDataFrame([(int(m.get("sent", 0)), int(m.get("errors", 0)))], "sent bigint, errors bigint")


# ---------------------------------------------------------------------------
# Decoding.

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


# Closes the text being parsed, so that whatever follows its first value shows.
_END_MARK = "end-of-message-8f1c2a"


def _is_int(f: str) -> Column:
    return F.col(f"_t_{f}").isin(*_INT_TYPES) & F.col(f"_i_{f}").isNotNull()


def _is_number(f: str) -> Column:
    kind = F.col(f"_t_{f}")
    return kind.isin(*_INT_TYPES) | kind.startswith("DECIMAL") | (kind == "DOUBLE")


def _real_date(text: Column) -> Column:
    """The date that a ``yyyy-MM-dd`` text names, or null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def decode_with_errors(messages: DataFrame, *carried: str) -> DataFrame:
    """Decoded messages with ``malformed`` and a short ``error`` reason.

    A message is malformed when its value is null, empty, not UTF-8 or not
    exactly one JSON object; when a known field has the wrong JSON type (integers must
    be JSON integers within int range, coordinates and elevation numbers,
    text fields strings); or when the date is not a real ``yyyy-MM-dd``
    date.  Absent fields and JSON nulls take 0, 0.0 or ''; unknown fields
    are ignored.  Malformed rows have null fields; bytes that are no UTF-8
    appear as U+FFFD in their text.  Columns named in ``carried`` are kept.
    """
    checked = _checked_fields(messages, *carried)
    ok = F.col("error").isNull()

    def value(col: str, spark_type: str, default) -> Column:
        return F.when(ok, F.coalesce(F.col(col).cast(spark_type), F.lit(default).cast(spark_type)))

    return checked.select(
        value("_s_station_id", "string", "").alias("station_id"),
        F.when(ok, _real_date(F.col("_s_date"))).alias("date"),
        *[value(f"_i_{m}", "int", 0).alias(m) for m in MEASURES],
        value("_d_lat", "double", 0.0).alias("lat"),
        value("_d_lon", "double", 0.0).alias("lon"),
        value("_d_elevation", "float", 0.0).alias("elevation"),
        value("_s_name", "string", "").alias("name"),
        "partition",
        "offset",
        "raw_message",
        *carried,
        (~ok).alias("malformed"),
        "error",
    )


def _checked_fields(messages: DataFrame, *carried: str) -> DataFrame:
    """Each field's JSON type and typed value, and the first ``error`` of each message.

    The JSON is parsed once into a variant; each field's value and JSON
    type are then extracted once in their own projection, and the checks
    and typed columns are built from those.
    """
    text = F.coalesce(F.col("value").cast("string"), F.lit(""))
    raw = F.make_valid_utf8(text)
    # The value is parsed as the first of two array elements: text after it
    # would change the array.  The condition always holds, but differs between tasks
    # as far as the optimizer knows, which so can't copy the parse into every later use.
    array = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f',"{_END_MARK}"]')))
    array = F.when(F.spark_partition_id() >= 0, array)
    parsed = messages.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        raw.alias("raw_message"),
        F.is_valid_utf8(text).alias("_utf8"),
        array.alias("_array"),
        *carried,
    )
    v = F.variant_get("_array", "$[0]", "variant")
    alone = F.try_variant_get("_array", "$[1]", "string") == _END_MARK
    fields = [*WIRE_TEXT, *MEASURES, *WIRE_NUMBERS]
    extracted = parsed.select(
        "partition",
        "offset",
        "raw_message",
        *carried,
        (F.col("_utf8") & F.coalesce(F.schema_of_variant(v).startswith("OBJECT<") & alone, F.lit(False))).alias("_object"),
        *[F.variant_get("_array", f"$[0].{f}", "variant").alias(f"_j_{f}") for f in fields],
    )
    typed_fields = extracted.select(
        "partition",
        "offset",
        "raw_message",
        *carried,
        "_object",
        *[F.coalesce(F.schema_of_variant(F.col(f"_j_{f}")), F.lit("VOID")).alias(f"_t_{f}") for f in fields],
        *[F.try_variant_get(F.col(f"_j_{f}"), "$", "string").alias(f"_s_{f}") for f in WIRE_TEXT],
        *[F.try_variant_get(F.col(f"_j_{f}"), "$", "int").alias(f"_i_{f}") for f in MEASURES],
        *[F.try_variant_get(F.col(f"_j_{f}"), "$", "double").alias(f"_d_{f}") for f in WIRE_NUMBERS],
    )

    def t(f: str) -> Column:
        return F.col(f"_t_{f}")

    errors: list[tuple[Column, str]] = [(~F.col("_object"), "not a JSON object")]
    for f in WIRE_TEXT:
        errors.append(((t(f) != "VOID") & (t(f) != "STRING"), f"{f} is not a string"))
    for f in MEASURES:
        errors.append(((t(f) != "VOID") & ~_is_int(f), f"{f} is not an int"))
    for f in WIRE_NUMBERS:
        errors.append(((t(f) != "VOID") & ~_is_number(f), f"{f} is not a number"))
    errors.append((_real_date(F.col("_s_date")).isNull(), "date is not a yyyy-MM-dd date"))

    error = F.lit(None).cast("string")
    for cond, text in reversed(errors):
        error = F.when(F.coalesce(cond, F.lit(True)), F.lit(text)).otherwise(error)
    return typed_fields.withColumn("error", error)


def recovered_messages(messages: DataFrame) -> DataFrame:
    """The malformed messages that can be saved, as landed rows without a landing time.

    The value must be one JSON object.  A station or date that it doesn't tell comes from the
    message key, ``station|yyyy-MM-dd``; any other unreadable field counts as absent.
    """
    fields = _checked_fields(messages, "key")
    key = F.col("key").cast("string")
    key = F.when(F.is_valid_utf8(key), key)
    key_date = _real_date(F.substring_index(key, "|", -1))
    key_station = F.when(key_date.isNotNull(), F.nullif(F.regexp_extract(key, r"(?s)^(.+)\|", 1), F.lit("")))
    text = lambda f: F.when(F.col(f"_t_{f}") == "STRING", F.col(f"_s_{f}"))
    number = lambda f: F.coalesce(F.when(_is_number(f), F.col(f"_d_{f}")), F.lit(0.0))
    rows = fields.select(
        (F.col("_object") & F.col("error").isNotNull()).alias("_broken"),
        F.coalesce(F.nullif(text("station_id"), F.lit("")), key_station).alias("station_id"),
        F.coalesce(_real_date(text("date")), F.when(key_station.isNotNull(), key_date)).alias("date"),
        *[F.coalesce(F.when(_is_int(m), F.col(f"_i_{m}")), F.lit(0)).alias(m) for m in MEASURES],
        number("lat").alias("lat"),
        number("lon").alias("lon"),
        number("elevation").cast("float").alias("elevation"),
        F.coalesce(text("name"), F.lit("")).alias("name"),
        F.col("offset").alias("_kafka_offset"),
        F.col("partition").alias("_kafka_partition"),
    )
    # As in the decoder, a condition that the optimizer can't fold keeps the filter above the parse.
    saved = F.col("_broken") & F.col("station_id").isNotNull() & F.col("date").isNotNull()
    return rows.where(F.when(F.spark_partition_id() >= 0, saved)).drop("_broken")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed observation fields per message plus a ``malformed`` flag."""
    return decode_with_errors(messages).drop("error")


def route_dead_letters(messages: DataFrame) -> DataFrame:
    """The malformed messages as dead letters: raw text, reason and position."""
    return decode_with_errors(messages).where(F.col("malformed")).select(
        "raw_message",
        "error",
        F.col("offset").alias("_kafka_offset"),
        F.col("partition").alias("_kafka_partition"),
    )


# ---------------------------------------------------------------------------
# DuckDB check SQL over the raw ``daily_observations`` view.

_MEASURES_SQL = ", ".join(MEASURES)

REPLAY_EXTRACT_SQL = f"""
SELECT station_id, strftime(date, '%Y-%m-%d') AS date, {_MEASURES_SQL},
       location.lon AS lon, location.lat AS lat, elevation, name
FROM daily_observations WHERE date IS NOT NULL
ORDER BY date, station_id
"""

# Leading or trailing white space as Python's str.isspace() defines it.
_WS_SQL = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"

TO_WIRE_RECORDS_SQL = f"""
SELECT coalesce(station_id, '') AS station_id, date,
       {", ".join(f"coalesce({m}, 0) AS {m}" for m in MEASURES)},
       coalesce(lat, 0.0)::DOUBLE AS lat, coalesce(lon, 0.0)::DOUBLE AS lon,
       coalesce(elevation::DOUBLE, 0.0) AS elevation,
       coalesce(regexp_replace(name, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '') AS name
FROM ({REPLAY_EXTRACT_SQL}) r
"""

VALIDATE_RECORDS_SQL = f"""
SELECT *, coalesce(station_id <> '' AND weatherType BETWEEN 0 AND 20, false) AS valid
FROM ({TO_WIRE_RECORDS_SQL}) w
"""
