"""Declared schemas of every raw input and stored table.

Readers pass these schemas instead of inferring them, so a changed source
file fails loudly rather than silently shifting types.
"""

from pyspark.sql import types as T

LOCATION = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

MEASURES = [
    "tempAvg", "tempMax", "tempMin", "precipitation", "snowfall", "snowDepth",
    "percentDailySun", "averageWindSpeed", "maxWindSpeed", "weatherType",
]

# Measures that may not be negative once stored (unsigned in the warehouse).
UNSIGNED_MEASURES = ["precipitation", "snowfall", "snowDepth", "averageWindSpeed", "maxWindSpeed"]

HISTORICAL_SOURCE = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(m, T.IntegerType()) for m in MEASURES]
    + [
        T.StructField("location", LOCATION),
        T.StructField("elevation", T.FloatType()),
        T.StructField("name", T.StringType()),
    ]
)
HISTORICAL_COLUMNS = [f.name for f in HISTORICAL_SOURCE.fields]

STATIONS_SOURCE = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("elevation", T.FloatType()),
    T.StructField("wmo_id", T.StringType()),
])
STATION_ATTRIBUTES = ["name", "country", "state", "latitude", "longitude", "elevation", "wmo_id"]

STATION_UPDATES_SOURCE = T.StructType(
    STATIONS_SOURCE.fields + [T.StructField("delivered_at", T.TimestampType())]
)

MESSAGES_SOURCE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The 16 fields of one observation message, in wire order.
WIRE_FIELDS = ["station_id", "date"] + MEASURES + ["lat", "lon", "elevation", "name"]

STREAMED = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(m, T.IntegerType()) for m in MEASURES]
    + [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("elevation", T.FloatType()),
        T.StructField("name", T.StringType()),
        T.StructField("_kafka_offset", T.LongType()),
        T.StructField("_kafka_partition", T.IntegerType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)
STREAMED_COLUMNS = [f.name for f in STREAMED.fields]

DEAD_LETTERS = T.StructType([
    T.StructField("raw_message", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("_kafka_offset", T.LongType()),
    T.StructField("_kafka_partition", T.IntegerType()),
    T.StructField("_ingested_at", T.TimestampType()),
])

QUERY_LOG = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("query_kind", T.StringType()),
    T.StructField("databases", T.ArrayType(T.StringType())),
    T.StructField("query_duration_ms", T.LongType()),
    T.StructField("read_rows", T.LongType()),
    T.StructField("result_rows", T.LongType()),
    T.StructField("exception_code", T.IntegerType()),
    T.StructField("user", T.StringType()),
    T.StructField("query", T.StringType()),
])

JOB_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("error", T.StringType()),
])

RAW_SCHEMAS = {
    "daily_observations": HISTORICAL_SOURCE,
    "stations": STATIONS_SOURCE,
    "station_updates": STATION_UPDATES_SOURCE,
    "observation_messages": MESSAGES_SOURCE,
    "streamed_observations": STREAMED,
    "query_log": QUERY_LOG,
    "job_runs": JOB_RUNS,
}
