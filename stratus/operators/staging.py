"""Staging models: the union of both observation sources and the station list."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import as_utc_datetime, trim_spaces
from stratus.schemas import HISTORICAL_COLUMNS, MEASURES

_FLAT = ["station_id", "date", *MEASURES]

# Staging keeps observations from this day on.
STAGING_FIRST_DATE = _dt.date(1900, 1, 1)


def observations_all(hist: DataFrame, stream: DataFrame) -> DataFrame:
    """Every historical and landed row in the historical table's shape.

    ``hist`` is the normalized historical table; streamed rows get their
    coordinates packed as ``location = (lon, lat)`` and lose the topic
    bookkeeping columns.  Nothing is filtered or deduplicated.
    """
    streamed = stream.select(
        *_FLAT,
        F.struct(F.col("lon").alias("lon"), F.col("lat").alias("lat")).alias("location"),
        "elevation",
        "name",
    )
    return hist.select(*HISTORICAL_COLUMNS).unionByName(streamed)


def stg_observations(hist: DataFrame, stream: DataFrame, as_of) -> DataFrame:
    """Both sources with flat coordinates and a ``source_type`` tag.

    Keeps dates from 1900-01-01 up to the day of ``as_of``; repeated rows
    and station-days present in both sources all stay.  The date filter is
    applied in each branch so it reaches both Parquet scans.
    """
    as_of_date = as_utc_datetime(as_of).date()
    keep = F.col("date").between(F.lit(STAGING_FIRST_DATE), F.lit(as_of_date))
    tail = ["elevation", "name"]
    hist_keep = keep
    if "year" in hist.columns:
        # A stored, year-partitioned table prunes partitions on this.
        hist_keep = hist_keep & F.col("year").between(STAGING_FIRST_DATE.year, as_of_date.year)
    historical = hist.where(hist_keep).select(
        *_FLAT,
        F.col("location.lon").alias("longitude"),
        F.col("location.lat").alias("latitude"),
        *tail,
        F.lit("historical").alias("source_type"),
    )
    streaming = stream.where(keep).select(
        *_FLAT,
        F.col("lon").alias("longitude"),
        F.col("lat").alias("latitude"),
        *tail,
        F.lit("streaming").alias("source_type"),
    )
    return historical.unionByName(streaming)


def stg_stations(stations: DataFrame) -> DataFrame:
    """The loaded station table with ``id`` renamed and the name trimmed.

    Rows with a null or empty id are dropped; repeated ids stay.  Only
    U+0020 spaces are trimmed from the name.
    """
    return stations.where(F.col("id").isNotNull() & (F.col("id") != "")).select(
        F.col("id").alias("station_id"),
        trim_spaces("name").alias("station_name"),
        "country",
        "state",
        "latitude",
        "longitude",
        "elevation",
        "wmo_id",
        "loaded_at",
    )


# DuckDB check SQL for the normalized historical table H over the raw
# ``daily_observations`` view.
HISTORICAL_TABLE_SQL = """
SELECT coalesce(station_id, '') AS station_id,
       coalesce(date, DATE '1970-01-01') AS date,
       coalesce(tempAvg, 0) AS tempAvg, coalesce(tempMax, 0) AS tempMax,
       coalesce(tempMin, 0) AS tempMin, coalesce(precipitation, 0) AS precipitation,
       coalesce(snowfall, 0) AS snowfall, coalesce(snowDepth, 0) AS snowDepth,
       coalesce(percentDailySun, 0) AS percentDailySun,
       coalesce(averageWindSpeed, 0) AS averageWindSpeed,
       coalesce(maxWindSpeed, 0) AS maxWindSpeed, coalesce(weatherType, 0) AS weatherType,
       struct_pack(lon := coalesce(location.lon, 0.0)::DOUBLE,
                   lat := coalesce(location.lat, 0.0)::DOUBLE) AS location,
       coalesce(elevation, 0.0)::FLOAT AS elevation,
       coalesce(name, '') AS name,
       year(coalesce(date, DATE '1970-01-01'))::INTEGER AS year
FROM daily_observations
WHERE coalesce(precipitation, 0) >= 0 AND coalesce(snowfall, 0) >= 0
  AND coalesce(snowDepth, 0) >= 0 AND coalesce(averageWindSpeed, 0) >= 0
  AND coalesce(maxWindSpeed, 0) >= 0
  AND coalesce(percentDailySun, 0) BETWEEN 0 AND 255
  AND coalesce(weatherType, 0) BETWEEN 0 AND 20
"""

_FLAT_SQL = (
    "station_id, date, tempAvg, tempMax, tempMin, precipitation, snowfall, snowDepth, "
    "percentDailySun, averageWindSpeed, maxWindSpeed, weatherType"
)

# DuckDB check SQL for observations_all.
OBSERVATIONS_ALL_SQL = f"""
WITH h AS ({HISTORICAL_TABLE_SQL})
SELECT {_FLAT_SQL}, location, elevation, name FROM h
UNION ALL
SELECT {_FLAT_SQL}, struct_pack(lon := lon, lat := lat) AS location, elevation, name
FROM streamed_observations
"""

# DuckDB check SQL template for stg_observations; ``{as_of_date}`` is the
# calendar day of the reporting instant.
STG_OBSERVATIONS_SQL_TEMPLATE = f"""
SELECT {_FLAT_SQL}, location.lon AS longitude, location.lat AS latitude, elevation, name,
       'historical' AS source_type
FROM ({HISTORICAL_TABLE_SQL}) h
WHERE date BETWEEN DATE '1900-01-01' AND DATE '{{as_of_date}}'
UNION ALL
SELECT {_FLAT_SQL}, lon AS longitude, lat AS latitude, elevation, name, 'streaming' AS source_type
FROM streamed_observations
WHERE date BETWEEN DATE '1900-01-01' AND DATE '{{as_of_date}}'
"""

# DuckDB check SQL template for stg_stations over the raw ``stations`` view;
# ``{as_of}`` is the load time.
STG_STATIONS_SQL_TEMPLATE = """
SELECT station_id, trim(name, ' ') AS station_name, country, state, latitude, longitude,
       elevation, wmo_id, TIMESTAMPTZ '{as_of}+00' AS loaded_at
FROM stations
WHERE station_id IS NOT NULL AND station_id <> ''
"""
