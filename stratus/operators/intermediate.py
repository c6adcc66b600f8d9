"""Intermediate models: metric units and the station-year aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import tenths, trim_spaces
from stratus.operators.staging import STG_OBSERVATIONS_SQL_TEMPLATE

STATION_YEAR_KEYS = [
    "station_id", "year", "country_code", "station_name", "latitude", "longitude", "elevation",
]


def observations_enriched(stg: DataFrame) -> DataFrame:
    """Staged rows in metric units with year, month and country code.

    Drops rows whose ``tempMax`` lies outside [-900, 600] tenths of a degree
    (0 always passes); other temperatures are not checked.  The name loses
    surrounding spaces and the country code is the id's first two letters.
    """
    tmax = F.col("tempMax")
    return stg.where((tmax == 0) | tmax.between(-900, 600)).select(
        "station_id",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        (F.col("tempAvg") / 10).alias("temp_avg_c"),
        (F.col("tempMax") / 10).alias("temp_max_c"),
        (F.col("tempMin") / 10).alias("temp_min_c"),
        (F.col("precipitation") / 10).alias("precipitation_mm"),
        F.col("snowfall").alias("snowfall_mm"),
        F.col("snowDepth").alias("snow_depth_mm"),
        F.col("percentDailySun").alias("pct_sun"),
        (F.col("averageWindSpeed") / 10).alias("avg_wind_ms"),
        (F.col("maxWindSpeed") / 10).alias("max_wind_ms"),
        "weatherType",
        "longitude",
        "latitude",
        "elevation",
        trim_spaces("name").alias("station_name"),
        F.substring("station_id", 1, 2).alias("country_code"),
        "source_type",
    )


def station_yearly(enriched: DataFrame) -> DataFrame:
    """One row per station, year and station attributes.

    A renamed or moved station splits into several rows.  Means and totals
    are computed from integer tenths and divided once, so the result does
    not depend on the order rows are summed in.  The aggregate is partial on
    the map side, which absorbs stations with very many rows.
    """
    n = F.count(F.lit(1))
    return enriched.groupBy(*STATION_YEAR_KEYS).agg(
        (F.sum(tenths("temp_avg_c")) / (n * 10)).alias("avg_temp_c"),
        F.max("temp_max_c").alias("max_temp_c"),
        F.min("temp_min_c").alias("min_temp_c"),
        (F.sum(tenths("precipitation_mm")) / 10).alias("total_precipitation_mm"),
        (F.sum(tenths("avg_wind_ms")) / (n * 10)).alias("avg_wind_ms"),
        F.count_if(F.col("precipitation_mm") > 1).alias("rainy_days"),
        F.count_if(F.col("snowfall_mm") > 0).alias("snowy_days"),
        F.count_if(F.col("temp_max_c") >= 35).alias("extreme_heat_days"),
        F.count_if(F.col("temp_min_c") <= -10).alias("extreme_cold_days"),
        n.alias("observation_days"),
    )


def enrich_with_stations(enriched: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the station list's country and state (as ``region``).

    A left join on ``station_id``: an unlisted station keeps its rows with
    nulls, a station listed twice doubles its rows.
    """
    dim = stations.select(
        "station_id",
        F.col("country").alias("station_country"),
        F.col("state").alias("region"),
    )
    return enriched.join(dim, "station_id", "left").select(
        *enriched.columns, "station_country", "region"
    )


# DuckDB check SQL template for observations_enriched.
OBSERVATIONS_ENRICHED_SQL_TEMPLATE = f"""
SELECT station_id, date, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       tempAvg / 10 AS temp_avg_c, tempMax / 10 AS temp_max_c, tempMin / 10 AS temp_min_c,
       precipitation / 10 AS precipitation_mm, snowfall AS snowfall_mm,
       snowDepth AS snow_depth_mm, percentDailySun AS pct_sun,
       averageWindSpeed / 10 AS avg_wind_ms, maxWindSpeed / 10 AS max_wind_ms,
       weatherType, longitude, latitude, elevation, trim(name, ' ') AS station_name,
       substring(station_id, 1, 2) AS country_code, source_type
FROM ({STG_OBSERVATIONS_SQL_TEMPLATE}) s
WHERE tempMax = 0 OR tempMax BETWEEN -900 AND 600
"""

# DuckDB check SQL template for station_yearly.
STATION_YEARLY_SQL_TEMPLATE = f"""
SELECT station_id, year, country_code, station_name, latitude, longitude, elevation,
       sum(round(temp_avg_c * 10))::BIGINT / (count(*) * 10) AS avg_temp_c,
       max(temp_max_c) AS max_temp_c, min(temp_min_c) AS min_temp_c,
       sum(round(precipitation_mm * 10))::BIGINT / 10 AS total_precipitation_mm,
       sum(round(avg_wind_ms * 10))::BIGINT / (count(*) * 10) AS avg_wind_ms,
       count(*) FILTER (WHERE precipitation_mm > 1) AS rainy_days,
       count(*) FILTER (WHERE snowfall_mm > 0) AS snowy_days,
       count(*) FILTER (WHERE temp_max_c >= 35) AS extreme_heat_days,
       count(*) FILTER (WHERE temp_min_c <= -10) AS extreme_cold_days,
       count(*) AS observation_days
FROM ({OBSERVATIONS_ENRICHED_SQL_TEMPLATE}) e
GROUP BY station_id, year, country_code, station_name, latitude, longitude, elevation
"""

# DuckDB check SQL template for enrich_with_stations.
ENRICH_WITH_STATIONS_SQL_TEMPLATE = f"""
SELECT e.*, s.country AS station_country, s.state AS region
FROM ({OBSERVATIONS_ENRICHED_SQL_TEMPLATE}) e
LEFT JOIN (SELECT station_id, country, state FROM stations
           WHERE station_id IS NOT NULL AND station_id <> '') s
  ON e.station_id = s.station_id
"""
