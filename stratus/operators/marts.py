"""Mart models built on the station-year aggregate and the raw sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import as_utc_datetime, round_half_even, tenths
from stratus.operators.intermediate import (
    OBSERVATIONS_ENRICHED_SQL_TEMPLATE,
    STATION_YEARLY_SQL_TEMPLATE,
)
from stratus.operators.staging import HISTORICAL_TABLE_SQL


def global_temperature_yearly(yearly: DataFrame, as_of) -> DataFrame:
    """Per year from 1900: unweighted means over station-year rows.

    Temperatures are rounded half to even to 2 decimals and rain to 1; a
    station split over several station-year rows counts once per row in the
    means but once in ``station_count``.  Maximum, minimum and rain are whole
    tenths, so their means are summed as integers and divided once.
    """
    n = F.count(F.lit(1))
    return (
        yearly.where(F.col("year") >= 1900)
        .groupBy("year")
        .agg(
            F.countDistinct("station_id").alias("station_count"),
            round_half_even(F.avg("avg_temp_c"), 2).alias("global_avg_temp_c"),
            round_half_even(F.sum(tenths("max_temp_c")) / (n * 10), 2).alias("global_avg_max_temp_c"),
            round_half_even(F.sum(tenths("min_temp_c")) / (n * 10), 2).alias("global_avg_min_temp_c"),
            round_half_even(F.sum(tenths("total_precipitation_mm")) / (n * 10), 1).alias(
                "avg_precipitation_mm"
            ),
            F.sum("observation_days").alias("total_observations"),
        )
        .withColumn("updated_at", F.lit(as_utc_datetime(as_of)))
    )


def extreme_weather_events(enriched: DataFrame) -> DataFrame:
    """Rows meeting an extreme-weather rule, labelled by the first rule met.

    Rules in order: maximum >= 45 C, minimum <= -30 C, rain >= 100 mm,
    snowfall >= 300 mm, weather code 10 (tornado).
    """
    rules = [
        (F.col("temp_max_c") >= 45, "extreme_heat"),
        (F.col("temp_min_c") <= -30, "extreme_cold"),
        (F.col("precipitation_mm") >= 100, "heavy_rain"),
        (F.col("snowfall_mm") >= 300, "heavy_snow"),
        (F.col("weatherType") == 10, "tornado"),
    ]
    label = F.lit("other")
    for cond, name in reversed(rules):
        label = F.when(cond, F.lit(name)).otherwise(label)
    any_rule = rules[0][0]
    for cond, _ in rules[1:]:
        any_rule = any_rule | cond
    return enriched.where(any_rule).select(
        "station_id", "date", "year", "country_code", "station_name", "latitude", "longitude",
        "temp_max_c", "temp_min_c", "precipitation_mm", "snowfall_mm", "weatherType",
        label.alias("event_type"),
    )


HOTTEST_KEYS = ["station_id", "station_name", "country_code", "latitude", "longitude", "elevation"]


def hottest_station_stats(yearly: DataFrame, min_days: int = 100) -> DataFrame:
    """All-time statistics per station and attributes over well-observed years."""
    return (
        yearly.where(F.col("observation_days") >= min_days)
        .groupBy(*HOTTEST_KEYS)
        .agg(
            F.max("max_temp_c").alias("all_time_max_temp_c"),
            F.min("min_temp_c").alias("all_time_min_temp_c"),
            F.avg("avg_temp_c").alias("avg_annual_temp_c"),
            F.count(F.lit(1)).alias("years_of_data"),
        )
    )


def top_hottest_stations(yearly: DataFrame, min_days: int = 100, k: int | None = 500) -> DataFrame:
    """The ``k`` hottest stations by all-time maximum (``k=None`` keeps all).

    Uses station-year rows with at least ``min_days`` rows; ties at the cut
    fall to the remaining columns in ascending order.
    """
    stats = hottest_station_stats(yearly, min_days)
    if k is None:
        return stats
    order = [F.desc("all_time_max_temp_c")] + [
        F.asc(c) for c in HOTTEST_KEYS + ["all_time_min_temp_c", "avg_annual_temp_c", "years_of_data"]
    ]
    return stats.orderBy(*order).limit(k)


def precipitation_by_country(yearly: DataFrame, min_days: int = 30) -> DataFrame:
    """Yearly rain per country from station-years with ``min_days`` rows.

    The total is truncated to whole millimetres; the means are rounded half
    to even to one decimal.  Totals are summed as integer tenths so the
    truncation sees the exact value.
    """
    n = F.count(F.lit(1))
    total_tenths = F.sum(tenths("total_precipitation_mm"))
    return (
        yearly.where((F.col("country_code") != "") & (F.col("observation_days") >= min_days))
        .groupBy("country_code", "year")
        .agg(
            F.countDistinct("station_id").alias("station_count"),
            round_half_even(total_tenths / (n * 10), 1).alias("avg_precipitation_mm"),
            (total_tenths / F.lit(10)).cast("long").alias("country_total_precipitation_mm"),
            round_half_even(F.sum("rainy_days") / n, 1).alias("avg_rainy_days"),
        )
    )


def ingestion_metrics(hist: DataFrame, stream: DataFrame, as_of) -> DataFrame:
    """One row per raw source: rows, date range, distinct years, last update.

    ``updated_at`` is ``as_of`` for the historical table and the latest
    ingest time for the stream; an empty source gives nulls.
    """
    historical = source_metrics(hist, "historical", F.lit(as_utc_datetime(as_of)), as_of)
    return historical.unionByName(source_metrics(stream, "streaming", F.max("_ingested_at"), as_of))


def source_metrics(df: DataFrame, source: str, updated: Column, as_of) -> DataFrame:
    """The metrics row of one raw source, last updated at ``updated``."""
    rows = F.count(F.lit(1))
    return df.agg(
        F.lit(as_utc_datetime(as_of)).alias("metric_time"),
        F.lit(source).alias("source_type"),
        rows.alias("total_rows"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        F.countDistinct(F.year("date")).alias("year_count"),
        F.when(rows > 0, updated).alias("updated_at"),
    )


# DuckDB check SQL template for global_temperature_yearly.
GLOBAL_TEMPERATURE_YEARLY_SQL_TEMPLATE = f"""
SELECT year, count(DISTINCT station_id) AS station_count,
       round_even(CAST(CAST((avg(avg_temp_c)) AS VARCHAR) AS DECIMAL(38, 15)), 2)::DOUBLE AS global_avg_temp_c,
       round_even(CAST(CAST((sum(round(max_temp_c * 10))::BIGINT / (count(*) * 10)) AS VARCHAR) AS DECIMAL(38, 15)), 2)::DOUBLE AS global_avg_max_temp_c,
       round_even(CAST(CAST((sum(round(min_temp_c * 10))::BIGINT / (count(*) * 10)) AS VARCHAR) AS DECIMAL(38, 15)), 2)::DOUBLE AS global_avg_min_temp_c,
       round_even(CAST(CAST((sum(round(total_precipitation_mm * 10))::BIGINT / (count(*) * 10)) AS VARCHAR) AS DECIMAL(38, 15)), 1)::DOUBLE
           AS avg_precipitation_mm,
       sum(observation_days)::BIGINT AS total_observations,
       TIMESTAMPTZ '{{as_of}}+00' AS updated_at
FROM ({STATION_YEARLY_SQL_TEMPLATE}) y
WHERE year >= 1900
GROUP BY year
"""

# DuckDB check SQL template for extreme_weather_events.
EXTREME_WEATHER_EVENTS_SQL_TEMPLATE = f"""
SELECT station_id, date, year, country_code, station_name, latitude, longitude,
       temp_max_c, temp_min_c, precipitation_mm, snowfall_mm, weatherType,
       CASE WHEN temp_max_c >= 45 THEN 'extreme_heat'
            WHEN temp_min_c <= -30 THEN 'extreme_cold'
            WHEN precipitation_mm >= 100 THEN 'heavy_rain'
            WHEN snowfall_mm >= 300 THEN 'heavy_snow'
            WHEN weatherType = 10 THEN 'tornado'
            ELSE 'other' END AS event_type
FROM ({OBSERVATIONS_ENRICHED_SQL_TEMPLATE}) e
WHERE temp_max_c >= 45 OR temp_min_c <= -30 OR precipitation_mm >= 100
   OR snowfall_mm >= 300 OR weatherType = 10
"""

# DuckDB check SQL template for top_hottest_stations.
TOP_HOTTEST_STATIONS_SQL_TEMPLATE = f"""
SELECT station_id, station_name, country_code, latitude, longitude, elevation,
       max(max_temp_c) AS all_time_max_temp_c, min(min_temp_c) AS all_time_min_temp_c,
       avg(avg_temp_c) AS avg_annual_temp_c, count(*) AS years_of_data
FROM ({STATION_YEARLY_SQL_TEMPLATE}) y
WHERE observation_days >= 100
GROUP BY station_id, station_name, country_code, latitude, longitude, elevation
ORDER BY all_time_max_temp_c DESC, station_id, station_name, country_code, latitude,
         longitude, elevation, all_time_min_temp_c, avg_annual_temp_c, years_of_data
LIMIT 500
"""

# DuckDB check SQL template for precipitation_by_country.
PRECIPITATION_BY_COUNTRY_SQL_TEMPLATE = f"""
SELECT country_code, year, count(DISTINCT station_id) AS station_count,
       round_even(CAST(CAST((sum(round(total_precipitation_mm * 10))::BIGINT / (count(*) * 10)) AS VARCHAR) AS DECIMAL(38, 15)), 1)::DOUBLE
           AS avg_precipitation_mm,
       (sum(round(total_precipitation_mm * 10))::BIGINT // 10)::BIGINT
           AS country_total_precipitation_mm,
       round_even(CAST(CAST((sum(rainy_days) / count(*)) AS VARCHAR) AS DECIMAL(38, 15)), 1)::DOUBLE AS avg_rainy_days
FROM ({STATION_YEARLY_SQL_TEMPLATE}) y
WHERE country_code <> '' AND observation_days >= 30
GROUP BY country_code, year
"""

# DuckDB check SQL template for ingestion_metrics.
INGESTION_METRICS_SQL_TEMPLATE = f"""
SELECT TIMESTAMPTZ '{{as_of}}+00' AS metric_time, 'historical' AS source_type,
       count(*) AS total_rows, min(date) AS earliest_date, max(date) AS latest_date,
       count(DISTINCT year(date)) AS year_count,
       CASE WHEN count(*) > 0 THEN TIMESTAMPTZ '{{as_of}}+00' END AS updated_at
FROM ({HISTORICAL_TABLE_SQL}) h
UNION ALL
SELECT TIMESTAMPTZ '{{as_of}}+00', 'streaming', count(*), min(date), max(date),
       count(DISTINCT year(date)), max(_ingested_at)
FROM streamed_observations
"""
