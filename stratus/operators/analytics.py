"""Saved analytics reports over the marts and the historical table.

Every top-k report keeps ``orderBy`` next to ``limit`` so Spark plans a
per-partition top-k followed by one small merge, and every ordering ends in
a full tie-break so the cut is deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.columns import round_half_even, tenths, weather_label
from stratus.functions.constants import (
    EUROPEAN_FIPS_CODES,
    EUROPEAN_SERIES_COUNTRIES,
    WEATHER_TYPE_LABELS,
)
from stratus.operators.intermediate import (
    OBSERVATIONS_ENRICHED_SQL_TEMPLATE,
    STATION_YEARLY_SQL_TEMPLATE,
)
from stratus.operators.marts import (
    EXTREME_WEATHER_EVENTS_SQL_TEMPLATE,
    GLOBAL_TEMPERATURE_YEARLY_SQL_TEMPLATE,
    PRECIPITATION_BY_COUNTRY_SQL_TEMPLATE,
    TOP_HOTTEST_STATIONS_SQL_TEMPLATE,
)
from stratus.operators.staging import HISTORICAL_TABLE_SQL


def global_temperature_trend(yearly_global: DataFrame) -> DataFrame:
    """Yearly global means and station count, by year."""
    return yearly_global.select(
        "year", "global_avg_temp_c", "global_avg_max_temp_c", "global_avg_min_temp_c",
        "station_count",
    ).orderBy("year")


def warmest_years(yearly_global: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` years with the highest global mean; ties to the earlier year."""
    return (
        yearly_global.select("year", "global_avg_temp_c", "station_count")
        .orderBy(F.desc("global_avg_temp_c"), F.asc("year"))
        .limit(k)
    )


def decade_comparison(yearly: DataFrame, a: int = 1950, b: int = 2000, k: int | None = 30) -> DataFrame:
    """Per country, mean station-year temperature in decades ``a`` and ``b``.

    Only countries with rows in both decades are kept; the ``k`` with the
    largest warming come first (``k=None`` keeps all).  Output names stay ``avg_temp_1950s`` and
    ``avg_temp_2000s`` whatever the decades.
    """
    in_a = F.col("year").between(a, a + 9)
    in_b = F.col("year").between(b, b + 9)
    compared = (
        yearly.where((F.col("country_code") != "") & (in_a | in_b))
        .groupBy("country_code")
        .agg(
            F.avg(F.when(in_a, F.col("avg_temp_c"))).alias("avg_temp_1950s"),
            F.avg(F.when(in_b, F.col("avg_temp_c"))).alias("avg_temp_2000s"),
        )
        .where(F.col("avg_temp_1950s").isNotNull() & F.col("avg_temp_2000s").isNotNull())
        .withColumn(
            "warming_delta_c",
            round_half_even(F.col("avg_temp_2000s") - F.col("avg_temp_1950s"), 2),
        )
    )
    return compared if k is None else compared.orderBy(F.desc("warming_delta_c"), F.asc("country_code")).limit(k)


def hottest_stations(hottest: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stations with the highest all-time maximum."""
    cols = [
        "station_id", "station_name", "country_code", "latitude", "longitude",
        "all_time_max_temp_c", "avg_annual_temp_c", "years_of_data",
    ]
    tie = ["station_id", "station_name", "country_code", "latitude", "longitude",
           "avg_annual_temp_c", "years_of_data"]
    return hottest.select(*cols).orderBy(F.desc("all_time_max_temp_c"), *tie).limit(k)


def coldest_stations(hottest: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` lowest all-time minimums among the stations in ``hottest``.

    With the default mart only its 500 hottest stations compete; pass
    ``top_hottest_stations(yearly, k=None)`` for a ranking of all stations.
    """
    cols = [
        "station_id", "station_name", "country_code", "latitude", "longitude",
        "all_time_min_temp_c", "avg_annual_temp_c",
    ]
    tie = ["station_id", "station_name", "country_code", "latitude", "longitude",
           "avg_annual_temp_c"]
    return hottest.select(*cols).orderBy(F.asc("all_time_min_temp_c"), *tie).limit(k)


def extreme_event_counts(events: DataFrame, k: int = 200) -> DataFrame:
    """Events per year and type; earliest years first, then most frequent."""
    return (
        events.groupBy("year", "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.asc("year"), F.desc("event_count"), F.asc("event_type"))
        .limit(k)
    )


def highest_temperatures(hist: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hottest raw readings, sentinel values included."""
    return (
        hist.where(F.col("tempMax") > 0)
        .select(
            "station_id", "name", "date",
            (F.col("tempMax") / 10).alias("temp_max_c"),
            F.col("location.lon").alias("lon"),
            F.col("location.lat").alias("lat"),
            "elevation",
        )
        .orderBy(
            F.desc("temp_max_c"), "station_id", "name", "date", "lon", "lat", "elevation"
        )
        .limit(k)
    )


def hottest_areas(hist: DataFrame, prefix: str = "AS", k: int = 20) -> DataFrame:
    """Hottest station groups whose id starts with ``prefix``.

    Groups are (station, name, location), so spelling or position variants
    stay apart.  The mean includes zero readings.
    """
    n = F.count(F.lit(1))
    return (
        hist.where(F.col("station_id").startswith(prefix) & (F.col("tempMax") > 0))
        .groupBy("station_id", "name", "location")
        .agg(
            (F.max("tempMax") / 10).alias("max_temp_c"),
            (F.sum("tempAvg") / (n * 10)).alias("avg_temp_c"),
        )
        .select(
            "station_id", "name", "max_temp_c", "avg_temp_c",
            F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon"),
        )
        .orderBy(F.desc("max_temp_c"), "station_id", "name", "lat", "lon")
        .limit(k)
    )


def country_precipitation_series(
    precipitation: DataFrame,
    countries: Sequence[str] = tuple(EUROPEAN_SERIES_COUNTRIES),
    since: int = 1970,
    k: int = 500,
) -> DataFrame:
    """Yearly mean rain and rainy days since ``since`` for ``countries``."""
    return (
        precipitation.where((F.col("year") >= since) & F.col("country_code").isin(list(countries)))
        .select("year", "country_code", "avg_precipitation_mm", "avg_rainy_days")
        .orderBy("country_code", "year")
        .limit(k)
    )


def snow_coverage_by_year(hist: DataFrame) -> DataFrame:
    """Per calendar year: mean snow depth, snowy days and observed days."""
    return (
        hist.where(F.col("snowDepth") >= 0)
        .groupBy(F.year("date").alias("year"))
        .agg(
            F.avg("snowDepth").alias("avg_snow_depth_mm"),
            F.count_if(F.col("snowDepth") > 0).alias("snowy_station_days"),
            F.count(F.lit(1)).alias("total_days"),
        )
    )


def weather_type_distribution(hist: DataFrame) -> DataFrame:
    """Rows per weather type label and their share of all rows in percent.

    The share is computed over the aggregated rows (at most one per code),
    so the window runs on a handful of rows.
    """
    counts = hist.groupBy("weatherType").agg(F.count(F.lit(1)).alias("occurrences"))
    total = F.sum("occurrences").over(Window.partitionBy())
    return counts.select(
        weather_label("weatherType").alias("weatherType"),
        "occurrences",
        round_half_even(F.col("occurrences") * 100 / total, 2).alias("pct"),
    ).orderBy(F.desc("occurrences"), "weatherType")


def count_all_rows(hist: DataFrame, stream: DataFrame) -> DataFrame:
    """Row count of each raw observation table."""
    return hist.agg(F.lit("historical").alias("source"), F.count(F.lit(1)).alias("rows")).unionByName(
        stream.agg(F.lit("streaming").alias("source"), F.count(F.lit(1)).alias("rows"))
    )


def min_max_boundaries(hist: DataFrame) -> DataFrame:
    """Date range, extreme temperatures and distinct stations of the table."""
    return hist.agg(
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        (F.min("tempMin") / 10).alias("min_temp_c"),
        (F.max("tempMax") / 10).alias("max_temp_c"),
        F.countDistinct("station_id").alias("stations"),
    )


def stations_no_precipitation(hist: DataFrame, k: int = 20) -> DataFrame:
    """(station, name) groups whose rain sums to zero, most records first."""
    return (
        hist.groupBy("station_id", "name")
        .agg(
            F.sum("precipitation").alias("total"),
            F.count(F.lit(1)).alias("records"),
            F.max("date").alias("latest_date"),
        )
        .where(F.col("total") == 0)
        .select("station_id", "name", "records", "latest_date")
        .orderBy(F.desc("records"), "station_id", "name")
        .limit(k)
    )


def best_holiday_conditions(
    yearly: DataFrame, low: float = 15, high: float = 25, k: int = 10
) -> DataFrame:
    """Stations with a mild mean temperature, driest first."""
    return (
        yearly.groupBy("station_id")
        .agg(
            F.avg("avg_temp_c").alias("mean_temp_c"),
            F.avg("total_precipitation_mm").alias("mean_precipitation_mm"),
        )
        .where(F.col("mean_temp_c").between(low, high))
        .orderBy("mean_precipitation_mm", "station_id")
        .limit(k)
    )


def most_rainy_stations(yearly: DataFrame, k: int = 20) -> DataFrame:
    """Stations with the wettest single year."""
    return (
        yearly.groupBy("station_id")
        .agg(F.max("total_precipitation_mm").alias("max_annual_precipitation_mm"))
        .orderBy(F.desc("max_annual_precipitation_mm"), "station_id")
        .limit(k)
    )


def stations_by_country(yearly: DataFrame) -> DataFrame:
    """Distinct observed stations per country code."""
    return yearly.groupBy("country_code").agg(F.countDistinct("station_id").alias("station_count"))


def country_names_frame(spark: SparkSession, names: Mapping[str, str]) -> DataFrame:
    """A two-column (code, country) frame from a code-to-name mapping."""
    return spark.createDataFrame(sorted(names.items()), "code string, country string")


def precipitation_by_country_name(
    enriched: DataFrame,
    names: DataFrame,
    codes: Sequence[str] = tuple(EUROPEAN_FIPS_CODES),
) -> DataFrame:
    """Mean daily rain per year and country name after 1970-01-01.

    ``names`` maps ``code`` to ``country``; codes missing from it report
    under '' and codes sharing a name merge.  Rain is summed per year and code
    first, so only those few rows meet the names.
    """
    lookup = names.select(F.col("code").alias("country_code"), "country")
    rows = enriched.where(
        (F.col("date") > F.lit("1970-01-01").cast("date"))
        & F.col("country_code").isin(list(codes))
    )
    sums = rows.groupBy("year", "country_code").agg(F.sum(tenths("precipitation_mm")).alias("rain"), F.count(F.lit(1)).alias("days"))
    return (
        sums.join(lookup, "country_code", "left")
        .groupBy("year", F.coalesce(F.col("country"), F.lit("")).alias("country"))
        .agg((F.sum("rain") / (F.sum("days") * 10)).alias("avg_precipitation"))
    )


def snow_anomaly(snow: DataFrame) -> DataFrame:
    """Yearly mean snow depth minus its unweighted mean over all years.

    Runs on the per-year report, one row per year, so the global window is
    small.
    """
    return snow.select(
        "year",
        "avg_snow_depth_mm",
        (F.col("avg_snow_depth_mm") - F.avg("avg_snow_depth_mm").over(Window.partitionBy())).alias(
            "anomaly_mm"
        ),
    )


def wettest_countries(precipitation: DataFrame, k: int = 20) -> DataFrame:
    """Countries with the highest mean of their yearly mean rain."""
    return (
        precipitation.groupBy("country_code")
        .agg(F.avg("avg_precipitation_mm").alias("mean_annual_precipitation_mm"))
        .orderBy(F.desc("mean_annual_precipitation_mm"), "country_code")
        .limit(k)
    )


# ---------------------------------------------------------------------------
# DuckDB check SQL for the reports above, over the raw tables.

GLOBAL_TEMPERATURE_TREND_SQL_TEMPLATE = f"""
SELECT year, global_avg_temp_c, global_avg_max_temp_c, global_avg_min_temp_c, station_count
FROM ({GLOBAL_TEMPERATURE_YEARLY_SQL_TEMPLATE}) g ORDER BY year
"""

WARMEST_YEARS_SQL_TEMPLATE = f"""
SELECT year, global_avg_temp_c, station_count
FROM ({GLOBAL_TEMPERATURE_YEARLY_SQL_TEMPLATE}) g
ORDER BY global_avg_temp_c DESC, year LIMIT 20
"""

DECADE_COMPARISON_SQL_TEMPLATE = f"""
SELECT country_code, avg_temp_1950s, avg_temp_2000s,
       round_even(CAST(CAST((avg_temp_2000s - avg_temp_1950s) AS VARCHAR) AS DECIMAL(38, 15)), 2)::DOUBLE AS warming_delta_c
FROM (SELECT country_code,
             avg(CASE WHEN year BETWEEN 1950 AND 1959 THEN avg_temp_c END) AS avg_temp_1950s,
             avg(CASE WHEN year BETWEEN 2000 AND 2009 THEN avg_temp_c END) AS avg_temp_2000s
      FROM ({STATION_YEARLY_SQL_TEMPLATE}) y
      WHERE country_code <> ''
      GROUP BY country_code) d
WHERE avg_temp_1950s IS NOT NULL AND avg_temp_2000s IS NOT NULL
ORDER BY warming_delta_c DESC, country_code LIMIT 30
"""

HOTTEST_STATIONS_SQL_TEMPLATE = f"""
SELECT station_id, station_name, country_code, latitude, longitude, all_time_max_temp_c,
       avg_annual_temp_c, years_of_data
FROM ({TOP_HOTTEST_STATIONS_SQL_TEMPLATE}) t
ORDER BY all_time_max_temp_c DESC, station_id, station_name, country_code, latitude,
         longitude, avg_annual_temp_c, years_of_data
LIMIT 20
"""

COLDEST_STATIONS_SQL_TEMPLATE = f"""
SELECT station_id, station_name, country_code, latitude, longitude, all_time_min_temp_c,
       avg_annual_temp_c
FROM ({TOP_HOTTEST_STATIONS_SQL_TEMPLATE}) t
ORDER BY all_time_min_temp_c, station_id, station_name, country_code, latitude,
         longitude, avg_annual_temp_c
LIMIT 20
"""

EXTREME_EVENT_COUNTS_SQL_TEMPLATE = f"""
SELECT year, event_type, count(*) AS event_count
FROM ({EXTREME_WEATHER_EVENTS_SQL_TEMPLATE}) e
GROUP BY year, event_type
ORDER BY year, event_count DESC, event_type LIMIT 200
"""

HIGHEST_TEMPERATURES_SQL = f"""
SELECT station_id, name, date, tempMax / 10 AS temp_max_c, location.lon AS lon,
       location.lat AS lat, elevation
FROM ({HISTORICAL_TABLE_SQL}) h
WHERE tempMax > 0
ORDER BY temp_max_c DESC, station_id, name, date, lon, lat, elevation LIMIT 20
"""

HOTTEST_AREAS_SQL = f"""
SELECT station_id, name, max(tempMax) / 10 AS max_temp_c,
       sum(tempAvg) / (count(*) * 10) AS avg_temp_c,
       location.lat AS lat, location.lon AS lon
FROM ({HISTORICAL_TABLE_SQL}) h
WHERE starts_with(station_id, 'AS') AND tempMax > 0
GROUP BY station_id, name, location
ORDER BY max_temp_c DESC, station_id, name, lat, lon LIMIT 20
"""

COUNTRY_PRECIPITATION_SERIES_SQL_TEMPLATE = f"""
SELECT year, country_code, avg_precipitation_mm, avg_rainy_days
FROM ({PRECIPITATION_BY_COUNTRY_SQL_TEMPLATE}) p
WHERE year >= 1970 AND country_code IN ({", ".join(f"'{c}'" for c in EUROPEAN_SERIES_COUNTRIES)})
ORDER BY country_code, year LIMIT 500
"""

SNOW_COVERAGE_BY_YEAR_SQL = f"""
SELECT year(date)::INTEGER AS year, avg(snowDepth) AS avg_snow_depth_mm,
       count(*) FILTER (WHERE snowDepth > 0) AS snowy_station_days, count(*) AS total_days
FROM ({HISTORICAL_TABLE_SQL}) h
WHERE snowDepth >= 0
GROUP BY year(date)
"""

WEATHER_TYPE_DISTRIBUTION_SQL = f"""
SELECT ([{", ".join(f"'{x}'" for x in WEATHER_TYPE_LABELS)}])[weatherType + 1] AS weatherType,
       count(*) AS occurrences,
       round_even(CAST(CAST((count(*) * 100 / sum(count(*)) OVER ()) AS VARCHAR) AS DECIMAL(38, 15)), 2)::DOUBLE AS pct
FROM ({HISTORICAL_TABLE_SQL}) h
GROUP BY weatherType
ORDER BY occurrences DESC
"""

COUNT_ALL_ROWS_SQL = f"""
SELECT 'historical' AS source, count(*) AS rows FROM ({HISTORICAL_TABLE_SQL}) h
UNION ALL
SELECT 'streaming', count(*) FROM streamed_observations
"""

MIN_MAX_BOUNDARIES_SQL = f"""
SELECT min(date) AS earliest_date, max(date) AS latest_date, min(tempMin) / 10 AS min_temp_c,
       max(tempMax) / 10 AS max_temp_c, count(DISTINCT station_id) AS stations
FROM ({HISTORICAL_TABLE_SQL}) h
"""

STATIONS_NO_PRECIPITATION_SQL = f"""
SELECT station_id, name, count(*) AS records, max(date) AS latest_date
FROM ({HISTORICAL_TABLE_SQL}) h
GROUP BY station_id, name
HAVING sum(precipitation) = 0
ORDER BY records DESC, station_id, name LIMIT 20
"""

BEST_HOLIDAY_CONDITIONS_SQL_TEMPLATE = f"""
SELECT station_id, avg(avg_temp_c) AS mean_temp_c,
       avg(total_precipitation_mm) AS mean_precipitation_mm
FROM ({STATION_YEARLY_SQL_TEMPLATE}) y
GROUP BY station_id
HAVING avg(avg_temp_c) BETWEEN 15 AND 25
ORDER BY mean_precipitation_mm, station_id LIMIT 10
"""

MOST_RAINY_STATIONS_SQL_TEMPLATE = f"""
SELECT station_id, max(total_precipitation_mm) AS max_annual_precipitation_mm
FROM ({STATION_YEARLY_SQL_TEMPLATE}) y
GROUP BY station_id
ORDER BY max_annual_precipitation_mm DESC, station_id LIMIT 20
"""

STATIONS_BY_COUNTRY_SQL_TEMPLATE = f"""
SELECT country_code, count(DISTINCT station_id) AS station_count
FROM ({STATION_YEARLY_SQL_TEMPLATE}) y
GROUP BY country_code
"""

PRECIPITATION_BY_COUNTRY_NAME_SQL_TEMPLATE = f"""
SELECT e.year, coalesce(n.country, '') AS country, avg(e.precipitation_mm) AS avg_precipitation
FROM ({OBSERVATIONS_ENRICHED_SQL_TEMPLATE}) e
LEFT JOIN (VALUES {{country_names}}) n(code, country) ON e.country_code = n.code
WHERE e.date > DATE '1970-01-01'
  AND e.country_code IN ({", ".join(f"'{c}'" for c in EUROPEAN_FIPS_CODES)})
GROUP BY e.year, coalesce(n.country, '')
"""

SNOW_ANOMALY_SQL = f"""
SELECT year, avg_snow_depth_mm, avg_snow_depth_mm - avg(avg_snow_depth_mm) OVER () AS anomaly_mm
FROM ({SNOW_COVERAGE_BY_YEAR_SQL}) s
"""

WETTEST_COUNTRIES_SQL_TEMPLATE = f"""
SELECT country_code, avg(avg_precipitation_mm) AS mean_annual_precipitation_mm
FROM ({PRECIPITATION_BY_COUNTRY_SQL_TEMPLATE}) p
GROUP BY country_code
ORDER BY mean_annual_precipitation_mm DESC, country_code LIMIT 20
"""
