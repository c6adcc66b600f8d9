"""The plotted points of the business dashboards, from the stored models."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators import analytics as A


def dashboard_points(models: Mapping[str, DataFrame]) -> DataFrame:
    """One row per point of every chart: dashboard, chart, label, series and value.

    ``models`` holds the built models by name; no raw table is needed.
    """
    year = F.lpad(F.col("year").cast("string"), 4, "0")
    country, station = F.col("country_code"), F.col("station_id")
    yearly, hottest = models["station_yearly"], models["top_hottest_stations"]
    rain = models["precipitation_by_country"]
    events = models["extreme_weather_events"].groupBy("year", "event_type").count()

    def points(dashboard: str, chart: str, rows: DataFrame, label: Column, value: str, series: Column = F.lit("")) -> DataFrame:
        return rows.select(
            F.lit(dashboard).alias("dashboard"), F.lit(chart).alias("chart"),
            label.alias("label"), series.alias("series"), F.col(value).cast("double").alias("value"),
        )

    charts = [
        points("Global Climate Overview", "temperature_trend", models["global_temperature_yearly"], year, "global_avg_temp_c"),
        points("Global Climate Overview", "climate_change", A.decade_comparison(yearly, k=None), country, "warming_delta_c"),
        points("Global Climate Overview", "stations_by_country", A.stations_by_country(yearly), country, "station_count"),
        points("Station Records", "hottest_stations", A.hottest_stations(hottest), station, "all_time_max_temp_c"),
        points("Station Records", "coldest_stations", A.coldest_stations(hottest), station, "all_time_min_temp_c"),
        points("Station Records", "extreme_events", events, year, "count", F.col("event_type")),
        points("Country Insights", "wettest_countries", A.wettest_countries(rain), country, "mean_annual_precipitation_mm"),
        points("Country Insights", "precipitation", rain, year, "avg_precipitation_mm", country),
    ]
    return reduce(DataFrame.unionByName, charts)
