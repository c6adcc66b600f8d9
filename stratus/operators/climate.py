"""Climate reports: heat waves and the global temperature anomaly."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.columns import as_utc_datetime
from stratus.operators.intermediate import OBSERVATIONS_ENRICHED_SQL_TEMPLATE


def heat_waves(enriched: DataFrame, hot_c: float = 35.0, min_days: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_days`` hot days per station, with their peak.

    A day is hot when any of its readings reaches ``hot_c``; a day without readings
    ends the run.  Runs are found within each station's years first and joined across
    the turn of the year afterwards, so a station with very many rows is spread
    over its years and only its runs come together.
    """
    hot = enriched.where((F.col("station_id") != "") & (F.col("temp_max_c") >= hot_c))
    days = hot.groupBy("station_id", "year", "date").agg(F.max("temp_max_c").alias("peak_temp_c"))
    # Consecutive dates keep the same distance to their place in the year's list.
    place = F.row_number().over(Window.partitionBy("station_id", "year").orderBy("date"))
    span = [F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.max("peak_temp_c").alias("peak_temp_c")]
    pieces = (
        days.select("station_id", "year", F.date_sub("date", place).alias("run"), F.col("date").alias("start_date"), F.col("date").alias("end_date"), "peak_temp_c")
        .groupBy("station_id", "year", "run")
        .agg(*span)
    )
    order = Window.partitionBy("station_id").orderBy("start_date")
    starts = F.coalesce(F.lag("end_date").over(order) < F.date_sub("start_date", 1), F.lit(True))
    waves = pieces.withColumn("starts", starts.cast("int")).withColumn("wave", F.sum("starts").over(order))
    waves = waves.groupBy("station_id", "wave").agg(*span)
    days = F.date_diff("end_date", "start_date") + 1
    return waves.select("station_id", "start_date", "end_date", days.alias("days"), "peak_temp_c").where(F.col("days") >= min_days)


CELL_DEGREES = 5


def global_temperature_anomaly(
    readings: DataFrame, as_of, baseline: tuple[int, int] = (1961, 1990), min_years: int = 10
) -> DataFrame:
    """Per month, how far the globe was from its normal temperature.

    ``readings`` are historical source rows.  Each station in each 5-degree cell is a
    series of its own, so a moved station doesn't pass for a change of climate, and is compared with its
    own mean of that calendar month over the ``baseline`` years (``min_years`` of them at
    least).  Cells average their series and count by their area, so densely
    observed regions weigh no more than others.
    """
    lon, lat = F.col("location.lon"), F.col("location.lat")
    rows = readings.where(
        F.col("date").between(F.lit(_dt.date(1900, 1, 1)), F.lit(as_utc_datetime(as_of).date()))
        & F.col("tempAvg").isNotNull() & (F.col("station_id") != "") & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    )
    # The pole belongs to the last row of cells, and 180 degrees east is 180 west.
    row = F.least(F.floor(lat / CELL_DEGREES), F.lit(90 // CELL_DEGREES - 1))
    column = F.floor(F.when(lon == 180, -180).otherwise(lon) / CELL_DEGREES)
    series = ["station_id", "cell_row", "cell_column", "month"]
    monthly = (
        rows.select("station_id", "tempAvg", row.alias("cell_row"), column.alias("cell_column"), F.year("date").alias("year"), F.month("date").alias("month"))
        .groupBy(*series, "year")
        .agg((F.sum("tempAvg") / (F.count(F.lit(1)) * 10)).alias("value"))
    )
    own = Window.partitionBy(*series)
    normal = F.when(F.col("year").between(*baseline), F.col("value"))
    anomalies = monthly.select(
        *series, "year", (F.col("value") - F.avg(normal).over(own)).alias("anomaly"), F.count(normal).over(own).alias("normal_years")
    ).where(F.col("normal_years") >= min_years)
    weight = F.cos(F.radians((F.col("cell_row") + 0.5) * CELL_DEGREES))
    cells = anomalies.groupBy("year", "month", "cell_row", "cell_column").agg(F.avg("anomaly").alias("anomaly"))
    globe = cells.groupBy("year", "month").agg(
        (F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("anomaly_c"), F.count(F.lit(1)).alias("cells")
    )
    stations = anomalies.groupBy("year", "month").agg(F.countDistinct("station_id").alias("stations"))
    return globe.join(stations, ["year", "month"]).select("year", "month", "anomaly_c", "cells", "stations")


# DuckDB check SQL template for heat_waves.
HEAT_WAVES_SQL_TEMPLATE = f"""
WITH hot AS (
  SELECT station_id, date, max(temp_max_c) AS t FROM ({OBSERVATIONS_ENRICHED_SQL_TEMPLATE}) e
  WHERE station_id <> '' GROUP BY ALL HAVING max(temp_max_c) >= 35
), runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS run FROM hot
)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS days, max(t) AS peak_temp_c
FROM runs GROUP BY station_id, run HAVING count(*) >= 3
"""

# DuckDB check SQL template for global_temperature_anomaly.
GLOBAL_TEMPERATURE_ANOMALY_SQL_TEMPLATE = """
WITH monthly AS (
  SELECT station_id, least(floor(location.lat / 5), 17) AS y, floor((CASE location.lon WHEN 180 THEN -180 ELSE location.lon END) / 5) AS x,
         year(date) AS year, month(date) AS month, avg(tempAvg / 10) AS v
  FROM daily_observations
  WHERE tempAvg IS NOT NULL AND station_id <> '' AND abs(location.lat) <= 90 AND abs(location.lon) <= 180
    AND date BETWEEN DATE '1900-01-01' AND DATE '{as_of_date}'
  GROUP BY ALL
), normals AS (
  SELECT station_id, y, x, month, avg(v) AS normal FROM monthly WHERE year BETWEEN 1961 AND 1990 GROUP BY ALL HAVING count(*) >= 10
), anomalies AS (
  SELECT station_id, y, x, year, month, v - normal AS a FROM monthly JOIN normals USING (station_id, y, x, month)
), cells AS (SELECT year, month, y, x, avg(a) AS a, cos(radians(y * 5 + 2.5)) AS w FROM anomalies GROUP BY ALL)
SELECT year::INTEGER AS year, month::INTEGER AS month, sum(a * w) / sum(w) AS anomaly_c, count(*) AS cells,
       (SELECT count(DISTINCT station_id) FROM anomalies s WHERE s.year = c.year AND s.month = c.month) AS stations
FROM cells c GROUP BY c.year, c.month
"""
