"""Temperatures compared with their surroundings: contradicted by neighbours, or missing and estimated."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import dealt_out

MEASURES = ["tempAvg", "tempMax", "tempMin"]
# Tenths of a degree that a thermometer can plausibly show.
PLAUSIBLE = (-900, 600)
EARTH_RADIUS_KM = 6371


def _with_normals(readings: DataFrame, min_days: int) -> DataFrame:
    """One reading per station and day with its place and ``normal``, the station's mean of that month.

    Rows are dealt out once, by station and month, for both the day's highest value and the mean.
    """
    lon, lat = F.col("location.lon"), F.col("location.lat")
    sound = readings.where(
        F.col("date").isNotNull() & (F.col("station_id") != "") & F.col("tempMax").between(*PLAUSIBLE)
        & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    ).select("station_id", F.month("date").alias("month"), "date", "tempMax", lat.alias("lat"), lon.alias("lon"))
    daily = dealt_out(sound, "station_id", "month").groupBy("station_id", "month", "date").agg(
        (F.max("tempMax") / 10).alias("temp_max_c"), F.min("lat").alias("lat"), F.min("lon").alias("lon")
    )
    same = Window.partitionBy("station_id", "month")
    known = daily.withColumns({"normal": F.avg("temp_max_c").over(same), "days": F.count("*").over(same)})
    return known.where(F.col("days") >= min_days).drop("month", "days")


def _contradicted(day: pa.Table, chord: float, gap_c: float, min_neighbours: int) -> pa.Table:
    """The readings of one day that all their neighbours, at most ``chord`` away, contradict."""
    value, normal, lat, lon = (day[c].to_numpy() for c in ("temp_max_c", "normal", "lat", "lon"))
    departure, lat, lon = value - normal, np.radians(lat), np.radians(lon)
    places = EARTH_RADIUS_KM * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])

    # Readings of one small cube, by departure: most agree with the next one.
    small = np.floor(places / (chord * 0.57))
    order = np.lexsort((departure, *small))
    agree = (np.diff(small[:, order]) == 0).all(axis=0) & (np.diff(departure[order]) <= gap_c)
    left = np.ones(len(day), bool)
    left[order[1:][agree]] = left[order[:-1][agree]] = False
    left = np.flatnonzero(left)

    # The others meet the 27 cubes around them, three in a row of the sorted keys: their own
    # row first, then, if nothing there agrees, the eight beside it.
    cube = np.floor(places / chord).astype(np.int64) + (1 << 19)
    key = (cube[0] << 40) + (cube[1] << 20) + cube[2]
    order = np.argsort(key)
    neighbours, closest = np.zeros(len(day), np.int64), np.full(len(day), np.inf)
    beside = [(x << 40) + (y << 20) for x in (-1, 0, 1) for y in (-1, 0, 1) if x or y]
    for rows in ([0], beside):
        middle = np.add.outer(key[left], rows).ravel()
        first, end = np.searchsorted(key, middle - 1, sorter=order), np.searchsorted(key, middle + 1, "right", order)
        met = end - first
        one = np.repeat(np.repeat(left, len(rows)), met)
        other = order[np.arange(len(one)) + np.repeat(first - np.cumsum(met) + met, met)]
        near = (((places[:, one] - places[:, other]) ** 2).sum(axis=0) <= chord**2) & (one != other)
        one, other = one[near], other[near]
        neighbours += np.bincount(one, minlength=len(day))
        np.minimum.at(closest, one, np.abs(departure[one] - departure[other]))
        left = left[closest[left] > gap_c]
    left = left[neighbours[left] >= min_neighbours]
    found = day.select(["station_id", "date", "temp_max_c"]).take(left)
    return found.append_column("neighbours", pa.array(neighbours[left])).append_column("gap_c", pa.array(closest[left]))


def neighbour_disagreements(
    readings: DataFrame, radius_km: float = 500, gap_c: float = 10, min_neighbours: int = 3, min_days: int = 30
) -> DataFrame:
    """Maximum temperatures that every station within ``radius_km`` contradicts on the same day.

    A reading's departure is its difference from its own station's mean of that calendar
    month (of at least ``min_days`` days), so mountains may stand beside valleys.  It is
    contradicted when it differs by more than ``gap_c`` from the departures of all its
    neighbours, of which there must be ``min_neighbours``.

    Places are points in space, cut into cubes, which needs no care at poles and at the date
    line.  All stations in a small cube are neighbours, so a reading that agrees with
    the next lower or higher one there is settled by a sort; only the others are compared
    with each neighbour, until one agrees.  A day has one reading per station and is compared in one task, so
    that readings travel once and not to every cube around them.
    """
    chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    return dealt_out(_with_normals(readings, min_days), "date").groupBy("date").applyInArrow(
        lambda day: _contradicted(day, chord, gap_c, min_neighbours),
        "station_id string, date date, temp_max_c double, neighbours long, gap_c double",
    )


def _pairs() -> list[tuple[str, str]]:
    return [(m, other) for m in MEASURES for other in MEASURES if m != other]


def _known(readings: DataFrame) -> DataFrame:
    """Station-days with implausible temperatures set to null."""
    named = readings.where((F.col("station_id") != "") & F.col("date").isNotNull())
    return named.select("station_id", "date", F.month("date").alias("month"), *(F.when(F.col(m).between(*PLAUSIBLE), F.col(m)).alias(m) for m in MEASURES))


def temperature_normals(readings: DataFrame) -> DataFrame:
    """Sums and counts of each temperature, and of its difference from each other one, per station and calendar month."""
    values = {m: F.col(m) for m in MEASURES} | {f"{m}_{o}": F.col(m) - F.col(o) for m, o in _pairs()}
    sums = [f(v).alias(f"{k}_{name}") for k, v in values.items() for name, f in (("sum", F.sum), ("n", F.count))]
    return _known(readings).groupBy("station_id", "month").agg(*sums)


def missing_temperatures(readings: DataFrame, normals: DataFrame) -> DataFrame:
    """An estimate, in degrees, for every temperature that is null or implausible.

    The day's other temperatures tell most: each is moved by its usual distance from the
    missing one at that station in that month (at all stations if the two were never read
    together there), and two such estimates are averaged.  Without them, the usual value of the
    station's month stands in, or else that of all stations.  ``normals`` come from
    :func:`temperature_normals`; store them first, as they are read twice.
    """
    names = [*MEASURES, *(f"{m}_{o}" for m, o in _pairs())]
    overall = normals.select(F.struct(*((F.sum(f"{k}_sum") / F.nullif(F.sum(f"{k}_n"), F.lit(0))).alias(k) for k in names))).scalar()
    rows = _known(readings).where(" or ".join(f"{m} is null" for m in MEASURES)).join(normals, ["station_id", "month"], "left")
    rows = rows.withColumn("overall", overall)

    def usual(k: str) -> Column:
        return F.coalesce(F.col(f"{k}_sum") / F.nullif(F.col(f"{k}_n"), F.lit(0)), F.col(f"overall.{k}"))

    def estimate(m: str) -> Column:
        first, second = (F.col(o) + usual(f"{m}_{o}") for o in MEASURES if o != m)
        return F.coalesce((first + second) / 2, first, second, usual(m)) / 10

    missing = [F.when(F.col(m).isNull(), F.struct(F.lit(m).alias("measure"), estimate(m).alias("estimate_c"))) for m in MEASURES]
    rows = rows.select("station_id", "date", F.explode(F.array_compact(F.array(*missing))).alias("gap"))
    return rows.select("station_id", "date", "gap.*")


# DuckDB check SQL over the raw historical file for the contradicted readings: every pair of a day is compared.
NEIGHBOUR_DISAGREEMENTS_SQL = """
WITH daily AS (
  SELECT station_id, date, max(tempMax) / 10 AS t, radians(min(location.lat)) AS lat, radians(min(location.lon)) AS lon
  FROM daily_observations
  WHERE date IS NOT NULL AND station_id <> '' AND tempMax BETWEEN -900 AND 600
    AND abs(location.lat) <= 90 AND abs(location.lon) <= 180
  GROUP BY ALL
), used AS (
  SELECT *, t - avg(t) OVER w AS d FROM daily
  WINDOW w AS (PARTITION BY station_id, month(date)) QUALIFY count(*) OVER w >= 30
)
SELECT a.station_id, a.date, a.t AS temp_max_c, count(*) AS neighbours, min(abs(a.d - b.d)) AS gap_c
FROM used a JOIN used b ON a.date = b.date AND a.station_id <> b.station_id
WHERE 2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 500
GROUP BY ALL HAVING count(*) >= 3 AND min(abs(a.d - b.d)) > 10
"""
