"""Builders for small hand-made observation rows."""

from __future__ import annotations

import datetime as dt

from stratus.schemas import HISTORICAL_SOURCE, STREAMED

D = dt.date


def hist_row(station_id="AS000000001", date=D(1950, 1, 1), tempAvg=0, tempMax=0, tempMin=0,
             precipitation=0, snowfall=0, snowDepth=0, percentDailySun=0, averageWindSpeed=0,
             maxWindSpeed=0, weatherType=0, location=(133.5, -23.5), elevation=546.0, name="STATION 1"):
    loc = None if location is None else {"lon": location[0], "lat": location[1]}
    return (station_id, date, tempAvg, tempMax, tempMin, precipitation, snowfall, snowDepth,
            percentDailySun, averageWindSpeed, maxWindSpeed, weatherType, loc, elevation, name)


def hist_df(spark, rows):
    return spark.createDataFrame(rows, HISTORICAL_SOURCE)


def stream_row(station_id="AS000000001", date=D(2011, 1, 1), tempAvg=0, tempMax=0, tempMin=0,
               precipitation=0, snowfall=0, snowDepth=0, percentDailySun=0, averageWindSpeed=0,
               maxWindSpeed=0, weatherType=0, lat=-23.5, lon=133.5, elevation=546.0, name="STATION 1",
               offset=0, partition=0, ingested=dt.datetime(2027, 1, 4, 0, 0, 0)):
    return (station_id, date, tempAvg, tempMax, tempMin, precipitation, snowfall, snowDepth,
            percentDailySun, averageWindSpeed, maxWindSpeed, weatherType, lat, lon, elevation, name,
            offset, partition, ingested)


def stream_df(spark, rows):
    return spark.createDataFrame(rows, STREAMED)


AS_OF = dt.datetime(2027, 1, 5, 12, 0, 0, tzinfo=dt.timezone.utc)
