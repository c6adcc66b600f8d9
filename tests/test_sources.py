"""Normalization, year scans, the backfill and the station load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import AS_OF, D, hist_df, hist_row
from stratus.schemas import HISTORICAL_COLUMNS
from stratus.sources.historical import (
    backfill_historical,
    normalize_historical,
    rejected_historical,
    scan_years,
)
from stratus.sources.raw import read_raw
from stratus.sources.stations import load_stations


def odd_rows(spark):
    return hist_df(spark, [
        hist_row(station_id=None, date=None, tempAvg=None, location=None, elevation=None, name=None),
        hist_row(location=(None, 12.5)),
        hist_row(precipitation=-1),
        hist_row(percentDailySun=256),
        hist_row(weatherType=21),
        hist_row(weatherType=-1),
        hist_row(weatherType=20, percentDailySun=255),
        hist_row(tempMax=9999),
    ])


def test_normalize_defaults_and_rejects(spark):
    src = odd_rows(spark)
    kept = normalize_historical(src)
    rejected = rejected_historical(src)
    assert kept.count() + rejected.count() == src.count()
    assert rejected.count() == 4
    first = kept.where(F.col("station_id") == "").first()
    assert (first.date, first.tempAvg, first.location.lon, first.location.lat, first.elevation, first.name, first.year) == (
        D(1970, 1, 1), 0, 0.0, 0.0, 0.0, "", 1970)
    assert kept.where(F.col("location.lat") == 12.5).first().location.lon == 0.0
    for c in kept.columns:
        assert kept.where(F.col(c).isNull()).count() == 0


def test_normalize_is_idempotent(spark):
    once = normalize_historical(odd_rows(spark))
    twice = normalize_historical(once.select(*HISTORICAL_COLUMNS))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_scan_years_keeps_null_dates_when_1970_in_range(spark):
    src = hist_df(spark, [hist_row(date=None), hist_row(date=D(1969, 12, 31)), hist_row(date=D(1971, 1, 1)),
                          hist_row(date=D(1972, 1, 1))])
    assert scan_years(src, 1970, 1971).count() == 2
    assert scan_years(src, 1971, 1972).count() == 2
    assert scan_years(src, 1972, 1971).count() == 0


def test_scan_years_pushes_date_bounds(spark, data_root):
    df = scan_years(read_raw(spark, f"{data_root}/sf0.001", "daily_observations"), 1990, 1999)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "date" in plan


def test_backfill_skips_loaded_years_and_force_replaces(spark, data_root, scratch):
    src = read_raw(spark, f"{data_root}/sf0.001", "daily_observations")
    target = f"{scratch}/historical"
    first = backfill_historical(spark, src, target, 1900, 2010).rows.first()["rows"]
    expected = normalize_historical(scan_years(src, 1900, 2010)).count()
    assert first == expected
    again = backfill_historical(spark, src, target, 1900, 2010)
    assert again.rows.first()["rows"] == first and again.written_years == []
    assert spark.read.parquet(target).count() == first
    forced = backfill_historical(spark, src, target, 1900, 2010, force=True)
    assert forced.rows.first()["rows"] == first
    assert spark.read.parquet(target).count() == first
    by_year = {r.year: r["count"] for r in spark.read.parquet(target).groupBy("year").count().collect()}
    want = {r.year: r["count"] for r in normalize_historical(scan_years(src, 1900, 2010)).groupBy("year").count().collect()}
    assert by_year == want


def test_backfill_rejects_inverted_range(spark, data_root, scratch):
    src = read_raw(spark, f"{data_root}/sf0.001", "daily_observations")
    with pytest.raises(ValueError):
        backfill_historical(spark, src, f"{scratch}/h", 2011, 2010)


def test_backfill_leaves_other_years_alone(spark, data_root, scratch):
    src = read_raw(spark, f"{data_root}/sf0.001", "daily_observations")
    target = f"{scratch}/historical"
    backfill_historical(spark, src, target, 1950, 1960)
    before = spark.read.parquet(target).where("year between 1950 and 1960").count()
    backfill_historical(spark, src, target, 1961, 1970, force=True)
    assert spark.read.parquet(target).where("year between 1950 and 1960").count() == before


def test_load_stations_once_unless_forced(spark, data_root, scratch):
    src = read_raw(spark, f"{data_root}/sf0.001", "stations")
    target = f"{scratch}/stations"
    rows = load_stations(spark, src, target, AS_OF)
    assert rows.count() == src.count()
    later = dt.datetime(2027, 2, 1, tzinfo=dt.timezone.utc)
    assert load_stations(spark, src, target, later).first().loaded_at == AS_OF.replace(tzinfo=None)
    assert load_stations(spark, src, target, later, force=True).first().loaded_at == later.replace(tzinfo=None)


def test_write_year_partitioned_sorts_and_replaces_only_its_years(spark, scratch):
    from stratus.sources.historical import write_year_partitioned

    path = f"{scratch}/years"
    rows = [hist_row(station_id=s, date=D(y, 1, d)) for y in (2000, 2001) for s in ("B", "A") for d in (2, 1)]
    write_year_partitioned(normalize_historical(hist_df(spark, rows)), path)
    in_2000 = spark.read.parquet(path).where("year = 2000").select("station_id", "date").collect()
    assert [(r.station_id, r.date.day) for r in in_2000] == [("A", 1), ("A", 2), ("B", 1), ("B", 2)]
    write_year_partitioned(normalize_historical(hist_df(spark, [hist_row(date=D(2001, 5, 5))])), path)
    counts = {r.year: r["count"] for r in spark.read.parquet(path).groupBy("year").count().collect()}
    assert counts == {2000: 4, 2001: 1}
