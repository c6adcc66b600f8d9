"""Layered models on hand-made rows: the worked example and the thresholds."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import AS_OF, D, hist_df, hist_row, stream_df, stream_row
from stratus.operators import intermediate as I
from stratus.operators import marts as M
from stratus.operators import staging as S
from stratus.sources.historical import normalize_historical


def worked_example(spark):
    rows = [
        hist_row("AS000000001", D(1950, 1, 1), 300, 450, 200, 0, 0),
        hist_row("AS000000001", D(1950, 1, 2), None, 350, 180, 10, None),
        hist_row("AS000000001", D(1950, 1, 3), 250, 601, 150, 0, 0),
        hist_row("UK000000002", D(1950, 1, 1), -200, -100, -300, 1000, 300, weatherType=10,
                 location=(10.0, 50.0), name="STATION 2"),
        hist_row("UK000000002", D(1950, 1, 2), 50, 80, -100, 11, 0, weatherType=10,
                 location=(10.0, 50.0), name="STATION 2"),
        hist_row("UK000000002", D(1899, 12, 31), 10, 20, 0, 0, 0, location=(10.0, 50.0), name="STATION 2"),
    ]
    hist = normalize_historical(hist_df(spark, rows))
    empty = stream_df(spark, [])
    return I.observations_enriched(S.stg_observations(hist, empty, AS_OF))


def test_worked_example_station_years(spark):
    yearly = {r["station_id"]: r for r in I.station_yearly(worked_example(spark)).collect()}
    a, u = yearly["AS000000001"], yearly["UK000000002"]
    assert (a.avg_temp_c, a.max_temp_c, a.min_temp_c, a.total_precipitation_mm) == (15.0, 45.0, 18.0, 1.0)
    assert (a.rainy_days, a.snowy_days, a.extreme_heat_days, a.extreme_cold_days, a.observation_days) == (0, 0, 2, 0, 2)
    assert (u.avg_temp_c, u.max_temp_c, u.min_temp_c, u.total_precipitation_mm) == (-7.5, 8.0, -30.0, 101.1)
    assert (u.rainy_days, u.snowy_days, u.extreme_heat_days, u.extreme_cold_days, u.observation_days) == (2, 1, 0, 2, 2)


def test_worked_example_global_year(spark):
    g = M.global_temperature_yearly(I.station_yearly(worked_example(spark)), AS_OF).collect()
    assert len(g) == 1
    r = g[0]
    assert (r.year, r.station_count, r.global_avg_temp_c, r.global_avg_max_temp_c,
            r.global_avg_min_temp_c, r.total_observations) == (1950, 2, 3.75, 26.5, -6.0, 4)
    # The exact mean is 51.05; half to even gives 51.0.
    assert r.avg_precipitation_mm == 51.0


def test_worked_example_events(spark):
    events = {(r.station_id, r.date): r.event_type for r in M.extreme_weather_events(worked_example(spark)).collect()}
    assert events == {
        ("AS000000001", D(1950, 1, 1)): "extreme_heat",
        ("UK000000002", D(1950, 1, 1)): "extreme_cold",
        ("UK000000002", D(1950, 1, 2)): "tornado",
    }


def test_marts_empty_at_small_scale(spark):
    yearly = I.station_yearly(worked_example(spark))
    assert M.top_hottest_stations(yearly).count() == 0
    assert M.precipitation_by_country(yearly).count() == 0


def test_staging_date_window_and_both_sources(spark):
    today = AS_OF.date()
    hist = normalize_historical(hist_df(spark, [
        hist_row(date=D(1899, 12, 31)), hist_row(date=D(1900, 1, 1)), hist_row(date=today),
        hist_row(date=today + dt.timedelta(days=1)), hist_row(date=D(2011, 1, 1)),
    ]))
    stream = stream_df(spark, [stream_row(date=D(2011, 1, 1))])
    stg = S.stg_observations(hist, stream, AS_OF)
    got = sorted((r.date, r.source_type) for r in stg.collect())
    assert got == [(D(1900, 1, 1), "historical"), (D(2011, 1, 1), "historical"),
                   (D(2011, 1, 1), "streaming"), (today, "historical")]


def test_enriched_temperature_bounds(spark):
    hist = normalize_historical(hist_df(spark, [hist_row(tempMax=t, date=D(2000, 1, i + 1))
                                                for i, t in enumerate([-901, -900, 0, 600, 601])]))
    enriched = I.observations_enriched(S.stg_observations(hist, stream_df(spark, []), AS_OF))
    assert sorted(r.temp_max_c for r in enriched.collect()) == [-90.0, 0.0, 60.0]


def test_name_trim_keeps_tabs(spark):
    hist = normalize_historical(hist_df(spark, [hist_row(name="  \tNAME ")]))
    enriched = I.observations_enriched(S.stg_observations(hist, stream_df(spark, []), AS_OF))
    assert enriched.first().station_name == "\tNAME"


def test_event_thresholds(spark):
    pairs = [dict(tempMax=449), dict(tempMax=450), dict(tempMin=-299), dict(tempMin=-300),
             dict(precipitation=999), dict(precipitation=1000), dict(snowfall=299), dict(snowfall=300)]
    rows = [hist_row(date=D(2000, 1, i + 1), **kw) for i, kw in enumerate(pairs)]
    hist = normalize_historical(hist_df(spark, rows))
    events = M.extreme_weather_events(I.observations_enriched(S.stg_observations(hist, stream_df(spark, []), AS_OF)))
    assert sorted(r.date.day for r in events.collect()) == [2, 4, 6, 8]


def _yearly_rows(spark, station, days, rain_tenths=0, country="US"):
    rows = [hist_row(f"{country}000000001" if station is None else station, D(2001, 1, 1) + dt.timedelta(days=i),
                     precipitation=rain_tenths if i == 0 else 0, tempMax=300)
            for i in range(days)]
    return rows


def test_hottest_and_precipitation_thresholds(spark):
    rows = (_yearly_rows(spark, "US000000001", 99) + _yearly_rows(spark, "US000000002", 100)
            + _yearly_rows(spark, "FR000000003", 29, 109) + _yearly_rows(spark, "FR000000004", 30, 109))
    hist = normalize_historical(hist_df(spark, rows))
    yearly = I.station_yearly(I.observations_enriched(S.stg_observations(hist, stream_df(spark, []), AS_OF)))
    hot = [r.station_id for r in M.top_hottest_stations(yearly).collect()]
    assert hot == ["US000000002"]
    prec = {(r.country_code, r.station_count): r.country_total_precipitation_mm
            for r in M.precipitation_by_country(yearly).collect()}
    assert prec[("FR", 1)] == 10  # 10.9 mm truncates to 10
    assert prec[("US", 2)] == 0


def test_top_hottest_cut_and_ties(spark):
    rows = []
    for k in range(5):
        rows += [hist_row(f"US00000000{k}", D(2001, 1, 1) + dt.timedelta(days=i), tempMax=300 + (k // 2) * 10)
                 for i in range(100)]
    hist = normalize_historical(hist_df(spark, rows))
    yearly = I.station_yearly(I.observations_enriched(S.stg_observations(hist, stream_df(spark, []), AS_OF)))
    top = [r.station_id for r in M.top_hottest_stations(yearly, k=3).collect()]
    assert top == ["US000000004", "US000000002", "US000000003"]


def test_ingestion_metrics_empty_stream(spark):
    hist = normalize_historical(hist_df(spark, [hist_row(date=D(2001, 1, 1)), hist_row(date=D(2003, 5, 1))]))
    m = {r.source_type: r for r in M.ingestion_metrics(hist, stream_df(spark, []), AS_OF).collect()}
    assert m["historical"].total_rows == 2 and m["historical"].year_count == 2
    assert m["historical"].updated_at is not None
    s = m["streaming"]
    assert (s.total_rows, s.year_count, s.earliest_date, s.updated_at) == (0, 0, None, None)


def test_union_keeps_repeats(spark):
    hist = normalize_historical(hist_df(spark, [hist_row(), hist_row()]))
    stream = stream_df(spark, [stream_row(date=D(1950, 1, 1))])
    allrows = S.observations_all(hist, stream)
    assert allrows.count() == 3
    assert allrows.where(F.col("location.lon") == 133.5).count() == 3
