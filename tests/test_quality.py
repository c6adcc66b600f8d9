"""Each check passes on clean input and fails on dirty input."""

from pyspark.sql import functions as F

from helpers import AS_OF, D, hist_df, hist_row
from stratus.operators import quality as Q


def test_not_null(spark):
    df = hist_df(spark, [hist_row(), hist_row(station_id=None, location=None), hist_row(location=(None, 1.0))])
    got = {r.column_name: r.null_count for r in Q.check_not_null(df).collect()}
    assert got == {"station_id": 1, "location": 1}
    assert Q.check_not_null(df, ["date"]).count() == 0


def test_unique_and_accepted_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), (None,), (None,), ("b",)], "v string")
    assert [(r.value, r.occurrences) for r in Q.check_unique(df, "v").collect()] == [("a", 2)]
    bad = {r.value: r.occurrences for r in Q.check_accepted_values(df, "v", ["a", "b"]).collect()}
    assert bad == {"A": 1}


def test_future_dates_and_temperature_range(spark):
    df = hist_df(spark, [hist_row(date=D(2027, 1, 5)), hist_row(date=D(2027, 1, 6)), hist_row(date=D(2027, 2, 1))])
    assert Q.check_no_future_dates(df, AS_OF).first().future_date_count == 2
    assert Q.check_no_future_dates(df.where("date <= '2027-01-05'"), AS_OF).count() == 0
    temps = spark.createDataFrame([(0.0,), (-90.0,), (60.0,), (60.1,), (-90.1,), (999.9,)], "temp_max_c double")
    assert Q.check_temperature_range(temps).first().out_of_range_count == 3
    assert Q.check_temperature_range(temps.where("abs(temp_max_c) <= 60")).count() == 0


def test_orphans(spark):
    obs = spark.createDataFrame(
        [("A", D(2000, 1, 1)), ("B", D(2000, 1, 2)), ("B", D(2001, 1, 1)), ("", D(2000, 1, 1))], "station_id string, date date")
    stations = spark.createDataFrame([("A",), ("A",)], "station_id string")
    assert Q.check_orphan_stations(obs, stations, tolerance=0).first().orphan_count == 2
    assert Q.check_orphan_stations(obs, stations).count() == 0
    assert Q.check_orphan_stations(obs, stations.limit(0), tolerance=0).count() == 0
    rows = {r.station_id: (r.rows, r.first_date, r.last_date) for r in Q.orphan_station_rows(obs, stations).collect()}
    assert rows == {"B": (2, D(2000, 1, 2), D(2001, 1, 1)), "": (1, D(2000, 1, 1), D(2000, 1, 1))}


def test_verify_backfill(spark):
    hist = hist_df(spark, [hist_row(date=D(2000, 1, 1)), hist_row(date=D(2001, 1, 1))]).withColumn("year", F.year("date"))
    stations = spark.createDataFrame([], "id string")
    r = Q.verify_backfill(hist, stations).first()
    assert (r.total_rows, r.year_count, r.station_rows, r.passed, r.warning) == (2, 2, 0, True, True)
    assert Q.verify_backfill(hist.limit(0), stations).first().passed is False


def test_duplicate_landings_and_conflicts(spark):
    from helpers import stream_df, stream_row

    stream = stream_df(spark, [stream_row(offset=1), stream_row(offset=1), stream_row(offset=1),
                               stream_row(offset=2), stream_row(offset=3, partition=1)])
    assert [tuple(r) for r in Q.duplicate_landings(stream).collect()] == [(0, 1, 2)]
    hist = hist_df(spark, [hist_row(tempMax=10), hist_row(tempMax=10), hist_row(tempMax=12),
                           hist_row(date=D(1950, 1, 2), tempMax=5), hist_row(date=D(1950, 1, 2), tempMax=5)])
    got = [(r.date, r.rows, r.distinct_temp_max, r.min_temp_max, r.max_temp_max)
           for r in Q.conflicting_readings(hist).collect()]
    assert got == [(D(1950, 1, 1), 3, 2, 10, 12)]
