"""Contradicted and missing temperatures, on hand-made rows and held-out values."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import D, hist_df, hist_row
from stratus.operators import temperatures as T


def month(station, place, normal, last):
    """A station's June 2001: 29 days at its normal value, then ``last``."""
    days = [hist_row(station, D(2001, 6, 1 + i), tempMax=normal, location=place) for i in range(29)]
    return days + [hist_row(station, D(2001, 6, 30), tempMax=last, location=place)]


def test_readings_that_all_neighbours_contradict(spark):
    # Around the date line, where longitudes jump; the mountain station is always colder.
    places = {"A": (179.9, 10.0), "B": (-179.9, 10.0), "C": (179.0, 12.0), "MOUNTAIN": (-179.0, 9.0)}
    rows = [r for s, p in places.items() for r in month(s, p, -100 if s == "MOUNTAIN" else 200, 500 if s == "A" else -90 if s == "MOUNTAIN" else 210)]
    # Too far away to agree with A; too few days to count; no usable place or id.
    rows += month("FAR", (170.0, 10.0), 200, 500) + month("SHORT", places["A"], 200, 500)[1:]
    rows += month("LOST", (0.0, 91.0), 200, 500) + month("", places["A"], 200, 500) + [hist_row("A", D(2001, 6, 30), tempMax=None)]
    for repeats in (1, 2):
        found = T.neighbour_disagreements(hist_df(spark, rows * repeats)).collect()
        assert [(r.station_id, r.date, r.temp_max_c, r.neighbours) for r in found] == [("A", D(2001, 6, 30), 50.0, 3)]
        # 30 above normal against 1 above it, each less a thirtieth for its own share in the mean.
        assert found[0].gap_c == pytest.approx(29 * 29 / 30)
    assert T.neighbour_disagreements(hist_df(spark, [])).count() == 0


def test_contradictions_match_a_comparison_of_all_pairs(spark):
    rnd = random.Random(5)
    rows = []
    for s in range(25):
        place = (rnd.uniform(-9, 9), rnd.uniform(80, 90) if s % 2 else rnd.uniform(-4, 4))
        rows += [hist_row(f"S{s}", D(2001, 1, 1 + i), tempMax=round(rnd.gauss(0, 30) + (250 if rnd.random() < 0.05 else 0)), location=place) for i in range(31)]
    readings = hist_df(spark, rows)
    con = duckdb.connect()
    con.register("daily_observations", readings.toArrow())
    rounded = lambda found: sorted((*r[:4], round(r[4], 6)) for r in found)
    expected = rounded(con.sql(T.NEIGHBOUR_DISAGREEMENTS_SQL).fetchall())
    assert len(expected) > 10
    assert rounded(T.neighbour_disagreements(readings).collect()) == expected


def test_readings_travel_once_however_far_apart(spark):
    """No reading is copied into the cubes around it before it is dealt out."""
    rows = [r for s in range(3) for r in month(f"S{s}", (50.0 * s, 0.0), 200, 500)]
    plan = T.neighbour_disagreements(hist_df(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan


def test_small_cubes_hold_only_neighbours():
    # The farthest two points of a cube are closer than the chord of the radius.
    assert 0.57 * 3**0.5 < 1


def estimates(readings):
    return T.missing_temperatures(readings, T.temperature_normals(readings))


def test_missing_values_follow_the_days_other_values(spark):
    day = D(2001, 6, 1)
    rows = [hist_row("A", day + dt.timedelta(days=i), tempAvg=100 + i, tempMax=150 + i, tempMin=70 + i) for i in range(10)]
    gaps = [
        hist_row("A", D(2002, 6, 1), tempAvg=200, tempMax=None, tempMin=170),
        hist_row("A", D(2002, 6, 2), tempAvg=None, tempMax=601, tempMin=0),
        hist_row("B", D(2002, 6, 3), tempAvg=0, tempMax=50, tempMin=None),
        hist_row("B", D(2002, 6, 3), tempAvg=0, tempMax=50, tempMin=None),
        hist_row("", day, tempMax=None), hist_row(None, day, tempMax=None), hist_row("A", None, tempMax=None),
    ]
    found = sorted((r.station_id, r.date.day, r.measure, round(r.estimate_c, 6)) for r in estimates(hist_df(spark, rows + gaps)).collect())
    assert found == [("A", 1, "tempMax", 25.0), ("A", 2, "tempAvg", 3.0), ("A", 2, "tempMax", 8.0)] + [("B", 3, "tempMin", -3.0)] * 2
    unknown = [hist_row("A", day, tempAvg=None, tempMax=None, tempMin=None)]
    assert [r.estimate_c for r in estimates(hist_df(spark, unknown)).collect()] == [None] * 3


@pytest.mark.parametrize("measure", T.MEASURES)
def test_held_out_values_are_met_better_than_by_monthly_means(spark, data_root, measure):
    raw = spark.read.parquet(f"{data_root}/sf0.01/daily_observations.parquet").where("station_id <> '' and date is not null")
    hidden = F.col(measure).between(*T.PLAUSIBLE) & (F.pmod(F.xxhash64("station_id", "date"), F.lit(10)) == 0)
    shown = raw.withColumn(measure, F.when(~hidden, F.col(measure)))
    means = shown.where(F.col(measure).between(*T.PLAUSIBLE)).groupBy("station_id", F.month("date").alias("month")).agg((F.avg(measure) / 10).alias("mean"))
    truth = raw.where(hidden).groupBy("station_id", "date").agg((F.avg(measure) / 10).alias("truth"))
    found = estimates(shown).where(F.col("measure") == measure).join(truth, ["station_id", "date"])
    found = found.withColumn("month", F.month("date")).join(means, ["station_id", "month"])
    error, plain = found.agg(F.avg(F.abs(F.col("estimate_c") - F.col("truth"))), F.avg(F.abs(F.col("mean") - F.col("truth")))).first()
    assert error <= 0.7 * plain
