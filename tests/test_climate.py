"""Heat waves and the temperature anomaly on worked examples."""

import datetime as dt
import math

import pytest

from helpers import AS_OF, D, hist_df, hist_row, stream_df
from stratus.operators import climate as C
from stratus.operators import intermediate as I
from stratus.operators import staging as S
from stratus.sources.historical import normalize_historical


def waves(spark, rows):
    enriched = I.observations_enriched(S.stg_observations(normalize_historical(hist_df(spark, rows)), stream_df(spark, []), AS_OF))
    return sorted(tuple(r) for r in C.heat_waves(enriched).collect())


def test_waves_cross_years_and_end_at_gaps(spark):
    hot = lambda station, first, days, t=400: [hist_row(station, first + dt.timedelta(days=i), tempMax=t + i) for i in range(days)]
    rows = hot("A", D(1999, 12, 29), 6) + hot("A", D(2000, 1, 5), 3) + hot("B", D(2000, 1, 1), 2) + hot("", D(2000, 1, 1), 5)
    rows += hot("C", D(2000, 12, 31), 367)
    # A cool second reading doesn't end the wave, a day below the limit does.
    rows += [hist_row("A", D(2000, 1, 1), tempMax=10), hist_row("A", D(2000, 1, 4), tempMax=349)] + rows[:3]
    assert waves(spark, rows) == [
        ("A", D(1999, 12, 29), D(2000, 1, 3), 6, 40.5),
        ("A", D(2000, 1, 5), D(2000, 1, 7), 3, 40.2),
        ("C", D(2000, 12, 31), D(2001, 7, 19), 201, 60.0),
    ]
    assert waves(spark, []) == []


def test_anomaly_compares_series_with_themselves_and_weighs_area(spark):
    january = lambda station, year, t, place, n=1: [hist_row(station, D(year, 1, 1 + i), tempAvg=t, location=place) for i in range(n)]
    tropics, north, moved = (2.0, 1.0), (2.0, 61.0), (2.0, 66.0)
    rows = []
    for year in range(1961, 1971):
        rows += january("A", year, 200, tropics) + january("A", year, 210, tropics) + january("B", year, -100, north)
    # A is 1 degree warmer in 2000, B 3 degrees; after its move B has no normal.
    rows += january("A", 2000, 215, tropics, 3) + january("B", 2000, -70, north) + january("B", 2001, -200, moved) + january("A", 2001, 205, tropics)
    # No series: unusable places and ids.
    rows += january("C", 2000, 900, (181.0, 0.0)) + january("", 2000, 900, tropics) + [hist_row("A", D(2000, 1, 9), tempAvg=900, location=None)]
    found = {(r.year, r.month): r for r in C.global_temperature_anomaly(hist_df(spark, rows), AS_OF).collect()}
    assert len(found) == 12
    a, b = math.cos(math.radians(2.5)), math.cos(math.radians(62.5))
    assert found[2000, 1].anomaly_c == pytest.approx((1.0 * a + 3.0 * b) / (a + b))
    assert (found[2000, 1].cells, found[2000, 1].stations) == (2, 2)
    assert found[2001, 1].anomaly_c == pytest.approx(0.0) and found[2001, 1].cells == 1
    assert found[1965, 1].anomaly_c == pytest.approx(0.0)


def test_poles_and_date_line(spark):
    rows = [hist_row("P", D(year, 5, 1), tempAvg=0, location=place) for year in range(1961, 1971) for place in ((180.0, 90.0), (-180.0, 87.0))]
    assert {r.cells for r in C.global_temperature_anomaly(hist_df(spark, rows), AS_OF).collect()} == {1}
