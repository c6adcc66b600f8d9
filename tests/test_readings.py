"""Agreed readings and suspect temperatures on hand-made rows."""

import datetime as dt
import random
import statistics

from helpers import D, hist_df, hist_row, stream_df, stream_row
from stratus.operators import readings as R


def test_each_measure_is_decided_by_itself(spark):
    day = D(2015, 6, 1)
    hist = [
        hist_row("A", day, tempAvg=10, tempMax=None, tempMin=-5, precipitation=3, snowfall=None),
        hist_row("A", day, tempAvg=12, tempMax=None, tempMin=-5, precipitation=3, snowfall=None),
        hist_row("B", day, tempMax=7),
        hist_row(None, day), hist_row("", day), hist_row("A", None),
    ]
    t = dt.datetime(2027, 1, 1)
    stream = [
        stream_row("A", day, tempAvg=99, precipitation=1, ingested=t),
        stream_row("A", day, tempMin=0, precipitation=4, ingested=t + dt.timedelta(hours=1)),
        stream_row("C", day, tempMax=5), stream_row("", day),
    ]
    for repeats in (1, 2):
        rows = R.canonical_observations(hist_df(spark, hist * repeats), stream_df(spark, stream[::-1] * repeats)).collect()
        found = {r.station_id: r for r in rows}
        assert set(found) == {"A", "B", "C"} and len(rows) == 3
        a = found["A"]
        # Historical values disagree; no value at all; both agree; the latest landed one wins.
        assert (a.tempAvg, a.tempMax, a.tempMin, a.precipitation, a.snowfall) == (None, 0, -5, 4, 0)
        assert (a.landed, a.conflicts) == (True, 2)
        assert (found["B"].tempMax, found["B"].landed, found["B"].conflicts) == (7, False, 0)
        assert (found["C"].tempMax, found["C"].tempMin, found["C"].landed) == (5, 0, True)
    sources = R.conflicting_sources(R.canonical_observations(hist_df(spark, hist), stream_df(spark, stream)), hist_df(spark, hist), stream_df(spark, stream))
    assert sorted((r.station_id, r.source_type) for r in sources.collect()) == [("A", "historical")] * 2 + [("A", "streaming")] * 2


def test_suspects_match_a_two_pass_calculation(spark):
    rnd = random.Random(2)
    rows = []
    for station, n in (("A", 200), ("B", 28), (None, 40)):
        for i in range(n):
            rows.append(hist_row(station, D(1950 + i % 60, 3, 1 + i % 28), tempMax=round(rnd.gauss(150, 5)), tempAvg=None, tempMin=None))
        rows.append(hist_row(station, D(2001, 3, 1), tempMax=400, tempAvg=None, tempMin=None))
    rows += [hist_row("D", D(2001, 1 + i % 2, 1 + i % 28), tempMax=77, tempAvg=None, tempMin=None) for i in range(100)]
    odd = [(601, None, None), (-901, None, None), (10, 11, None), (10, None, 11), (10, 5, 6), (None, 50, 60)]
    rows += [hist_row("A", D(2001, 3, 2), tempMax=x, tempAvg=a, tempMin=m) for x, a, m in odd]
    found = [(r.station_id, r.tempMax, r.reason) for r in R.suspect_readings(hist_df(spark, rows), R.monthly_spread(hist_df(spark, rows))).collect()]

    sound = [r[3] for r in rows if r[0] == "A" and r[2] is None and r[4] is None and -900 <= (r[3] or 0) <= 600]
    mean, sd = statistics.fmean(sound), statistics.pstdev(sound)
    outliers = [("A", x, "outlier") for x in sound if abs(x - mean) > 5 * sd]
    assert outliers == [("A", 400, "outlier")]
    expected = outliers + [("A", 601, "out_of_range"), ("A", -901, "out_of_range")] + [("A", 10, "inconsistent")] * 3
    assert sorted(found) == sorted(expected)
