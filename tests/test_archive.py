"""Landed readings reach the historical table before they expire, once."""

import datetime as dt

from helpers import AS_OF, D, hist_df, hist_row, stream_df, stream_row
from stratus.plans import lifecycle as L
from stratus.plans.archive import archive_landed_readings
from stratus.sources.historical import normalize_historical, write_year_partitioned


def test_due_readings_are_stored_once_before_they_expire(spark, scratch):
    landed, historical, rejects = (f"{scratch}/{n}" for n in ("landed", "historical", "rejects"))
    day, old, new = D(2011, 1, 1), dt.datetime(2026, 9, 1), dt.datetime(2027, 1, 1)
    write_year_partitioned(normalize_historical(hist_df(spark, [hist_row("KNOWN", day, tempMax=1), hist_row("OTHER", D(1990, 1, 1))])), historical)
    rows = [
        stream_row("DUE", day, tempMax=5, name=" X ", ingested=old, offset=1),
        stream_row("DUE", day, tempMax=6, name=" X ", ingested=old, offset=2),
        stream_row("EDGE", D(2012, 1, 1), ingested=dt.datetime(2026, 10, 7, 12), offset=3),
        stream_row("KNOWN", day, tempMax=2, ingested=old, offset=4),
        stream_row("BAD", day, precipitation=-1, ingested=old, offset=5),
        stream_row("WAITS", day, tempMax=7, ingested=old, offset=6),
        stream_row("WAITS", day, tempMax=8, ingested=new, offset=7),
        stream_row("", day, ingested=old, offset=8),
    ]
    L.store_landed(stream_df(spark, rows), landed)
    untouched = [f for f in spark.read.parquet(historical).inputFiles() if "year=1990" in f]

    added = archive_landed_readings(spark, landed, historical, rejects, AS_OF)
    assert sorted((r.station_id, r.tempMax, r.name, r.location.lon, r.year) for r in added.collect()) == [
        ("DUE", 6, " X ", 133.5, 2011), ("EDGE", 0, "STATION 1", 133.5, 2012)]
    table = spark.read.parquet(historical)
    assert sorted((r.station_id, r.tempMax) for r in table.collect()) == [("DUE", 6), ("EDGE", 0), ("KNOWN", 1), ("OTHER", 0)]
    assert [f for f in table.inputFiles() if "year=1990" in f] == untouched
    assert [(r.station_id, r.reject_reason) for r in spark.read.parquet(rejects).collect()] == [("BAD", "negative precipitation")]
    assert [(r.station_id, r.tempMax) for r in L.read_landed(spark, landed).collect()] == [("WAITS", 8)]

    assert archive_landed_readings(spark, landed, historical, rejects, AS_OF).count() == 0
    assert spark.read.parquet(rejects).count() == 1
    later = archive_landed_readings(spark, landed, historical, rejects, AS_OF + dt.timedelta(days=90))
    assert [(r.station_id, r.tempMax) for r in later.collect()] == [("WAITS", 8)]


def test_a_repeated_run_adds_nothing_that_was_stored_before_a_failure(spark, scratch):
    landed, historical, rejects = (f"{scratch}/{n}" for n in ("landed", "historical", "rejects"))
    write_year_partitioned(normalize_historical(hist_df(spark, [hist_row()])), historical)
    rows = stream_df(spark, [stream_row("DUE", ingested=dt.datetime(2026, 9, 1))])
    for expected in (1, 0):
        # The landed rows are still there, as if the first run had ended before expiry.
        L.store_landed(rows, landed, mode="overwrite")
        assert archive_landed_readings(spark, landed, historical, rejects, AS_OF).count() == expected
