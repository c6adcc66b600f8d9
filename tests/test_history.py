"""Latest-version selection and the type-2 station history."""

import datetime as dt
import random

from helpers import D, stream_df, stream_row
from stratus.operators import history as H
from stratus.plans import jobs
from stratus.schemas import STATIONS_SOURCE, STATION_UPDATES_SOURCE

T0 = dt.datetime(2026, 1, 1)


def test_dedupe_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [stream_row(station_id=rng.choice(["A", "B", ""]), date=D(2011, 1, rng.randint(1, 3)),
                       tempMax=rng.randint(0, 9), offset=rng.randint(0, 5), partition=rng.randint(0, 1),
                       ingested=T0 + dt.timedelta(seconds=rng.randint(0, 3)))
            for _ in range(200)]
    got = {(r.station_id, r.date): tuple(r) for r in H.dedupe_observations(stream_df(spark, rows)).collect()}
    best = {}
    for r in rows:
        k = (r[0], r[1])
        rank = (r[18], r[16], r[17])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    assert set(got) == set(best)
    for k, (_, r) in best.items():
        assert got[k][16:19] == r[16:19]


def st(sid, name, at=None, lat=1.0, wmo=None):
    base = (sid, name, "US", "", lat, 2.0, 3.0, wmo)
    return base if at is None else base + (at,)


def test_history_versions_and_merge(spark):
    stations = spark.createDataFrame([st("A", "ALPHA"), st("B", "BETA"), st("", "X"), st(None, "Y")], STATIONS_SOURCE)
    t1, t2, t3 = (T0 + dt.timedelta(days=d) for d in (10, 20, 30))
    updates = spark.createDataFrame(
        [st("A", "ALPHA", t1), st("A", "ALPHA2", t2), st("A", "ALPHA2", t2), st("B", "BETA", t2, wmo="9"),
         st("B", "BETA", t3, wmo="9"), st("C", "GAMMA", t3)],
        STATION_UPDATES_SOURCE,
    )
    full = H.station_history(stations, updates, T0)
    got = sorted(((r.station_id, r.name, r.wmo_id, r.valid_from, r.valid_to, r.is_current) for r in full.collect()),
                 key=repr)
    assert got == sorted([
        ("A", "ALPHA", None, T0, t2, False),
        ("A", "ALPHA2", None, t2, None, True),
        ("B", "BETA", None, T0, t2, False),
        ("B", "BETA", "9", t2, None, True),
        ("C", "GAMMA", None, t3, None, True),
    ], key=repr)
    # Merging the deliveries one at a time gives the same history, and
    # merging one again changes nothing.
    hist = H.station_history(stations, updates.limit(0), T0)
    for at in (t1, t2, t3):
        hist = H.merge_station_delivery(hist, updates.where(updates.delivered_at == at))
    again = H.merge_station_delivery(hist, updates.where(updates.delivered_at == t2))
    def as_rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert as_rows(hist) == as_rows(full) == as_rows(again)


def test_stations_of_one_delivery_are_merged_together(spark, tmp_path, monkeypatch):
    """Rows of a delivery are stamped apart, yet a day takes one merge, with the result of all events at once."""
    stations = spark.createDataFrame([st("A", "ALPHA"), st("B", "BETA")], STATIONS_SOURCE)
    stamps = [T0 + dt.timedelta(days=d, minutes=m) for d in (10, 20) for m in range(6)]
    rows = [st("AB"[i % 2], f"NAME {i // 3}", at) for i, at in enumerate(stamps)]
    updates = spark.createDataFrame(rows, STATION_UPDATES_SOURCE)
    stations.write.parquet(f"{tmp_path}/stations.parquet")
    updates.write.parquet(f"{tmp_path}/station_updates.parquet")
    merges, merge = [], H.merge_station_delivery
    monkeypatch.setattr(H, "merge_station_delivery", lambda *given: merges.append(1) or merge(*given))
    found = jobs.station_history(spark, str(tmp_path)).collect()
    assert len(merges) == 2
    expected = H.station_history(stations, updates, dt.datetime.fromisoformat(jobs.STATION_BASELINE_AT)).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
