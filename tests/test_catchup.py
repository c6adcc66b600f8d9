"""Catching up with landed messages, and reports that read the stored models."""

import datetime as dt
import json

import pytest

from helpers import D, hist_df, hist_row, stream_df, stream_row
from stratus.operators.dashboards import dashboard_points
from stratus.plans import build as B
from stratus.plans import jobs
from stratus.plans.lifecycle import read_landed
from stratus.plans.warehouse import Warehouse
from stratus.schemas import MESSAGES_SOURCE, RAW_SCHEMAS

T0 = dt.datetime(2027, 1, 3, 10)


def message(offset, date, value=None, **fields):
    body = value or json.dumps({"station_id": "US1", "date": date, "name": "n", **fields})
    return (None, body.encode(), "t", 0, offset, T0, 0)


# Made-up messages: two for a stored year, one for a new year, one broken, one outside the models' years.
FIRST = [message(10, "2011-01-02", tempAvg=100), message(11, "2013-05-05", tempAvg=50), message(12, "", value='{"station_id":')]
SECOND = [message(13, "2011-01-03", tempMax=470), message(14, "1850-01-01"), message(10, "2011-01-02", tempAvg=100)]


def delivery(spark, folder, *batches):
    hist_df(spark, [hist_row("US1", D(year, 1, 1), tempAvg=10, precipitation=5) for year in (1950, 2005, 2011)]).write.parquet(f"{folder}/daily_observations.parquet")
    stream_df(spark, [stream_row("US1", D(2012, 1, 1), offset=1), stream_row("US1", D(2011, 1, 1), offset=2)]).write.parquet(f"{folder}/streamed_observations.parquet")
    spark.createDataFrame([("US1", "N", "US", "", 1.0, 2.0, 3.0, None)], RAW_SCHEMAS["stations"]).write.parquet(f"{folder}/stations.parquet")
    for batch in batches:
        add(spark, folder, batch)


def add(spark, folder, batch):
    spark.createDataFrame(batch, MESSAGES_SOURCE).coalesce(1).write.mode("append").parquet(f"{folder}/observation_messages.parquet")


def built(spark, folder, root):
    wh = Warehouse(root)
    jobs._landed(spark, folder, wh)
    jobs.build_models_into(spark, folder, wh, run_checks_after=False)
    return wh


def models(spark, wh):
    """Rows of every stored model, without the time of the run."""
    out = {}
    for m in B.MODELS:
        if not m.view:
            stored = B.read_model(spark, wh, m.name).drop("updated_at", "metric_time")
            out[m.name] = sorted(json.dumps(r.asDict(), default=str, sort_keys=True) for r in stored.collect())
    return out


def test_runs_add_up_and_touch_only_changed_years(spark, scratch):
    folder = f"{scratch}/delivery"
    delivery(spark, folder, FIRST)
    wh = built(spark, folder, f"{scratch}/wh")
    files = lambda: {f for f in B.read_model(spark, wh, "station_yearly").inputFiles()}
    before = files()
    assert sorted(r.year for r in jobs.catch_up(spark, folder, wh).collect()) == [2011, 2013]
    kept = {f for f in before if "year=2011" not in f}
    assert {f for f in files() if "year=2011" not in f and "year=2013" not in f} == kept and len(kept) >= 3
    add(spark, folder, SECOND)
    assert sorted(r.year for r in jobs.catch_up(spark, folder, wh).collect()) == [1850, 2011]
    assert spark.read.parquet(wh.dead_letters).count() == 1

    # The same as building everything anew from what has landed.
    after = files()
    read_landed(spark, wh.streamed).write.mode("overwrite").parquet(f"{folder}/streamed_observations.parquet")
    assert models(spark, built(spark, folder, f"{scratch}/anew")) == models(spark, wh)
    assert jobs.catch_up(spark, folder, wh).count() == 0
    assert files() == after


def test_a_stopped_run_is_made_up_for(spark, scratch, monkeypatch):
    folder = f"{scratch}/delivery"
    delivery(spark, folder, FIRST)
    wh = built(spark, folder, f"{scratch}/wh")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs.CatchUp, "refresh_models", stop)
        with pytest.raises(RuntimeError):
            jobs.catch_up(spark, folder, wh)
    assert sorted(r.year for r in jobs.catch_up(spark, folder, wh).collect()) == [2011, 2013]
    assert 2013 in {r.year for r in B.read_model(spark, wh, "station_yearly").collect()}


REPORTS = [
    jobs.global_temperature_trend, jobs.warmest_years, jobs.decade_comparison, jobs.hottest_stations, jobs.coldest_stations,
    jobs.extreme_event_counts, jobs.country_precipitation_series, jobs.best_holiday_conditions, jobs.most_rainy_stations,
    jobs.stations_by_country, jobs.precipitation_by_country_name, jobs.wettest_countries, jobs.heat_waves, jobs.data_freshness,
]


def reads_only(wh, report):
    return all(wh.root.removeprefix("file:") in f for f in report.inputFiles())


def test_reports_read_stored_models_only(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    plain = lambda v: f"{v:.9g}" if isinstance(v, float) else str(v)
    rows = lambda report: sorted([plain(v) for v in r] for r in report(spark, folder).collect())
    computed = {report.__name__: rows(report) for report in REPORTS}
    wh = built(spark, folder, f"{scratch}/wh")
    spark.conf.set("stratus.models.dir", wh.root)
    try:
        for report in REPORTS:
            assert reads_only(wh, report(spark, folder)), report.__name__
            assert rows(report) == computed[report.__name__], report.__name__
    finally:
        spark.conf.unset("stratus.models.dir")
    points = dashboard_points({m.name: B.read_model(spark, wh, m.name) for m in B.MODELS if not m.view})
    assert reads_only(wh, points)
    charts = {(r.dashboard, r.chart) for r in points.select("dashboard", "chart").distinct().collect()}
    assert len(charts) == 8
    trend = {r.label: r.value for r in points.where("chart = 'temperature_trend'").collect()}
    assert trend == {f"{r.year:04d}": r.global_avg_temp_c for r in jobs.global_temperature_yearly(spark, folder).collect()}
