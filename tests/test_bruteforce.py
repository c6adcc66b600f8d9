"""Queries without DuckDB check SQL, checked against independent computations."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import AS_OF, D, hist_df, hist_row, stream_df, stream_row
from stratus.operators import storage as Store
from stratus.plans import adhoc
from stratus.plans import build as B
from stratus.plans.warehouse import Warehouse
from stratus.sources import messages as Msg
from stratus.sources.footers import parquet_footers
from stratus.sources.historical import backfill_historical
from stratus.sources.raw import raw_path, read_raw

INTS = ["tempAvg", "tempMax", "tempMin", "precipitation", "snowfall", "snowDepth", "percentDailySun",
        "averageWindSpeed", "maxWindSpeed", "weatherType"]


def python_decode(text):
    """A plain-Python statement of the message rules."""
    try:
        obj = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    for f in ("station_id", "date", "name"):
        if obj.get(f) is not None and not isinstance(obj[f], str):
            return None
    for f in INTS:
        v = obj.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31):
            return None
    for f in ("lat", "lon", "elevation"):
        v = obj.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return None
    d = obj.get("date")
    try:
        if not isinstance(d, str) or len(d) != 10 or d[4] != "-" or d[7] != "-":
            return None
        day = dt.date.fromisoformat(d)
    except ValueError:
        return None
    return (obj.get("station_id") or "", day, *[obj.get(f) or 0 for f in INTS], float(obj.get("lat") or 0.0),
            float(obj.get("lon") or 0.0), obj.get("name") or "")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_decode_matches_python(spark, data_root, scale):
    msgs = read_raw(spark, f"{data_root}/{scale}", "observation_messages")
    got = {(r.partition, r.offset): r for r in Msg.decode_messages(msgs).collect()}
    for r in msgs.select("partition", "offset", F.decode("value", "UTF-8").alias("text")).collect():
        want = python_decode(r.text)
        row = got[(r.partition, r.offset)]
        assert row.malformed == (want is None), r.text
        if want is not None:
            have = (row.station_id, row.date, *[row[f] for f in INTS], row.lat, row.lon, row.name)
            assert have == want


def test_footer_reports_match_pyarrow(spark, data_root, scratch):
    path = f"{scratch}/historical"
    backfill_historical(spark, read_raw(spark, f"{data_root}/sf0.001", "daily_observations"), path, 1900, 2010)
    files = [f for f in spark.read.parquet(path).inputFiles()]
    metas = {f: pq.ParquetFile(f.replace("file://", "").replace("file:", "")).metadata for f in files}
    stats = {r.year: r for r in Store.partition_stats(parquet_footers(spark, path)).collect()}
    assert sum(r.rows for r in stats.values()) == spark.read.parquet(path).count()
    assert sum(r.files for r in stats.values()) == len(files)
    cols = {r.column_name: r for r in Store.column_compression(parquet_footers(spark, path)).collect()}
    want = {}
    for m in metas.values():
        for g in range(m.num_row_groups):
            for c in range(m.row_group(g).num_columns):
                col = m.row_group(g).column(c)
                want[col.path_in_schema] = want.get(col.path_in_schema, 0) + col.total_compressed_size
    assert {k: v.compressed_bytes for k, v in cols.items()} == want
    assert "location.lon" in cols and cols["location.lon"].codec == "ZSTD"
    raw = parquet_footers(spark, raw_path(f"{data_root}/sf0.001", "streamed_observations"))
    t = Store.table_compression(raw.withColumn("table_name", F.lit("streaming"))).first()
    assert t.rows == pq.ParquetFile(raw_path(f"{data_root}/sf0.001", "streamed_observations")).metadata.num_rows


def test_run_checks_fail_on_dirty_models(spark):
    wh = Warehouse.fresh(spark, "checks")
    hist = hist_df(spark, [hist_row(date=D(2000, 1, 1)), hist_row(date=D(2000, 1, 2))]).withColumn("year", F.year("date"))
    stream = stream_df(spark, [stream_row(station_id="ZZ000000009")])
    stations = spark.createDataFrame(
        [("AS000000001", "A", "AS", "", 1.0, 2.0, 3.0, None, dt.datetime(2027, 1, 5)),
         ("AS000000001", "A", "AS", "", 1.0, 2.0, 3.0, None, dt.datetime(2027, 1, 5))],
        "id string, name string, country string, state string, latitude float, longitude float, "
        "elevation float, wmo_id string, loaded_at timestamp")
    result = B.build_models(spark, wh, hist, stream, stations, AS_OF, tolerance=0)
    checks = {r.check_name: (r.failures, r.passed) for r in result.checks.collect()}
    assert checks["unique:stg_stations.station_id"] == (1, False)
    assert checks["orphan_stations"] == (1, False)
    assert checks["not_null:stg_observations.station_id"] == (0, True)
    assert result.failed
    runs = spark.read.parquet(wh.table("ops", "build_runs")).collect()
    assert [r.status for r in runs] == ["FAILED"]
    assert spark.read.parquet(wh.table("ops", "check_failures/unique_stg_stations_station_id")).count() == 1


def test_run_sql_caps_rows_and_times_out(spark):
    spark.range(50).createOrReplaceTempView("numbers")
    r = adhoc.run_sql(spark, "SELECT * FROM numbers", max_rows=10)
    assert (r.rows_returned, r.truncated, r.timed_out) == (10, True, False)
    assert r.rows.count() == 10
    slow = adhoc.run_sql(
        spark, "SELECT count(*) FROM range(0, 200000000000) a", max_rows=10, timeout_s=2
    )
    assert slow.timed_out and slow.rows_returned == 0 and slow.elapsed_ms < 60_000
    bad = adhoc.run_sql(spark, "SELECT * FROM no_such_table")
    assert bad.error and not bad.timed_out


def test_wire_round_trip_at_scale(spark, data_root):
    hist = read_raw(spark, f"{data_root}/sf0.001", "daily_observations")
    records = Msg.validate_records(Msg.to_wire_records(Msg.replay_extract(hist))).where("valid").drop("valid")
    msgs = Msg.encode_messages(records)
    decoded = Msg.decode_messages(
        msgs.withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id())
    )
    assert decoded.where("malformed").count() == 0
    back = decoded.select("station_id", F.date_format("date", "yyyy-MM-dd").alias("date"), *INTS, "lat", "lon",
                          F.col("elevation").cast("double").alias("elevation"), "name")
    assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0
