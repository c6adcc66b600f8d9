"""Expiry, year drops, compaction, retention, snapshots and refresh."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import AS_OF, D, stream_df, stream_row
from stratus.plans import jobs
from stratus.plans import lifecycle as L
from stratus.plans.warehouse import LAYERS, Warehouse
from stratus.sources.raw import read_raw
from stratus.sources.historical import backfill_historical, dated_in_years, gathered_for_storage
from stratus.sources.stored import files_per_partition, stored_partitions

NOW = AS_OF.replace(tzinfo=None)


def landed(spark, path):
    rows = []
    for i, age_days in enumerate([0, 1, 89.9, 90, 90.01, 91, 200, 2]):
        rows.append(stream_row(date=D(2011 + i % 3, 1, 1), offset=i,
                               ingested=NOW - dt.timedelta(days=age_days)))
    rows.append(rows[0])  # a message landed twice
    L.store_landed(stream_df(spark, rows), path, mode="overwrite")
    return rows


def test_expire_by_ingest_time(spark, scratch):
    path = f"{scratch}/landed"
    rows = landed(spark, path)
    result = L.expire_rows(spark, path, 90, AS_OF)
    kept = sorted(r._kafka_offset for r in L.read_landed(spark, path).collect())
    want = sorted(r[16] for r in rows if r[18] + dt.timedelta(days=90) > NOW)
    assert kept == want
    assert result["dropped"] >= 2
    again = L.expire_rows(spark, path, 90, AS_OF)
    assert sorted(r._kafka_offset for r in L.read_landed(spark, path).collect()) == want
    assert again["dropped"] == 0


def test_drop_years_rewrites_affected_days(spark, scratch):
    path = f"{scratch}/landed"
    rows = landed(spark, path)
    L.drop_years(spark, path, [2011])
    got = sorted(r._kafka_offset for r in L.read_landed(spark, path).collect())
    assert got == sorted(r[16] for r in rows if r[1].year != 2011)


def test_compaction_keeps_rows_and_reduces_files(spark, scratch, data_root):
    src = read_raw(spark, f"{data_root}/sf0.001", "daily_observations")
    path = f"{scratch}/historical"
    backfill_historical(spark, src, path, 1900, 1960)
    backfill_historical(spark, src, path, 1961, 2010)
    # A second file in each year: append the same years' rows again.
    spark.read.parquet(path).where("year between 1950 and 1955").write.mode("append").partitionBy("year").parquet(path)
    before = files_per_partition(spark, path)
    def checksum(df):
        return tuple(df.agg(F.count(F.lit(1)), L.table_checksum(df)).first())

    rows_before = checksum(spark.read.parquet(path))
    report = {r.year: r for r in L.compact_table(spark, path).collect()}
    after = files_per_partition(spark, path)
    assert checksum(spark.read.parquet(path)) == rows_before
    for key, n in before.items():
        assert after[key] <= n
        if n > 1:
            assert after[key] < n
    assert sum(r.rows for r in report.values()) == rows_before[0]


def test_apply_retention_twice(spark, scratch):
    path = f"{scratch}/landed"
    landed(spark, path)
    L.apply_retention(spark, path, None, AS_OF)
    first = sorted(tuple(r) for r in L.read_landed(spark, path).collect())
    L.apply_retention(spark, path, None, AS_OF)
    assert sorted(tuple(r) for r in L.read_landed(spark, path).collect()) == first


def test_snapshot_restore_and_retention(spark, scratch):
    path = f"{scratch}/landed"
    landed(spark, path)
    root = f"{scratch}/snapshots"
    manifest = L.snapshot_tables(spark, {"raw.streaming": path}, root, "s0").first()
    assert manifest.rows == 9
    # Damage the table, then restore it.
    L.drop_years(spark, path, [2011, 2012])
    check = L.restore_and_verify(spark, root, "s0").first()
    assert (check.rows, check.expected_rows, check.verified) == (9, 9, True)
    for i in range(1, 9):
        L.snapshot_tables(spark, {"raw.streaming": path}, root, f"s{i}")
    kept = {p["snapshot"] for p in stored_partitions(spark, f"{root}/raw.streaming")}
    assert kept == {f"s{i}" for i in range(2, 9)}


def test_refresh_only_changed_years(spark, scratch):
    path = f"{scratch}/yearly"
    old = spark.createDataFrame([("A", 2000, 1.0), ("A", 2001, 2.0), ("B", 2002, 3.0)], "station_id string, year int, v double")
    old.write.partitionBy("year").parquet(path)
    def files_of_2000():
        return sorted(f for f in spark.read.parquet(path).inputFiles() if "/year=2000/" in f)

    files_2000 = files_of_2000()
    new = spark.createDataFrame([("A", 2000, 9.0), ("A", 2001, 5.0), ("C", 2001, 6.0)], "station_id string, year int, v double")
    out = L.refresh_years(spark, path, new, [2001, 2002])
    got = sorted((r.station_id, r.year, r.v) for r in out.collect())
    assert got == [("A", 2000, 1.0), ("A", 2001, 5.0), ("C", 2001, 6.0)]
    assert files_of_2000() == files_2000


def test_stored_tables_are_found_in_every_layer(spark, scratch):
    wh = Warehouse(scratch)
    landed(spark, wh.streamed)
    for path in (wh.dead_letters, wh.table("ops", "check_failures/unique"), wh.table("marts", "station_yearly")):
        spark.range(3).write.parquet(path)
    assert set(jobs.stored_tables(spark, wh)) == {"raw.streaming", "raw.dead_letters", "marts.station_yearly"}
    assert set(jobs.stored_tables(spark, wh, LAYERS)) == {
        "raw.streaming", "raw.dead_letters", "ops.check_failures/unique", "marts.station_yearly",
    }


def test_only_the_chosen_years_are_read(spark, data_root):
    raw = read_raw(spark, f"{data_root}/sf0.001", "daily_observations")
    some = dated_in_years(raw, [1970, 2005])
    expected = raw.where("year(coalesce(date, DATE'1970-01-01')) in (1970, 2005)").count()
    assert some.count() == expected
    assert dated_in_years(raw, []).count() == 0
    plan = dated_in_years(raw, [2005])._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2005-01-01)" in plan


def test_many_years_keep_the_scan_short(spark, data_root):
    """A condition per year makes code that the JVM runs without compiling it."""
    raw = read_raw(spark, f"{data_root}/sf0.001", "daily_observations")
    for years in (range(1763, 2027), range(1764, 2027, 2), [1763, 1970, 1971, *range(1980, 2020, 3)]):
        some = dated_in_years(raw, years)
        expected = raw.where(F.expr("year(coalesce(date, DATE'1970-01-01'))").isin(list(years)))
        assert some.count() == expected.count() > 0
        assert some._jdf.queryExecution().executedPlan().toString().count("GreaterThanOrEqual(date,") <= 8


def test_rows_are_computed_once_for_storage(spark):
    """Range partitioning would first compute them all to find its bounds."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.range(1000).selectExpr("int(2000 + id % 7) AS year", "string(id % 50) AS station_id", "date_from_unix_date(int(id)) AS date")
    stored = gathered_for_storage(rows.mapInPandas(count, rows.schema)).collect()
    assert seen.value == len(stored) == 1000


def test_checksum_is_the_exact_sum_of_row_hashes(spark):
    """Added up as integers, not as a decimal per row."""
    rows = spark.range(5000).select("id", F.col("id").cast("string").alias("name"))
    hashes = [r[0] for r in rows.select(F.xxhash64("id", "name")).collect()]
    total = rows.agg(L.table_checksum(rows).alias("checksum"))
    assert min(hashes) < 0 and int(total.first().checksum) == sum(hashes)
    assert "sum(cast(" not in total._jdf.queryExecution().executedPlan().toString()
