"""Incremental backups: what is copied, and what each of them restores."""

import datetime as dt

import pytest

from helpers import stream_df, stream_row
from stratus.plans import backup as B
from stratus.plans import lifecycle as L
from stratus.sources.stored import drop_partitions

T0 = dt.datetime(2027, 1, 1, 10)


def land(spark, path, day, offsets):
    rows = [stream_row(offset=o, ingested=T0 + dt.timedelta(days=day)) for o in offsets]
    L.store_landed(stream_df(spark, rows), path)


def contents(spark, path):
    return sorted((r._ingested_at.day, r._kafka_offset) for r in L.read_landed(spark, path).collect())


def test_increments_copy_changes_and_restore_each_state(spark, scratch):
    landed, names, root = f"{scratch}/landed", f"{scratch}/names", f"{scratch}/backups"
    tables = {"landed": landed, "names": names}
    spark.createDataFrame([("a",), ("a",)], "name string").write.parquet(names)
    land(spark, landed, 0, [1, 1, 2])
    land(spark, landed, 1, [3])
    steps = [
        ("full", lambda: None, {"landed": (2, 4), "names": (1, 2)}),
        ("same", lambda: None, {"landed": (0, 0), "names": (0, 0)}),
        ("grown", lambda: land(spark, landed, 1, [4]), {"landed": (1, 2), "names": (0, 0)}),
        ("dropped", lambda: drop_partitions(spark, landed, [{"ingest_date": "2027-01-01"}]), {"landed": (0, 0), "names": (0, 0)}),
        ("later", lambda: land(spark, landed, 2, [5]), {"landed": (1, 1), "names": (0, 0)}),
    ]
    states, since = {}, None
    for name, change, copied in steps:
        change()
        report = B.back_up(spark, tables, root, name, since).collect()
        assert {r.table_name: (r.partitions_copied, r.rows_copied) for r in report} == copied, name
        states[name], since = contents(spark, landed), name
    assert states["later"] == [(2, 3), (2, 4), (3, 5)]
    for name, state in states.items():
        to = {t: f"{scratch}/restored/{name}/{t}" for t in tables}
        B.restore_backup(spark, root, name, to)
        assert contents(spark, to["landed"]) == state
        assert [r.name for r in spark.read.parquet(to["names"]).collect()] == ["a", "a"]
    with pytest.raises(FileExistsError):
        B.restore_backup(spark, root, "full", {"landed": landed})


def test_a_table_emptied_between_backups_comes_back_empty(spark, scratch):
    landed, root = f"{scratch}/landed", f"{scratch}/backups"
    land(spark, landed, 0, [1])
    B.back_up(spark, {"landed": landed}, root, "full")
    L.read_landed(spark, landed).limit(0).write.mode("overwrite").parquet(landed)
    B.back_up(spark, {"landed": landed}, root, "empty", "full")
    B.restore_backup(spark, root, "empty", {"landed": f"{scratch}/restored"})
    assert spark.read.parquet(f"{scratch}/restored").count() == 0
