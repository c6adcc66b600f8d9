"""Streaming jobs on a file source: landing, restart, rates and dedupe."""

import datetime as dt
import json

from helpers import stream_df, stream_row
from stratus.plans import lifecycle as L
from stratus.schemas import MESSAGES_SOURCE, STREAMED
from stratus.sources.stored import stored_partitions
from stratus.streaming import dedupe as Dd
from stratus.streaming import landing as Ld
from stratus.streaming import rates as Rt

T0 = dt.datetime(2027, 1, 3, 10, 0, 0)


def message(partition, offset, date="2011-01-02", value=None):
    body = value if value is not None else json.dumps(
        {"station_id": f"US{offset:09d}", "date": date, "tempMax": offset, "name": " N "})
    return (None, body.encode() if body is not None else None, "t", partition, offset, T0, 0)


def write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGES_SOURCE).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_landing_exactly_once_across_restart(spark, scratch):
    src, target, dead, ckpt = (f"{scratch}/{x}" for x in ("topic", "landed", "dead", "ckpt"))
    # The target already holds offsets 0-2 of partition 0.
    L.store_landed(stream_df(spark, [stream_row(offset=o, partition=0, ingested=T0) for o in range(3)]), target,
                   mode="overwrite")
    # Made-up topic content: partition 0 offsets 0-5, one broken message, one retry copy.
    write_batch(spark, src, "b1", [message(0, o) for o in range(6)] + [message(1, 0, value='{"station_id":')])
    stream = Ld.read_message_stream(spark, f"{src}/*")
    Ld.land_message_stream(spark, stream, target, dead, ckpt).awaitTermination()
    assert L.read_landed(spark, target).count() == 6
    assert spark.read.parquet(dead).count() == 1
    # Restart with a new batch that repeats offsets already landed.
    write_batch(spark, src, "b2", [message(0, 5), message(0, 6), message(1, 1, date="2011-02-30"), message(1, 0)])
    stream = Ld.read_message_stream(spark, f"{src}/*")
    Ld.land_message_stream(spark, stream, target, dead, ckpt).awaitTermination()
    landed = L.read_landed(spark, target)
    assert landed.count() == 7
    assert landed.groupBy("_kafka_partition", "_kafka_offset").count().where("count > 1").count() == 0
    assert sorted(r._kafka_offset for r in landed.collect()) == list(range(7))
    assert spark.read.parquet(dead).count() == 2
    # A replay of a batch with a fresh checkpoint lands nothing new.
    stream = Ld.read_message_stream(spark, f"{src}/*")
    Ld.land_message_stream(spark, stream, target, dead, f"{scratch}/ckpt2").awaitTermination()
    assert L.read_landed(spark, target).count() == 7


def landed_rows(spark, folder, name, seconds):
    rows = [stream_row(offset=i, ingested=T0 + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    stream_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")
    return rows


def test_landing_rate_matches_batch_counts(spark, scratch):
    src = f"{scratch}/landed"
    a = landed_rows(spark, src, "b1", [0, 0, 1, 5])
    out, ckpt = f"{scratch}/rate", f"{scratch}/ckpt"
    stream = spark.readStream.schema(STREAMED).parquet(f"{src}/*")
    Rt.start_landing_rate(stream, out, ckpt).awaitTermination()
    b = landed_rows(spark, src, "b2", [1, 7, 7, 7])
    stream = spark.readStream.schema(STREAMED).parquet(f"{src}/*")
    Rt.start_landing_rate(stream, out, ckpt).awaitTermination()
    got = {r.second_start: r.rows for r in Rt.read_landing_rate(spark, out).collect()}
    want = {}
    for r in a + b:
        want[r[18]] = want.get(r[18], 0) + 1
    assert got == want


def test_first_arrivals_do_not_depend_on_batches(spark, scratch):
    rows = [
        stream_row(station_id="A", offset=9, ingested=T0), stream_row(station_id="A", offset=3, ingested=T0 + dt.timedelta(days=9)),
        stream_row(station_id="A", offset=7, partition=1, ingested=T0), stream_row(station_id="A", offset=7, partition=0, tempMax=5, ingested=T0),
        stream_row(station_id="A", offset=7, partition=0, tempMax=4, ingested=T0), stream_row(station_id="", offset=1, ingested=T0),
        stream_row(station_id="B", offset=2, ingested=T0 - dt.timedelta(days=40)),
    ]
    for n, order in enumerate([[rows], [[r] for r in rows], [[r] for r in rows[::-1]], [rows[:2], rows[2:]]]):
        out, ckpt = f"{scratch}/out{n}", f"{scratch}/ckpt{n}"
        for i, part in enumerate(order):
            stream_df(spark, part).coalesce(1).write.parquet(f"{scratch}/landed{n}/b{i}")
            if i % 3 == 2:  # Stops and starts again while rows arrive.
                Dd.start_dedupe(spark.readStream.schema(STREAMED).parquet(f"{scratch}/landed{n}/*"), out, ckpt).awaitTermination()
        source = spark.readStream.schema(STREAMED).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landed{n}/*")
        Dd.start_dedupe(source, out, ckpt).awaitTermination()
        for _ in range(2):
            got = sorted((r.station_id, r._kafka_offset, r._kafka_partition, r.tempMax) for r in Dd.read_first_arrivals(spark, out).collect())
            assert got == [("", 1, 0, 0), ("A", 7, 0, 4), ("B", 2, 0, 0)]
            Dd.merge_batches(spark, out)
        assert len(stored_partitions(spark, out)) == 1


def test_streams_read_a_folder_of_parts_in_several_batches(spark, scratch):
    from stratus.plans import jobs

    src, target, dead = (f"{scratch}/{x}" for x in ("delivery", "landed", "dead"))
    rows = [message(0, o) for o in range(20)] + [message(1, 0, value="{}{}"), message(1, 1, value='{"name":"x"} x}')]
    # Made-up corruption: the bytes are no UTF-8.
    rows.append((None, b'{"name":"\xff"}', "t", 1, 2, T0, 0))
    spark.createDataFrame(rows, MESSAGES_SOURCE).repartition(4).write.parquet(f"{src}/observation_messages.parquet")
    stream = Ld.read_message_stream(spark, jobs._stream_path(src, "observation_messages"), options={"maxFilesPerTrigger": "1"})
    query = Ld.land_message_stream(spark, stream, target, dead, f"{scratch}/ckpt")
    query.awaitTermination()
    assert query.lastProgress.batchId >= 2
    assert sorted(r._kafka_offset for r in L.read_landed(spark, target).collect()) == list(range(20))
    assert {r._kafka_offset for r in spark.read.parquet(dead).collect()} == {0, 1, 2}
