"""Malformed messages that can be repaired are landed once.  All messages are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import AS_OF, D, stream_df, stream_row
from stratus.plans import lifecycle as L
from stratus.plans.recovery import recover_dead_letters
from stratus.schemas import MESSAGES_SOURCE
from stratus.sources.messages import decode_with_errors
from stratus.sources.stored import write_partitioned

CASES = [
    (b"A|2020-01-02", b'{"station_id": "A", "date": "2020-01-02", "tempMax": 1}'),  # 0: sound
    (b"A|2020-01-02", b'{"station_id": "B", "date": "2020-02-30", "tempMax": "hot", "tempMin": -5, "lat": 1.5, "name": " N "}'),
    (b"A|x|2020-01-02", b'{"station_id": 7, "date": "2020-03-04", "lon": "east", "elevation": 2}'),
    (None, b'{"station_id": "C", "date": "2020-03-04", "tempMax": 1.5}'),
    (None, b'{"station_id": "C"}'),  # 4: no date anywhere
    (b"|2020-01-02", b'{"station_id": "C"}'),
    (b"A|2020-13-02", b'{"tempMax": 3}'),
    (b"A|2020-01-02", b"not json"),
    (b"\xff|2020-01-02", b'{"date": "x"}'),
    (b"A|2020-01-02", b'{"date": null}'),  # 9: has landed already
]


def test_messages_are_repaired_from_their_keys_and_landed_once(spark, scratch):
    sent = dt.datetime(2027, 1, 4)
    fields = {"topic": "t", "partition": 0, "timestamp": sent, "timestampType": 0}
    rows = [{**fields, "key": k, "value": v, "offset": i} for i, (k, v) in enumerate(CASES)]
    messages = spark.createDataFrame([tuple(r.get(f.name) for f in MESSAGES_SOURCE.fields) for r in rows], MESSAGES_SOURCE)
    landed, dead = f"{scratch}/landed", f"{scratch}/dead"
    L.store_landed(stream_df(spark, [stream_row("A", offset=9)]), landed)
    letters = decode_with_errors(messages, "timestamp").where("malformed").select(
        "raw_message", "error", F.col("offset").alias("_kafka_offset"), F.col("partition").alias("_kafka_partition"),
        F.col("timestamp").alias("_ingested_at"), F.to_date("timestamp").alias("ingest_date"))
    write_partitioned(letters, dead, L.DEAD_LETTER_PARTITIONS)

    saved = recover_dead_letters(spark, messages, landed, dead, AS_OF)
    columns = ["_kafka_offset", "station_id", "date", "tempMax", "tempMin", "lat", "lon", "elevation", "name"]
    assert sorted(tuple(r) for r in saved.select(*columns).collect()) == [
        (1, "B", D(2020, 1, 2), 0, -5, 1.5, 0.0, 0.0, " N "),
        (2, "A|x", D(2020, 3, 4), 0, 0, 0.0, 0.0, 2.0, ""),
        (3, "C", D(2020, 3, 4), 0, 0, 0.0, 0.0, 0.0, ""),
    ]
    left = spark.read.parquet(dead)
    assert sorted(r._kafka_offset for r in left.collect()) == [4, 5, 6, 7, 8] and left.where("error is null").count() == 0
    assert sorted(r._kafka_offset for r in L.read_landed(spark, landed).collect()) == [1, 2, 3, 9]
    assert recover_dead_letters(spark, messages, landed, dead, AS_OF).count() == 0
    assert L.read_landed(spark, landed).count() == 4 and spark.read.parquet(dead).count() == 5
