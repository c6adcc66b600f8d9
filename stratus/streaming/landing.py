"""Land topic messages into the streamed table, dead-lettering malformed ones.

Each micro-batch is decoded with the batch codec and written by
``foreachBatch``.  Before writing, the batch's (partition, offset) pairs are
anti-joined against the positions already stored; the probe reads only the
two position columns and only the offset range the batch covers.  A
retried batch, a restart from the checkpoint, or a topic replay therefore
never lands a position twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.plans.lifecycle import DEAD_LETTER_PARTITIONS, store_landed
from stratus.schemas import MESSAGES_SOURCE, STREAMED_COLUMNS
from stratus.sources.messages import decode_with_errors
from stratus.sources.stored import read_stored, write_partitioned


# Input that one micro-batch of a file source takes.
BATCH_BYTES = 1 << 30


def read_message_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    max_per_trigger: int = 100_000,
) -> DataFrame:
    """The topic as a streaming DataFrame of key, value, partition, offset, ...

    ``fmt="kafka"`` reads a broker (``source`` is then unused and the
    ``kafka.bootstrap.servers`` and ``subscribe`` options are required);
    offline, Parquet files with the same columns stand in, and a micro-batch
    takes about ``BATCH_BYTES`` of them unless ``options`` set another limit.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("maxOffsetsPerTrigger", str(max_per_trigger))
        return spark.readStream.format("kafka").options(**opts).load()
    if "maxFilesPerTrigger" not in opts:
        opts.setdefault("maxBytesPerTrigger", str(BATCH_BYTES))
    return spark.readStream.schema(MESSAGES_SOURCE).options(**opts).format(fmt).load(source)


def _positions_in_range(stored: DataFrame, ranges: list, pcol: str, ocol: str) -> DataFrame:
    cond = F.lit(False)
    for r in ranges:
        cond = cond | ((F.col(pcol) == r["partition"]) & F.col(ocol).between(r["lo"], r["hi"]))
    return stored.where(cond).select(F.col(pcol).alias("partition"), F.col(ocol).alias("offset")).distinct()


def land_batch(spark: SparkSession, batch: DataFrame, target: str, dead_letters: str, changes: str | None = None) -> None:
    """Land one batch of raw messages into the target and the dead letters.

    With ``changes``, the position and year of every new reading are noted there
    before it lands.  A batch that is tried again may note a position twice, but
    nothing lands unnoted.
    """
    decoded = decode_with_errors(batch.dropDuplicates(["partition", "offset"])).persist()
    try:
        ranges = decoded.groupBy("partition").agg(
            F.min("offset").alias("lo"), F.max("offset").alias("hi")
        ).collect()
        if not ranges:
            return
        new = decoded
        for path in (target, dead_letters):
            stored = read_stored(spark, path)
            if stored is not None:
                seen = _positions_in_range(stored, ranges, "_kafka_partition", "_kafka_offset")
                new = new.join(seen, ["partition", "offset"], "left_anti")
        now = F.date_trunc("second", F.current_timestamp())
        good = new.where(~F.col("malformed")).select(
            *STREAMED_COLUMNS[:16],
            F.col("offset").alias("_kafka_offset"),
            F.col("partition").alias("_kafka_partition"),
            now.alias("_ingested_at"),
        )
        bad = new.where(F.col("malformed")).select(
            "raw_message",
            "error",
            F.col("offset").alias("_kafka_offset"),
            F.col("partition").alias("_kafka_partition"),
            now.alias("_ingested_at"),
        )
        if changes:
            noted = good.select("_kafka_partition", "_kafka_offset", F.year("date").alias("year"))
            noted.write.mode("append").parquet(changes)
        store_landed(good, target, mode="append")
        write_partitioned(
            bad.withColumn("ingest_date", F.to_date("_ingested_at")),
            dead_letters,
            DEAD_LETTER_PARTITIONS,
            mode="append",
        )
    finally:
        decoded.unpersist()


def land_message_stream(
    spark: SparkSession,
    messages: DataFrame,
    target: str,
    dead_letters: str,
    checkpoint: str,
    available_now: bool = True,
    changes: str | None = None,
) -> StreamingQuery:
    """Start the continuous landing query from a streaming message frame.

    The checkpoint records which input each batch covered; with the
    position anti-join this makes landing exactly-once per (partition,
    offset) across stops and restarts.
    """
    writer = messages.writeStream.foreachBatch(
        lambda df, batch_id: land_batch(df.sparkSession, df, target, dead_letters, changes)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
