"""Landing the malformed messages that can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import as_utc_datetime
from stratus.plans.lifecycle import DEAD_LETTER_PARTITIONS, read_landed, rewrite_partitions, store_landed
from stratus.plans.warehouse import ensure_checkpoint_dir
from stratus.sources.messages import recovered_messages

POSITION = ["_kafka_partition", "_kafka_offset"]


def recover_dead_letters(spark: SparkSession, messages: DataFrame, landed: str, dead_letters: str, landed_at) -> DataFrame:
    """Repair malformed messages, land them and take them out of the dead letters.

    Returns the rows landed.  Whatever has landed is no dead letter, so a run that
    failed between the two steps is completed by the next one, which lands nothing twice.
    """
    ensure_checkpoint_dir(spark)
    saved = recovered_messages(messages).join(read_landed(spark, landed).select(*POSITION), POSITION, "left_anti")
    saved = saved.select(*[c for c in saved.columns if c not in POSITION], "_kafka_offset", "_kafka_partition").checkpoint()
    store_landed(saved.withColumn("_ingested_at", F.lit(as_utc_datetime(landed_at))), landed)

    present = read_landed(spark, landed).select(*POSITION)
    settled = spark.read.parquet(dead_letters).join(present, POSITION, "left_semi")
    days = settled.select(*DEAD_LETTER_PARTITIONS).distinct().collect()
    rewrite_partitions(spark, dead_letters, [{c: str(d[c]) for c in DEAD_LETTER_PARTITIONS} for d in days], F.lit(True), present)
    return saved
