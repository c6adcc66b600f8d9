"""Full backups and increments that copy only what has changed.

Every backup writes a manifest: all partitions that each table then has, a
fingerprint of their data files, and the backup that holds their copy.  A later
backup copies the partitions whose files differ and refers to the earlier copy of
all others; a partition that is gone is no longer listed.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.sources.stored import PARQUET_OPTIONS, path_exists

PARTITIONS = "_partitions"
TABLES = "_tables"
LISTED = ["table_name", "partition", "fingerprint", "held_by"]


def partition_files(spark: SparkSession, path: str) -> DataFrame:
    """Each partition folder of a stored table ('' for a table without any) and a fingerprint of its files.

    Files are listed, not read.  Spark never writes a file in place, so the same
    names and sizes mean the same rows.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "partition string, fingerprint long")
    files = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.parquet").load(path)
    folder = F.regexp_extract("path", r"((?:[^/=]+=[^/]*/)*)[^/]*$", 1)
    return files.groupBy(folder.alias("partition")).agg(F.bit_xor(F.xxhash64("path", "length")).alias("fingerprint"))


def _manifest(spark: SparkSession, root: str, kind: str, backup: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{kind}/backup={backup}")


def back_up(spark: SparkSession, tables: Mapping[str, str], root: str, name: str, since: str | None = None) -> DataFrame:
    """Back up ``tables`` (name to path) as ``name``; return a row per table with the partitions and rows copied.

    Without ``since`` every table is copied whole; otherwise only what has changed
    since that backup.  The manifests are written last, so a backup that was stopped is
    none.  A partition that changes while it is copied is copied again by the next.
    """
    # One entry per partition folder, not per file, passes through the driver.
    before = {} if since is None else {r[:3]: r["held_by"] for r in _manifest(spark, root, PARTITIONS, since).select(*LISTED).collect()}
    listed, entries = [], []
    for table, path in tables.items():
        now = [(table, *r) for r in partition_files(spark, path).collect()]
        changed = [entry[1] for entry in now if entry not in before]
        listed += [(*entry, before.get(entry, name)) for entry in now]
        stored = spark.read.parquet(path)
        rows = 0
        if changed:
            copied = Observation()
            part = spark.read.schema(stored.schema).option("basePath", path).parquet(*[f"{path}/{p}" for p in changed])
            _write(part.observe(copied, F.count(F.lit(1)).alias("rows")), f"{root}/{table}/backup={name}", _folders(changed[0]))
            rows = copied.get["rows"]
        entries.append((table, stored.schema.json(), since, len(changed), rows, _dt.datetime.now(_dt.timezone.utc)))
    partitions = spark.createDataFrame(listed, "table_name string, partition string, fingerprint long, held_by string")
    partitions.coalesce(1).write.parquet(f"{root}/{PARTITIONS}/backup={name}")
    columns = "table_name string, schema_json string, since string, partitions_copied long, rows_copied long, taken_at timestamp"
    spark.createDataFrame(entries, columns).coalesce(1).write.parquet(f"{root}/{TABLES}/backup={name}")
    return _manifest(spark, root, TABLES, name).drop("schema_json")


def restore_backup(spark: SparkSession, root: str, name: str, targets: Mapping[str, str]) -> None:
    """Write each table (name to an empty place) as it stood when backup ``name`` was taken.

    The full copy and the increments after it are gone through in order; each gives the
    partitions of which it holds the copy that was current then.
    """
    chain = [name]
    while since := _manifest(spark, root, TABLES, chain[0]).first()["since"]:
        chain.insert(0, since)
    schemas = {r["table_name"]: T.StructType.fromJson(json.loads(r["schema_json"])) for r in _manifest(spark, root, TABLES, name).collect()}
    held: dict[tuple[str, str], list[str]] = {}
    for r in _manifest(spark, root, PARTITIONS, name).where(F.col("table_name").isin(list(targets))).collect():
        held.setdefault((r["table_name"], r["held_by"]), []).append(r["partition"])
    for table, target in targets.items():
        if path_exists(spark, target):
            raise FileExistsError(target)
        if not any(t == table for t, _ in held):
            spark.createDataFrame([], schemas[table]).write.parquet(target)
        for backup in chain:
            if partitions := held.get((table, backup)):
                copy = f"{root}/{table}/backup={backup}"
                rows = spark.read.schema(schemas[table]).option("basePath", copy).parquet(*[f"{copy}/{p}" for p in partitions])
                _write(rows, target, _folders(partitions[0]))


def _folders(partition: str) -> list[str]:
    """Partition columns of a relative folder such as ``year=1950/``."""
    return [folder.split("=")[0] for folder in partition.split("/") if folder]


def _write(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    writer = rows.write.mode("append").options(**PARQUET_OPTIONS)
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
