"""Reading inputs and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


_stored: set[str] = set()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``, or one beside its tables if it names none."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    folder = folder or spark.sparkContext.getCheckpointDir()
    folder = folder or spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return a reader of the copy.

    This cuts the lineage: later stages read the written files, which outlive
    any executor, instead of computing ``df`` again.
    """
    path = f"{shared_folder(df.sparkSession)}/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _stored.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_by_key(df: DataFrame, label: str, key: str) -> DataFrame:
    """Like :func:`store`, but bucketed by ``key``: joins on it move only the other table's rows."""
    spark = df.sparkSession
    name = f"{label.replace('-', '_')}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key)
    writer.option("path", f"{shared_folder(spark)}/llm/{name}").saveAsTable(name)
    return spark.table(name)


def discard(stored: DataFrame) -> None:
    """Delete the files of a table that :func:`store` wrote in this process and nothing reads any more."""
    spark = stored.sparkSession
    folders = {file.rpartition("/")[0] for file in stored.inputFiles()}
    for path in [p for p in _stored if any(f.endswith(p.rpartition("/")[2]) for f in folders)]:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        _stored.discard(path)
