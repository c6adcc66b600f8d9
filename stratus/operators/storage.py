"""Storage reports over Parquet footer statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import readable_size, round_half_even
from stratus.sources.footers import per_file


def partition_stats(footers: DataFrame, partition: str = "year") -> DataFrame:
    """Per partition holding data: files, rows, bytes and bytes per row."""
    files = per_file(footers).withColumn(
        partition, F.regexp_extract("file_path", rf"/{partition}=([^/]+)/", 1).cast("int")
    )
    return (
        files.groupBy(partition)
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("num_rows").alias("rows"),
            F.sum("file_size").alias("bytes"),
        )
        .where(F.col("rows") > 0)
        .withColumn("bytes_per_row", round_half_even(F.col("bytes") / F.col("rows"), 1))
        .select(partition, "files", "rows", "bytes", "bytes_per_row")
    )


def column_compression(footers: DataFrame) -> DataFrame:
    """Per leaf column: codec (MIXED when files differ), sizes and ratio."""
    return (
        footers.where(F.col("column_name").isNotNull())
        .groupBy("column_name")
        .agg(
            F.when(F.countDistinct("codec") == 1, F.first("codec")).otherwise(F.lit("MIXED")).alias("codec"),
            F.sum("compressed_bytes").alias("compressed_bytes"),
            F.sum("uncompressed_bytes").alias("uncompressed_bytes"),
        )
        .withColumn(
            "ratio", round_half_even(F.col("uncompressed_bytes") / F.col("compressed_bytes"), 2)
        )
        .orderBy(F.desc("compressed_bytes"), "column_name")
    )


def table_compression(footers_by_table: DataFrame) -> DataFrame:
    """Per table: column-chunk sizes, their ratio and rows (each file once).

    ``footers_by_table`` is footer rows with a ``table_name`` column.
    """
    sizes = footers_by_table.groupBy("table_name").agg(
        F.sum("compressed_bytes").alias("compressed_bytes"),
        F.sum("uncompressed_bytes").alias("uncompressed_bytes"),
    )
    rows = (
        footers_by_table.groupBy("table_name", "file_path")
        .agg(F.first("num_rows").alias("num_rows"))
        .groupBy("table_name")
        .agg(F.sum("num_rows").alias("rows"))
    )
    return sizes.join(rows, "table_name").select(
        "table_name",
        "compressed_bytes",
        "uncompressed_bytes",
        round_half_even(F.col("uncompressed_bytes") / F.col("compressed_bytes"), 2).alias("ratio"),
        "rows",
    )


def table_inventory(footers_by_table: DataFrame) -> DataFrame:
    """Per stored table: namespace, name, kind, files, bytes on disk, rows;
    largest first.  Expects ``namespace``, ``table_name`` and ``kind``
    columns beside the footer rows."""
    files = footers_by_table.groupBy("namespace", "table_name", "kind", "file_path").agg(
        F.first("file_size").alias("file_size"), F.first("num_rows").alias("num_rows")
    )
    return (
        files.groupBy("namespace", "table_name", "kind")
        .agg(
            F.count("file_path").alias("files"),
            F.coalesce(F.sum("file_size"), F.lit(0)).alias("bytes"),
            F.coalesce(F.sum("num_rows"), F.lit(0)).alias("rows"),
        )
        .withColumn("size", readable_size("bytes"))
        .withColumnRenamed("table_name", "name")
        .select("namespace", "name", "kind", "files", "bytes", "size", "rows")
        .orderBy(F.desc("bytes"), "namespace", "name")
    )
