"""Parquet footer statistics of stored tables, read on the executors.

Spark lists a table's data files when it plans any read; that list is
turned into a DataFrame and each task opens the footers of its files with
pyarrow.  Only metadata is read, so the cost grows with the number of files,
not with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.stored import read_stored

FOOTER_SCHEMA = (
    "table_name string, file_path string, file_size bigint, num_rows bigint, column_name string, "
    "codec string, compressed_bytes bigint, uncompressed_bytes bigint"
)


def parquet_footers(spark: SparkSession, path: str) -> DataFrame:
    """One row per (data file, leaf column) of the table at ``path``.

    Struct fields are named ``parent.child``.  A table that does not exist
    yields no rows.
    """
    return table_footers(spark, {"": path}).drop("table_name")


def table_footers(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Footer rows of several tables at once, tagged with ``table_name``.

    All files go into one listing read by one job, one task per core.
    """
    listing_rows = []
    for name, path in tables.items():
        stored = read_stored(spark, path)
        listing_rows += [(name, f) for f in (stored.inputFiles() if stored is not None else [])]
    listing = spark.createDataFrame(listing_rows, "table_name string, file_path string")
    tasks = max(1, min(len(listing_rows), spark.sparkContext.defaultParallelism))
    return listing.repartition(tasks).mapInPandas(_footer_reader(), FOOTER_SCHEMA)


def _footer_reader():
    """The per-task footer reader.

    Built as a closure that imports what it needs, so it is shipped to the
    executors whole and does not require this package to be installed there.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        def open_path(path: str):
            if path.startswith("file:"):
                local = path[len("file:"):]
                while local.startswith("//"):
                    local = local[1:]
                return pafs.LocalFileSystem(), local
            return pafs.FileSystem.from_uri(path)

        for batch in batches:
            out = []
            for table, path in zip(batch["table_name"], batch["file_path"]):
                fs, local = open_path(path)
                size = fs.get_file_info(local).size
                with fs.open_input_file(local) as fh:
                    meta = pq.ParquetFile(fh).metadata
                per_col: dict[str, list] = {}
                for g in range(meta.num_row_groups):
                    rg = meta.row_group(g)
                    for c in range(rg.num_columns):
                        col = rg.column(c)
                        acc = per_col.setdefault(col.path_in_schema, [set(), 0, 0])
                        acc[0].add(col.compression)
                        acc[1] += col.total_compressed_size
                        acc[2] += col.total_uncompressed_size
                if not per_col:
                    out.append((table, path, size, meta.num_rows, None, None, 0, 0))
                for name, (codecs, comp, unc) in per_col.items():
                    codec = codecs.pop() if len(codecs) == 1 else "MIXED"
                    out.append((table, path, size, meta.num_rows, name, codec, comp, unc))
            yield pandas.DataFrame(
                out,
                columns=["table_name", "file_path", "file_size", "num_rows", "column_name", "codec",
                         "compressed_bytes", "uncompressed_bytes"],
            )

    return read


def per_file(footers: DataFrame) -> DataFrame:
    """One row per data file: path, size and row count."""
    return footers.groupBy("file_path").agg(
        F.first("file_size").alias("file_size"), F.first("num_rows").alias("num_rows")
    )
