"""Helpers for the partitioned Parquet tables the jobs write.

Tables are plain Parquet directories with Hive-style partition folders.
Partition discovery uses Spark's own file listing and partition removal uses
Spark's static-partition ``INSERT OVERWRITE``, so no job deletes files
itself.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

PARQUET_OPTIONS = {"compression": "zstd"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, asked of the Hadoop file system Spark uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def written_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Relative name -> path of every table stored below ``folder``.

    A table is a folder that holds Parquet files or partition folders itself;
    neither its partitions nor hidden folders are entered.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, str] = {}
    todo = [("", root)] if fs.exists(root) else []
    while todo:
        name, at = todo.pop()
        inside = [(e.getPath().getName(), e.getPath(), e.isDirectory()) for e in fs.listStatus(at)]
        inside = [e for e in inside if e[0][0] not in "_."]
        if any("=" in child if is_dir else child.endswith(".parquet") for child, _, is_dir in inside):
            found[name] = at.toString()
        else:
            todo += [(f"{name}/{child}".lstrip("/"), path) for child, path, is_dir in inside if is_dir]
    return dict(sorted(found.items()))


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a stored table, or ``None`` when nothing has been written yet."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    return read_stored(spark, path) is not None


def stored_partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Distinct values of partition ``column`` that hold data files.

    Uses the driver-side file listing Spark performs to plan any read of
    the table, so no data is scanned.
    """
    df = read_stored(spark, path)
    if df is None:
        return set()
    pattern = re.compile(rf"/{re.escape(column)}=([^/]+)/")
    values = set()
    for f in df.inputFiles():
        m = pattern.search(f)
        if m:
            values.add(m.group(1))
    return values


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "overwrite",
    dynamic: bool = True,
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    With ``dynamic`` overwrite only the partitions present in ``df`` are
    replaced; all others are left untouched.
    """
    writer = df.write.mode(mode).options(**PARQUET_OPTIONS).partitionBy(*partition_by)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path)


def drop_partitions(
    spark: SparkSession,
    path: str,
    specs: Iterable[dict[str, object]],
) -> int:
    """Remove whole partitions of the table at ``path``.

    Each spec maps a prefix of the partition columns to values, for example
    ``{"year": 2011}``.  The table is registered as a temporary external
    table and each partition is overwritten with no rows, which makes Spark
    delete the partition folder.  Returns the number of specs applied.
    """
    specs = list(specs)
    df = read_stored(spark, path)
    if df is None or not specs:
        return 0
    part_cols = _partition_columns(df, path)
    data_cols = [f for f in df.schema.fields if f.name not in part_cols]
    name = f"stratus_drop_{uuid.uuid4().hex}"
    ddl_cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({ddl_cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(f'`{c}`' for c in part_cols)}) LOCATION '{path}'"
    )
    try:
        for spec in specs:
            static = [c for c in part_cols if c in spec]
            if static != part_cols[: len(static)] or not static:
                raise ValueError(f"partition spec {spec} must give a prefix of {part_cols}")
            spec_sql = ", ".join(
                [f"`{c}` = '{spec[c]}'" for c in static] + [f"`{c}`" for c in part_cols[len(static):]]
            )
            select = ", ".join(
                [f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols]
                + [
                    f"CAST(NULL AS {df.schema[c].dataType.simpleString()}) AS `{c}`"
                    for c in part_cols[len(static):]
                ]
            )
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({spec_sql}) SELECT {select} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return len(specs)


def _partition_columns(df: DataFrame, path: str) -> list[str]:
    """Partition columns of a stored table, outermost first.

    Hive-style partition folders are the trailing ``name=value`` folders of
    each data file's path.
    """
    files = df.inputFiles()
    if not files:
        return []
    dirs = files[0].split("/")[:-1]
    cols: list[str] = []
    for seg in reversed(dirs):
        if "=" not in seg:
            break
        cols.append(seg.split("=", 1)[0])
    return list(reversed(cols))


def stored_partitions(spark: SparkSession, path: str) -> list[dict[str, str]]:
    """Every partition holding data files, as ``{column: value}`` dicts."""
    df = read_stored(spark, path)
    if df is None:
        return []
    seen: dict[tuple, dict[str, str]] = {}
    for f in df.inputFiles():
        parts = {}
        for seg in reversed(f.split("/")[:-1]):
            if "=" not in seg:
                break
            k, v = seg.split("=", 1)
            parts[k] = v
        key = tuple(sorted(parts.items()))
        seen.setdefault(key, dict(reversed(list(parts.items()))))
    return list(seen.values())


def files_per_partition(spark: SparkSession, path: str) -> dict[tuple, int]:
    """Number of data files per partition (keyed by sorted column/value pairs)."""
    df = read_stored(spark, path)
    counts: dict[tuple, int] = {}
    if df is None:
        return counts
    for f in df.inputFiles():
        parts = []
        for seg in reversed(f.split("/")[:-1]):
            if "=" not in seg:
                break
            parts.append(tuple(seg.split("=", 1)))
        key = tuple(sorted(parts))
        counts[key] = counts.get(key, 0) + 1
    return counts
