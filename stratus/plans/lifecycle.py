"""Table lifecycle: landing layout, expiry, year drops, compaction,
snapshots and incremental refresh of stored tables.

Rewrites follow one pattern: only the affected partitions are read, the
rows to keep are cut from their lineage (``checkpoint()`` into the shared
checkpoint folder) and written back with dynamic partition overwrite, which
replaces exactly those partitions once the write has completed.  Partitions
that end up empty are removed with a static-partition overwrite.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import as_utc_datetime
from stratus.plans.warehouse import ensure_checkpoint_dir
from pyspark.sql import types as T

from stratus.schemas import STREAMED, STREAMED_COLUMNS
from stratus.sources.footers import parquet_footers, per_file
from stratus.sources.stored import (
    drop_partitions,
    files_per_partition,
    read_stored,
    stored_partitions,
    write_partitioned,
)

LANDED_PARTITIONS = ["ingest_date"]
DEAD_LETTER_PARTITIONS = ["ingest_date"]


def with_landing_partitions(df: DataFrame) -> DataFrame:
    """Add the landed table's partition column, the UTC day of ingest.

    Retention works on ingest time, so daily expiry drops whole day folders
    and rewrites at most the day the cutoff falls in.
    """
    return df.withColumn("ingest_date", F.to_date("_ingested_at"))


def store_landed(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write landed rows partitioned by ingest day, sorted by topic position.

    Range partitioning on (day, partition, offset) spreads a busy day over
    several tasks and keeps each file's offsets contiguous.
    """
    keys = [*LANDED_PARTITIONS, "_kafka_partition", "_kafka_offset"]
    out = with_landing_partitions(df.select(*STREAMED_COLUMNS))
    out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    write_partitioned(out, path, LANDED_PARTITIONS, mode=mode, dynamic=True)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed table's 19 columns (also when every partition has expired)."""
    schema = T.StructType(STREAMED.fields + [T.StructField("ingest_date", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*STREAMED_COLUMNS)


def _spec_filter(specs: Sequence[Mapping[str, str]]) -> Column:
    cond = F.lit(False)
    for spec in specs:
        term = F.lit(True)
        for k, v in spec.items():
            term = term & (F.col(k).cast("string") == F.lit(str(v)))
        cond = cond | term
    return cond


def rewrite_partitions(
    spark: SparkSession, path: str, specs: Sequence[Mapping[str, str]], keep: Column, without: DataFrame | None = None
) -> int:
    """Rewrite the partitions ``specs`` keeping only rows that satisfy ``keep``.

    Rows that agree with a row of ``without`` in all its columns are left out too.

    The kept rows are checkpointed so the write no longer reads the folders
    it replaces; partitions left without rows are removed.  Returns the
    number of partitions touched.
    """
    if not specs:
        return 0
    ensure_checkpoint_dir(spark)
    stored = spark.read.parquet(path)
    part_cols = [c for c in stored.columns if c in specs[0]]
    kept = stored.where(_spec_filter(specs)).where(keep)
    if without is not None:
        kept = kept.join(without, without.columns, "left_anti")
    kept = kept.checkpoint()
    present = {tuple(str(r[c]) for c in part_cols) for r in kept.select(*part_cols).distinct().collect()}
    write_partitioned(kept.select(*stored.columns), path, part_cols, mode="overwrite", dynamic=True)
    empty = [p for p in specs if tuple(str(p[c]) for c in part_cols) not in present]
    if empty:
        drop_partitions(spark, path, empty)
    return len(specs)


def expire_rows(
    spark: SparkSession,
    path: str,
    ttl_days: int,
    as_of,
    ts_col: str = "_ingested_at",
    day_col: str = "ingest_date",
) -> dict[str, int]:
    """Keep only rows with ``ts_col + ttl_days > as_of`` in a day-partitioned table.

    Day partitions wholly before the cutoff are dropped without being read;
    the day the cutoff falls in is rewritten with its surviving rows; later
    days are not touched.  Returns counts of dropped and rewritten partitions.
    """
    cutoff = as_utc_datetime(as_of) - _dt.timedelta(days=ttl_days)
    cutoff_day = cutoff.date().isoformat()
    parts = stored_partitions(spark, path)
    expired = [p for p in parts if p[day_col] < cutoff_day]
    boundary = [p for p in parts if p[day_col] == cutoff_day]
    if expired:
        drop_partitions(spark, path, expired)
    if boundary:
        day = read_stored(spark, path).where(F.col(day_col) == F.lit(cutoff_day).cast("date"))
        if day.where(F.col(ts_col) <= F.lit(cutoff)).isEmpty():
            boundary = []
    rewritten = rewrite_partitions(spark, path, boundary, F.col(ts_col) > F.lit(cutoff))
    return {"dropped": len(expired), "rewritten": rewritten}


def drop_years(spark: SparkSession, path: str, years: Sequence[int], date_col: str = "date") -> int:
    """Remove whole observation years from a stored table.

    A table partitioned by ``year`` loses those folders.  Otherwise the
    partitions holding such rows are found from a scan of the date column
    (Parquet statistics skip most row groups) and rewritten without them.
    """
    wanted = sorted({int(y) for y in years})
    parts = stored_partitions(spark, path)
    if not wanted or not parts:
        return 0
    if "year" in parts[0]:
        present = {int(p["year"]) for p in parts}
        return drop_partitions(spark, path, [{"year": y} for y in wanted if y in present])
    stored = spark.read.parquet(path)
    part_cols = [c for c in stored.columns if c in parts[0]]
    in_years = F.year(date_col).isin(wanted)
    affected = [
        {c: str(r[c]) for c in part_cols}
        for r in stored.where(in_years).select(*part_cols).distinct().collect()
    ]
    return rewrite_partitions(spark, path, affected, ~in_years)


def compact_table(
    spark: SparkSession,
    path: str,
    sort_by: Sequence[str] | None = None,
    target_file_bytes: int = 256 * 1024 * 1024,
) -> DataFrame:
    """Merge each partition's files; report files, rows and bytes per partition.

    Only partitions with more files than their size calls for are rewritten.
    A hash of the sort keys deals a large partition's rows over several tasks,
    and each task writes one sorted file per partition it holds.  No row is dropped or deduplicated.
    """
    stored = read_stored(spark, path)
    if stored is None:
        raise FileNotFoundError(path)
    counts = files_per_partition(spark, path)
    crowded = {k: n for k, n in counts.items() if n > 1}
    if crowded:
        part_cols = [c for c in stored.columns if c in dict(next(iter(crowded)))]
        if sort_by is None:
            sort_by = [c for c in ("_kafka_partition", "_kafka_offset", "station_id", "date") if c in stored.columns]
        # Bytes per crowded partition, from the footers (metadata only).
        files = per_file(parquet_footers(spark, path)).select(
            *[F.regexp_extract("file_path", rf"/{c}=([^/]+)/", 1).alias(c) for c in part_cols], "file_size"
        )
        sizes = {
            tuple(r[c] for c in part_cols): int(r["b"] or 0)
            for r in files.groupBy(*part_cols).agg(F.sum("file_size").alias("b")).collect()
        }
        # File budget per partition: enough files of about target_file_bytes;
        # a partition that has no more than that stays as it is.
        budget = {}
        for key, n in crowded.items():
            values = tuple(dict(key)[c] for c in part_cols)
            want = max(1, -(-sizes.get(values, 0) // target_file_bytes))
            if n > want:
                budget[values] = want
        if not budget:
            return partition_report(spark, path)
        budgets = spark.createDataFrame(
            [(*values, b) for values, b in budget.items()],
            ", ".join(f"{c} string" for c in part_cols) + ", _files int",
        )
        chosen = [{c: v for c, v in zip(part_cols, values)} for values in budget]
        ensure_checkpoint_dir(spark)
        rows = stored.where(_spec_filter(chosen)).checkpoint()
        keyed = rows.join(
            F.broadcast(budgets), [rows[c].cast("string") == budgets[c] for c in part_cols], "inner"
        ).select(rows["*"], budgets["_files"])
        bucket = F.pmod(F.xxhash64(*sort_by), F.col("_files"))
        out = (
            keyed.withColumn("_bucket", bucket)
            .repartition(sum(budget.values()), *part_cols, "_bucket")
            .sortWithinPartitions(*part_cols, *sort_by)
            .select(*stored.columns)
        )
        write_partitioned(out, path, part_cols, mode="overwrite", dynamic=True)
    return partition_report(spark, path)


def partition_report(spark: SparkSession, path: str) -> DataFrame:
    """Per partition: rows, data files and bytes, from the Parquet footers."""
    files = per_file(parquet_footers(spark, path))
    stored = spark.read.parquet(path)
    parts = stored_partitions(spark, path)
    known = set(parts[0]) if parts else set()
    part_cols = [c for c in stored.columns if c in known]
    cols = [F.regexp_extract("file_path", rf"/{c}=([^/]+)/", 1).alias(c) for c in part_cols]
    typed = [F.col(c).cast(stored.schema[c].dataType).alias(c) for c in part_cols]
    return (
        files.select(*cols, "file_size", "num_rows")
        .groupBy(*part_cols)
        .agg(
            F.sum("num_rows").alias("rows"),
            F.count(F.lit(1)).alias("files"),
            F.sum("file_size").alias("bytes"),
        )
        .select(*typed, "rows", "files", "bytes")
    )


def apply_retention(
    spark: SparkSession,
    landed_path: str,
    dead_letter_path: str | None,
    as_of,
    landed_days: int = 90,
    dead_letter_days: int = 30,
) -> DataFrame:
    """Scheduled retention: expire landed rows (90 days) and dead letters
    (30 days) by ingest time, then compact the landed table.

    Returns the per-partition report of the compacted landed table.  A
    second run with the same ``as_of`` finds nothing to expire or merge.
    """
    expire_rows(spark, landed_path, landed_days, as_of)
    if dead_letter_path and read_stored(spark, dead_letter_path) is not None:
        expire_rows(spark, dead_letter_path, dead_letter_days, as_of)
    return compact_table(spark, landed_path)


# ---------------------------------------------------------------------------
# Snapshots.

MANIFEST = "_manifest"


def table_checksum(df: DataFrame) -> Column:
    """Order-independent checksum of all rows: the sum of a 64-bit hash of
    every column, in name order, as an exact decimal.

    Three parts of the hash are summed as integers, which is much faster than
    adding decimals and exact for up to 2**41 rows.
    """
    row = F.xxhash64(*[F.col(f"`{c}`") for c in sorted(df.columns)])
    parts = {42: F.shiftright(row, 42), 21: F.shiftright(row, 21).bitwiseAND(F.lit((1 << 21) - 1)), 0: row.bitwiseAND(F.lit((1 << 21) - 1))}
    sums = [F.sum(part).cast("decimal(19,0)") * F.lit(1 << bits).cast("decimal(14,0)") for bits, part in parts.items()]
    return sum(sums[1:], sums[0]).cast("decimal(38,0)")


def snapshot_tables(
    spark: SparkSession,
    tables: Mapping[str, str],
    snapshot_root: str,
    name: str,
    keep: int = 7,
) -> DataFrame:
    """Copy every table whole under snapshot ``name`` and return its manifest.

    Each table's copies live in ``<root>/<table>`` partitioned by
    ``snapshot``, so one snapshot is one partition.  Row counts and
    checksums are gathered while each copy is written.  Snapshots beyond
    the newest ``keep`` are removed partition by partition.
    """
    taken_at = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    entries = []
    for table_name, path in tables.items():
        df = spark.read.parquet(path)
        parts = stored_partitions(spark, path)
        part_cols = set(parts[0]) if parts else set()
        partition_by = ",".join(c for c in df.columns if c in part_cols)
        obs = Observation(f"snapshot-{table_name}")
        copy = df.observe(obs, F.count(F.lit(1)).alias("rows"), table_checksum(df).alias("checksum"))
        write_partitioned(
            copy.withColumn("snapshot", F.lit(name)), f"{snapshot_root}/{table_name}", ["snapshot"]
        )
        m = obs.get
        entries.append(
            (name, table_name, path, partition_by, df.schema.json(), int(m["rows"]), m["checksum"] or 0, taken_at)
        )
    manifest = spark.createDataFrame(
        entries,
        "snapshot string, table_name string, path string, partition_by string, schema_json string, "
        "rows bigint, checksum decimal(38,0), taken_at timestamp",
    )
    write_partitioned(manifest.coalesce(1), f"{snapshot_root}/{MANIFEST}", ["snapshot"])
    _prune_snapshots(spark, snapshot_root, keep)
    return spark.read.parquet(f"{snapshot_root}/{MANIFEST}").where(F.col("snapshot") == name).select(
        "table_name", "rows", "checksum"
    )


def _prune_snapshots(spark: SparkSession, snapshot_root: str, keep: int) -> None:
    manifest = spark.read.parquet(f"{snapshot_root}/{MANIFEST}")
    order = manifest.groupBy("snapshot").agg(F.max("taken_at").alias("t")).orderBy(F.desc("t"), F.desc("snapshot"))
    old = [r["snapshot"] for r in order.collect()[keep:]]
    if not old:
        return
    tables = {r["table_name"] for r in manifest.where(F.col("snapshot").isin(old)).select("table_name").collect()}
    for t in tables:
        drop_partitions(spark, f"{snapshot_root}/{t}", [{"snapshot": s} for s in old])
    drop_partitions(spark, f"{snapshot_root}/{MANIFEST}", [{"snapshot": s} for s in old])


def restore_and_verify(
    spark: SparkSession, snapshot_root: str, name: str, table: str | None = None
) -> DataFrame:
    """Replace one or all tables by their copies in snapshot ``name`` and
    verify row counts and checksums against the manifest."""
    manifest = spark.read.parquet(f"{snapshot_root}/{MANIFEST}").where(F.col("snapshot") == name)
    if table is not None:
        manifest = manifest.where(F.col("table_name") == table)
    results = []
    for entry in manifest.collect():
        schema = T.StructType.fromJson(json.loads(entry["schema_json"]))
        store_schema = T.StructType(schema.fields + [T.StructField("snapshot", T.StringType())])
        copy = (
            spark.read.schema(store_schema)
            .parquet(f"{snapshot_root}/{entry['table_name']}")
            .where(F.col("snapshot") == name)
            .drop("snapshot")
        )
        parts = [c for c in (entry["partition_by"] or "").split(",") if c]
        # The whole table is replaced, whatever the session's overwrite mode.
        writer = copy.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
        (writer.partitionBy(*parts) if parts else writer).parquet(entry["path"])
        restored = spark.read.schema(schema).parquet(entry["path"])
        got = restored.agg(F.count(F.lit(1)).alias("rows"), table_checksum(restored).alias("checksum")).first()
        results.append(
            (
                entry["table_name"],
                int(got["rows"]),
                int(entry["rows"]),
                int(got["rows"]) == int(entry["rows"]) and (got["checksum"] or 0) == entry["checksum"],
            )
        )
    return spark.createDataFrame(
        results, "table_name string, rows bigint, expected_rows bigint, verified boolean"
    )


# ---------------------------------------------------------------------------
# Incremental refresh.

def refresh_years(
    spark: SparkSession,
    stored_path: str,
    rebuilt: DataFrame,
    changed_years: Sequence[int],
) -> DataFrame:
    """Replace the stored year partitions of ``changed_years`` with ``rebuilt``.

    ``rebuilt`` is the model recomputed from the current inputs; only its
    rows of the changed years are written, with dynamic partition overwrite,
    so other years are not touched and no key appears twice.  A changed year
    that no longer has rows is removed.
    """
    years = sorted({int(y) for y in changed_years})
    if years:
        fresh = rebuilt.where(F.col("year").isin(years))
        obs = Observation("refresh")
        fresh = fresh.observe(obs, F.collect_set("year").alias("years"))
        write_partitioned(fresh, stored_path, ["year"], mode="overwrite", dynamic=True)
        written = {int(y) for y in (obs.get.get("years") or [])}
        present = {int(p["year"]) for p in stored_partitions(spark, stored_path)}
        gone = sorted((set(years) - written) & present)
        if gone:
            drop_partitions(spark, stored_path, [{"year": y} for y in gone])
    return spark.read.schema(rebuilt.schema).parquet(stored_path).select(*rebuilt.columns)


def changed_years_since(stream: DataFrame, since) -> DataFrame:
    """Years of the readings landed after ``since`` (one row per year)."""
    return (
        stream.where(F.col("_ingested_at") > F.lit(as_utc_datetime(since)))
        .select(F.year("date").alias("year"))
        .where("year is not null")
        .distinct()
    )


# DuckDB check SQL templates over the raw landed table; ``{as_of}`` is
# the reporting instant.
EXPIRE_ROWS_SQL_TEMPLATE = """
SELECT * FROM streamed_observations
WHERE _ingested_at + INTERVAL 90 DAY > TIMESTAMPTZ '{as_of}+00'
"""

APPLY_RETENTION_SQL_TEMPLATE = EXPIRE_ROWS_SQL_TEMPLATE


def drop_years_sql(years) -> str:
    """DuckDB check SQL for the landed rows left after dropping ``years``."""
    listed = ", ".join(str(int(y)) for y in years)
    return f"SELECT * FROM streamed_observations WHERE year(date) NOT IN ({listed})"
