"""Historical observations: year scan, normalization and the backfill.

The backfill reads the delivered Parquet file, defaults missing values,
sets aside rows the stored types cannot hold, and writes one partition per
year, range-partitioned and sorted by station and date so that Parquet
min/max statistics let later reads skip row groups.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratus.schemas import HISTORICAL_COLUMNS, MEASURES, UNSIGNED_MEASURES
from stratus.sources.stored import (
    drop_partitions,
    read_stored,
    stored_partition_values,
    write_partitioned,
)

DEFAULT_DATE = _dt.date(1970, 1, 1)


def date_window(df: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Source rows whose date, once defaulted, lies in ``[first, last]``.

    Normalization works row by row, so filtering the raw rows first gives
    the same normalized rows while letting Parquet skip row groups: null
    dates are kept when the default 1970-01-01 is inside the window.
    """
    cond = F.col("date").between(F.lit(first), F.lit(last))
    if first <= DEFAULT_DATE <= last:
        cond = cond | F.col("date").isNull()
    return df.where(cond)


# Most date ranges that a scan is given: code for many more gets too long to be compiled.
MOST_SPANS = 8


def _spans(years: list[int], gap: int) -> list[tuple[int, int]]:
    """First and last of each run of sorted ``years`` that are at most ``gap`` apart."""
    firsts = [y for y, before in zip(years, [None, *years]) if before is None or y - before > gap]
    lasts = [y for y, after in zip(years, [*years[1:], None]) if after is None or after - y > gap]
    return list(zip(firsts, lasts))


def dated_in_years(df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Source rows whose date, once defaulted, lies in one of ``years``; the scan gets the date bounds.

    Adjacent years share their bounds, and near ones too if there are many gaps.
    """
    years, gap = sorted(set(years)), 1
    while len(_spans(years, gap)) > MOST_SPANS:
        gap *= 2
    cond = F.lit(False)
    for first, last in _spans(years, gap):
        cond = cond | F.col("date").between(F.lit(_dt.date(first, 1, 1)), F.lit(_dt.date(last, 12, 31)))
    if gap > 1:
        cond = cond & F.year("date").isin(years)
    if DEFAULT_DATE.year in years:
        cond = cond | F.col("date").isNull()
    return df.where(cond)


def scan_years(df: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Source rows dated within ``[start_year, end_year]``, unchanged.

    Rows with a null date are kept when 1970 is inside the range because
    normalization later dates them 1970-01-01.  The bounds are plain date
    literals so the Parquet reader receives them as pushed filters.
    """
    if start_year > end_year:
        return df.select(*HISTORICAL_COLUMNS).where(F.lit(False))
    return date_window(
        df.select(*HISTORICAL_COLUMNS), _dt.date(start_year, 1, 1), _dt.date(end_year, 12, 31)
    )


def _defaulted(df: DataFrame, missing: str = "zero") -> list[Column]:
    if missing not in ("zero", "null"):
        raise ValueError("missing must be 'zero' or 'null'")

    def measure(m: str) -> Column:
        return F.col(m).cast("int") if missing == "null" else F.coalesce(F.col(m), F.lit(0)).cast("int")

    return [
        F.coalesce(F.col("station_id"), F.lit("")).alias("station_id"),
        F.coalesce(F.col("date"), F.lit(DEFAULT_DATE)).alias("date"),
        *[measure(m).alias(m) for m in MEASURES],
        F.struct(
            F.coalesce(F.col("location.lon"), F.lit(0.0)).cast("double").alias("lon"),
            F.coalesce(F.col("location.lat"), F.lit(0.0)).cast("double").alias("lat"),
        ).alias("location"),
        F.coalesce(F.col("elevation"), F.lit(0.0)).cast("float").alias("elevation"),
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
    ]


def reject_reason() -> Column:
    """Why a defaulted row cannot be stored, or null when it can."""
    reason = F.lit(None).cast("string")
    checks = [(F.col(m) < 0, f"negative {m}") for m in UNSIGNED_MEASURES] + [
        (~F.col("percentDailySun").between(0, 255), "percentDailySun outside 0-255"),
        (~F.col("weatherType").between(0, 20), "weatherType outside 0-20"),
    ]
    for cond, text in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(text)).otherwise(reason)
    return reason


def normalize_flagged(df: DataFrame, missing: str = "zero") -> DataFrame:
    """Defaulted rows with ``year`` and a ``reject_reason`` column (null = keep)."""
    return (
        df.select(*_defaulted(df, missing))
        .withColumn("year", F.year("date"))
        .withColumn("reject_reason", reject_reason())
    )


def normalize_historical(df: DataFrame, missing: str = "zero") -> DataFrame:
    """Historical rows with defaults applied and unstorable rows removed.

    Nulls become '' for text, 1970-01-01 for the date, 0 for measures and
    0.0 for elevation and each coordinate.  A row is rejected when an
    unsigned measure is negative, sunshine lies outside 0-255 or the
    weather code outside 0-20.  Temperatures are not range-checked.  Missing
    readings count as 0 in every later mean, as in the warehouse this
    replaces; ``missing="null"`` keeps them null so means skip them.
    """
    return normalize_flagged(df, missing).where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_historical(df: DataFrame) -> DataFrame:
    """The rows ``normalize_historical`` removes, with the reason."""
    return normalize_flagged(df).where(F.col("reject_reason").isNotNull())


def sorted_for_storage(df: DataFrame, partition_by: str = "year") -> DataFrame:
    """Range-partition by (partition, station, date) and sort within tasks.

    Including the date in the range key splits a station that holds a large
    share of all rows over many tasks instead of one.
    """
    keys = [partition_by, "station_id", "date"]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def gathered_for_storage(df: DataFrame, partition_by: str = "year") -> DataFrame:
    """Gather each year's rows in few tasks, sorted within them by (partition, station, date).

    Large years are spread over several tasks.  Unlike a range partitioning, this makes the
    rows once only, so it suits tables that are computed while they are written.
    """
    return df.hint("rebalance", partition_by).sortWithinPartitions(partition_by, "station_id", "date")


def write_year_partitioned(df: DataFrame, path: str) -> None:
    """Write normalized rows partitioned by year, replacing only those years."""
    write_partitioned(sorted_for_storage(df), path, ["year"], mode="overwrite", dynamic=True)


@dataclass
class BackfillResult:
    rows: DataFrame
    written_years: list[int]
    skipped_years: list[int]
    rejected: int


def backfill_historical(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    start_year: int = 1763,
    end_year: int = 2010,
    force: bool = False,
    rejects_path: str | None = None,
) -> BackfillResult:
    """Load the source years ``[start_year, end_year]`` into the year table.

    Years of the range already present in ``target`` are skipped unless
    ``force``, which replaces each such year wholly.  Years outside the range
    are never touched.  Rejected rows are counted during the load and, when
    ``rejects_path`` is given, stored there by year.  ``rows`` is a one-row
    frame with the number of target rows in the range after the load.
    """
    if start_year > end_year:
        raise ValueError(f"start_year {start_year} is after end_year {end_year}")
    loaded = {int(v) for v in stored_partition_values(spark, target, "year")}
    in_range = {y for y in loaded if start_year <= y <= end_year}
    skip = sorted(in_range) if not force else []

    flagged = normalize_flagged(scan_years(source, start_year, end_year))
    if skip:
        flagged = flagged.where(~F.col("year").isin(skip))
    # Metrics are observed above the range exchange, so the sampling job that
    # picks the range bounds does not feed them.  Rejected rows are rare and
    # ride along until the filter right before the write.
    obs = Observation("backfill")
    ordered = sorted_for_storage(flagged).observe(
        obs,
        F.count(F.lit(1)).alias("scanned"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    kept_obs = Observation("backfill_years")
    kept = (
        ordered.where(F.col("reject_reason").isNull())
        .drop("reject_reason")
        .observe(kept_obs, F.collect_set("year").alias("years"))
    )
    write_partitioned(kept, target, ["year"], mode="overwrite", dynamic=True)
    rejected = int(obs.get.get("rejected", 0) or 0)
    present = {int(y) for y in (kept_obs.get.get("years") or [])}
    if rejected and rejects_path:
        rej = normalize_flagged(scan_years(source, start_year, end_year)).where(
            F.col("reject_reason").isNotNull()
        )
        if skip:
            rej = rej.where(~F.col("year").isin(skip))
        write_partitioned(rej, rejects_path, ["year"], mode="overwrite", dynamic=True)
    if force:
        # A forced year the source no longer holds is replaced by nothing.
        stale = sorted(in_range - present)
        if stale:
            drop_partitions(spark, target, [{"year": y} for y in stale])
    stored = read_stored(spark, target)
    if stored is None:
        rows = spark.createDataFrame([(0,)], "rows bigint")
    else:
        rows = stored.where(F.col("year").between(start_year, end_year)).agg(
            F.count(F.lit(1)).alias("rows")
        )
    return BackfillResult(
        rows=rows,
        written_years=sorted(present),
        skipped_years=skip,
        rejected=rejected,
    )


# DuckDB check SQL over the raw ``daily_observations`` view, for the
# default backfill range 1763-2010 (which includes the 1970 default date).
SCAN_YEARS_SQL = """
SELECT * FROM daily_observations
WHERE date BETWEEN DATE '1763-01-01' AND DATE '2010-12-31' OR date IS NULL
"""


def backfill_rows_sql(historical_sql: str) -> str:
    """DuckDB check SQL for the backfill's returned row count (default range)."""
    return f"SELECT count(*) AS rows FROM ({historical_sql}) h WHERE year BETWEEN 1763 AND 2010"
