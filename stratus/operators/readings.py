"""Readings compared with each other: one agreed value per station and day, and suspect temperatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.history import dedupe_observations
from stratus.schemas import MEASURES

KEY = ["station_id", "date"]


def _named(rows: DataFrame) -> DataFrame:
    return rows.where((F.col("station_id") != "") & F.col("date").isNotNull())


def canonical_observations(readings: DataFrame, stream: DataFrame) -> DataFrame:
    """One reading per station and day over historical source rows and the landed stream.

    Each measure is decided by itself.  Landed rows hold 0 where nothing was measured,
    so the latest landed value counts if it isn't 0; otherwise the one value that the
    historical rows agree on; null if they disagree, and 0 if only a landed row is left.
    ``landed`` tells whether there is one, ``conflicts`` how many measures have different
    values.  Only the lowest and highest value of each measure is needed for that,
    which Spark combines before the shuffle, so repeats and order don't matter.
    """
    values = [f(m).alias(f"{m}_{end}") for m in MEASURES for end, f in (("low", F.min), ("high", F.max))]
    historical = _named(readings).groupBy(*KEY).agg(*values)
    latest = dedupe_observations(_named(stream)).select(*KEY, F.struct(*MEASURES).alias("latest"))
    both = historical.join(latest, KEY, "full")

    def decided(m: str) -> tuple[Column, Column]:
        low, high, new = F.col(f"{m}_low"), F.col(f"{m}_high"), F.nullif(F.col(f"latest.{m}"), F.lit(0))
        value = F.when(new.isNotNull(), new).when(low == high, low).when(low.isNull(), F.col(f"latest.{m}"))
        return value.alias(m), F.coalesce(F.least(low, new) < F.greatest(high, new), F.lit(False)).cast("int")

    measures, differ = zip(*map(decided, MEASURES))
    return both.select(*KEY, *measures, F.col("latest").isNotNull().alias("landed"), sum(differ, F.lit(0)).alias("conflicts"))


def conflicting_sources(canonical: DataFrame, readings: DataFrame, stream: DataFrame) -> DataFrame:
    """The source rows behind every station-day with conflicts, tagged with their ``source_type``."""
    sources = [(readings, "historical"), (stream, "streaming")]
    tagged = [rows.select(*KEY, *MEASURES, F.lit(name).alias("source_type")) for rows, name in sources]
    return tagged[0].unionByName(tagged[1]).join(canonical.where("conflicts > 0").select(*KEY), KEY, "left_semi")


TEMPERATURES = ["tempAvg", "tempMax", "tempMin"]


def _with_fault(readings: DataFrame) -> DataFrame:
    """Rows with a maximum temperature, and why it can't be right by itself, if so."""
    rows = readings.where("tempMax is not null").select(*KEY, *TEMPERATURES)
    fault = F.expr(
        "case when tempMax not between -900 and 600 then 'out_of_range' "
        "when tempMin > tempMax or tempAvg > tempMax or tempAvg < tempMin then 'inconsistent' end"
    )
    return rows.withColumn("month", F.month("date")).withColumn("reason", fault)


def monthly_spread(readings: DataFrame, min_rows: int = 30) -> DataFrame:
    """Count, sum and sum of squares of plausible maximum temperatures per station and calendar month.

    These add up in any order, so a station with very many rows is summed where its
    rows are.  Months with fewer than ``min_rows`` are left out.
    """
    x = F.col("tempMax").cast("long")
    sound = _named(_with_fault(readings)).where("reason is null")
    return sound.groupBy("station_id", "month").agg(F.count(x).alias("n"), F.sum(x).alias("total"), F.sum(x * x).alias("squares")).where(F.col("n") >= min_rows)


def suspect_readings(readings: DataFrame, spread: DataFrame, deviations: int = 5) -> DataFrame:
    """Rows with an impossible, inconsistent or outlying temperature, and the ``reason``.

    An outlier differs by more than ``deviations`` standard deviations from the mean of
    its station's month in ``spread`` (see :func:`monthly_spread`).  The comparison is
    multiplied out to whole numbers, so it is exact.  Store ``spread`` first:
    Spark then knows its size and need not shuffle the readings when it is small.
    """
    rows = _with_fault(readings).join(spread, ["station_id", "month"], "left")
    exact = lambda c: c.cast("decimal(38,0)")
    n, total = exact(F.col("n")), exact(F.col("total"))
    off = exact(n * exact(F.col("tempMax")) - total)
    far = off * off > F.lit(deviations**2) * exact(n * exact(F.col("squares")) - total * total)
    reason = F.coalesce("reason", F.when(far, F.lit("outlier")))
    return rows.select(*KEY, *TEMPERATURES, reason.alias("reason")).where("reason is not null")


# DuckDB check SQL over the raw tables for the canonical observations.
CANONICAL_OBSERVATIONS_SQL = f"""
WITH latest AS (
  SELECT * FROM streamed_observations WHERE station_id <> ''
  QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY _ingested_at DESC, _kafka_offset DESC, _kafka_partition DESC) = 1
), h AS (
  SELECT station_id, date, {", ".join(f"list(DISTINCT {m}) FILTER ({m} IS NOT NULL) AS {m}" for m in MEASURES)}
  FROM daily_observations WHERE station_id <> '' AND date IS NOT NULL GROUP BY ALL
)
SELECT station_id, date,
       {", ".join(f"CASE WHEN s.{m} <> 0 THEN s.{m} WHEN len(h.{m}) = 1 THEN h.{m}[1] WHEN coalesce(len(h.{m}), 0) = 0 THEN s.{m} END AS {m}" for m in MEASURES)},
       s._kafka_offset IS NOT NULL AS landed,
       ({" + ".join(f"(len(list_distinct(list_concat(coalesce(h.{m}, []), CASE WHEN s.{m} <> 0 THEN [s.{m}] ELSE [] END))) > 1)::INTEGER" for m in MEASURES)})::INTEGER AS conflicts
FROM h FULL JOIN latest s USING (station_id, date)
"""

# DuckDB check SQL over the raw historical file for the suspect readings.
SUSPECT_READINGS_SQL = """
WITH r AS (
  SELECT station_id, date, tempAvg, tempMax, tempMin,
         CASE WHEN tempMax < -900 OR tempMax > 600 THEN 'out_of_range'
              WHEN tempMin > tempMax OR tempAvg > tempMax OR tempAvg < tempMin THEN 'inconsistent' END AS fault
  FROM daily_observations WHERE tempMax IS NOT NULL
), s AS (
  SELECT station_id, month(date) AS month, avg(tempMax) AS mean, stddev_pop(tempMax) AS sd FROM r
  WHERE fault IS NULL AND station_id <> '' AND date IS NOT NULL GROUP BY ALL HAVING count(*) >= 30
)
SELECT r.station_id, r.date, tempAvg, tempMax, tempMin, coalesce(fault, 'outlier') AS reason
FROM r LEFT JOIN s ON r.station_id = s.station_id AND month(r.date) = s.month
WHERE fault IS NOT NULL OR abs(tempMax - mean) > 5 * sd
"""
