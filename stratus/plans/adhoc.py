"""Ad hoc SQL over the warehouse layers with a row cap and a time limit."""

from __future__ import annotations

import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class QueryResult:
    rows: DataFrame
    elapsed_ms: int
    rows_returned: int
    truncated: bool
    timed_out: bool
    error: str | None = None

    def report(self, spark: SparkSession, sql: str) -> DataFrame:
        """One summary row: the statement, rows returned, truncation, time."""
        return spark.createDataFrame(
            [(sql, self.rows_returned, self.truncated, self.timed_out, self.elapsed_ms, self.error)],
            "statement string, rows_returned bigint, truncated boolean, timed_out boolean, "
            "elapsed_ms bigint, error string",
        )


def run_sql(spark: SparkSession, sql: str, max_rows: int = 10_000, timeout_s: float = 30) -> QueryResult:
    """Run ``sql`` with at most ``max_rows`` result rows and ``timeout_s`` seconds.

    The statement's jobs run in their own job group, which a timer cancels
    when the limit passes.  Only the capped result reaches the driver.
    Intended for trusted callers: Spark SQL also runs DDL, so read-only
    access belongs to storage permissions.
    """
    sc = spark.sparkContext
    group = f"adhoc-{uuid.uuid4().hex}"
    sc.setJobGroup(group, "ad hoc SQL", interruptOnCancel=True)
    cancelled = threading.Event()

    def cancel() -> None:
        cancelled.set()
        sc.cancelJobGroup(group)

    timer = threading.Timer(timeout_s, cancel)
    started = time.monotonic()
    timer.start()
    error = None
    try:
        df = spark.sql(sql)
        rows = df.limit(max_rows + 1).collect()
        schema = df.schema
    except Exception as exc:
        rows, schema = [], "error string"
        error = str(exc) if not cancelled.is_set() else "cancelled: time limit reached"
    finally:
        timer.cancel()
        sc.setLocalProperty("spark.jobGroup.id", None)
    elapsed = int((time.monotonic() - started) * 1000)
    kept = rows[:max_rows]
    return QueryResult(
        rows=spark.createDataFrame(kept, schema),
        elapsed_ms=elapsed,
        rows_returned=len(kept),
        truncated=len(rows) > max_rows,
        timed_out=cancelled.is_set(),
        error=error,
    )
