"""Readers of the raw inputs delivered as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.schemas import RAW_SCHEMAS


def raw_path(source_dir: str, name: str) -> str:
    """Location of raw table ``name`` inside a delivery folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(source_dir, name))
