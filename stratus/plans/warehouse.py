"""Where the jobs store their tables.

A warehouse is one folder holding the four layers ``raw``, ``staging``,
``marts`` and ``ops``.  Its location comes from the session: the setting
``stratus.warehouse.dir`` when present, otherwise a folder under the shared
checkpoint directory the cluster names in ``spark.checkpoint.dir``, and
failing both under Spark's own table warehouse (``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

LAYERS = ("raw", "staging", "marts", "ops")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, read from the session."""
    configured = spark.conf.get("stratus.warehouse.dir", None)
    if configured:
        return configured.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        ckpt = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/stratus-warehouse"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/stratus"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``checkpoint()`` a folder under the shared root when the session names none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/_checkpoints")


@dataclass(frozen=True)
class Warehouse:
    """Paths of the stored tables under one warehouse root."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A new, empty warehouse folder under the session's shared root."""
        ensure_checkpoint_dir(spark)
        return cls(f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}")

    def table(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    # Raw layer.
    @property
    def historical(self) -> str:
        return self.table("raw", "historical")

    @property
    def historical_rejects(self) -> str:
        return self.table("ops", "historical_rejects")

    @property
    def streamed(self) -> str:
        return self.table("raw", "streaming")

    @property
    def dead_letters(self) -> str:
        return self.table("raw", "dead_letters")

    @property
    def stations(self) -> str:
        return self.table("raw", "stations")

    @property
    def topic(self) -> str:
        return self.table("raw", "topic")

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"
