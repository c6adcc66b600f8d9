"""Spark-native analytics for daily weather-station observations.

The package loads station history from Parquet and new readings from a
message topic, validates and unifies both, derives station-year summaries and
climate marts, checks data quality, monitors ingestion and manages the
lifecycle of the stored tables.  Every transformation is a plain
``DataFrame -> DataFrame`` function so that Catalyst sees one plan.

Subpackages:

* ``stratus.functions``  - column helpers and fixed lookup values
* ``stratus.sources``    - raw readers, the historical backfill, station
  loading, the message codec and stored-table helpers
* ``stratus.operators``  - staging, intermediate and mart models, analytics,
  data-quality checks, monitoring and storage reports
* ``stratus.streaming``  - Structured Streaming jobs over the topic and the
  landed table
* ``stratus.plans``      - multi-step jobs: model builds, lifecycle, ad hoc
  SQL, and one callable per report taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
