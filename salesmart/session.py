"""Session settings for running the jobs on a cluster.

The library never changes a running session's settings.  These helpers give
the values it is designed around, for the code that builds the session (the
command line entry point uses them for settings that are not already set).
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

_MB = 1 << 20


def recommended_settings(input_bytes: int | None = None, cores: int | None = None) -> dict[str, str]:
    """Spark settings for these jobs, sized from the input volume when known.

    * Adaptive execution with partition coalescing and skew-join splitting:
      merchants, buyers and products are skewed, and dimension tables are
      broadcast only when their measured size is below the threshold.
    * Shuffle partitions sized for ~256 MB each (and at least 3 per core), so
      fact-table write tasks and aggregation partitions fit in executor memory.
    * UTC session time zone: calendar days do not move with the cluster's zone.
    * Checkpoint files of merges and refreshes are cleaned up when unused.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * _MB),
        "spark.sql.files.maxPartitionBytes": str(256 * _MB),
        "spark.sql.session.timeZone": "UTC",
        # Merges and refreshes checkpoint their new rows; remove those files
        # once the DataFrames that used them are gone.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if input_bytes or cores:
        by_size = math.ceil((input_bytes or 0) / (256 * _MB))
        by_cores = 3 * (cores or 1)
        settings["spark.sql.shuffle.partitions"] = str(max(by_size, by_cores, 1))
    return settings


def apply_missing(builder: SparkSession.Builder, settings: dict[str, str], present: dict[str, str]):
    """Add to ``builder`` the settings that ``present`` (the submitted conf) does not set."""
    for key, value in settings.items():
        if key not in present:
            builder = builder.config(key, value)
    return builder
