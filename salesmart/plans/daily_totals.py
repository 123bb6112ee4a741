"""Stored daily totals: full materialization and refresh of changed days.

The totals table holds one row per calendar day, so it is always small; the
expensive part of a refresh is re-aggregating the changed days, which reads
only those day partitions of the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.sales import daily_sales
from salesmart.plans.fact_table import _date_filter, read_fact_days, read_fact_table
from salesmart.sources.schemas import DAILY_SALES
from salesmart.sources.store import cut_lineage, is_complete, read_stored, replace_table


def read_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, DAILY_SALES)


def materialize_daily_sales(fact: DataFrame, path: str) -> DataFrame:
    """Replace the stored daily totals with those of ``fact``; return them read back.

    The aggregation runs in parallel; only its result (one row per day) is
    gathered into a single output file.
    """
    return replace_table(daily_sales(fact).repartition(1), path, DAILY_SALES)


def refresh_daily_sales(
    spark: SparkSession, fact_path: str, totals_path: str, changed_dates: list
) -> DataFrame:
    """Recompute the listed days from the fact table and keep every other stored day.

    A listed day that no longer has approved rows disappears; a ``None``
    entry stands for the NULL-timestamp row.  An empty list leaves the totals
    as they are.  When the stored totals are missing or were not written to
    the end (a stop during a previous replacement), they are rebuilt in full.
    """
    if not is_complete(spark, totals_path):
        return materialize_daily_sales(read_fact_table(spark, fact_path), totals_path)
    dates = list(changed_dates)
    if not dates:
        return read_daily_totals(spark, totals_path)
    recomputed = daily_sales(read_fact_days(spark, fact_path, dates))
    stored = read_daily_totals(spark, totals_path)
    kept = stored.where(~F.coalesce(_date_filter(F.col("sale_date"), dates), F.lit(False)))
    refreshed = cut_lineage(kept.unionByName(recomputed).repartition(1))
    return replace_table(refreshed, totals_path, DAILY_SALES)
