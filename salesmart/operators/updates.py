"""Late and corrected payments: latest versions, merged table, touched dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import sale_date
from salesmart.operators.transactions import dedupe_transactions
from salesmart.sources.schemas import FACT_VERSION, TRANSACTION_COLUMNS


def latest_versions(updates: DataFrame) -> DataFrame:
    """The version with the greatest ``loaded_at`` of each updated transaction.

    ``max_by`` aggregates partially on the map side, so an id with many
    versions is reduced before the shuffle.  Versions sharing an id and load
    time are identical, so the choice among them does not matter.
    """
    payload = F.struct(*[F.col(c) for c in TRANSACTION_COLUMNS], F.col(FACT_VERSION))
    return (
        updates.groupBy("transaction_id")
        .agg(F.max_by(payload, FACT_VERSION).alias("_v"))
        .select("_v.*")
    )


def apply_transaction_updates(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Each payment in its latest loaded version, new payments added.

    De-duplicated transactions whose id has an update are replaced by the
    winning version; both sides are shuffled once on ``transaction_id``.
    Applying the same updates again changes nothing.
    """
    winners = latest_versions(updates).select(*TRANSACTION_COLUMNS)
    base = dedupe_transactions(transactions)
    kept = base.join(winners.select("transaction_id"), "transaction_id", "left_anti")
    return kept.unionByName(winners)


def changed_sale_dates(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Calendar dates whose daily totals may change when the updates are merged.

    For each updated id: the date of its current row, if any, and the date of
    its winning version.  Only the id and timestamp columns of the large table
    are read, and the updated ids are semi-joined against it.
    """
    winners = latest_versions(updates).select("transaction_id", "timestamp")
    current = transactions.select("transaction_id", "timestamp").join(
        winners.select("transaction_id"), "transaction_id", "left_semi"
    )
    dates = current.select(sale_date("timestamp").alias("sale_date")).unionByName(
        winners.select(sale_date("timestamp").alias("sale_date"))
    )
    return dates.distinct()
