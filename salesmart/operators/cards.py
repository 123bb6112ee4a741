"""Activity of payment cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.buyers import has_time
from salesmart.operators.transactions import recent_transactions

#: Radius of the Earth in km, and the speed of an airliner in km/h.
EARTH_RADIUS, AIRLINER_SPEED = 6371.0, 900
#: Payments of one card that are put in order in one task at most, save for those of one day.
ORDERED_PAYMENTS = 1_000_000


def card_activity(transactions: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Payments, approvals, declines and decline rate of each card over a look-back.

    Double deliveries count once.  Payments without a card are left out; a payment with
    neither flag counts among the payments only.
    """
    payments = (
        recent_transactions(transactions, as_of, days)
        .where("card_id IS NOT NULL")
        .select("card_id", "transaction_id", "declined")
        .distinct()
    )
    counts = payments.groupBy("card_id").agg(
        F.count("*").alias("payments"),
        F.count_if(F.col("declined") == 0).alias("approvals"),
        F.count_if(F.col("declined") == 1).alias("declines"),
    )
    decided = F.col("approvals") + F.col("declines")
    return counts.withColumn("decline_rate", F.when(decided > 0, F.col("declines") / decided))


def great_circle_km(lat: Column, longitude: Column, other_lat: Column, other_longitude: Column) -> Column:
    """Distance of two positions in degrees on a sphere, by the haversine formula."""
    up = F.sin(F.radians(other_lat - lat) / 2)
    along = F.sin(F.radians(other_longitude - longitude) / 2)
    part = up * up + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * along * along
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def impossible_card_travel(
    transactions: DataFrame, max_speed: float = AIRLINER_SPEED, ordered_payments: int = ORDERED_PAYMENTS
) -> DataFrame:
    """Consecutive payments of a card that are too far apart for the time between them.

    Columns: ``card_id, previous_transaction_id, transaction_id, distance_km, hours_between``.
    Payments count once, declined or not, if they have a card, a time and a position; the
    placeholders 1970-01-01 and position 0, 0 are none.  At equal times any distance counts.

    A card's payments are put in order in one task.  Cards with more than ``ordered_payments``
    are split by day; the first payment of a day then follows the last one of the day before.
    """
    at = F.col("timestamp")
    located = (
        transactions.where(
            F.col("card_id").isNotNull()
            & has_time()
            & ((F.col("lat") != 0) | (F.col("longitude") != 0))
            & ~F.isnan("lat")
            & ~F.isnan("longitude")
            & F.col("lat").isNotNull()
            & F.col("longitude").isNotNull()
        )
        .select("card_id", "timestamp", "transaction_id", "lat", "longitude")
        .distinct()
    )
    counted = transactions.where("card_id IS NOT NULL").groupBy("card_id").agg(F.count("*").alias("n"))
    busy = counted.where(F.col("n") > ordered_payments).select("card_id", F.lit(True).alias("busy"))
    split = located.join(busy, "card_id", "left").withColumn("day", F.when(F.col("busy"), F.to_date(at)))

    payment = F.struct("timestamp", "transaction_id", "lat", "longitude")
    lasts = split.where("busy").groupBy("card_id", "day").agg(F.max(payment).alias("last"))
    days = Window.partitionBy("card_id").orderBy("day")
    borders = lasts.select("card_id", "day", F.lag("last").over(days).alias("day_before"))

    order = Window.partitionBy("card_id", "day").orderBy("timestamp", "transaction_id")
    pairs = (
        split.withColumn("in_day", F.lag(payment).over(order))
        .join(borders, ["card_id", "day"], "left")
        .withColumn("previous", F.coalesce("in_day", "day_before"))
        .where("previous IS NOT NULL")
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("previous.timestamp"), at) / 3_600_000_000
    distance = great_circle_km(
        F.col("previous.lat"), F.col("previous.longitude"), F.col("lat"), F.col("longitude")
    )
    return pairs.select(
        "card_id",
        F.col("previous.transaction_id").alias("previous_transaction_id"),
        "transaction_id",
        distance.alias("distance_km"),
        hours.alias("hours_between"),
    ).where(F.col("distance_km") > max_speed * F.col("hours_between"))
