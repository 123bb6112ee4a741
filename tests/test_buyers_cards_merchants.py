"""Buyer, card, merchant and restatement reports on small rows, against plain Python or worked out by hand.

All names, cards and payments are made up for the tests.
"""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from salesmart.operators import buyers, cards, merchants, products, restatement, sales, updates
from salesmart.plans import published
from salesmart.sources import read_products, read_transaction_updates, read_transactions
from salesmart.sources.schemas import COMPANIES, PRODUCTS, TRANSACTION_UPDATES, TRANSACTIONS, USERS

NOON = dt.datetime(2022, 3, 1, 12)


def payment(i, card="A", merchant=1, at=NOON, amount=10.0, declined=0, items=(), buyer=1, lat=1.0, longitude=1.0):
    return (i, card, merchant, at, amount, declined, list(items), buyer, lat, longitude)


def test_companions_count_every_pair_of_a_wide_basket(spark):
    rng = random.Random(3)
    baskets = [[rng.randint(1, 60) for _ in range(rng.randint(0, 6))] for _ in range(80)] + [list(range(1, 251)) * 2]
    rows = [payment(i, items=map(str, basket)) for i, basket in enumerate(baskets)]
    rows += [rows[-1], payment(900, items=["1", "2"], declined=1), payment(901, items=["x", " 7 ", "+8", "999"])]
    catalogue = spark.createDataFrame([(i, None if i % 9 == 0 else f"p{i % 4}", 1.0) for i in range(1, 261)], PRODUCTS)
    together = Counter()
    for basket in [*baskets, [7, 8]]:
        together.update(permutations(set(basket), 2))
    expected = defaultdict(list)
    for (a, b), n in sorted(together.items(), key=lambda pair: (-pair[1], pair[0][1])):
        expected[a].append((b, n))
    got = products.bought_together(spark.createDataFrame(rows, TRANSACTIONS), catalogue, k=3).collect()
    found = {(r.product_id, r.position): (r.companion_id, r.baskets) for r in got}
    assert found == {(a, i): pair for a, best in expected.items() for i, pair in enumerate(best[:3], 1)}
    assert {r.companion_name for r in got if r.companion_id % 9 == 0} <= {None}


def test_tasks_that_pair_baskets_follow_the_number_of_payments(spark, monkeypatch, capsys):
    monkeypatch.setattr(products, "PAYMENTS_A_TASK", 10)
    table = spark.createDataFrame([payment(i, items=["1", "2", "3"][i % 2 :]) for i in range(60)], TRANSACTIONS)
    catalogue = spark.createDataFrame([(i, f"p{i}", 1.0) for i in (1, 2, 3)], PRODUCTS)
    together = products.bought_together(table, catalogue, k=1)
    together.explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(transaction_id#\d+L?, 7\)", plan)
    assert re.search(r"hashpartitioning\(low#\d+L?, high#\d+L?, 7\)", plan)
    assert {(r.product_id, r.companion_id, r.baskets) for r in together.collect()} == {(1, 2, 30), (2, 3, 60), (3, 2, 60)}


def _km(a, b):
    """Distance by the angle between the two directions, another formula than the library's."""
    u, v = (
        (math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)), math.sin(math.radians(p)))
        for p, q in (a, b)
    )
    cross = (u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0])
    return 6371 * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(u, v)))


@pytest.mark.parametrize("ordered", [5, 1_000_000])
def test_card_travel_matches_plain_python(spark, ordered):
    """With five ordered payments at most, every card is split by day."""
    rng, rows = random.Random(8), []
    for i in range(300):
        at = NOON + dt.timedelta(minutes=30 * rng.randint(0, 500))  # several payments share a time
        place = rng.choice([(0.0, 0.0), (None, 3.0), (52.5, 13.4), (40.4, -3.7), (40.4, -3.7), (-33.9, 151.2), (0.0, 9.0)])
        rows.append(payment(i, card=rng.choice(["A", "A", "B", None]), at=at, lat=place[0], longitude=place[1], declined=i % 2))
    rows[5] = payment(5, at=dt.datetime(1970, 1, 1), lat=80.0)
    rows[6] = payment(6, at=None, lat=80.0)
    expected, last = {}, {}
    for row in sorted((r for r in rows if r[1] and r[3] and r[3].year > 1970), key=lambda r: (r[3], r[0])):
        if row[8] is None or (row[8], row[9]) == (0, 0):
            continue
        if before := last.get(row[1]):
            hours = (row[3] - before[3]).total_seconds() / 3600
            if (km := _km(before[8:], row[8:])) > 900 * hours:
                expected[row[0]] = (row[1], before[0], pytest.approx(km, abs=1e-6), pytest.approx(hours))
        last[row[1]] = row
    table = spark.createDataFrame(rows + rows[:50], TRANSACTIONS)
    got = cards.impossible_card_travel(table, ordered_payments=ordered).collect()
    assert len(got) == len(expected) > 20
    assert {r.transaction_id: (r.card_id, r.previous_transaction_id, r.distance_km, r.hours_between) for r in got} == expected


def test_buyers_merge_unless_their_rows_contradict_each_other(spark):
    rows = [
        (1, " Ana", None, "ANA@example.com "), (1, "Ana", "Ruiz", None),  # complete each other
        (2, "Ben", "Moss", "b@example.com"), (2, "ben", None, "a@example.com"),  # two people perhaps
        (3, "  ", "", None),
        (4, "Zoe", "Ng", None), (4, "Amy", "Ng", None),
    ]
    merged = buyers.merge_buyers(spark.createDataFrame(rows, USERS))
    assert sorted(map(tuple, merged.collect())) == [
        (1, "Ana", "Ruiz", "ana@example.com", 2, 0),
        (2, "ben", None, "a@example.com", 2, 2),
        (3, None, None, None, 1, 0),
        (4, "Amy", "Ng", None, 2, 1),
    ]
    again = buyers.merge_buyers(merged.select("user_id", "name", "surname", "email"))
    assert sorted(again.drop("source_rows", "conflicts").collect()) == sorted(merged.drop("source_rows", "conflicts").collect())


def test_retention_starts_with_the_whole_cohort(spark, data_root):
    got = buyers.buyer_retention(read_transactions(spark, f"{data_root}/sf0.001")).collect()
    assert all(r.active_buyers == r.cohort_buyers for r in got if r.months_later == 0)
    assert all(0 < r.active_buyers <= r.cohort_buyers for r in got)
    assert {r.months_later for r in got} >= {0, 1, 12}


def test_restatement_is_empty_after_the_merge(spark, data_root):
    tx, new = (read(spark, f"{data_root}/odd") for read in (read_transactions, read_transaction_updates))
    assert not restatement.sales_restatement(tx, new).isEmpty()
    assert restatement.sales_restatement(updates.apply_transaction_updates(tx, new), new).isEmpty()


def test_known_sales_start_with_the_table_and_end_with_the_merge(spark, data_root):
    tx, new = (read(spark, f"{data_root}/sf0.001") for read in (read_transactions, read_transaction_updates))
    known = restatement.sales_as_known(tx, new).cache()

    def figures(rows):
        return sorted(((r.sale_date or dt.date.min), r.total_sales) for r in rows.collect())

    def reported(payments):
        return figures(sales.daily_sales_report(sales.daily_sales(payments)))

    assert figures(known.where("known_from IS NULL")) == reported(tx.distinct())
    assert figures(known.where("known_to IS NULL")) == reported(updates.apply_transaction_updates(tx, new))


def test_known_sales_of_a_payment_that_moves_and_comes_back(spark):
    day = [dt.datetime(2022, 3, d, 9) for d in range(1, 8)]
    tx = spark.createDataFrame([payment(1, at=day[0]), payment(2, at=day[0], amount=None)], TRANSACTIONS)
    loaded = [
        (*payment(1, at=day[1]), day[2]),
        (*payment(1, at=day[0]), day[4]),
        (*payment(2, at=day[0], amount=None), day[5]),  # changes nothing
    ]
    got = restatement.sales_as_known(tx, spark.createDataFrame(loaded, TRANSACTION_UPDATES)).collect()
    first, second, dates = day[0].date(), day[1].date(), [d.date() for d in day]
    assert sorted(map(tuple, got), key=str) == sorted(
        [(first, None, dates[1], 2, 10.0), (first, dates[2], dates[3], 1, None), (first, dates[4], None, 2, 10.0),
         (second, dates[2], dates[3], 1, 10.0)], key=str,
    )


def test_reach_counts_returning_buyers_once(spark):
    rows = [
        payment(1000 * m + i, merchant=m, buyer=i % (300 * m), at=dt.datetime(2022, 1 + i % 5, 1 + i % 28))
        for m in (1, 2, 9)
        for i in range(3000 * m)
    ]
    exact = defaultdict(set)
    for row in rows:
        at = row[3]
        for period, month in (("month", at.month), ("quarter", (at.month - 1) // 3 * 3 + 1), ("year", 1)):
            exact[row[2], period, dt.date(at.year, month, 1)].add(row[7])
    summaries = merchants.daily_buyer_summaries(spark.createDataFrame(rows + rows[:500], TRANSACTIONS)).cache()
    got = {(r.business_id, r.period, r.period_start): r.buyers for r in merchants.merchant_reach(summaries).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - len(who)) <= max(1, 0.05 * len(who)) for key, who in exact.items())
    some_days = {r.business_id: r.buyers for r in merchants.buyers_between(summaries, "2022-02-03", "2022-03-09").collect()}
    for merchant, found in some_days.items():
        who = {r[7] for r in rows if r[2] == merchant and dt.datetime(2022, 2, 3) <= r[3] < dt.datetime(2022, 3, 10)}
        assert abs(found - len(who)) <= max(1, 0.05 * len(who))


def test_card_activity_and_country_sales_by_hand(spark):
    rows = [
        payment(1, declined=0), payment(1, declined=0), payment(2, declined=1), payment(3, declined=None),
        payment(4, card=None), payment(5, card="B", declined=None, merchant=2), payment(6, card="B", at=dt.datetime(2022, 1, 1)),
        payment(7, card="C", merchant=3, amount=2.5), payment(8, card="C", merchant=77, amount=None), payment(9, card="C", merchant=None),
    ]  # with a repeat, NULL flags and an unknown merchant
    table = spark.createDataFrame(rows, TRANSACTIONS)
    activity = {r[0]: tuple(r[1:]) for r in cards.card_activity(table, "2022-03-01", 30).collect()}
    assert activity == {"A": (3, 1, 1, 0.5), "B": (1, 0, 0, None), "C": (3, 3, 0, 0.0)}
    known = spark.createDataFrame([(1, "a", "Germany"), (2, "b", None), (3, "c", " GERMANY ")], COMPANIES)
    by_country = {tuple(r[:2]): r[2] for r in sales.country_daily_sales(table, known).collect()}
    march, january = dt.date(2022, 3, 1), dt.date(2022, 1, 1)
    assert by_country == {(march, "germany"): 32.5, (march, None): 10.0, (january, "germany"): 10.0}


def test_published_tables_and_function_are_replaced_by_a_rerun(spark, data_root, scratch):
    tx, catalogue = (read(spark, f"{data_root}/sf0.001") for read in (read_transactions, read_products))
    spark.sql("CREATE DATABASE IF NOT EXISTS marts LOCATION '" + scratch + "/database'")
    runs = []
    for turn in range(2):
        description = published.publish_sales_marts(tx, catalogue, f"{scratch}/{turn}", now=NOON, database="marts")
        runs.append(sorted(map(tuple, description.collect())))
    assert runs[0] == runs[1]
    assert spark.sql("SELECT marts.calculate_tax(100.0), marts.calculate_tax(NULL)").first()[:] == (121.0, None)
    one_day = spark.sql("SELECT * FROM marts.fact_transactions_optimized WHERE txn_date = DATE'2022-03-12'")
    assert one_day.count() == tx.where("to_date(timestamp) = DATE'2022-03-12'").count() > 0
    assert len(one_day.inputFiles()) < 20
    newest = spark.sql("SELECT * FROM marts.mv_daily_sales").inputFiles()[0]
    assert f"{scratch}/1/mv_daily_sales" in newest


def test_publishing_never_replaces_a_table_that_owns_its_files(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS owned LOCATION '" + scratch + "/owned'")
    spark.range(3).write.saveAsTable("owned.mv_daily_sales")
    with pytest.raises(ValueError, match="already"):
        published.publish_table(spark, scratch, "mv_daily_sales", spark.range(1).schema, database="owned")
    assert spark.table("owned.mv_daily_sales").count() == 3
