"""Reports on the hand-built fixture, compared with worked expected values."""

import datetime as dt
from collections import Counter

from tests.fixture import DAILY_SERIES, frames
from salesmart.operators import customers, products, sales, transactions
from salesmart.plans import daily_totals, fact_table


def test_by_day_country_keeps_declined_and_matches_country_exactly(spark):
    tx, companies, _, _ = frames(spark)
    out = transactions.transactions_by_day_country(tx, companies, "2022-03-12", "Germany")
    assert sorted(r.transaction_id for r in out.collect()) == [6, 7]
    assert out.columns == transactions.BY_DAY_COUNTRY_COLUMNS


def test_recent_transactions_bound_is_inclusive_without_upper_bound(spark):
    tx, *_ = frames(spark)
    out = transactions.recent_transactions(tx, dt.date(2022, 1, 30), 30)
    assert sorted(r.transaction_id for r in out.collect()) == list(range(2, 12))


def test_daily_totals_are_exact_and_unrounded(spark):
    tx, *_ = frames(spark)
    rows = {r.sale_date: r.total_sales for r in sales.daily_sales(tx).collect()}
    assert rows[dt.date(2022, 3, 12)] == 1000.004
    assert sorted(rows) == [d for d, *_ in DAILY_SERIES]


def test_report_day_over_day_and_year_to_date(spark):
    tx, *_ = frames(spark)
    daily = sales.daily_sales(tx)
    report = [tuple(r) for r in sales.daily_sales_report(daily).collect()]
    assert report == [(d, s) for d, s, *_ in DAILY_SERIES]
    dod = [tuple(r) for r in sales.sales_day_over_day(daily).collect()]
    assert dod == [(d, s, p, c) for d, s, p, c, _ in DAILY_SERIES]
    ytd = [tuple(r) for r in sales.sales_year_to_date(daily).collect()]
    assert ytd == [(d, s, y) for d, s, _, _, y in DAILY_SERIES]


def test_vip_customers_threshold_is_strict_on_exact_sum(spark):
    tx, _, users, _ = frames(spark)
    rows = [tuple(r) for r in customers.vip_customers(tx, users, 500).collect()]
    assert rows == [
        (1, "Ana Ruiz", "ana@example.com", 4, 162.50, 300.00, 650.00),
        (2, None, "ben@example.com", 2, 500.00, 500.00, 500.00),
    ]


def test_nth_purchase_breaks_time_ties_by_id(spark):
    tx, _, users, _ = frames(spark)
    rows = [tuple(r) for r in customers.nth_purchase(tx, users, 3).collect()]
    assert rows == [(1, "Ana Ruiz", "ana@example.com", dt.datetime(2022, 1, 1), 300.00, 200.00)]


EXPECTED_LINES = Counter([(1, 1), (1, 1), (1, 2), (2, 3), (2, 2), (3, 4), (6, 5), (8, 6), (9, 7)])


def test_lines_skip_junk_unknown_and_unapproved(spark):
    tx, _, _, catalogue = frames(spark)
    plain = products.transaction_lines(tx, catalogue)
    taxed = products.transaction_lines_with_tax(tx, catalogue)
    assert Counter((r.transaction_id, r.product_sku) for r in plain.collect()) == EXPECTED_LINES
    assert Counter((r.transaction_id, r.product_id) for r in taxed.collect()) == EXPECTED_LINES
    pen = [r for r in taxed.collect() if r.product_id == 4][0]
    assert (pen.product_price, pen.product_price_tax_inc, pen.total_ticket) == (1.02, 1.24, 300.00)
    rug = [r for r in taxed.collect() if r.product_id == 6][0]
    assert rug.product_price is None and rug.product_price_tax_inc is None


def test_top_products_ties_by_name(spark):
    tx, _, _, catalogue = frames(spark)
    top = products.top_products(products.transaction_lines(tx, catalogue), 5)
    assert [tuple(r) for r in top.collect()] == [
        ("Lamp", 3),
        ("Desk", 2),
        ("Mug", 1),
        ("Pen", 1),
        ("Rug", 1),
    ]


def test_tax_function_rounds_the_unrounded_gross_price(spark):
    _, _, _, catalogue = frames(spark)
    out = products.products_with_tax(catalogue).orderBy("product_id")
    assert [r.price_with_tax for r in out.collect()] == [22.39, 121.00, 9.08, 1.24, 6.05, None, 2.42]
    assert spark.sql("SELECT price_with_tax(1.024) AS p").first().p == 1.24


def test_unmatched_items_keep_position_and_raw_text(spark):
    tx, _, _, catalogue = frames(spark)
    rows = sorted(tuple(r) for r in products.unmatched_basket_items(tx, catalogue).collect() if r.item is not None)
    assert rows == [(3, 2, "x"), (3, 3, "99")]
    nulls = [r for r in products.unmatched_basket_items(tx, catalogue).collect() if r.item is None]
    assert [(r.transaction_id, r.position) for r in nulls] == [(6, 2)]


def test_refresh_of_a_day_that_loses_its_last_sale(spark, scratch):
    tx, *_ = frames(spark)
    fact_path, totals_path = f"{scratch}/fact", f"{scratch}/totals"
    fact = fact_table.write_fact_table(tx, fact_path)
    daily_totals.materialize_daily_sales(fact, totals_path)
    # Decline payment 9, the only approved sale of 2022-03-13.
    from pyspark.sql import functions as F

    changed = tx.where("transaction_id = 9").withColumn("declined", F.lit(1).cast("bigint"))
    changed = changed.withColumn("loaded_at", F.to_timestamp_ntz(F.lit("2022-03-20 00:00:00")))
    fact_table.merge_into_fact_table(spark, fact_path, changed)
    out = daily_totals.refresh_daily_sales(spark, fact_path, totals_path, [dt.date(2022, 3, 13)])
    got = sorted(tuple(r) for r in out.collect())
    unrounded = {dt.date(2022, 3, 12): 1000.004}
    assert got == [(d, unrounded.get(d, s)) for d, s, *_ in DAILY_SERIES if d != dt.date(2022, 3, 13)]
    assert sorted(got) == sorted(tuple(r) for r in sales.daily_sales(fact_table.read_fact_table(spark, fact_path)).collect())


def test_merchant_daily_sales_keeps_unknown_merchants(spark):
    tx, companies, _, _ = frames(spark)
    rows = [tuple(r) for r in sales.merchant_daily_sales(tx, companies).collect() if r.sale_date == dt.date(2022, 3, 12)]
    assert rows == [
        (dt.date(2022, 3, 12), 1, "Alpha", "Germany", 1, 500.00),
        (dt.date(2022, 3, 12), 3, "Gamma", "germany", 1, 500.00),
        (dt.date(2022, 3, 12), 9, None, None, 1, None),
    ]
