"""Physical-plan properties that matter at scale."""

import contextlib
import datetime as dt
import glob
import io

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart.operators import customers, products, quality, sales, transactions, updates
from salesmart.plans import fact_table
from salesmart.sources import (
    read_companies,
    read_products,
    read_transaction_updates,
    read_transactions,
    read_users,
)


def _formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    src = f"{data_root}/sf0.001"
    return {
        "tx": read_transactions(spark, src),
        "upd": read_transaction_updates(spark, src),
        "companies": read_companies(spark, src),
        "users": read_users(spark, src),
        "products": read_products(spark, src),
    }


def _all_operators(t):
    daily = sales.daily_sales(t["tx"])
    return {
        "by_day_country": transactions.transactions_by_day_country(t["tx"], t["companies"]),
        "recent": transactions.recent_transactions(t["tx"], dt.date(2022, 12, 1)),
        "redate": transactions.redate_transactions(t["tx"], dt.datetime(2024, 1, 1)),
        "dedupe": transactions.dedupe_transactions(t["tx"]),
        "report": sales.daily_sales_report(daily),
        "dod": sales.sales_day_over_day(daily),
        "ytd": sales.sales_year_to_date(daily),
        "vip": customers.vip_customers(t["tx"], t["users"]),
        "nth": customers.nth_purchase(t["tx"], t["users"]),
        "lines": products.transaction_lines(t["tx"], t["products"]),
        "lines_tax": products.transaction_lines_with_tax(t["tx"], t["products"]),
        "top": products.top_products(products.transaction_lines(t["tx"], t["products"])),
        "unmatched": products.unmatched_basket_items(t["tx"], t["products"]),
        "quality": quality.transaction_quality_report(t["tx"], t["companies"], t["users"], t["products"]),
        "merged": updates.apply_transaction_updates(t["tx"], t["upd"]),
        "changed": updates.changed_sale_dates(t["tx"], t["upd"]),
        "merchant_daily": sales.merchant_daily_sales(t["tx"], t["companies"]),
    }


def test_no_python_evaluation_or_cartesian_product(tables):
    for name, df in _all_operators(tables).items():
        plan = _formatted(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_day_filter_reaches_the_scan(tables):
    plan = _formatted(transactions.transactions_by_day_country(tables["tx"], tables["companies"]))
    assert "GreaterThanOrEqual(timestamp,2022-03-12T00:00)" in plan
    assert "LessThan(timestamp,2022-03-13T00:00)" in plan
    assert "EqualTo(country,Germany)" in plan


def test_scans_read_only_needed_columns(tables):
    plan = _formatted(customers.vip_customers(tables["tx"], tables["users"]))
    assert "ReadSchema: struct<transaction_id:bigint,amount:double,declined:bigint,user_id:bigint>" in plan


def test_first_n_per_buyer_is_limited_before_the_shuffle(tables):
    plan = _formatted(customers.nth_purchase(tables["tx"], tables["users"], 3))
    # Node details are listed from the scan upwards: the partial limit comes
    # before (below) the shuffle on user_id.
    assert plan.index("row_number(), 3, Partial") < plan.index("hashpartitioning(user_id")


def test_aggregations_combine_before_the_shuffle(tables):
    assert "partial_sum" in _formatted(sales.daily_sales(tables["tx"]))
    dedupe = _formatted(transactions.dedupe_transactions(tables["tx"]))
    # Details are listed from the scan upwards: one aggregation below the shuffle, one above.
    assert "SortAggregate" not in dedupe and "Sort [" not in dedupe
    details = dedupe[dedupe.index("(1) Scan") :]
    assert details.index("HashAggregate") < details.index("Exchange") < details.rindex("HashAggregate")
    assert "partial_max_by" in _formatted(updates.apply_transaction_updates(tables["tx"], tables["upd"]))


def test_pruned_look_back_lists_only_recent_days(spark, tables, scratch):
    fact_table.store_fact_table(tables["tx"], f"{scratch}/fact")
    df = fact_table.recent_transactions_pruned(spark, f"{scratch}/fact", dt.date(2022, 12, 1), 30)
    plan = _formatted(df)
    assert "PartitionFilters: [isnotnull(txn_date" in plan
    assert "(txn_date#" in plan and ">= 2022-11-01)]" in plan
    # The filter is on the partition column only: no per-row filter remains.
    assert "Filter" not in plan.split("(1) Scan parquet")[0]


def test_tax_function_is_inlined(spark, tables):
    df = products.products_with_tax(tables["products"])
    plan = _formatted(df)
    assert "1.210000" in plan and "Python" not in plan


def test_files_of_the_fact_table_are_clustered_by_merchant(spark, tables, scratch):
    day = tables["tx"].where("business_id IS NOT NULL").withColumn("timestamp", F.lit(dt.datetime(2022, 3, 1)))
    fact_table.store_fact_table(day, f"{scratch}/fact", partitions=8)
    ranges = []
    for file in glob.glob(f"{scratch}/fact/txn_date=*/part-*.parquet"):
        merchants = pq.read_table(file, columns=["business_id"]).column(0).to_pylist()
        assert merchants == sorted(merchants)
        ranges.append((merchants[0], merchants[-1]))
    ranges.sort()
    # A look-up of one merchant can skip all files but those whose range holds it.
    assert len(ranges) > 4 and all(high <= low for (_, high), (low, _) in zip(ranges, ranges[1:]))
