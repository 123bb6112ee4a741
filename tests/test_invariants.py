"""Laws between operators that hold for any input."""

import datetime as dt
import glob
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from salesmart.operators import products, sales, transactions, updates
from salesmart.plans import daily_totals, fact_table, marts
from salesmart.sources import read_products, read_transaction_updates, read_transactions
from salesmart.sources.schemas import TRANSACTION_COLUMNS


def _bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in cols) for r in df.collect())


def test_plain_and_pruned_look_backs_agree(spark, data_root, scratch):
    tx = read_transactions(spark, f"{data_root}/odd")
    fact_table.store_fact_table(tx, f"{scratch}/fact")
    for as_of, days in [(dt.date(2022, 12, 1), 30), (dt.date(2022, 1, 1), 0), (dt.date(2030, 1, 1), 30)]:
        plain = transactions.recent_transactions(tx, as_of, days)
        pruned = fact_table.recent_transactions_pruned(spark, f"{scratch}/fact", as_of, days)
        assert _bag(plain, TRANSACTION_COLUMNS) == _bag(pruned, TRANSACTION_COLUMNS)


def test_year_to_date_ends_each_year_at_its_total(spark, data_root):
    tx = read_transactions(spark, f"{data_root}/odd")
    daily = sales.daily_sales(tx)
    ytd = sales.sales_year_to_date(daily).collect()
    last = {}
    for r in ytd:
        last[r.sale_date.year if r.sale_date else None] = r.ytd_sales
    yearly = (
        transactions.approved(tx)
        .groupBy(F.year("timestamp").alias("y"))
        .agg(F.round(F.sum(F.col("amount").cast("decimal(18,6)")), 2).cast("double").alias("t"))
        .collect()
    )
    assert last == {r.y: r.t for r in yearly}


def test_redating_ignores_partitioning_and_stays_in_range(spark, data_root):
    tx = read_transactions(spark, f"{data_root}/sf0.01")
    now = dt.datetime(2024, 1, 20, 12, 0, 0)
    a = transactions.redate_transactions(tx.repartition(7), now, 50, 42)
    b = transactions.redate_transactions(tx.repartition(3, "user_id"), now, 50, 42)
    assert _bag(a) == _bag(b)
    offsets = a.select(F.datediff(F.lit(now.date()), F.to_date("timestamp")).alias("d"))
    days = {r.d for r in offsets.distinct().collect()}
    assert days == set(range(51))
    times = {r.t for r in a.select(F.date_format("timestamp", "HH:mm:ss").alias("t")).distinct().collect()}
    assert times == {"12:00:00"}
    assert a.columns[-1] == "timestamp"


def test_lines_with_and_without_tax_have_the_same_pairs(spark, data_root):
    src = f"{data_root}/odd"
    tx, catalogue = read_transactions(spark, src), read_products(spark, src)
    plain = products.transaction_lines(tx, catalogue).withColumnRenamed("product_sku", "product_id")
    taxed = products.transaction_lines_with_tax(tx, catalogue)
    assert _bag(plain, ["transaction_id", "product_id"]) == _bag(taxed, ["transaction_id", "product_id"])
    top_plain = products.top_products(products.transaction_lines(tx, catalogue), 5).collect()
    assert top_plain == products.top_products(taxed, 5).collect()


def test_dedupe_leaves_one_row_per_id(spark, data_root):
    out = transactions.dedupe_transactions(read_transactions(spark, f"{data_root}/odd"))
    assert out.count() == out.select("transaction_id").distinct().count()


def test_merge_is_idempotent_and_refresh_equals_rebuild(spark, data_root, scratch):
    src = f"{data_root}/odd"
    tx, upd = read_transactions(spark, src), read_transaction_updates(spark, src)
    fact_path, totals_path = f"{scratch}/fact", f"{scratch}/totals"
    marts.initial_fact_and_totals(tx, fact_path, totals_path)
    refreshed = marts.incremental_sales_refresh(spark, upd, fact_path, totals_path)
    merged = fact_table.read_fact_table(spark, fact_path)
    assert _bag(merged, TRANSACTION_COLUMNS) == _bag(updates.apply_transaction_updates(tx, upd), TRANSACTION_COLUMNS)
    first = _bag(refreshed)
    assert first == _bag(sales.daily_sales(merged))
    # Applying the same updates again rewrites nothing and changes nothing.
    assert fact_table.merge_into_fact_table(spark, fact_path, upd) == []
    again = marts.incremental_sales_refresh(spark, upd, fact_path, totals_path)
    assert _bag(again) == first


def test_refresh_with_no_dates_keeps_totals_and_a_torn_table_is_rebuilt(spark, data_root, scratch):
    tx = read_transactions(spark, f"{data_root}/sf0.001")
    fact_path, totals_path = f"{scratch}/fact", f"{scratch}/totals"
    fact = fact_table.write_fact_table(tx, fact_path)
    stored = _bag(daily_totals.materialize_daily_sales(fact, totals_path))
    assert _bag(daily_totals.refresh_daily_sales(spark, fact_path, totals_path, [])) == stored
    rebuilt = daily_totals.refresh_daily_sales(spark, fact_path, f"{scratch}/never_written", [dt.date(2022, 1, 1)])
    assert _bag(rebuilt) == stored


def test_build_sales_marts_twice_gives_the_same_tables(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    tx, catalogue = read_transactions(spark, src), read_products(spark, src)
    now = dt.datetime(2024, 1, 20, 12, 0, 0)
    first = {r.table_name: r.row_count for r in marts.build_sales_marts(tx, catalogue, scratch, now).collect()}
    tables = {n: _bag(spark.read.parquet(f"{scratch}/{n}")) for n in marts.MART_TABLES}
    second = {r.table_name: r.row_count for r in marts.build_sales_marts(tx, catalogue, scratch, now).collect()}
    assert first == second
    assert first["transactions_recent"] == first["fact_transactions_optimized"] == tx.count()
    assert all(_bag(spark.read.parquet(f"{scratch}/{n}")) == tables[n] for n in marts.MART_TABLES)
    lines = spark.read.parquet(f"{scratch}/dim_transactions_flat")
    assert "product_price_tax_inc" in lines.columns and "product_sku" not in lines.columns


def test_fact_files_keep_each_merchant_together_within_a_day(spark, data_root, scratch):
    tx = read_transactions(spark, f"{data_root}/sf0.01")
    fact_table.store_fact_table(tx, f"{scratch}/fact", partitions=4)
    files = glob.glob(f"{scratch}/fact/txn_date=*/*.parquet")
    assert files
    for f in files:
        table = pq.ParquetFile(f).read(columns=["business_id", "transaction_id"])
        keys = [(b is None, b, t) for b, t in zip(table["business_id"].to_pylist(), table["transaction_id"].to_pylist())]
        assert keys == sorted(keys, key=lambda k: (not k[0], k[1] or 0, k[2]))


def test_merge_rerun_repairs_a_write_stopped_midway(spark, data_root, scratch):
    src = f"{data_root}/odd"
    tx, upd = read_transactions(spark, src), read_transaction_updates(spark, src)
    fact_path = f"{scratch}/fact"
    fact_table.store_fact_table(updates.dedupe_transactions(tx), fact_path)
    # A payment whose latest version moved to another day: as if the merge had
    # committed its new day and stopped before rewriting the old one.
    winners = updates.latest_versions(upd).alias("w")
    stored = fact_table.scan_fact_table(spark, fact_path).alias("s")
    moved = (
        winners.join(stored, "transaction_id")
        .where(F.to_date("w.timestamp") != F.col("s.txn_date"))
        .select("w.*")
        .orderBy("transaction_id")
        .limit(1)
    )
    row = moved.collect()[0]
    day = row.timestamp.date().isoformat()
    (
        moved.select(*fact_table.FACT_COLUMNS, "loaded_at")
        .write.mode("append")
        .parquet(f"{fact_path}/txn_date={day}")
    )
    assert fact_table.read_fact_table(spark, fact_path).where(F.col("transaction_id") == row.transaction_id).count() == 2
    fact_table.merge_into_fact_table(spark, fact_path, upd)
    merged = fact_table.read_fact_table(spark, fact_path)
    assert _bag(merged, TRANSACTION_COLUMNS) == _bag(updates.apply_transaction_updates(tx, upd), TRANSACTION_COLUMNS)
    assert fact_table.merge_into_fact_table(spark, fact_path, upd) == []
