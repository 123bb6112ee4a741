"""Stored tables stay right over repeated updates, stops in between and late files."""

import datetime as dt
import glob
import os
import shutil
import time

import pytest

from salesmart import jobs
from salesmart.functions.basket import basket_item_id
from salesmart.operators import sales
from salesmart.plans import daily_totals, fact_table, marts
from salesmart.sources import store, stream_table
from salesmart.sources.schemas import SOURCE_SCHEMAS
from salesmart.streaming.daily_sales import read_streamed_totals, start_daily_sales_stream

DAYS = [dt.datetime(2022, 1, day, 9) for day in (1, 2, 3)]


def _payments(spark, rows):
    """Approved payments from (id, amount, time)."""
    full = [(i, "card", 1, when, amount, 0, ["1"], 1, 0.0, 0.0) for i, amount, when in rows]
    return spark.createDataFrame(full, SOURCE_SCHEMAS["transactions_clean"])


def _updates(spark, rows):
    """New versions from (id, amount, time, load time)."""
    full = [(i, "card", 1, when, amount, 0, ["1"], 1, 0.0, 0.0, loaded) for i, amount, when, loaded in rows]
    return spark.createDataFrame(full, SOURCE_SCHEMAS["transaction_updates"])


def _amounts(spark, path):
    return sorted((r.transaction_id, r.amount) for r in fact_table.read_fact_table(spark, path).collect())


def test_refreshes_follow_a_payment_that_moves_twice(spark, scratch):
    fact, totals = f"{scratch}/fact", f"{scratch}/totals"
    tx = _payments(spark, [(1, 10.0, DAYS[0]), (2, 10.0, DAYS[0]), (3, 10.0, DAYS[1])])
    marts.initial_fact_and_totals(tx, fact, totals)
    for turn in (1, 2):
        moved = _updates(spark, [(1, 10.0, DAYS[turn], dt.datetime(2022, 2, turn))])
        result = marts.incremental_sales_refresh(spark, moved, fact, totals)
        rebuilt = sales.daily_sales(fact_table.read_fact_table(spark, fact))
        assert sorted(result.collect()) == sorted(rebuilt.collect())


def test_days_are_refreshed_after_a_stop_between_merge_and_refresh(spark, scratch, monkeypatch):
    fact, totals = f"{scratch}/fact", f"{scratch}/totals"
    marts.initial_fact_and_totals(_payments(spark, [(1, 10.0, DAYS[0]), (2, 5.0, DAYS[2])]), fact, totals)
    moved = _updates(spark, [(1, 10.0, DAYS[1], dt.datetime(2022, 2, 1))])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(marts, "refresh_daily_sales", stop)
        marts.incremental_sales_refresh(spark, moved, fact, totals)
    result = marts.incremental_sales_refresh(spark, moved, fact, totals)
    assert {r.sale_date.day: r.total_sales for r in result.collect()} == {2: 10.0, 3: 5.0}


def test_all_sales_tables_follow_a_merge_that_was_stopped(spark, scratch, monkeypatch):
    fact, totals, lines = (f"{scratch}/{name}" for name in marts.MART_TABLES[1:])
    catalogue = spark.createDataFrame([(1, "Lamp", 2.0)], SOURCE_SCHEMAS["products_clean"])
    tx = _payments(spark, [(1, 10.0, DAYS[0]), (2, 5.0, DAYS[2]), (3, 7.0, DAYS[2])])
    marts.initial_fact_and_totals(tx, fact, totals)
    marts.store_dated_lines(tx, catalogue, lines)
    untouched = set(glob.glob(f"{lines}/txn_date=2022-01-03/*"))
    # The only payment of the first day moves to the second; a new one arrives there.
    updates = _updates(spark, [(i, 10.0, DAYS[1], dt.datetime(2022, 2, 1)) for i in (1, 4)])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(marts, "refresh_dated_lines", stop)
        marts.refresh_sales_marts(spark, updates, catalogue, scratch)
    report = marts.refresh_sales_marts(spark, updates, catalogue, scratch).collect()
    assert [tuple(r)[1:] for r in report] == [(4, 2, 1), (2, 1, 1), (4, 2, 1)]
    stored = spark.read.parquet(lines).select("transaction_id", "timestamp").collect()
    assert sorted(map(tuple, stored)) == [(1, DAYS[1]), (2, DAYS[2]), (3, DAYS[2]), (4, DAYS[1])]
    assert untouched == set(glob.glob(f"{lines}/txn_date=2022-01-03/*"))
    again = marts.refresh_sales_marts(spark, updates, catalogue, scratch).collect()
    assert [tuple(r)[1:] for r in again] == [(4, 0, 0), (2, 0, 0), (4, 0, 0)]


def test_an_older_update_never_replaces_a_newer_stored_version(spark, scratch):
    path = f"{scratch}/fact"
    both = _payments(spark, [(1, 10.0, DAYS[0])]).selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS loaded_at")
    both = both.union(_updates(spark, [(1, 22.0, DAYS[1], dt.datetime(2022, 3, 1))]))
    fact_table.store_fact_table(both, path)
    fact_table.merge_into_fact_table(spark, path, _updates(spark, [(1, 11.0, DAYS[0], dt.datetime(2022, 2, 1))]))
    assert _amounts(spark, path) == [(1, 22.0)]


def test_a_stopped_merge_is_finished_although_a_day_is_missing(spark, scratch, monkeypatch):
    path = f"{scratch}/fact"
    fact_table.store_fact_table(_payments(spark, [(i, 1.0, DAYS[i % 2]) for i in range(6)]), path)
    updates = _updates(spark, [(1, 9.0, DAYS[1], dt.datetime(2022, 2, 1))])
    finish = fact_table.finish_merge

    def stop_when_staged(spark, path, *more):
        if store.is_complete(spark, fact_table._staged_days(path)):
            raise KeyboardInterrupt
        return finish(spark, path, *more)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(fact_table, "finish_merge", stop_when_staged)
        fact_table.merge_into_fact_table(spark, path, updates)
    shutil.rmtree(f"{path}/txn_date=2022-01-02")  # as after a stop while the day was replaced
    fact_table.merge_into_fact_table(spark, path, updates)
    assert _amounts(spark, path) == [(i, 9.0 if i == 1 else 1.0) for i in range(6)]


def test_a_stream_reads_files_much_older_than_others(spark, scratch):
    folder = f"{scratch}/transactions_clean.parquet"
    for turn, age_days in enumerate((0, 10)):
        _payments(spark, [(turn, 10.0, DAYS[turn])]).coalesce(1).write.mode("append").parquet(folder)
        newest = max(glob.glob(f"{folder}/part-*"), key=os.path.getctime)
        old = time.time() - age_days * 86400
        os.utime(newest, (old, old))
        stream = stream_table(spark, scratch, "transactions_clean")
        start_daily_sales_stream(stream, f"{scratch}/totals", f"{scratch}/checkpoint").awaitTermination()
    assert read_streamed_totals(spark, f"{scratch}/totals").count() == 2


def test_write_tasks_follow_the_input_size(spark, scratch):
    rows = spark.range(200_000).selectExpr("id AS transaction_id", "id % 50 AS business_id", "DATE'2022-01-01' AS txn_date")
    rows.write.parquet(f"{scratch}/rows")
    stored = spark.read.parquet(f"{scratch}/rows")
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    small_tasks = fact_table.clustered_for_write(stored, task_bytes=fact_table.input_bytes(stored) // (5 * usual))
    assert small_tasks.rdd.getNumPartitions() > usual


def test_a_job_with_a_target_replaces_its_tables(spark, data_root, scratch):
    spark.conf.set(store.TARGET_SETTING, scratch)
    try:
        counts = [jobs.transaction_lines(spark, f"{data_root}/sf0.001").count() for _ in range(2)]
    finally:
        spark.conf.unset(store.TARGET_SETTING)
    assert counts[0] == counts[1] and os.listdir(scratch) == ["dim_transactions_flat"]


def test_text_with_a_line_break_names_no_product(spark):
    rows = spark.createDataFrame([("7\n",), (" 7 ",)], "item string")
    assert [r[0] for r in rows.select(basket_item_id(rows.item)).collect()] == [None, 7]


def test_very_large_amounts_are_summed(spark, scratch):
    totals = daily_totals.materialize_daily_sales(_payments(spark, [(1, 1e12, DAYS[0]), (2, 1.0, DAYS[0])]), f"{scratch}/t")
    assert totals.first().total_sales == 1e12 + 1


def _shuffles(frame):
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange ")


def test_collapsing_copies_needs_no_shuffle_of_its_own(spark, scratch, monkeypatch):
    rows = _payments(spark, [(i % 3, 1.0, DAYS[i % 3]) for i in range(9)])
    written, dedupe = [], fact_table.dedupe_transactions
    monkeypatch.setattr(fact_table, "dedupe_transactions", lambda *a: written.append(dedupe(*a)) or written[-1])
    fact_table.store_fact_table(rows, f"{scratch}/fact", dedupe=True)
    assert _shuffles(written[0]) == 1
    assert _amounts(spark, f"{scratch}/fact") == [(i, 1.0) for i in range(3)]


def test_merged_days_are_shuffled_once_however_many_payments_change(spark, scratch):
    path, count = f"{scratch}/fact", 3_000
    fact_table.store_fact_table(_payments(spark, [(i, 1.0, DAYS[i % 2]) for i in range(count)]), path)
    updates = _updates(spark, [(i, 2.0, DAYS[1], dt.datetime(2022, 2, 1)) for i in range(0, count, 3)])
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the changed ids were too many to broadcast
    wide, clustered = [], fact_table.clustered_for_write
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(fact_table, "clustered_for_write", lambda *a: wide.append(clustered(*a)) or wide[-1])
            fact_table.merge_into_fact_table(spark, path, updates)
    finally:
        spark.conf.set(threshold, usual)
    assert [_shuffles(frame) for frame in wide] == [1]
    assert _amounts(spark, path) == [(i, 1.0 if i % 3 else 2.0) for i in range(count)]


def test_product_lines_stay_with_their_day_without_a_shuffle(spark, scratch, monkeypatch):
    catalogue = spark.createDataFrame([(1, "Lamp", 2.0)], SOURCE_SCHEMAS["products_clean"])
    fact = fact_table.write_fact_table(_payments(spark, [(i, 1.0, DAYS[i % 3]) for i in range(9)]), f"{scratch}/fact")
    for most, ranges in ((1, 0), (0, 1)):  # a catalogue that every executor gets, and one too large for it
        monkeypatch.setattr(marts, "CATALOGUE_ROWS", most)
        spread, by_range = [], type(fact).repartitionByRange
        with monkeypatch.context() as patch:
            patch.setattr(type(fact), "repartitionByRange", lambda *a: spread.append(a) or by_range(*a))
            marts.store_dated_lines(fact, catalogue, f"{scratch}/lines{most}")
        assert len(spread) == ranges
        stored = spark.read.parquet(f"{scratch}/lines{most}").select("transaction_id", "timestamp", "product_name")
        assert sorted(map(tuple, stored.collect())) == [(i, DAYS[i % 3], "Lamp") for i in range(9)]
