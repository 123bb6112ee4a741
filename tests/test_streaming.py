"""Streaming jobs: several micro-batches, a restart, and a replayed batch end in the batch result."""

import datetime as dt
import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from salesmart.operators import products, sales, updates
from salesmart.plans import fact_table
from salesmart.sources import read_products, read_transaction_updates, read_transactions, stream_table
from salesmart.sources.schemas import FACT_COLUMNS, SOURCE_SCHEMAS, TRANSACTION_COLUMNS
from salesmart.streaming.card_sessions import read_card_sessions, start_card_sessions_stream
from salesmart.streaming.daily_sales import read_streamed_totals, start_daily_sales_stream
from salesmart.streaming.fact_table import compact_streamed_days, read_streamed_fact_table, start_fact_table_stream
from salesmart.streaming.lines import read_streamed_lines, start_lines_with_tax_stream
from salesmart.streaming.updates import start_updates_stream

ONE_FILE = {"availableNow": True}


def _split(df, folder, name, parts, order=None):
    """Write ``df`` as ``parts`` files of one table folder; return the file list."""
    path = f"{folder}/{name}.parquet"
    rows = df.orderBy(*(order or ["transaction_id"]))
    rows.repartitionByRange(parts, *(order or ["transaction_id"])).write.parquet(path)
    return sorted(glob.glob(f"{path}/part-*.parquet"))


def _held(f):
    return os.path.join(os.path.dirname(os.path.dirname(f)), "held-" + os.path.basename(f))


def _stage(files, keep):
    """Move all but the first ``keep`` files out of the source folder until released."""
    for f in files[keep:]:
        os.rename(f, _held(f))


def _release(files):
    for f in files:
        if os.path.exists(_held(f)):
            os.rename(_held(f), f)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _replay_last_batch(checkpoint):
    """Forget that the last batch was committed, so a restart runs it again."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _rows(df, cols):
    return Counter(tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols) for r in df.collect())


def test_daily_sales_stream_survives_restart_and_replay(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    tx = read_transactions(spark, src)
    files = _split(tx, scratch, "transactions_clean", 4)
    _stage(files, 2)
    target, ckpt = f"{scratch}/totals", f"{scratch}/ckpt"
    stream = lambda: stream_table(spark, scratch, "transactions_clean", max_files_per_trigger=1)
    _run(start_daily_sales_stream(stream(), target, ckpt, ONE_FILE))
    _release(files)
    _run(start_daily_sales_stream(stream(), target, ckpt, ONE_FILE))
    _replay_last_batch(ckpt)
    _run(start_daily_sales_stream(stream(), target, ckpt, ONE_FILE))
    got = _rows(read_streamed_totals(spark, target), ["sale_date", "total_sales"])
    assert got == _rows(sales.daily_sales(tx), ["sale_date", "total_sales"])


def test_fact_table_stream_lands_every_row_once(spark, data_root, scratch):
    tx = read_transactions(spark, f"{data_root}/sf0.001")
    files = _split(tx, scratch, "transactions_clean", 3)
    _stage(files, 1)
    target, ckpt = f"{scratch}/fact", f"{scratch}/ckpt"
    stream = lambda: stream_table(spark, scratch, "transactions_clean", max_files_per_trigger=1)
    _run(start_fact_table_stream(stream(), target, ckpt, ONE_FILE))
    _release(files)
    _run(start_fact_table_stream(stream(), target, ckpt, ONE_FILE))
    _replay_last_batch(ckpt)
    _run(start_fact_table_stream(stream(), target, ckpt, ONE_FILE))
    got = read_streamed_fact_table(spark, target)
    assert got.columns == FACT_COLUMNS
    assert _rows(got, FACT_COLUMNS) == _rows(tx, FACT_COLUMNS)
    days = spark.read.parquet(target).where(F.col("txn_date") == "2021-06-01").select("timestamp").collect()
    assert all(str(r.timestamp).startswith("2021-06-01") for r in days)


def test_lines_stream_appends_exactly_once(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    tx = read_transactions(spark, src)
    catalogue = read_products(spark, src)
    files = _split(tx, scratch, "transactions_clean", 3)
    _stage(files, 1)
    target, ckpt = f"{scratch}/lines", f"{scratch}/ckpt"
    stream = lambda: stream_table(spark, scratch, "transactions_clean", max_files_per_trigger=1)
    _run(start_lines_with_tax_stream(stream(), catalogue, target, ckpt, trigger=ONE_FILE))
    _release(files)
    _run(start_lines_with_tax_stream(stream(), catalogue, target, ckpt, trigger=ONE_FILE))
    got = read_streamed_lines(spark, target)
    want = products.transaction_lines_with_tax(tx, catalogue)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_update_stream_keeps_latest_version_whatever_the_arrival_order(spark, data_root, scratch):
    src = f"{data_root}/odd"
    tx = read_transactions(spark, src)
    upd = read_transaction_updates(spark, src)
    # Newest versions first: older versions arrive in later batches and must not win.
    files = _split(upd, scratch, "transaction_updates", 3, order=[F.desc("loaded_at")])
    fact_path, ckpt = f"{scratch}/fact", f"{scratch}/ckpt"
    fact_table.store_fact_table(updates.dedupe_transactions(tx), fact_path)
    stream = lambda: stream_table(spark, scratch, "transaction_updates", max_files_per_trigger=1)
    _stage(files, 2)
    _run(start_updates_stream(spark, stream(), fact_path, ckpt, ONE_FILE))
    _release(files)
    _run(start_updates_stream(spark, stream(), fact_path, ckpt, ONE_FILE))
    _replay_last_batch(ckpt)
    _run(start_updates_stream(spark, stream(), fact_path, ckpt, ONE_FILE))
    got = fact_table.read_fact_table(spark, fact_path)
    want = updates.apply_transaction_updates(tx, upd)
    assert _rows(got, TRANSACTION_COLUMNS) == _rows(want, TRANSACTION_COLUMNS)


def test_compaction_keeps_rows_and_replays_exact(spark, data_root, scratch):
    tx = read_transactions(spark, f"{data_root}/sf0.001")
    # Interleave the rows so that every batch touches most days.
    files = _split(tx.withColumn("_k", F.col("transaction_id") % 4), scratch, "transactions_clean", 4, order=["_k"])
    target, ckpt = f"{scratch}/fact", f"{scratch}/ckpt"
    stream = lambda: stream_table(spark, scratch, "transactions_clean", max_files_per_trigger=1)
    query = start_fact_table_stream(stream(), target, ckpt, ONE_FILE)
    _run(query)
    last = query.lastProgress["batchId"]
    busiest = (
        spark.read.parquet(target).groupBy("txn_date").count().orderBy(F.desc("count"), "txn_date").limit(3)
    )
    days = [r.txn_date for r in busiest.collect()] + [None]
    folders = [f"{target}/txn_date={d if d else '__HIVE_DEFAULT_PARTITION__'}" for d in days]
    before = sum(len(glob.glob(f"{f}/load_id=*/*.parquet")) for f in folders)
    # Compact all but the last batch, as if it were still uncommitted, then replay it.
    compact_streamed_days(spark, target, days, last - 1)
    compact_streamed_days(spark, target, days, last - 1)
    _replay_last_batch(ckpt)
    _run(start_fact_table_stream(stream(), target, ckpt, ONE_FILE))
    got = read_streamed_fact_table(spark, target)
    assert _rows(got, FACT_COLUMNS) == _rows(tx, FACT_COLUMNS)
    after = sum(len(glob.glob(f"{f}/load_id=*/*.parquet")) for f in folders)
    assert after < before
    compacted = spark.read.parquet(target).where(F.col("txn_date").isin(days[:3]) | F.col("txn_date").isNull())
    assert {r.load_id for r in compacted.select("load_id").distinct().collect()} <= {-1, last}


def test_card_sessions_do_not_depend_on_arrival(spark, scratch):
    start = dt.datetime(2022, 1, 31, 23)
    # Made-up payments: (id, minutes after the start, declined); 30 minutes apart is still one session.
    payments = [(1, 0, 1), (2, 30, 0), (3, 61, 1), (4, 200, None), (5, 91, 0), (6, 45, 1)]
    batches = [[3, 1, 5], [4, 1], [2, 3], [6, 2, 6]]  # 1, 2, 3 are delivered twice; 2 and 6 join two sessions
    rows = {i: (i, "card", 1, start + dt.timedelta(minutes=m), 1.0, no, [], 1, 0.0, 0.0) for i, m, no in payments}
    rows[7] = (7, None, 1, start, 1.0, 0, [], 1, 0.0, 0.0)
    rows[8] = (8, "card", 1, dt.datetime(1970, 1, 1), 1.0, 0, [], 1, 0.0, 0.0)
    rows[9] = (9, "card", 1, None, 1.0, 0, [], 1, 0.0, 0.0)
    target, ckpt = f"{scratch}/sessions", f"{scratch}/ckpt"
    for ids in [*batches, [7, 8, 9]]:
        arrived = spark.createDataFrame([rows[i] for i in ids], SOURCE_SCHEMAS["transactions_clean"])
        arrived.coalesce(1).write.mode("append").parquet(f"{scratch}/transactions_clean.parquet")
        _run(start_card_sessions_stream(stream_table(spark, scratch, "transactions_clean"), target, ckpt))
        if ids == batches[-1]:
            _replay_last_batch(ckpt)
            _run(start_card_sessions_stream(stream_table(spark, scratch, "transactions_clean"), target, ckpt))
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    got = sorted(tuple(r[c] for c in ("session_start", "session_end", "payments", "declines")) for r in read_card_sessions(spark, target).collect())
    assert got == [(at(0), at(91), 5, 3), (at(200), at(200), 1, 0)]


def test_updates_merge_into_a_streamed_fact_table(spark, scratch):
    day = lambda n: dt.datetime(2022, 1, n, 9)
    row = lambda i, amount, when: (i, "card", 1, when, amount, 0, ["1"], 1, 0.0, 0.0)
    target, ckpt = f"{scratch}/fact", f"{scratch}/ckpt"

    def arrive(*rows):
        arrived = spark.createDataFrame(rows, SOURCE_SCHEMAS["transactions_clean"])
        arrived.coalesce(1).write.mode("append").parquet(f"{scratch}/transactions_clean.parquet")
        stream()

    def stream():
        _run(start_fact_table_stream(stream_table(spark, scratch, "transactions_clean"), target, ckpt))

    def merge(*rows):
        updates = spark.createDataFrame([(*r, day(20)) for r in rows], SOURCE_SCHEMAS["transaction_updates"])
        return fact_table.merge_into_fact_table(spark, target, updates)

    arrive(row(1, 1.0, day(1)), row(2, 2.0, day(2)))
    arrive(row(3, 3.0, day(2)), row(4, 4.0, day(3)))
    # 1 leaves its day empty, 3 changes in place, 5 is corrected before it arrives.
    corrections = [row(1, 10.0, day(3)), row(3, 30.0, day(2)), row(5, 50.0, day(4))]
    assert {d.day for d in merge(*corrections)} == {1, 2, 3, 4}
    _replay_last_batch(ckpt)
    stream()
    arrive(row(5, 5.0, day(4)), row(6, 6.0, None))
    assert merge(*corrections) == []
    got = read_streamed_fact_table(spark, target).select("transaction_id", "amount", "timestamp").collect()
    assert sorted(map(tuple, got)) == [
        (1, 10.0, day(3)), (2, 2.0, day(2)), (3, 30.0, day(2)), (4, 4.0, day(3)), (5, 50.0, day(4)), (6, 6.0, None)
    ]
