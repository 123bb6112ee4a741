"""Every named query against its plain-SQL statement, run by DuckDB on the same tables.

The ``odd`` tables carry NULLs, repeated rows and repeated keys; the smallest
scale carries the ordinary shape of the data.  Rows are compared as
multisets, values exactly.
"""

import math
from collections import Counter

import duckdb
import pytest

from salesmart import jobs
from salesmart.expected_sql import available, expected_sql
from tests.conftest import SOURCE_TABLES

ORDERED = {
    "daily_sales_report": lambda r: (r[0] is not None, r[0]),
    "sales_day_over_day": lambda r: (r[0] is not None, r[0]),
    "sales_year_to_date": lambda r: (r[0] is not None, r[0]),
    "top_products": lambda r: (-r[1], r[0] is not None, r[0]),
    "vip_customers": lambda r: (-r[6], r[0]),
    "nth_purchase": lambda r: (r[3] is not None, r[3], r[0]),
    "merchant_daily_sales": lambda r: (r[0] is not None, r[0], -(r[5] or 0) if r[5] is not None else 1, r[1] is not None, r[1]),
}

#: Queries with computed distances, whose last digits depend on the mathematical library.
ROUNDED = {"impossible_card_travel"}


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _duckdb(tables_dir, name):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(expected_sql(name))
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def _check(spark, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    cols, expected = _duckdb(tables_dir, name)
    if name in ROUNDED:
        rows, expected = (
            [tuple(float(f"{x:.9g}") if isinstance(x, float) else x for x in r) for r in side] for side in (rows, expected)
        )
    assert df.columns == cols
    assert Counter(rows) == Counter(expected)
    if name in ORDERED:
        assert rows == sorted(rows, key=ORDERED[name])


@pytest.mark.parametrize("name", available())
def test_query_matches_sql_on_odd_tables(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)


@pytest.mark.parametrize("name", available())
def test_query_matches_sql_at_smallest_scale(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)
