"""A small hand-built data set whose expected results are worked out by hand.

Every row is made up for the tests; each one pins a boundary of the reports
(year end, ties, NULL flags and amounts, padded and junk basket elements,
unknown merchants, buyers and products).
"""

import datetime as dt

from salesmart.sources.schemas import COMPANIES, PRODUCTS, TRANSACTIONS, USERS


def ts(text):
    return dt.datetime.fromisoformat(text)


def tx_row(tid, business, user, amount, when, declined, basket):
    return (tid, "CC-0000000001", business, ts(when) if when else None, amount, declined, basket, user, 1.0, 2.0)


TRANSACTION_ROWS = [
    tx_row(1, 1, 1, 100.00, "2021-12-30 10:00:00", 0, ["1", "1", "2"]),  # repeated item
    tx_row(2, 2, 1, 200.00, "2021-12-31 23:59:59", 0, ["3", " 2 "]),  # year end; padded id
    tx_row(3, 1, 1, 300.00, "2022-01-01 00:00:00", 0, ["4", "x", "99"]),  # junk and unknown ids
    tx_row(4, 1, 1, 50.00, "2022-01-01 00:00:00", 0, []),  # ties with 3 on time
    tx_row(5, 2, 3, 0.00, "2022-01-05 12:00:00", 0, None),  # date gap; zero total
    tx_row(6, 1, 3, 500.00, "2022-03-12 00:00:00", 0, ["5", None]),  # on the threshold
    tx_row(7, 1, 3, 999.00, "2022-03-12 23:59:59", 1, ["2"]),  # declined
    tx_row(8, 3, 2, 500.004, "2022-03-12 08:00:00", 0, ["6"]),  # above the threshold only unrounded
    tx_row(9, 1, 9, 600.00, "2022-03-13 00:00:00", 0, ["7"]),  # unknown user
    tx_row(10, 1, 2, 70.00, "2022-03-13 09:00:00", None, ["1"]),  # NULL flag
    tx_row(11, 9, 2, None, "2022-03-12 09:00:00", 0, []),  # NULL amount; unknown company
]

COMPANY_ROWS = [(1, "Alpha", "Germany"), (2, "Beta", "Spain"), (3, "Gamma", "germany")]

USER_ROWS = [
    (1, "Ana", "Ruiz", "ana@example.com"),
    (2, "Ben", None, "ben@example.com"),
    (3, "Cy", "Moss", "cy@example.com"),
]

PRODUCT_ROWS = [
    (1, "Lamp", 18.50),
    (2, "Desk", 100.00),
    (3, "Lamp", 7.50),
    (4, "Pen", 1.024),
    (5, "Mug", 5.00),
    (6, "Rug", None),
    (7, "Toy", 2.00),
]


def frames(spark):
    return (
        spark.createDataFrame(TRANSACTION_ROWS, TRANSACTIONS),
        spark.createDataFrame(COMPANY_ROWS, COMPANIES),
        spark.createDataFrame(USER_ROWS, USERS),
        spark.createDataFrame(PRODUCT_ROWS, PRODUCTS),
    )


# Daily series expected from the rows above:
# (sale_date, sales, previous_sales, change_pct, ytd_sales)
DAILY_SERIES = [
    (dt.date(2021, 12, 30), 100.00, None, None, 100.00),
    (dt.date(2021, 12, 31), 200.00, 100.00, 100.00, 300.00),
    (dt.date(2022, 1, 1), 350.00, 200.00, 75.00, 350.00),
    (dt.date(2022, 1, 5), 0.00, 350.00, -100.00, 350.00),
    (dt.date(2022, 3, 12), 1000.00, 0.00, None, 1350.00),
    (dt.date(2022, 3, 13), 600.00, 1000.00, -40.00, 1950.00),
]
