"""Column expressions shared by the operators."""

from salesmart.functions.basket import basket_item_id
from salesmart.functions.dates import day_offset, day_start, sale_date, timestamp_literal
from salesmart.functions.money import (
    mean_to_cents,
    money,
    money_literal,
    ratio_to_cents,
    to_cents,
)
from salesmart.functions.people import full_name
from salesmart.functions.tax import price_with_tax, register_tax_function

__all__ = [
    "basket_item_id",
    "day_offset",
    "day_start",
    "full_name",
    "mean_to_cents",
    "money",
    "money_literal",
    "price_with_tax",
    "ratio_to_cents",
    "register_tax_function",
    "sale_date",
    "timestamp_literal",
    "to_cents",
]
