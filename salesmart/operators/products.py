"""Basket expansion: product lines, best sellers, tax-inclusive prices, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.basket import basket_item_id
from salesmart.functions.money import money, to_cents
from salesmart.functions.tax import DEFAULT_RATE, price_with_tax, register_tax_function
from salesmart.operators.transactions import approved

#: Payments whose baskets one task pairs, about.
PAYMENTS_A_TASK = 200_000

TAXED_LINE_COLUMNS = [
    "transaction_id",
    "timestamp",
    "total_ticket",
    "product_id",
    "product_name",
    "product_price",
    "product_price_tax_inc",
]


def _matched_lines(fact: DataFrame, products: DataFrame) -> DataFrame:
    """One row per basket element of an approved payment that names a catalogue product.

    ``explode`` keeps repeated elements and drops NULL or empty baskets; an
    element that is NULL, junk or an unknown id finds no product in the inner
    join and gives no line.  The catalogue side is small and joined on its
    unique key: adaptive execution broadcasts it when its measured size allows,
    and otherwise splits a best-selling product's skewed partition.
    """
    items = (
        approved(fact)
        .select("transaction_id", "timestamp", "amount", F.explode("product_ids").alias("_item"))
        .select("transaction_id", "timestamp", "amount", basket_item_id(F.col("_item")).alias("_item_id"))
    )
    catalogue = products.select(
        F.col("product_id"), F.col("name").alias("product_name"), F.col("price")
    )
    return items.join(catalogue, items["_item_id"] == catalogue["product_id"], "inner")


def transaction_lines(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Product-line table: transaction, its whole ticket, product, unit price.

    ``total_ticket`` repeats the whole payment amount on every line of the
    payment, so summing it over lines overcounts.
    """
    lines = _matched_lines(fact, products)
    return lines.select(
        "transaction_id",
        "timestamp",
        to_cents(money("amount")).alias("total_ticket"),
        F.col("product_id").alias("product_sku"),
        "product_name",
        to_cents(money("price")).alias("product_price"),
    )


def transaction_lines_with_tax(
    fact: DataFrame, products: DataFrame, rate=DEFAULT_RATE
) -> DataFrame:
    """Product lines with ``product_id`` and a tax-inclusive unit price.

    The gross price comes from the registered SQL tax function applied to the
    unrounded price; Spark inlines the function, so no Python runs per row.
    """
    register_tax_function(fact.sparkSession)
    lines = _matched_lines(fact, products)
    return lines.select(
        "transaction_id",
        "timestamp",
        to_cents(money("amount")).alias("total_ticket"),
        "product_id",
        "product_name",
        to_cents(money("price")).alias("product_price"),
        price_with_tax(F.col("price"), rate).alias("product_price_tax_inc"),
    )


def top_products(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling product names by units sold.

    Names are grouped exactly as stored (case and spaces matter) and products
    sharing a name merge.  Ties are broken by name, a NULL name first.  The
    ``orderBy().limit()`` pair plans as a per-partition top-k followed by a
    single small merge.
    """
    return (
        lines.groupBy("product_name")
        .agg(F.count("transaction_id").alias("units_sold"))
        .orderBy(F.desc("units_sold"), F.asc_nulls_first("product_name"))
        .limit(k)
    )


def products_with_tax(products: DataFrame, rate=DEFAULT_RATE) -> DataFrame:
    """Every catalogue product with its tax-inclusive price."""
    register_tax_function(products.sparkSession)
    return products.select(
        "product_id", "name", "price", price_with_tax(F.col("price"), rate).alias("price_with_tax")
    )


def unmatched_basket_items(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Basket elements that name no catalogue product, with their 1-based position.

    Every row counts, declined or not, repeats included.  The element is
    returned exactly as stored.
    """
    items = transactions.select(
        "transaction_id", F.posexplode("product_ids").alias("_pos", "item")
    ).select(
        "transaction_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "item",
        basket_item_id(F.col("item")).alias("_item_id"),
    )
    return unmatched_elements(items, products).select("transaction_id", "position", "item")


def unmatched_elements(items: DataFrame, products: DataFrame, item_id: str = "_item_id") -> DataFrame:
    """Rows of ``items`` whose parsed product id names no catalogue product.

    Elements that do not parse (NULL id) match nothing.  They join on a hash of
    their row: with NULL as the key, a shuffled anti join would send them all
    to the same partition, and a flood of junk elements would be one hot task.
    """
    parsed = items[item_id].isNotNull()
    key = F.coalesce(items[item_id], F.xxhash64(*(items[c] for c in items.columns)))
    keyed = items.select("*", key.alias("_key"), parsed.alias("_parsed"))
    named = F.col("_parsed") & (F.col("_key") == F.col("product_id"))
    return keyed.join(products.select("product_id"), named, "left_anti").drop("_key", "_parsed")


def bought_together(transactions: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For every product, the ``k`` products most often in the same approved basket.

    ``baskets`` counts the payments that hold both; ties go to the smaller companion id.  A
    product that is listed twice counts once, as does a payment that was delivered twice.

    Baskets are joined with themselves on the payment, each pair once.  The number of tasks
    follows the number of payments, so the memory of a task does not grow with the table.
    """
    tasks = 1 + transactions.count() // PAYMENTS_A_TASK
    items = (
        approved(transactions)
        .select("transaction_id", F.explode("product_ids").alias("_item"))
        .select("transaction_id", basket_item_id(F.col("_item")).alias("product_id"))
        .where("product_id IS NOT NULL")
    )
    catalogue = products.select("product_id", F.col("name").alias("product_name"))
    known = (
        items.join(catalogue.select("product_id"), "product_id", "left_semi")
        .repartition(tasks, "transaction_id")
        .distinct()
    )
    pairs = (
        known.alias("a")
        .join(known.alias("b"), F.expr("a.transaction_id = b.transaction_id AND a.product_id < b.product_id"))
        .select(F.col("a.product_id").alias("low"), F.col("b.product_id").alias("high"))
        .repartition(tasks, "low", "high")
        .groupBy("low", "high")
        .agg(F.count("*").alias("baskets"))
    )
    sides = F.array(
        F.struct(F.col("low").alias("product_id"), F.col("high").alias("companion_id")),
        F.struct(F.col("high").alias("product_id"), F.col("low").alias("companion_id")),
    )
    order = Window.partitionBy("product_id").orderBy(F.desc("baskets"), "companion_id")
    best = (
        pairs.select(F.explode(sides).alias("_side"), "baskets")
        .select("_side.*", "baskets")
        .withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
    )
    companions = catalogue.select(
        F.col("product_id").alias("companion_id"), F.col("product_name").alias("companion_name")
    )
    return (
        best.join(catalogue, "product_id")
        .join(companions, "companion_id")
        .select("product_id", "product_name", "companion_id", "companion_name", "position", "baskets")
    )
