"""Source tables: declared schemas, readers and the table store."""

from salesmart.sources.tables import (
    read_companies,
    read_products,
    read_table,
    read_transaction_updates,
    read_transactions,
    read_users,
    stream_table,
    table_path,
)

__all__ = [
    "read_companies",
    "read_products",
    "read_table",
    "read_transaction_updates",
    "read_transactions",
    "read_users",
    "stream_table",
    "table_path",
]
