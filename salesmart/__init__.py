"""Payment and sales analytics on Spark.

The package turns four raw tables (transactions, merchants, buyers, products)
plus a feed of late and corrected payments into sales marts: a day-partitioned
fact table, stored daily totals, a product-line table with tax-inclusive prices
and the reports built on them.  Everything is expressed with DataFrame
operations so that Catalyst and adaptive execution plan the physical work.

Layout:

* ``sources``   -- declared schemas, table readers, the table store.
* ``functions`` -- column expressions: exact money rounding, basket parsing,
  names, dates and the SQL-callable tax function.
* ``operators`` -- DataFrame -> DataFrame transforms (reports, lines, merges).
* ``plans``     -- jobs that write and refresh stored tables.
* ``streaming`` -- Structured Streaming versions of the table maintenance jobs.
* ``jobs``      -- one callable per named query, taking (spark, tables_dir).
* ``session``   -- recommended Spark settings for cluster runs.
* ``expected_sql`` -- plain-SQL statements of the named queries, for cross-checks.
"""

__version__ = "0.1.0"
