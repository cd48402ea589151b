"""ledgerlake: Spark-native finance and labour analytics for a multi-company farming group.

The library turns landed accounting documents, nested ledger reports, timesheets and
budget sheets into conformed tables and derives income statements, budget-against-actual
views, value-conserving cost allocations, explained bank activity and pay-period labour
metrics.

Layout:

* ``sources``    -- typed readers for landed tables, business rules and sinks.
* ``functions``  -- reusable ``Column`` expressions (ids, calendars, rule lookups).
* ``operators``  -- ``DataFrame -> DataFrame`` transformations, one business step each.
* ``plans``      -- jobs of ``(spark, root)`` that read tables and compose operators.
* ``streaming``  -- Structured Streaming jobs that keep current-state tables up to date.
"""

__version__ = "0.1.0"
