"""DataFrame-to-DataFrame transformations, independent of where tables are stored.

Functions named ``with_...`` add columns and preserve all rows, so they can be chained on one wide
customer table. Those that need a global statistic (a range, quantile or maximum) compute it eagerly
and embed it as a literal, so pass them a stored or materialized table.
"""
