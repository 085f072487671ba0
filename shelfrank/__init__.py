"""Learning to rank for e-commerce search with PySpark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators``
provides DataFrame transformations, ``ranking`` trains and applies boosted-tree rankers, ``plans``
composes these into batch jobs, and ``streaming`` updates their results as new data arrives.
"""

__version__ = "0.1.0"
