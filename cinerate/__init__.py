"""Rating analytics on Spark: load, audit, clean, derive features, explore, classify, evaluate.

Subpackages:

* ``sources``   - readers for the platform's parquet tables, ``::`` text files and deliveries
* ``functions`` - column expressions shared by the operators
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - the named queries, each a function of ``(spark, root)``
* ``streaming`` - Structured Streaming jobs over the rating-event stream
"""

__version__ = "0.1.0"
