"""The named queries. Each is a function of ``(spark, root)`` returning a DataFrame, where
``root`` is the folder holding the platform's tables."""
