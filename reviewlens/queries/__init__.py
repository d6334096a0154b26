"""Named jobs over a data folder of Parquet tables.

Each job is a function ``(spark, base) -> DataFrame`` where ``base`` is the
folder holding the tables (``store_reviews.parquet``, ``scored_reviews.parquet``
and so on). The jobs compose the operators of :mod:`reviewlens.operators`.
"""
