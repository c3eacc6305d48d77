"""Built-in queries. Each takes a SparkSession and an input table directory and returns a DataFrame.

Queries that write output take an optional ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Equivalent plain SQL, where possible, is provided in ``sql/``.
"""
