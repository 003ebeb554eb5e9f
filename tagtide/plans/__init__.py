"""Predefined queries over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

A query backed by a streaming job or a load processes all available input in a new directory under
`spark.checkpoint.dir` and returns the job's output.

Queries expressible in SQL have a DuckDB reference in `sql/<function name>.sql`, and the tests compare the two results.
"""
