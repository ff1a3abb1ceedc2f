"""Named queries. Each takes a SparkSession and a directory of source tables, and returns a DataFrame.

A query that demonstrates a job runs it in a temporary warehouse under the shared scratch directory
and reads back its output. Where a result can be expressed in SQL, an independent DuckDB reference
query of the same name is stored alongside it, and the tests compare the two.
"""
