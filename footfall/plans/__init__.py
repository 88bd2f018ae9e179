"""Named queries that run each analysis and job against a warehouse directory.

Each query is a function of ``(spark, warehouse)``. For jobs that read text files or streams, the
archived feed is exported or replayed as input, and the result is read back from a work directory.

If a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant holds a straightforward
DuckDB reference implementation, which the tests compare the query's result against.
"""
