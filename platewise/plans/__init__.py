"""Ready-made queries, each a function of a session and a folder of Parquet tables.

They use the default category and city. Where a result can be stated exactly, the ``*_sql`` module next
to a query holds the same computation in DuckDB's SQL, and the tests compare the two.
"""
