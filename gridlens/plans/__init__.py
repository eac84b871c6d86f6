"""Queries over a folder of tables: each function takes (spark, tables_dir) and returns a DataFrame.

Modules hold, beside some queries, a DuckDB statement of the same result
(``*_SQL`` constants) used by the tests as an independent oracle.
"""
