"""Jobs and queries, grouped by domain.

A *job* processes the data at the given paths and returns row counts. It is safe to stop and rerun.
A *query* takes a dataset directory and returns a DataFrame. A query that wraps a job runs it in fresh
temporary directories and returns its output.

Each domain's `sql` directory holds reference implementations of its queries in plain single-node SQL
(DuckDB dialect), and the tests compare the query results against them.
"""
