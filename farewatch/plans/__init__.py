"""Jobs and reports, organized as one package per domain.

The functions in each package take and return DataFrames. The package's `queries` module runs them on a
directory of input tables, and its `sql` module provides equivalent DuckDB queries for the tests.
"""
