"""End-to-end queries over a directory of raw input tables.

Every public function in the query modules takes `(spark, data_dir)` and returns a DataFrame. Queries
that run jobs use a fresh scratch directory and read the output back. Where a query can be expressed in
SQL, `sql/<name>.sql` holds the DuckDB reference implementation that the tests compare it against.
"""
