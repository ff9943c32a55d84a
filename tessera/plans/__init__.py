"""End-to-end jobs. Each module holds the operators of one domain, the jobs
that run them over a folder of tables (``run_*``), and DuckDB statements of the
same results (``*_SQL``) used by the tests."""
