"""Ready-to-run jobs for the workwear catalog. Each takes a session and a data directory and returns a DataFrame.

Jobs that write data take an ``output`` directory, which defaults to a new one under the session's shared directory.
Each job module has a companion ``*_sql`` module that computes the same results in plain DuckDB SQL, as an
independent reference implementation for the tests.
"""
