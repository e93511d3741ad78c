"""Predefined queries over a folder of tables; see :mod:`spark_digest.sources.tables`.

Each takes a session and the folder, and returns a DataFrame. A query module's ``*_sql`` counterpart
provides independent reference implementations in plain DuckDB SQL for the tests.
"""
