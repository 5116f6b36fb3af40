"""Pipelines over the input tables.

Each module holds DataFrame transformations for one input (``orders``, ``users``,
``banks``, ``records``, ``fetches``) and one ``*_job(spark, tables_dir)`` per published
result. The ``*_sql`` modules state the same results as DuckDB SQL for the test suite.
"""
