"""Batch jobs, grouped by subject area.

Each subpackage has modules of DataFrame transformations, a ``queries`` module that runs them on a
directory of stored tables, and an ``expected_sql`` module with equivalent DuckDB SQL that the
tests use as a reference.
"""
