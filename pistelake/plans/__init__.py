"""Batch jobs, with one package per subject area.

Each package contains DataFrame transformations and a ``queries`` module that runs them on a
directory of input tables. Its ``sql`` directory contains reference queries in plain DuckDB SQL,
whose results the tests compare with those of the Spark jobs.
"""
