"""Pipeline jobs, one package per stage: acquire, load, core, dataset and model, plus cross-stage audits.

Modules in each package transform DataFrames or operate on a ``Store``. ``queries`` runs them on a directory of
input tables, and ``expected_sql`` provides an independent DuckDB SQL reference implementation for the tests.
"""
