"""Business analyses, organized as one package per domain.

In each package, the topic modules define DataFrame transformations, ``jobs`` runs them on a
directory of input tables, and ``sql`` provides equivalent DuckDB reference queries for the tests.
"""
