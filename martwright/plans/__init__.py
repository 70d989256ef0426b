"""Batch jobs, grouped by domain.

In each domain, ``queries`` runs the jobs on a directory of raw tables, and ``sql`` provides an
independent DuckDB reference implementation that tests compare the results against.
"""
