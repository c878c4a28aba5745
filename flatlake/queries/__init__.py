"""Predefined queries: each takes a SparkSession and the raw data directory and returns a DataFrame.

Every query starts from the raw tables. Queries that demonstrate a job run it in an isolated scratch
lake. ``sql/`` contains plain SQL equivalents of many queries, which the tests use as a reference.
"""
