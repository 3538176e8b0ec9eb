"""Runnable questions: each function takes ``(spark, root)``, reads the
tables under ``root`` with declared schemas and returns the answer as a
lazy DataFrame.  ``ledgerlens.plans.jobs`` runs any of them as a
standalone job that saves the result.

Where a question has an exact answer that SQL can state, the module
also carries that SQL (a ``*_SQL`` constant over the tables registered
as views under their own names); the tests run it in DuckDB and compare.
"""
